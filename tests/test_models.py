"""Laws of the model queries, which have no fixed output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cartwheel.operators import factorization as E
from cartwheel.plans import models, nightly
from cartwheel.plans.behaviour import DECAYED_RATINGS_SQL, PURCHASED_PRODUCTS_SQL
from cartwheel.plans.catalogue import IN_STOCK_LISTINGS_SQL, RESOLVE_IDENTITY_SQL, uuid3_sql
from cartwheel.sources.tables import Tables
from tests.conftest import data_root
from tests.helpers import duckdb_over


def tables(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_als_beats_mean_on_planted_ratings(spark):
    pred = models.run_als_train(spark, tables())
    ratings = E.valid_ratings(Tables(spark, tables()).ratings)
    mean = ratings.agg(F.avg("score")).first()[0]
    joined = ratings.join(pred, ["user_id", "product_id"])
    model_rmse, base_rmse = joined.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("score")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("score")) ** 2))).first()
    assert model_rmse <= 0.6 * base_rmse
    assert pred.count() == ratings.select("user_id", "product_id").distinct().count()


def test_implicit_prefers_observed_pairs(spark):
    pred = models.run_als_train_implicit(spark, tables())
    observed = pred.agg(F.avg("prediction")).first()[0]
    users = pred.select("user_id").distinct()
    products = pred.select("product_id").distinct()
    n = pred.count()
    sample = (users.crossJoin(products).join(pred.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
              .orderBy(F.xxhash64("user_id", "product_id")).limit(n))
    fitted = E.predict_pairs(*_implicit_factors(spark), sample)
    assert observed > fitted.agg(F.avg("score")).first()[0]


def _implicit_factors(spark):
    ratings = models.behaviour_ratings(Tables(spark, tables()))
    model = E.als_train(ratings, implicit=True, alpha=0.01, seed=42)
    return model.user_factors, model.product_factors


def test_rating_split_is_disjoint_and_repeatable(spark):
    ratings = E.valid_ratings(Tables(spark, tables("sf0.1")).ratings)
    a = E.rating_split(ratings, seed=42)
    shares = {r["split"]: r["n"] for r in a.select("user_id", "product_id", "split").distinct()
              .groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(shares.values())
    assert abs(shares["train"] / total - 0.8) < 0.01
    assert abs(shares["validation"] / total - 0.1) < 0.01 and abs(shares["test"] / total - 0.1) < 0.01
    assert a.select("user_id", "product_id", "split").distinct().groupBy("user_id", "product_id").count().where("count > 1").count() == 0
    b = E.rating_split(ratings, seed=42).select("user_id", "product_id", "split")
    assert a.select("user_id", "product_id", "split").exceptAll(b).count() == 0
    c = E.rating_split(ratings, seed=7).select("user_id", "product_id", "split")
    assert a.select("user_id", "product_id", "split").exceptAll(c).count() > 0


def test_grid_search_law(spark):
    table = models.run_als_grid_search(spark, tables())
    rows = table.collect()
    assert len(rows) == 8 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["reg"] == 0.1 and best["test_rmse"] is not None
    assert best["validation_rmse"] == min(r["validation_rmse"] for r in rows)


def test_cf_model_scoring_is_full_cross_product(spark):
    scores = models.run_cf_model_scoring(spark, tables("odd"))
    ratings = models.behaviour_ratings(Tables(spark, tables("odd")))
    n_users = ratings.select("user_id").distinct().count()
    n_products = ratings.select("product_id").distinct().count()
    assert scores.count() == n_users * n_products
    assert scores.select("user_id", "product_id").distinct().count() == n_users * n_products


FIXED_LISTS_SQL = f"""
WITH r AS (SELECT * FROM ({DECAYED_RATINGS_SQL}) x WHERE score IS NOT NULL),
uf AS (SELECT DISTINCT user_id AS id, list_transform(range(4), lambda j: (hash(user_id || j::VARCHAR) % 7)::DOUBLE) AS f FROM r),
pf AS (SELECT DISTINCT product_id AS id, list_transform(range(4), lambda j: (hash(product_id || j::VARCHAR) % 5)::DOUBLE) AS f FROM r),
s AS (SELECT uf.id AS user_id, pf.id AS product_id, list_sum(list_transform(range(4), lambda j: uf.f[j + 1] * pf.f[j + 1])) AS score
      FROM uf, pf
      WHERE NOT EXISTS (SELECT 1 FROM ({PURCHASED_PRODUCTS_SQL}) pp WHERE pp.user_id = uf.id AND pp.product_id = pf.id)),
c AS (SELECT DISTINCT i.account_id, i.device_id, l.platform_type, l.goods_code, s.score
      FROM s JOIN ({IN_STOCK_LISTINGS_SQL}) l ON l.product_id = s.product_id
      JOIN ({RESOLVE_IDENTITY_SQL}) i ON i.user_id = s.user_id),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id, device_id, platform_type ORDER BY score DESC, goods_code) AS pos FROM c)
SELECT {uuid3_sql("(CASE WHEN account_id <> '' THEN account_id ELSE device_id END) || '@' || CAST(platform_type AS VARCHAR)")} AS id,
       account_id, device_id, platform_type, string_agg(goods_code, ';' ORDER BY pos) AS goods_codes, CAST(1 AS BIGINT) AS create_time
FROM k WHERE pos <= 20 GROUP BY account_id, device_id, platform_type
"""


def test_list_laws_with_trained_model(spark):
    lists = nightly.run_user_recommendation_lists(spark, tables("odd"))
    con = duckdb_over(tables("odd"))
    rows = lists.collect()
    assert rows and all(len(r["goods_codes"].split(";")) <= 20 for r in rows)
    allowed = {(r[0], r[1]) for r in con.sql(f"SELECT goods_code, platform_type FROM ({IN_STOCK_LISTINGS_SQL}) x").fetchall()}
    assert all((code, r["platform_type"]) in allowed for r in rows for code in r["goods_codes"].split(";"))
    audit = nightly.run_served_list_audit(spark, tables("odd")).collect()
    blocked = {r[0] for r in con.sql("SELECT goods_code FROM goods WHERE trim(is_test) = '1' OR trim(is_gift) = '1'").fetchall()}
    assert all(r["goods_code"] in blocked for r in audit)


def test_grid_search_indexes_ratings_once(spark, monkeypatch):
    # Made-up ratings; settings that train at the same time must give what each gives alone.
    rows = [(u, p, float(1 + (u * p) % 5)) for u in range(40) for p in range(30) if (u + p) % 3]
    parts = E.rating_split(spark.createDataFrame(rows, "user_id long, product_id long, score double"))
    indexed, index_ratings = [], E._index_ratings
    monkeypatch.setattr(E, "_index_ratings", lambda *args: indexed.append(1) or index_ratings(*args))
    grid = [(4, 0.1, 2), (2, 1.0, 3), (4, 0.1, 4)]
    table = E.als_grid_search(spark, parts, grid)[0].collect()
    assert len(indexed) == 1
    assert [(r["rank"], r["reg"], r["iterations"]) for r in table] == grid
    train, validation = (parts.where(f"split = '{name}'") for name in ("train", "validation"))
    for row, (rank, reg, iterations) in zip(table, grid):
        alone = E.als_train(train, rank, iterations, reg, maps=E.index_ids(parts))
        assert row["validation_rmse"] == pytest.approx(E.rating_rmse(alone.predict(validation), validation).first()["rmse"], rel=1e-3)
