"""The backtest's counts against plain Python over the same tables."""

from __future__ import annotations

import os

from cartwheel.plans import models
from cartwheel.plans.behaviour import DECAYED_RATINGS_SQL, PURCHASED_PRODUCTS_SQL
from cartwheel.plans.reports import product_popularity_sql
from tests.conftest import data_root
from tests.helpers import duckdb_over


def test_backtest_counts_and_popular_lists(spark):
    tables = os.path.join(data_root(), "sf0.01")
    con = duckdb_over(tables)
    log = f"(SELECT * FROM '{tables}/actions.parquet' WHERE dt {{}})"
    pairs = lambda sql: set(con.sql(sql).fetchall())
    con.execute(f"CREATE OR REPLACE VIEW actions AS {log.format('> DATE ' + repr('2026-06-29'))}")
    later = pairs(PURCHASED_PRODUCTS_SQL)
    con.execute(f"CREATE OR REPLACE VIEW actions AS {log.format('<= DATE ' + repr('2026-06-29'))}")
    owned = pairs(PURCHASED_PRODUCTS_SQL)
    ratings = con.sql(DECAYED_RATINGS_SQL.replace("2026-07-29", "2026-06-29")).fetchall()
    rated, users = {r[1] for r in ratings}, {r[0] for r in ratings}
    ranked = [p for p, _ in sorted(con.sql(product_popularity_sql("2026-03-31", "2026-06-29")).fetchall(), key=lambda r: (-r[1], r[0]))
              if p in rated]
    bought = {(u, p) for u, p in later - owned if u in users}
    lists = {u: set([p for p in ranked if (u, p) not in owned][:20]) for u, _ in bought}
    hits = sum(p in lists[u] for u, p in bought)

    got = models.run_recommendation_backtest(spark, tables).first()
    assert (got["n_users"], got["n_bought"], got["popular_hits"]) == (len(lists), len(bought), hits)
    assert bought and got["popular_recall"] == hits / len(bought)
    assert 0 <= got["model_hits"] <= len(bought) and got["model_recall"] == got["model_hits"] / len(bought)
