"""Model jobs: rating matrix, ALS training, full scoring and the offline study."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import backtest
from cartwheel.operators import behaviour as B
from cartwheel.operators import factorization as E
from cartwheel.plans.behaviour import DECAYED_RATINGS_SQL, daily
from cartwheel.plans.defaults import ACTIVE_DAYS, AS_OF, LIST_LENGTH, RATING_DAYS, SEED
from cartwheel.session import work_dir
from cartwheel.sources.tables import Tables


def behaviour_ratings(t: Tables) -> DataFrame:
    return B.decayed_ratings(daily(t), AS_OF, RATING_DAYS).where(F.col("score").isNotNull())


def stored_ratings(t: Tables, root: str) -> DataFrame:
    """The behaviour ratings written once under ``root`` and read back.

    Training reads its input several times (id maps, indexing, fitting); a
    stored table keeps that from rescanning the action log each time.  The
    window's daily rows are checkpointed first, so the activity gate and the
    weighted means read them instead of the log.
    """
    window = B.time_range_scan(daily(t), "dt", as_of=AS_OF, days=RATING_DAYS).checkpoint()
    ratings = B.decayed_ratings(window, AS_OF, RATING_DAYS).where(F.col("score").isNotNull())
    ratings.write.mode("overwrite").parquet(f"{root}/ratings")
    return t.spark.read.parquet(f"{root}/ratings")


def run_index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense integer indexes of the rating matrix's users and products."""
    return E.index_ids(stored_ratings(Tables(spark, tables_dir), work_dir(spark, "index_ids")))


def run_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid ratings, users and products."""
    return E.rating_stats(E.valid_ratings(Tables(spark, tables_dir).ratings))


def run_rating_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings labelled train, validation or test by a seeded hash."""
    return E.rating_split(E.valid_ratings(Tables(spark, tables_dir).ratings), seed=SEED)


def _predict_rated_pairs(model: E.FactorModel, ratings: DataFrame) -> DataFrame:
    pairs = ratings.select("user_id", "product_id").distinct()
    return model.predict(pairs).withColumnRenamed("score", "prediction")


def run_als_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ALS on the rating table; the model's prediction for every rated pair."""
    ratings = E.valid_ratings(Tables(spark, tables_dir).ratings)
    model = E.als_train(ratings, rank=12, max_iter=20, reg=0.1, seed=SEED, store=work_dir(spark, "als"))
    return _predict_rated_pairs(model, ratings)


def run_als_train_implicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit ALS on the behaviour ratings; the predicted preference for every rated pair."""
    root = work_dir(spark, "als_implicit")
    ratings = stored_ratings(Tables(spark, tables_dir), root)
    model = E.als_train(ratings, rank=12, max_iter=20, reg=0.1, seed=SEED, implicit=True, alpha=0.01, store=root)
    return _predict_rated_pairs(model, ratings)


def run_recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What personal and popularity lists of 30 days ago would have caught of the purchases since."""
    t = Tables(spark, tables_dir)
    return backtest.recommendation_backtest(
        t.actions, t.order_lines, t.goods, AS_OF - dt.timedelta(ACTIVE_DAYS), AS_OF, k=LIST_LENGTH, days=RATING_DAYS,
        rank=12, max_iter=20, reg=0.1, seed=SEED, store=work_dir(spark, "backtest"))


def run_als_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight ALS settings scored on validation; the winner also on test."""
    parts = E.rating_split(E.valid_ratings(Tables(spark, tables_dir).ratings), seed=SEED)
    table, _, _ = E.als_grid_search(spark, parts, seed=SEED, store=work_dir(spark, "als_grid"))
    return table


def cf_model_scoring(spark: SparkSession, ratings: DataFrame, store: str, seed: int = SEED) -> DataFrame:
    """Train on the ratings (id maps and factors stored) and write the full user-by-product score table."""
    model = E.als_train(ratings, rank=12, max_iter=20, reg=0.1, seed=seed, store=store)
    scores = E.score_all_pairs(model.user_factors, model.product_factors)
    scores.write.mode("overwrite").parquet(f"{store}/model_scores")
    return spark.read.parquet(f"{store}/model_scores")


def run_cf_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly model step: train on behaviour ratings and store every user-product score."""
    root = work_dir(spark, "cf_model")
    return cf_model_scoring(spark, stored_ratings(Tables(spark, tables_dir), root), root)


def offline_evaluation(spark: SparkSession, ratings: DataFrame, seed: int = SEED, store: str | None = None) -> DataFrame:
    """Split, grid-search and compare the winner's test RMSE with the mean baseline; one row."""
    stats = E.rating_stats(ratings).first()
    parts = E.rating_split(ratings, seed=seed)
    table, _, test_rmse = E.als_grid_search(spark, parts, seed=seed, store=store)
    best = table.where(F.col("best")).first()
    base = E.baseline_improvement(parts.where(F.col("split") != "test"), parts.where(F.col("split") == "test"),
                                  test_rmse).first()
    row = (stats["n_ratings"], stats["n_users"], stats["n_products"], best["rank"], best["reg"], best["iterations"],
           test_rmse, base["baseline_rmse"], base["improvement_pct"])
    schema = ("n_ratings bigint, n_users bigint, n_products bigint, best_rank int, best_reg double, "
              "best_iterations int, test_rmse double, baseline_rmse double, improvement_pct double")
    return spark.createDataFrame([row], schema)


# --- DuckDB statements of the same results, over the tables as views ----------

INDEX_IDS_SQL = f"""
WITH r AS ({DECAYED_RATINGS_SQL})
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM r WHERE score IS NOT NULL)
UNION ALL
SELECT 'product', product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT product_id FROM r WHERE score IS NOT NULL)
"""

RATING_STATS_SQL = """
SELECT COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT product_id) AS n_products
FROM ratings WHERE score > 0
"""
