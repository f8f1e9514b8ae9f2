"""Behaviour scoring jobs: from the action log to daily scores and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import behaviour as B
from cartwheel.operators.catalog import drop_purchased
from cartwheel.plans.defaults import ACTIVE_DAYS, AS_OF, RATING_DAYS
from cartwheel.session import work_dir
from cartwheel.sources.store import clustered_by_day, partition_overwrite
from cartwheel.sources.tables import Tables


def interactions(t: Tables) -> DataFrame:
    return B.scored_interactions(t.actions, t.order_lines, t.goods)


def daily(t: Tables) -> DataFrame:
    return B.daily_scores(interactions(t))


def store_daily_scores(daily_scores: DataFrame, path: str, start, end) -> DataFrame:
    """Replace days ``start..end`` of the day-partitioned daily-score store; return the store."""
    partition_overwrite(daily_scores, path, start, end)
    return daily_scores.sparkSession.read.parquet(path)


def refresh_day(spark: SparkSession, tables_dir: str, store: str, as_of=AS_OF) -> DataFrame:
    """Nightly step: rescore the ``as_of`` arrivals and replace that day's partition only."""
    t = Tables(spark, tables_dir)
    day_rows = B.time_range_scan(daily(t), "dt", day=as_of)
    partition_overwrite(day_rows, store, as_of, as_of)
    return B.time_range_scan(spark.read.parquet(store), "dt", day=as_of).select("user_id", "product_id", "dt", "score")


def run_time_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows that arrived in the 90-day rating window ending at the as-of day."""
    return B.time_range_scan(Tables(spark, tables_dir).actions, "dt", as_of=AS_OF, days=RATING_DAYS)


def run_scored_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action resolved to a product with its behaviour score, over the whole log."""
    return interactions(Tables(spark, tables_dir))


def run_daily_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily score sums per user and product, stored partitioned by day and read back."""
    path = work_dir(spark, "daily_scores")
    clustered_by_day(daily(Tables(spark, tables_dir))).write.partitionBy("dt").parquet(path)
    return spark.read.parquet(path).select("user_id", "product_id", "dt", "score")


def run_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users scored on more than one day of the last 30."""
    return B.active_users(daily(Tables(spark, tables_dir)), AS_OF, ACTIVE_DAYS, 1)


def run_recency_weighted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily scores of the rating window with their age and recency weight."""
    return B.recency_weighted_scores(daily(Tables(spark, tables_dir)), AS_OF, RATING_DAYS)


def run_decayed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating matrix: recency-weighted mean score per active user and product."""
    window = B.time_range_scan(daily(Tables(spark, tables_dir)), "dt", as_of=AS_OF, days=RATING_DAYS).checkpoint()
    return B.decayed_ratings(window, AS_OF, RATING_DAYS)


def run_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase history per user (gifts and test goods excluded), stored and read back."""
    t = Tables(spark, tables_dir)
    path = work_dir(spark, "purchased_products")
    B.purchased_products(t.actions, t.order_lines, t.goods).write.parquet(path)
    return spark.read.parquet(path)


def run_unpurchased_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating matrix without products the user already bought."""
    t = Tables(spark, tables_dir)
    ratings = B.decayed_ratings(daily(t), AS_OF, RATING_DAYS)
    return drop_purchased(ratings, B.purchased_products(t.actions, t.order_lines, t.goods))


def run_click_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and first click time per user and goods."""
    return B.click_ratings(Tables(spark, tables_dir).actions)


def run_type_sum_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad hoc user-goods score: raw action type codes plus five per bought line."""
    t = Tables(spark, tables_dir)
    return B.type_sum_ratings(t.actions, t.order_lines)


def run_goods_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The goods table with its text flags and price typed as numbers."""
    return Tables(spark, tables_dir).goods


def run_daily_score_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the as_of day of a fresh daily-score store twice; the rerun must change nothing."""
    store = work_dir(spark, "daily_scores")
    refresh_day(spark, tables_dir, store, AS_OF)
    return refresh_day(spark, tables_dir, store, AS_OF)


# --- DuckDB statements of the same results, over the tables as views ----------

TYPED_GOODS_SQL = r"""
SELECT goods_id, product_id, platform_id, goods_code,
  CASE WHEN regexp_matches(sale_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(sale_type, '^\s+|\s+$', '', 'g') AS INTEGER) END AS sale_type,
  CASE WHEN regexp_matches(price, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
  CASE WHEN regexp_matches(marketable, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(marketable, '^\s+|\s+$', '', 'g') AS INTEGER) END AS marketable,
  CASE WHEN regexp_matches(is_gift, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(is_gift, '^\s+|\s+$', '', 'g') AS INTEGER) END AS is_gift,
  CASE WHEN regexp_matches(is_test, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(is_test, '^\s+|\s+$', '', 'g') AS INTEGER) END AS is_test,
  created_at
FROM goods
"""

SCORED_INTERACTIONS_SQL = f"""
WITH tg AS ({TYPED_GOODS_SQL}),
gen AS (SELECT goods_id, product_id FROM tg WHERE is_gift = 0 AND is_test = 0)
SELECT a.user_id, gen.product_id, a.dt, 5 AS score
FROM actions a JOIN order_lines l ON l.order_id = a.item_id JOIN gen ON gen.goods_id = l.goods_id
WHERE a.action_type = 0 AND a.user_id IS NOT NULL
UNION ALL
SELECT a.user_id, gen.product_id, a.dt,
  CASE a.action_type WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 WHEN 5 THEN 4 WHEN 6 THEN 5 ELSE 0 END AS score
FROM actions a JOIN gen ON gen.goods_id = a.item_id
WHERE a.action_type IS NOT NULL AND a.action_type NOT IN (0, 4) AND a.user_id IS NOT NULL
"""

DAILY_SCORES_SQL = f"""
SELECT user_id, product_id, dt, CAST(SUM(score) AS BIGINT) AS score
FROM ({SCORED_INTERACTIONS_SQL}) si GROUP BY user_id, product_id, dt
"""

TIME_RANGE_SCAN_SQL = """
SELECT action_id, user_id, action_type, item_id, platform_id, ts, dt FROM actions
WHERE dt > DATE '2026-07-29' - 90 AND dt <= DATE '2026-07-29'
"""

ACTIVE_USERS_SQL = f"""
SELECT user_id, COUNT(DISTINCT dt) AS active_days FROM ({DAILY_SCORES_SQL}) ds
WHERE dt > DATE '2026-07-29' - 30 AND dt <= DATE '2026-07-29'
GROUP BY user_id HAVING COUNT(DISTINCT dt) > 1
"""

_HUNDREDTHS = "CAST(floor((CAST(1.0 AS DOUBLE) - CAST(date_diff('day', dt, DATE '2026-07-29') * date_diff('day', dt, DATE '2026-07-29') AS DOUBLE) / CAST(8100 AS DOUBLE)) * CAST(100 AS DOUBLE)) AS BIGINT)"

RECENCY_WEIGHTED_SCORES_SQL = f"""
SELECT user_id, product_id, dt, score,
  CAST(date_diff('day', dt, DATE '2026-07-29') AS INTEGER) AS age,
  {_HUNDREDTHS} / CAST(100 AS DOUBLE) AS weight,
  CAST(score AS DOUBLE) * ({_HUNDREDTHS} / CAST(100 AS DOUBLE)) AS weighted_score
FROM ({DAILY_SCORES_SQL}) ds
WHERE dt > DATE '2026-07-29' - 90 AND dt <= DATE '2026-07-29'
"""

DECAYED_RATINGS_SQL = f"""
WITH ds AS ({DAILY_SCORES_SQL}),
act AS (SELECT user_id FROM ds WHERE dt > DATE '2026-07-29' - 30 AND dt <= DATE '2026-07-29'
        GROUP BY user_id HAVING COUNT(DISTINCT dt) > 1),
w AS (SELECT user_id, product_id, score, {_HUNDREDTHS} AS h FROM ds
      WHERE dt > DATE '2026-07-29' - 90 AND dt <= DATE '2026-07-29' AND user_id IN (SELECT user_id FROM act)),
s AS (SELECT user_id, product_id, SUM(score * h) AS s, SUM(h) AS w FROM w GROUP BY user_id, product_id)
SELECT user_id, product_id,
  CASE WHEN w <> 0 THEN CAST((200 * s + w) // (2 * w) AS DOUBLE) / CAST(100 AS DOUBLE) END AS score
FROM s
"""

PURCHASED_PRODUCTS_SQL = f"""
WITH tg AS ({TYPED_GOODS_SQL})
SELECT DISTINCT a.user_id, tg.product_id
FROM actions a JOIN order_lines l ON l.order_id = a.item_id JOIN tg ON tg.goods_id = l.goods_id
WHERE a.action_type = 0 AND a.user_id IS NOT NULL AND tg.is_gift = 0 AND tg.is_test = 0
"""

UNPURCHASED_RATINGS_SQL = f"""
SELECT r.* FROM ({DECAYED_RATINGS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({PURCHASED_PRODUCTS_SQL}) p WHERE p.user_id = r.user_id AND p.product_id = r.product_id)
"""

CLICK_RATINGS_SQL = """
SELECT user_id, item_id AS goods_id, COUNT(*) AS clicks, MIN(ts) AS first_ts
FROM actions WHERE action_type = 1 GROUP BY user_id, item_id
"""

TYPE_SUM_RATINGS_SQL = """
WITH a AS (SELECT user_id AS a_user, item_id AS a_goods, CAST(SUM(action_type) AS BIGINT) AS a
           FROM actions WHERE action_type IS NOT NULL AND action_type <> 0 GROUP BY user_id, item_id),
b AS (SELECT x.user_id AS b_user, l.goods_id AS b_goods, CAST(SUM(5) AS BIGINT) AS b
      FROM actions x LEFT JOIN order_lines l ON l.order_id = x.item_id
      WHERE x.action_type = 0 GROUP BY x.user_id, l.goods_id)
SELECT CASE WHEN a_user IS NOT NULL THEN a_user ELSE b_user END AS user_id,
       CASE WHEN a_user IS NOT NULL THEN a_goods ELSE b_goods END AS goods_id,
       CASE WHEN a_user IS NOT NULL AND b_user IS NOT NULL THEN a + b WHEN a_user IS NOT NULL THEN a ELSE b END AS score
FROM a FULL OUTER JOIN b ON a_user = b_user AND a_goods = b_goods
"""

GOODS_TYPED_LOAD_SQL = TYPED_GOODS_SQL

DAILY_SCORE_REFRESH_SQL = f"SELECT * FROM ({DAILY_SCORES_SQL}) ds WHERE dt = DATE '2026-07-29'"
