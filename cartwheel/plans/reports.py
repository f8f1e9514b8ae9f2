"""Popularity and funnel report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import reach
from cartwheel.operators import reports as R
from cartwheel.operators.behaviour import scored_interactions
from cartwheel.plans.behaviour import SCORED_INTERACTIONS_SQL, TYPED_GOODS_SQL
from cartwheel.plans.defaults import AS_OF, BASKET_START, POPULARITY_START, REPORT_END, REPORT_START
from cartwheel.session import work_dir
from cartwheel.sources.store import clustered_by_day
from cartwheel.sources.tables import Tables


def run_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecayed score total per product over the 91 days ending at the as-of day."""
    t = Tables(spark, tables_dir)
    return R.log_popularity(t.actions, t.order_lines, t.goods, POPULARITY_START, AS_OF)


def run_goods_clicks_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and bought lines per goods over the whole log."""
    t = Tables(spark, tables_dir)
    return R.goods_clicks_buys(t.actions, t.order_lines)


def run_goods_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and buys per goods strictly inside the report month, with dimensions."""
    t = Tables(spark, tables_dir)
    return R.goods_funnel(t.actions, t.order_lines, t.goods, t.products, REPORT_START, REPORT_END)


def run_category_views_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and sold lines per platform type and product type over the report month."""
    t = Tables(spark, tables_dir)
    return R.category_views_sales(t.actions, t.order_lines, t.goods, t.products, t.platforms,
                                  REPORT_START, REPORT_END)


def run_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per product over the last day, week, month and the whole log, from stored daily summaries."""
    t = Tables(spark, tables_dir)
    path = work_dir(spark, "reach")
    summaries = reach.reach_summaries(scored_interactions(t.actions, t.order_lines, t.goods))
    clustered_by_day(summaries).write.partitionBy("dt").parquet(path)
    starts = [*(AS_OF - dt.timedelta(days=n - 1) for n in (1, 7, 30)), BASKET_START]
    return reach.product_reach(spark.read.parquet(path), [(start, AS_OF) for start in starts])


def run_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value of the whole log per month, platform type and business line, with subtotals."""
    t = Tables(spark, tables_dir)
    return R.revenue_report(t.actions, t.order_lines, t.goods, t.products, t.platforms)


def run_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products whose visitors are largely the same, over the whole log."""
    t = Tables(spark, tables_dir)
    return reach.audience_overlap(scored_interactions(t.actions, t.order_lines, t.goods))


# --- DuckDB statements of the same results, over the tables as views ----------

def product_popularity_sql(start: str, end: str) -> str:
    return f"""
SELECT product_id, CAST(SUM(score) AS BIGINT) AS score FROM ({SCORED_INTERACTIONS_SQL}) si
WHERE dt >= DATE '{start}' AND dt <= DATE '{end}' GROUP BY product_id
"""


PRODUCT_POPULARITY_SQL = product_popularity_sql("2026-04-30", "2026-07-29")

_CLICKS = "SELECT item_id AS c_goods, COUNT(*) AS clicks FROM {src} WHERE action_type = 1 GROUP BY item_id"
_BUYS = ("SELECT l.goods_id AS b_goods, COUNT(*) AS buys FROM {src} x LEFT JOIN order_lines l ON l.order_id = x.item_id "
         "WHERE x.action_type = 0 GROUP BY l.goods_id")

GOODS_CLICKS_BUYS_SQL = f"""
WITH c AS ({_CLICKS.format(src='actions')}), b AS ({_BUYS.format(src='actions')})
SELECT COALESCE(c_goods, b_goods) AS goods_id, COALESCE(clicks, 0) AS clicks, COALESCE(buys, 0) AS buys
FROM c FULL OUTER JOIN b ON c_goods = b_goods
"""

_FUNNEL_WINDOW = ("(SELECT * FROM actions WHERE ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' "
                  "AND ts < TIMESTAMPTZ '2026-07-29 00:00:00+00')")

GOODS_FUNNEL_SQL = f"""
WITH c AS ({_CLICKS.format(src=_FUNNEL_WINDOW)}), b AS ({_BUYS.format(src=_FUNNEL_WINDOW)})
SELECT c_goods AS goods_id, g.platform_id, p.business, p.product_type, clicks, buys
FROM c JOIN b ON c_goods = b_goods
LEFT JOIN goods g ON g.goods_id = c_goods LEFT JOIN products p ON p.product_id = g.product_id
"""

CATEGORY_VIEWS_SALES_SQL = """
WITH w AS (SELECT a.*, pl.platform_type FROM actions a LEFT JOIN platforms pl ON pl.platform_id = a.platform_id
           WHERE a.ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND a.ts <= TIMESTAMPTZ '2026-07-29 00:00:00+00'),
gt AS (SELECT g.goods_id, p.product_type FROM goods g LEFT JOIN products p ON p.product_id = g.product_id),
v AS (SELECT w.platform_type AS v_pt, gt.product_type AS v_ty, COUNT(*) AS views
      FROM w LEFT JOIN gt ON gt.goods_id = w.item_id WHERE w.action_type = 1 GROUP BY 1, 2),
s AS (SELECT w.platform_type AS s_pt, gt.product_type AS s_ty, COUNT(*) AS sales
      FROM w LEFT JOIN order_lines l ON l.order_id = w.item_id LEFT JOIN gt ON gt.goods_id = l.goods_id
      WHERE w.action_type = 0 GROUP BY 1, 2)
SELECT COALESCE(v_pt, s_pt) AS platform_type, COALESCE(v_ty, s_ty) AS product_type,
       COALESCE(views, 0) AS views, COALESCE(sales, 0) AS sales
FROM v FULL OUTER JOIN s ON v_pt = s_pt AND v_ty = s_ty
"""

REVENUE_REPORT_SQL = f"""
WITH orders AS (
  SELECT item_id, date_trunc('month', ts)::DATE AS month, platform_id FROM actions WHERE action_type = 0
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts, action_id) = 1),
sold AS (
  SELECT o.item_id, o.month, pl.platform_type, p.business, l.quantity, l.quantity * g.price AS value
  FROM (SELECT DISTINCT line_id, order_id, goods_id, quantity FROM order_lines) l JOIN orders o ON o.item_id = l.order_id
  JOIN ({TYPED_GOODS_SQL}) g ON g.goods_id = l.goods_id LEFT JOIN products p ON p.product_id = g.product_id
  LEFT JOIN platforms pl ON pl.platform_id = o.platform_id)
SELECT CAST(3 - bit_count(GROUPING(month, platform_type, business)) AS INT) AS level, month, platform_type, business,
  COUNT(DISTINCT item_id) AS n_orders, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units, COALESCE(SUM(value), 0) AS revenue
FROM sold GROUP BY ROLLUP (month, platform_type, business)
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH t AS (SELECT DISTINCT user_id, product_id FROM ({SCORED_INTERACTIONS_SQL}) si),
n AS (SELECT product_id, COUNT(*) AS n FROM t GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n_both
      FROM t x JOIN t y ON x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT a, b, na.n AS n_a, nb.n AS n_b, n_both FROM p JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b
WHERE n_both >= 10 AND 50 * n_both >= na.n + nb.n - n_both
"""
