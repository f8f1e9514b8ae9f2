"""Customer jobs: cart reminders, purchase credit, persons behind user ids, and what follows a click or a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import customers as C
from cartwheel.operators import journeys as J
from cartwheel.plans.catalogue import IN_STOCK_LISTINGS_SQL, in_stock
from cartwheel.plans.defaults import ACTIVE_DAYS, AS_OF
from cartwheel.sources.tables import Tables


def run_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods left in carts during the last 30 days that could still be bought."""
    t = Tables(spark, tables_dir)
    return C.abandoned_carts(t.actions, t.order_lines, t.goods, in_stock(t), AS_OF, ACTIVE_DAYS)


def run_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sold order line with the touch that led to it."""
    t = Tables(spark, tables_dir)
    return C.purchase_attribution(t.actions, t.order_lines, t.goods)


def run_person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user id with the person it belongs to."""
    return C.person_groups(Tables(spark, tables_dir).users)


def run_ordered_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per product that went from a click to the cart to an order within 30 days."""
    t = Tables(spark, tables_dir)
    return J.ordered_funnel(t.actions, t.order_lines, t.goods)


def run_purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers buy after what, each at most 30 days later."""
    t = Tables(spark, tables_dir)
    return J.purchase_sequences(J.purchase_days(t.actions, t.order_lines, t.goods))


def run_repurchase_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long customers wait before they buy in a product type again."""
    t = Tables(spark, tables_dir)
    return J.repurchase_times(J.purchase_days(t.actions, t.order_lines, t.goods), t.products, AS_OF)


# --- DuckDB statements of the same results, over the tables as views ----------

ABANDONED_CARTS_SQL = f"""
WITH carts AS (
  SELECT user_id, item_id AS goods_id, MAX(ts) AS last_ts, COUNT(DISTINCT action_id) AS times FROM actions
  WHERE action_type = 5 AND user_id IS NOT NULL AND dt > DATE '2026-07-29' - 30 AND dt <= DATE '2026-07-29'
  GROUP BY user_id, item_id)
SELECT c.user_id, c.goods_id, s.product_id, s.platform_type, s.goods_code, c.last_ts, c.times
FROM carts c JOIN ({IN_STOCK_LISTINGS_SQL}) s ON s.goods_id = c.goods_id
WHERE NOT EXISTS (
  SELECT 1 FROM actions a JOIN order_lines l ON l.order_id = a.item_id JOIN goods g ON g.goods_id = l.goods_id
  WHERE a.action_type = 0 AND a.user_id = c.user_id AND g.product_id = s.product_id AND a.ts >= c.last_ts)
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH orders AS (
  SELECT * FROM actions WHERE action_type = 0 AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts, action_id) = 1),
sold AS (
  SELECT l.line_id, o.user_id, g.product_id, o.ts AS sold_ts, o.platform_id AS sold_platform_id
  FROM (SELECT DISTINCT line_id, order_id, goods_id FROM order_lines) l
  JOIN orders o ON o.item_id = l.order_id JOIN goods g ON g.goods_id = l.goods_id),
touches AS (
  SELECT a.*, g.product_id FROM actions a JOIN goods g ON g.goods_id = a.item_id WHERE a.action_type IN (1, 2, 3, 5, 6))
SELECT s.line_id, s.user_id, s.product_id, s.sold_ts, s.sold_platform_id,
  t.ts AS touch_ts, t.action_type AS touch_type, t.platform_id AS touch_platform_id
FROM sold s LEFT JOIN touches t ON t.user_id = s.user_id AND t.product_id = s.product_id AND t.ts < s.sold_ts
QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY t.ts DESC NULLS LAST, t.action_id DESC) = 1
"""

ORDERED_FUNNEL_SQL = """
WITH steps AS (
  SELECT a.user_id, g.product_id, a.ts, a.action_type AS kind FROM actions a JOIN goods g ON g.goods_id = a.item_id
  WHERE a.action_type IN (1, 5) AND a.user_id IS NOT NULL
  UNION SELECT a.user_id, g.product_id, a.ts, 0 FROM actions a JOIN order_lines l ON l.order_id = a.item_id
  JOIN goods g ON g.goods_id = l.goods_id WHERE a.action_type = 0 AND a.user_id IS NOT NULL),
carted AS (
  SELECT c.user_id, c.product_id, c.ts AS clicked, k.ts AS carted FROM steps c JOIN steps k
  ON k.user_id = c.user_id AND k.product_id = c.product_id AND k.kind = 5 AND k.ts > c.ts AND k.ts <= c.ts + INTERVAL 720 HOUR
  WHERE c.kind = 1)
SELECT p.product_id, p.n AS n_clicked, COALESCE(k.n, 0) AS n_carted, COALESCE(o.n, 0) AS n_ordered
FROM (SELECT product_id, COUNT(DISTINCT user_id) AS n FROM steps WHERE kind = 1 GROUP BY product_id) p
LEFT JOIN (SELECT product_id, COUNT(DISTINCT user_id) AS n FROM carted GROUP BY product_id) k USING (product_id)
LEFT JOIN (SELECT c.product_id, COUNT(DISTINCT c.user_id) AS n FROM carted c JOIN steps s
  ON s.user_id = c.user_id AND s.product_id = c.product_id AND s.kind = 0 AND s.ts > c.carted AND s.ts <= c.clicked + INTERVAL 720 HOUR
  GROUP BY c.product_id) o USING (product_id)
"""

REPURCHASE_TIMES_SQL = """
WITH orders AS (
  SELECT * FROM actions WHERE action_type = 0 AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts, action_id) = 1),
days AS (
  SELECT DISTINCT o.user_id, p.product_type, CAST(o.ts AS DATE) AS day FROM orders o JOIN order_lines l ON l.order_id = o.item_id
  JOIN goods g ON g.goods_id = l.goods_id JOIN products p ON p.product_id = g.product_id
  WHERE p.product_type IS NOT NULL AND CAST(o.ts AS DATE) <= DATE '2026-07-29'),
waits AS (
  SELECT product_type, lead(day) OVER (PARTITION BY user_id, product_type ORDER BY day) AS next, day FROM days),
lasted AS (SELECT product_type, COALESCE(next, DATE '2026-07-29') - day AS days, next IS NOT NULL AS ended FROM waits),
ends AS (SELECT product_type, days, COUNT(*) AS returned FROM lasted WHERE ended GROUP BY ALL),
risks AS (
  SELECT e.*, (SELECT COUNT(*) FROM lasted l WHERE l.product_type = e.product_type AND l.days >= e.days) AS at_risk FROM ends e)
SELECT product_type, CAST(days AS INT) AS days, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY product_type ORDER BY days) AS still_waiting
FROM risks
"""
