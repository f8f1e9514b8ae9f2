"""Basket-analysis jobs: daily baskets, product rules and published "also bought" lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import baskets as F_
from cartwheel.operators.catalog import eligible_goods, sold_out_listings
from cartwheel.operators.product_sets import frequent_product_sets
from cartwheel.plans.catalogue import BANDS_SQL, SELLABLE_SQL, SOLD_OUT_LISTINGS_SQL, uuid3_sql
from cartwheel.plans.defaults import AS_OF, BASKET_END, BASKET_START, RATING_DAYS, RUN_TIME
from cartwheel.session import work_dir
from cartwheel.sources.serving import ServingTable
from cartwheel.sources.store import clustered_by_day, partition_overwrite, table_overwrite
from cartwheel.sources.tables import Tables


def baskets(t: Tables) -> DataFrame:
    return F_.order_baskets(t.actions, t.order_lines, t.goods)


def goods_rules_for(t: Tables, rules: DataFrame) -> DataFrame:
    return F_.goods_rules(rules, F_.goods_listings(eligible_goods(t.goods, "sellable"), t.platforms))


def also_bought_lists_for(t: Tables, rules: DataFrame, run_time: int) -> DataFrame:
    return F_.also_bought_lists(goods_rules_for(t, rules), sold_out_listings(t.stock), run_time)


def run_order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products per purchased order and day, stored partitioned by day."""
    path = work_dir(spark, "order_baskets")
    clustered_by_day(baskets(Tables(spark, tables_dir))).write.partitionBy("dt").parquet(path)
    return spark.read.parquet(path).select("order_id", "product_id", "dt")


def run_item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per product and the total number of orders over the basket range."""
    return F_.item_frequencies(baskets(Tables(spark, tables_dir)), BASKET_START, BASKET_END)


def run_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders containing each pair of distinct products over the basket range."""
    return F_.pair_counts(baskets(Tables(spark, tables_dir)), BASKET_START, BASKET_END)


def run_frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more products often bought in one order, over the basket range."""
    return frequent_product_sets(baskets(Tables(spark, tables_dir)), BASKET_START, BASKET_END)


def pair_count_refresh(spark: SparkSession, store: str, counts: str, old: tuple[dt.date, dt.date],
                       new: tuple[dt.date, dt.date]) -> DataFrame:
    """Bring the pair counts that end with ``old`` up to date for ``new``, and return both counts of every pair.

    ``store`` holds order baskets by day, ``counts`` one folder of counts for each
    window.  Where the old window has no counts yet, run ``store_pair_counts``
    first.  A repeated run writes the same counts again.
    """
    before = spark.read.parquet(_counts_of(counts, old)).select("a", "b", F.col("n_after").alias("n_before"))
    changes = F_.pair_count_changes(spark.read.parquet(store), old, new)
    table_overwrite(F_.updated_pair_counts(before, changes), _counts_of(counts, new))
    return spark.read.parquet(_counts_of(counts, new))


def store_pair_counts(spark: SparkSession, store: str, counts: str, window: tuple[dt.date, dt.date]) -> None:
    """Count the pairs of a whole window, as the start for later refreshes."""
    table_overwrite(F_.pair_counts(spark.read.parquet(store), *window).withColumnRenamed("n_ab", "n_after"), _counts_of(counts, window))


def _counts_of(counts: str, window: tuple[dt.date, dt.date]) -> str:
    return f"{counts}/window={window[0].isoformat()}_{window[1].isoformat()}"


def run_pair_count_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts of 90 days moved on by a week, with the counts before and after."""
    root = work_dir(spark, "pair_counts")
    store, counts = f"{root}/baskets", f"{root}/counts"
    clustered_by_day(baskets(Tables(spark, tables_dir))).write.partitionBy("dt").parquet(store)
    new = (AS_OF - dt.timedelta(days=RATING_DAYS - 1), AS_OF)
    old = tuple(day - dt.timedelta(days=7) for day in new)
    store_pair_counts(spark, store, counts, old)
    return pair_count_refresh(spark, store, counts, old, new)


def run_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed also-bought rules with support, confidence and lift, stored and read back."""
    path = work_dir(spark, "association_rules")
    table_overwrite(F_.association_rules(baskets(Tables(spark, tables_dir)), BASKET_START, BASKET_END), path)
    return spark.read.parquet(path)


def run_pair_affinities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two alternative pair scores over the union of the pair's orders."""
    return F_.pair_affinities(baskets(Tables(spark, tables_dir)), BASKET_START, BASKET_END)


def run_top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with lift above 1, cut to the top tenth by support."""
    rules = F_.association_rules(baskets(Tables(spark, tables_dir)), BASKET_START, BASKET_END)
    return F_.top_rules(rules, 0.1)


def run_goods_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rules mapped to SKU codes listed on the same platform type."""
    t = Tables(spark, tables_dir)
    return goods_rules_for(t, F_.association_rules(baskets(t), BASKET_START, BASKET_END))


def run_also_bought_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published also-bought lists per SKU code and platform type."""
    t = Tables(spark, tables_dir)
    return also_bought_lists_for(t, F_.association_rules(baskets(t), BASKET_START, BASKET_END), RUN_TIME)


def also_bought_refresh(spark: SparkSession, tables_dir: str, root: str, start=BASKET_START, end=BASKET_END,
                        run_time: int = RUN_TIME) -> DataFrame:
    """Whole job: replace the basket days of the range, rewrite the rules, publish the lists."""
    t = Tables(spark, tables_dir)
    basket_store = f"{root}/order_baskets"
    partition_overwrite(baskets(t), basket_store, start, end)
    rules = F_.association_rules(spark.read.parquet(basket_store), start, end)
    table_overwrite(rules, f"{root}/association_rules")
    lists = also_bought_lists_for(t, spark.read.parquet(f"{root}/association_rules"), run_time)
    serving = ServingTable(spark, f"{root}/serving/also_bought")
    return serving.publish(lists, run_time, prefer=[F.col("goods_codes").desc()])


def run_also_bought_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole also-bought job run twice on one store; returns the published lists."""
    root = work_dir(spark, "also_bought")
    also_bought_refresh(spark, tables_dir, root)
    return also_bought_refresh(spark, tables_dir, root)


# --- DuckDB statements of the same results, over the tables as views ----------

ORDER_BASKETS_SQL = """
SELECT DISTINCT a.item_id AS order_id, g.product_id, a.dt
FROM actions a JOIN order_lines l ON l.order_id = a.item_id JOIN goods g ON g.goods_id = l.goods_id
WHERE a.action_type = 0
"""

_RANGE_BASKETS = f"""SELECT DISTINCT order_id, product_id FROM ({ORDER_BASKETS_SQL}) ob
WHERE dt >= DATE '2026-04-01' AND dt <= DATE '2026-07-29'"""

ITEM_FREQUENCIES_SQL = f"""
WITH b AS ({_RANGE_BASKETS})
SELECT product_id, COUNT(*) AS n_a, (SELECT COUNT(DISTINCT order_id) FROM b) AS n FROM b GROUP BY product_id
"""

PAIR_COUNTS_SQL = f"""
WITH b AS ({_RANGE_BASKETS})
SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n_ab
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
"""

PAIR_COUNT_REFRESH_SQL = f"""
WITH b AS ({ORDER_BASKETS_SQL}),
o AS (SELECT DISTINCT order_id, product_id FROM b WHERE dt BETWEEN DATE '2026-04-24' AND DATE '2026-07-22'),
n AS (SELECT DISTINCT order_id, product_id FROM b WHERE dt BETWEEN DATE '2026-05-01' AND DATE '2026-07-29')
SELECT a, b, CAST(SUM(1 - late) AS BIGINT) AS n_before, CAST(SUM(late) AS BIGINT) AS n_after FROM (
  SELECT x.product_id AS a, y.product_id AS b, 0 AS late FROM o x JOIN o y ON x.order_id = y.order_id AND x.product_id < y.product_id
  UNION ALL
  SELECT x.product_id, y.product_id, 1 FROM n x JOIN n y ON x.order_id = y.order_id AND x.product_id < y.product_id)
GROUP BY a, b
"""

_PAIRS = f"""SELECT p.a, p.b, CAST(p.n_ab AS DOUBLE) AS n_ab, CAST(fa.n AS DOUBLE) AS n,
  CAST(fa.n_a AS DOUBLE) AS n_a, CAST(fb.n_a AS DOUBLE) AS n_b
FROM ({PAIR_COUNTS_SQL}) p JOIN ({ITEM_FREQUENCIES_SQL}) fa ON fa.product_id = p.a
JOIN ({ITEM_FREQUENCIES_SQL}) fb ON fb.product_id = p.b"""

ASSOCIATION_RULES_SQL = f"""
WITH p AS ({_PAIRS}),
d AS (SELECT a AS product_id, b AS other_product_id, n_ab, n, n_a AS n_x, n_b AS n_y FROM p
      UNION ALL SELECT b, a, n_ab, n, n_b, n_a FROM p)
SELECT product_id, other_product_id, n_ab / n AS support, n_ab / n_x AS confidence, n_ab * n / n_x / n_y AS lift FROM d
"""

PAIR_AFFINITIES_SQL = f"""
WITH p AS ({_PAIRS})
SELECT a, b, (n_a + n_b - n_ab) * n / n_a / n_b AS union_lift, n_ab / sqrt(n_a + n_b - n_ab) AS damped_overlap FROM p
"""

TOP_RULES_SQL = f"""
WITH r AS (SELECT * FROM ({ASSOCIATION_RULES_SQL}) x WHERE lift > 1),
o AS (SELECT *, row_number() OVER (ORDER BY support DESC, product_id, other_product_id) AS pos FROM r)
SELECT product_id, other_product_id, support, confidence, lift FROM o
WHERE pos <= floor((SELECT COUNT(*) FROM r) * 0.1)
"""

_LISTINGS = f"""SELECT DISTINCT s.product_id, s.goods_code, p.platform_type
FROM ({SELLABLE_SQL}) s JOIN platforms p ON p.platform_id = s.platform_id
WHERE s.goods_code IS NOT NULL AND p.platform_type IS NOT NULL"""

GOODS_RULES_SQL = f"""
WITH l AS ({_LISTINGS})
SELECT DISTINCT la.goods_code, lb.goods_code AS other_code, la.platform_type, r.support, r.confidence, r.lift
FROM ({ASSOCIATION_RULES_SQL}) r JOIN l la ON la.product_id = r.product_id
JOIN l lb ON lb.product_id = r.other_product_id AND lb.platform_type = la.platform_type
"""

ALSO_BOUGHT_LISTS_SQL = f"""
WITH so AS ({SOLD_OUT_LISTINGS_SQL}),
r AS (SELECT * FROM ({GOODS_RULES_SQL}) g
      WHERE {BANDS_SQL.format(t='platform_type')} IS NOT NULL AND NOT contains(CAST(platform_type AS VARCHAR), '0')
        AND lift >= 1
        AND NOT EXISTS (SELECT 1 FROM so WHERE so.goods_code = g.goods_code AND so.platform_type = g.platform_type)
        AND NOT EXISTS (SELECT 1 FROM so WHERE so.goods_code = g.other_code AND so.platform_type = g.platform_type)),
k AS (SELECT *, row_number() OVER (PARTITION BY goods_code, platform_type ORDER BY confidence DESC, other_code) AS pos,
             COUNT(*) OVER (PARTITION BY goods_code, platform_type) AS n FROM r),
t AS (SELECT * FROM k WHERE pos <= n - floor(n * 0.8)),
txt AS (SELECT *, regexp_replace(regexp_replace(CAST(CAST(CAST(support AS VARCHAR) AS DECIMAL(38, 30)) AS VARCHAR), '0+$', ''), '\\.$', '.0') AS s_txt FROM t)
SELECT {uuid3_sql("goods_code || '@' || CAST(platform_type AS VARCHAR) || '@0'")} AS id, platform_type, goods_code,
  string_agg(other_code || ':' || s_txt, ',' ORDER BY support DESC, other_code) AS goods_codes,
  0 AS action_type, CAST(1785000000000 AS BIGINT) AS create_time
FROM txt GROUP BY goods_code, platform_type
"""

ALSO_BOUGHT_REFRESH_SQL = ALSO_BOUGHT_LISTS_SQL
