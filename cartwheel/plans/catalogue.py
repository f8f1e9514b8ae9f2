"""Catalogue-rule and serving-row jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import catalog as C
from cartwheel.operators import reports as R
from cartwheel.plans.behaviour import TYPED_GOODS_SQL
from cartwheel.plans.defaults import AS_OF, POPULARITY_START, RUN_TIME
from cartwheel.plans.reports import product_popularity_sql
from cartwheel.sources.tables import Tables


def in_stock(t: Tables) -> DataFrame:
    return C.in_stock_listings(t.goods, t.platforms, t.stock)


def popular_goods_for(t: Tables, start, end, run_time: int) -> DataFrame:
    popularity = R.log_popularity(t.actions, t.order_lines, t.goods, start, end)
    return C.popular_goods(popularity, in_stock(t), t.products, run_time)


def run_eligible_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods that are genuine, listed, on normal sale and priced."""
    return C.eligible_goods(Tables(spark, tables_dir).goods, "sellable")


def run_platform_business_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each platform with its business unit and placeholder flag."""
    return C.platform_business_units(Tables(spark, tables_dir).platforms)


def run_sold_out_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU codes sold out per platform type of the unit that ran out."""
    return C.sold_out_listings(Tables(spark, tables_dir).stock)


def run_in_stock_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellable listings on mapped platforms that are not sold out."""
    return in_stock(Tables(spark, tables_dir))


def run_resolve_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's serving identity (account, else device cookie)."""
    return C.resolve_identity(Tables(spark, tables_dir).users)


def run_popular_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-stock sellable listing with its product's popularity, keyed for serving."""
    return popular_goods_for(Tables(spark, tables_dir), POPULARITY_START, AS_OF, RUN_TIME)


def run_goods_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue export: listed goods per platform type, keyed for serving."""
    t = Tables(spark, tables_dir)
    return C.goods_catalog(t.goods, t.products, t.platforms, RUN_TIME)


def run_goods_catalog_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue export that also carries each product's business line."""
    t = Tables(spark, tables_dir)
    return C.goods_catalog(t.goods, t.products, t.platforms, RUN_TIME, with_business=True)


def run_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both name-based UUID forms of the catalogue keys."""
    t = Tables(spark, tables_dir)
    keys = C.goods_catalog(t.goods, t.products, t.platforms, RUN_TIME).select(
        "platform_type", "goods_code", "product_type").distinct()
    return C.row_ids(keys, ["platform_type", "goods_code", "product_type"], RUN_TIME)


# --- DuckDB statements of the same results, over the tables as views ----------

BANDS_SQL = "CASE WHEN {t} BETWEEN 11 AND 14 THEN 'unit1' WHEN {t} BETWEEN 21 AND 24 THEN 'unit2' WHEN {t} BETWEEN 31 AND 34 THEN 'unit3' END"

SELLABLE_SQL = f"""
SELECT * FROM ({TYPED_GOODS_SQL}) tg
WHERE is_gift = 0 AND is_test = 0 AND marketable = 1 AND sale_type = 0 AND price <> 0
"""

ELIGIBLE_GOODS_SQL = SELLABLE_SQL

PLATFORM_BUSINESS_UNITS_SQL = f"""
SELECT platform_id, platform_type, name, {BANDS_SQL.format(t='platform_type')} AS business_unit,
       contains(CAST(platform_type AS VARCHAR), '0') AS is_placeholder
FROM platforms
"""

SOLD_OUT_LISTINGS_SQL = """
SELECT DISTINCT goods_code, t AS platform_type FROM (
  SELECT goods_code, unnest(CASE business_unit WHEN 'unit1' THEN [11, 12, 13, 14] WHEN 'unit2' THEN [21, 22, 23, 24]
                                            WHEN 'unit3' THEN [31, 32, 33, 34] END) AS t
  FROM stock WHERE units_left = 0)
"""

IN_STOCK_LISTINGS_SQL = f"""
SELECT s.goods_id, s.product_id, s.platform_id, p.platform_type, s.goods_code
FROM ({SELLABLE_SQL}) s JOIN platforms p ON p.platform_id = s.platform_id
WHERE s.goods_code IS NOT NULL AND {BANDS_SQL.format(t='p.platform_type')} IS NOT NULL
  AND NOT contains(CAST(p.platform_type AS VARCHAR), '0')
  AND NOT EXISTS (SELECT 1 FROM ({SOLD_OUT_LISTINGS_SQL}) so WHERE so.goods_code = s.goods_code AND so.platform_type = p.platform_type)
"""

RESOLVE_IDENTITY_SQL = r"""
SELECT DISTINCT user_id,
  CASE WHEN regexp_matches(coalesce(account_id, ''), '\S') THEN account_id ELSE '' END AS account_id,
  CASE WHEN regexp_matches(coalesce(account_id, ''), '\S') THEN ''
       WHEN regexp_matches(coalesce(device_id, ''), '\S') THEN device_id ELSE '' END AS device_id
FROM users
"""


def _uuid_layout_sql(h: str, version: int) -> str:
    variant = f"lower(printf('%x', 8 + (('0x' || substr({h}, 17, 1))::INTEGER % 4)))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-{version}' || substr({h}, 14, 3) || '-' || "
            f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12))")


def uuid3_sql(key: str) -> str:
    """DuckDB text of the no-namespace version-3 UUID of ``key``."""
    return _uuid_layout_sql(f"md5({key})", 3)


def uuid5_sql(key: str) -> str:
    """DuckDB text of the version-5 UUID of ``key`` in the DNS namespace."""
    return _uuid_layout_sql(f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({key}))", 5)


def popular_goods_sql(start: str, end: str, run_time: int) -> str:
    return f"""
WITH pop AS ({product_popularity_sql(start, end)}),
r AS (SELECT DISTINCT l.platform_type, pr.product_type, l.goods_code, pop.score
      FROM pop JOIN ({IN_STOCK_LISTINGS_SQL}) l ON l.product_id = pop.product_id
      JOIN products pr ON pr.product_id = pop.product_id
      WHERE l.platform_type IS NOT NULL AND l.goods_code IS NOT NULL AND pr.product_type IS NOT NULL)
SELECT {uuid3_sql("CAST(platform_type AS VARCHAR) || '@' || goods_code || '@' || CAST(product_type AS VARCHAR)")} AS id,
       platform_type, product_type, goods_code, score, CAST({run_time} AS BIGINT) AS create_time
FROM r
"""


POPULAR_GOODS_SQL = popular_goods_sql("2026-04-30", "2026-07-29", 1785000000000)


def goods_catalog_sql(run_time: int, goods_filter: str = "TRUE", with_business: bool = False) -> str:
    business = ", pr.business" if with_business else ""
    out_business = ", business" if with_business else ""
    return f"""
WITH r AS (SELECT DISTINCT p.platform_type, g.goods_code, pr.product_type{business}
           FROM ({TYPED_GOODS_SQL}) g JOIN platforms p ON p.platform_id = g.platform_id
           JOIN products pr ON pr.product_id = g.product_id
           WHERE g.is_gift = 0 AND g.is_test = 0 AND g.marketable = 1 AND ({goods_filter})
             AND p.platform_type IS NOT NULL AND g.goods_code IS NOT NULL AND pr.product_type IS NOT NULL)
SELECT {uuid3_sql("CAST(platform_type AS VARCHAR) || '-' || goods_code || '-' || CAST(product_type AS VARCHAR)")} AS id,
       platform_type, goods_code, product_type{out_business}, CAST({run_time} AS BIGINT) AS create_time
FROM r
"""


GOODS_CATALOG_SQL = goods_catalog_sql(1785000000000)
GOODS_CATALOG_BUSINESS_SQL = goods_catalog_sql(1785000000000, with_business=True)

_CATALOG_KEY = "CAST(platform_type AS VARCHAR) || '@' || goods_code || '@' || CAST(product_type AS VARCHAR)"

ROW_IDS_SQL = f"""
SELECT platform_type, goods_code, product_type, {uuid3_sql(_CATALOG_KEY)} AS id3, {uuid5_sql(_CATALOG_KEY)} AS id5,
       CAST(1785000000000 AS BIGINT) AS create_time
FROM (SELECT DISTINCT platform_type, goods_code, product_type FROM ({GOODS_CATALOG_SQL}) c) k
"""
