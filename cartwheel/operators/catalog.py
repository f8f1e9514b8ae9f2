"""Catalogue and stock rules, identities, and the shape of serving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.bands import BANDS, band_of, band_types, is_placeholder
from cartwheel.functions.name_uuid import key_text, uuid3_plain, uuid5
from cartwheel.functions.parse import is_blank
from cartwheel.session import stored_once

LEVELS = ("genuine", "listed", "sellable")


def eligible_goods(goods: DataFrame, level: str = "sellable") -> DataFrame:
    """Goods passing the nested catalogue rules; NULL fails every test.

    genuine: not a gift and not a test listing; listed: also marketable;
    sellable: also on normal sale (``sale_type`` 0) with a non-zero price.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    cond = (F.col("is_gift") == 0) & (F.col("is_test") == 0)
    if level in ("listed", "sellable"):
        cond = cond & (F.col("marketable") == 1)
    if level == "sellable":
        cond = cond & (F.col("sale_type") == 0) & (F.col("price") != 0)
    return goods.where(cond)


def platform_business_units(platforms: DataFrame, bands=BANDS) -> DataFrame:
    """Each platform with its business unit (NULL outside the bands) and placeholder flag."""
    return platforms.select(
        "platform_id", "platform_type", "name",
        band_of(F.col("platform_type"), bands).alias("business_unit"),
        is_placeholder(F.col("platform_type")).alias("is_placeholder"),
    )


def sold_out_listings(stock: DataFrame, bands=BANDS) -> DataFrame:
    """(goods_code, platform_type) pairs sold out in the unit owning that type.

    A stock row with exactly 0 units left marks the code sold out in its unit;
    negative or missing stock counts as available, and a unit name must match a
    band exactly.  No join: each unit expands to its types by a constant rule.
    """
    return (
        stock.where(F.col("units_left") == 0)
        .select("goods_code", F.explode(band_types(F.col("business_unit"), bands)).alias("platform_type"))
        .distinct()
    )


def drop_sold_out(df: DataFrame, sold_out: DataFrame, code_cols=("goods_code",),
                  type_col: str = "platform_type") -> DataFrame:
    """Remove rows where any code column is sold out for the row's platform type."""
    for code_col in code_cols:
        keys = sold_out.select(F.col("goods_code").alias(code_col), F.col("platform_type").alias(type_col))
        df = df.join(keys, [code_col, type_col], "left_anti")
    return df


def mapped_platforms(platforms: DataFrame, bands=BANDS) -> DataFrame:
    """Platforms whose type lies inside a business-unit band (so never a placeholder)."""
    pt = F.col("platform_type")
    return (platforms.where(band_of(pt, bands).isNotNull() & ~is_placeholder(pt))
            .select("platform_id", "platform_type"))


def in_stock_listings(goods: DataFrame, platforms: DataFrame, stock: DataFrame, bands=BANDS,
                      strict: bool = False) -> DataFrame:
    """Sellable listings on mapped platforms whose SKU code is not sold out for the type.

    Listings on a missing, placeholder or out-of-band platform are dropped;
    with ``strict`` their presence raises instead.
    """
    if strict:
        unmapped = (eligible_goods(goods, "sellable").select("platform_id")
                    .join(mapped_platforms(platforms, bands), "platform_id", "left_anti"))
        if not unmapped.isEmpty():
            raise ValueError("sellable goods on platforms outside the business-unit bands")
    listings = (
        eligible_goods(goods, "sellable")
        .where(F.col("goods_code").isNotNull())
        .join(mapped_platforms(platforms, bands), "platform_id")
        .select("goods_id", "product_id", "platform_id", "platform_type", "goods_code")
    )
    kept = drop_sold_out(listings, sold_out_listings(stock, bands))
    return kept.select("goods_id", "product_id", "platform_id", "platform_type", "goods_code")


def drop_purchased(scores: DataFrame, purchased: DataFrame) -> DataFrame:
    """Remove (user_id, product_id) pairs the user already bought."""
    return scores.join(purchased.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")


def resolve_identity(users: DataFrame) -> DataFrame:
    """One serving identity per user: a non-blank account id wins, else the device cookie.

    The unused identity becomes ''.  Users with neither share the blank identity.
    """
    account_ok = ~is_blank(F.col("account_id"))
    device_ok = ~is_blank(F.col("device_id"))
    return users.select(
        "user_id",
        F.when(account_ok, F.col("account_id")).otherwise(F.lit("")).alias("account_id"),
        F.when(account_ok, F.lit("")).when(device_ok, F.col("device_id")).otherwise(F.lit("")).alias("device_id"),
    ).distinct()


def stamp_rows(df: DataFrame, key_cols, sep: str, run_time: int, version: int = 3,
               id_col: str = "id") -> DataFrame:
    """Add a repeatable name-based UUID of the key columns and the run stamp."""
    name = key_text(*key_cols, sep=sep)
    ident = uuid3_plain(name) if version == 3 else uuid5(name)
    return df.withColumn(id_col, ident).withColumn("create_time", F.lit(run_time).cast("long"))


def popular_goods(popularity: DataFrame, listings: DataFrame, products: DataFrame, run_time: int) -> DataFrame:
    """Every in-stock sellable listing with its product's popularity, keyed for serving."""
    rows = (
        popularity.join(listings.select("product_id", "platform_type", "goods_code"), "product_id")
        .join(products.select("product_id", "product_type"), "product_id")
        .where(F.col("platform_type").isNotNull() & F.col("goods_code").isNotNull() & F.col("product_type").isNotNull())
        .select("platform_type", "product_type", "goods_code", "score")
        .distinct()
    )
    stamped = stamp_rows(rows, ["platform_type", "goods_code", "product_type"], "@", run_time)
    return stamped.select("id", "platform_type", "product_type", "goods_code", "score", "create_time")


def goods_catalog(goods: DataFrame, products: DataFrame, platforms: DataFrame, run_time: int,
                  with_business: bool = False) -> DataFrame:
    """Listed goods per platform type with code and product type, keyed for serving.

    No price, sale-type or stock test, and placeholder types are kept.
    """
    cols = ["platform_type", "goods_code", "product_type"] + (["business"] if with_business else [])
    rows = (
        eligible_goods(goods, "listed")
        .join(platforms.select("platform_id", "platform_type"), "platform_id")
        .join(products.select("product_id", "product_type", "business"), "product_id")
        .where(F.col("platform_type").isNotNull() & F.col("goods_code").isNotNull() & F.col("product_type").isNotNull())
        .select(*cols)
        .distinct()
    )
    stamped = stamp_rows(rows, ["platform_type", "goods_code", "product_type"], "-", run_time)
    return stamped.select("id", *cols, "create_time")


def row_ids(keys: DataFrame, key_cols, run_time: int, sep: str = "@") -> DataFrame:
    """Both UUID versions of each key and the run stamp."""
    name = key_text(*key_cols, sep=sep)
    return keys.select(
        *key_cols,
        uuid3_plain(name).alias("id3"),
        uuid5(name).alias("id5"),
        F.lit(run_time).cast("long").alias("create_time"),
    )


def served_list_audit(lists: DataFrame, goods: DataFrame) -> DataFrame:
    """(id, goods_code) of blocked codes (test or gift listings) inside published lists."""
    # Stored first: with its size known, Spark need not move the far larger lists to join it.
    blocked = stored_once(goods.where((F.col("is_test") == 1) | (F.col("is_gift") == 1)).select("goods_code").distinct(),
                          "blocked-codes")
    return (
        lists.select("id", F.explode(F.split(F.col("goods_codes"), ";", -1)).alias("goods_code"))
        .join(blocked, "goods_code", "left_semi")
        .select("id", "goods_code")
        .distinct()
    )
