"""Market-basket analysis: co-purchase counts and "also bought" rules.

``N`` is the number of orders (single-item orders included), ``n_a`` the
orders containing product a, ``n_ab`` those containing both a and b.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.bands import band_of, is_placeholder
from cartwheel.operators.behaviour import PURCHASE_TYPE, time_range_scan
from cartwheel.operators.catalog import drop_sold_out, stamp_rows
from cartwheel.operators.ranking import global_row_number


def order_baskets(actions: DataFrame, order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id, dt) of purchased orders; gifts, tests and NULL users kept."""
    return (
        actions.where(F.col("action_type") == PURCHASE_TYPE)
        .select(F.col("item_id").alias("order_id"), "dt")
        .join(order_lines.select("order_id", "goods_id"), "order_id")
        .join(goods.select("goods_id", "product_id"), "goods_id")
        .select("order_id", "product_id", "dt")
        .distinct()
    )


def range_baskets(baskets: DataFrame, start, end) -> DataFrame:
    """Distinct (order_id, product_id) of the day range: an order on two days counts once."""
    return time_range_scan(baskets, "dt", start=start, end=end).select("order_id", "product_id").distinct()


def item_frequencies(baskets: DataFrame, start=None, end=None) -> DataFrame:
    """Orders per product (``n_a``) and the total number of orders (``n``) on every row."""
    b = range_baskets(baskets, start, end)
    per_item = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_a"))
    # The order total is a scalar subquery: computed once, attached as a value.
    total = b.agg(F.count_distinct("order_id").alias("n")).scalar()
    return per_item.withColumn("n", total)


def pair_counts(baskets: DataFrame, start=None, end=None) -> DataFrame:
    """Orders containing each unordered pair ``a < b`` (as text) of distinct products.

    A self-join on the order id emits each order's pairs once; partial
    aggregation then shrinks them before the shuffle on the pair.  A very large
    order is a skewed join key, which adaptive execution splits across tasks.
    """
    b = range_baskets(baskets, start, end)
    left = b.select("order_id", F.col("product_id").alias("a"))
    right = b.select("order_id", F.col("product_id").alias("b"))
    return (
        left.join(right, "order_id")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_ab"))
    )


def pair_count_changes(baskets: DataFrame, old: tuple, new: tuple) -> DataFrame:
    """``a, b, change``: by how much each pair's count differs between two windows, from the orders of changed days alone.

    A window is its first and last day.  An order belongs to it while any of its
    days does, so one that also has a day in both windows changes nothing.
    """
    inside = lambda window: F.col("dt").between(*(F.lit(day) for day in window))
    changed = baskets.where(inside(old) != inside(new)).select("order_id").distinct()
    rows = (baskets.where(inside(old) | inside(new)).join(changed, "order_id", "left_semi")
            .groupBy("order_id", "product_id").agg(F.max(inside(old)).alias("was"), F.max(inside(new)).alias("stays")))
    side = lambda name: rows.select("order_id", F.col("product_id").alias(name), F.col("was").alias(f"was_{name}"),
                                    F.col("stays").alias(f"stays_{name}"))
    change = F.expr("CAST(stays_a AND stays_b AS INT) - CAST(was_a AND was_b AS INT)")
    return (side("a").join(side("b"), "order_id").withColumn("change", change).where("a < b AND change != 0")
            .groupBy("a", "b").agg(F.sum("change").alias("change")))


def updated_pair_counts(before: DataFrame, changes: DataFrame) -> DataFrame:
    """``a, b, n_before, n_after`` of every pair counted before or after the changes."""
    n_before = F.coalesce("n_before", F.lit(0)).cast("long")
    return before.where("n_before > 0").join(changes, ["a", "b"], "full").select(
        "a", "b", n_before.alias("n_before"), (n_before + F.coalesce("change", F.lit(0))).alias("n_after"))


def _pairs_with_counts(baskets: DataFrame, start, end) -> DataFrame:
    freq = item_frequencies(baskets, start, end)
    pairs = pair_counts(baskets, start, end)
    fa = freq.select(F.col("product_id").alias("a"), F.col("n_a"), "n")
    fb = freq.select(F.col("product_id").alias("b"), F.col("n_a").alias("n_b"))
    return pairs.join(fa, "a").join(fb, "b")


def association_rules(baskets: DataFrame, start=None, end=None) -> DataFrame:
    """Both directions of every co-purchased pair with support, confidence and lift.

    support = n_ab / N, confidence = n_ab / n_x, lift = n_ab * N / n_x / n_y,
    evaluated as doubles in that order.
    """
    p = _pairs_with_counts(baskets, start, end).select(
        "a", "b", F.col("n_ab").cast("double").alias("n_ab"), F.col("n").cast("double").alias("n"),
        F.col("n_a").cast("double").alias("n_a"), F.col("n_b").cast("double").alias("n_b"))
    forward = p.select(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"),
                       "n_ab", "n", F.col("n_a").alias("n_x"), F.col("n_b").alias("n_y"))
    backward = p.select(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"),
                        "n_ab", "n", F.col("n_b").alias("n_x"), F.col("n_a").alias("n_y"))
    both = forward.unionByName(backward)
    return both.select(
        "product_id", "other_product_id",
        (F.col("n_ab") / F.col("n")).alias("support"),
        (F.col("n_ab") / F.col("n_x")).alias("confidence"),
        (F.col("n_ab") * F.col("n") / F.col("n_x") / F.col("n_y")).alias("lift"),
    )


def pair_affinities(baskets: DataFrame, start=None, end=None) -> DataFrame:
    """Two alternative pair scores over the union ``u = n_a + n_b - n_ab`` of the pair's orders."""
    p = _pairs_with_counts(baskets, start, end)
    u = (F.col("n_a") + F.col("n_b") - F.col("n_ab")).cast("double")
    return p.select(
        "a", "b",
        (u * F.col("n").cast("double") / F.col("n_a").cast("double") / F.col("n_b").cast("double")).alias("union_lift"),
        (F.col("n_ab").cast("double") / F.sqrt(u)).alias("damped_overlap"),
    )


def top_rules(rules: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Rules with lift above 1, then the first ``floor(m * fraction)`` by support.

    Order: support descending, product_id, other_product_id.  The cut uses a
    distributed global numbering, not a single-task sort.
    """
    strong = rules.where(F.col("lift") > 1).checkpoint()
    m = strong.count()
    keep = math.floor(m * fraction)
    if keep == 0:
        return strong.limit(0)
    numbered = global_row_number(strong, [F.col("support").desc(), F.col("product_id"), F.col("other_product_id")], "_pos")
    return numbered.where(F.col("_pos") <= keep).drop("_pos")


def goods_listings(goods_sellable: DataFrame, platforms: DataFrame) -> DataFrame:
    """Distinct (product_id, goods_code, platform_type) of sellable goods."""
    return (
        goods_sellable.join(platforms.select("platform_id", "platform_type"), "platform_id")
        .where(F.col("goods_code").isNotNull() & F.col("platform_type").isNotNull())
        .select("product_id", "goods_code", "platform_type").distinct()
    )


def goods_rules(rules: DataFrame, listings: DataFrame) -> DataFrame:
    """Map both ends of each product rule to listings of the same platform type."""
    a = listings.select("product_id", "goods_code", "platform_type")
    b = listings.select(F.col("product_id").alias("other_product_id"), F.col("goods_code").alias("other_code"),
                        "platform_type")
    return (
        rules.join(a, "product_id").join(b, ["other_product_id", "platform_type"])
        .select("goods_code", "other_code", "platform_type", "support", "confidence", "lift")
        .distinct()
    )


def shortest_decimal(col):
    """Plain decimal text of a double: the shortest digits that read back to it ("0.6", "0.00006666666666666667").

    The double's own text form carries those digits (possibly in exponent
    form); going through an exact decimal writes them out plainly.
    """
    text = F.regexp_replace(col.cast("string").cast("decimal(38,30)").cast("string"), "0+$", "")
    return F.regexp_replace(text, r"\.$", ".0")


def also_bought_lists(rules_by_goods: DataFrame, sold_out: DataFrame, run_time: int,
                      drop_share: float = 0.8) -> DataFrame:
    """Published "also bought" lists per SKU code and platform type.

    Rules on placeholder or unmapped types, with either end sold out, or with
    lift below 1 are dropped.  Of a code's n rules the best ``n - floor(0.8 n)``
    by confidence survive (at least one); they are listed by support
    descending as ``code:support`` joined with commas.
    """
    r = rules_by_goods.where(
        band_of(F.col("platform_type")).isNotNull() & ~is_placeholder(F.col("platform_type"))
        & (F.col("lift") >= 1))
    r = drop_sold_out(r, sold_out, ("goods_code", "other_code"))
    key = ["goods_code", "platform_type"]
    by_conf = Window.partitionBy(*key).orderBy(F.col("confidence").desc(), F.col("other_code"))
    ranked = (
        r.withColumn("_pos", F.row_number().over(by_conf))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        .where(F.col("_pos") <= F.col("_n") - F.floor(F.col("_n") * F.lit(drop_share)))
    )
    lists = ranked.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(
            (-F.col("support")).alias("neg_support"), F.col("other_code"), F.col("support")))).alias("items"))
    lists = lists.select(
        *key,
        F.array_join(F.transform("items", lambda it: F.concat(it["other_code"], F.lit(":"), shortest_decimal(it["support"]))), ",").alias("goods_codes"),
        F.lit(0).alias("action_type"),
    )
    stamped = stamp_rows(lists, ["goods_code", "platform_type", F.lit(0)], "@", run_time)
    return stamped.select("id", "platform_type", "goods_code", "goods_codes", "action_type", "create_time")
