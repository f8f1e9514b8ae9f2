"""What customers do one after the other: from a click to an order, and from one purchase to the next.

Ids match exactly, without trimming; gifts and test goods count.  Actions
without a time are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.behaviour import CLICK_TYPE, PURCHASE_TYPE
from cartwheel.operators.customers import CART_TYPE, first_orders
from cartwheel.session import stored_once

# Orders or order lines that one task joins.
ORDERS_PER_TASK = 100_000


def ordered_goods(actions: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``user_id, ts, goods_id`` of every order's lines; an order logged more than once counts at its first time.

    The number of tasks follows the number of orders, so a longer log takes more
    tasks and not more memory in each.
    """
    logged = actions.where((F.col("action_type") == PURCHASE_TYPE) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    tasks = max(1, -(-max(logged.count(), order_lines.count()) // ORDERS_PER_TASK))
    lines = order_lines.select("order_id", "goods_id").repartition(tasks, "order_id")
    return (first_orders(logged.repartition(tasks, "item_id")).where("ts IS NOT NULL")
            .join(lines, "order_id").select("user_id", "ts", "goods_id"))


def purchase_days(actions: DataFrame, order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Distinct ``user_id, product_id, day`` of all purchases; an order logged more than once counts on its first day."""
    return (
        ordered_goods(actions, order_lines)
        .join(goods.select("goods_id", "product_id"), "goods_id")
        # The UTC date, whatever the session's time zone.
        .select("user_id", "product_id", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int")).alias("day")).distinct()
    )


def ordered_funnel(actions: DataFrame, order_lines: DataFrame, goods: DataFrame, days: int = 30) -> DataFrame:
    """Users who clicked on a product, then put it in the cart, then ordered it, each step later than the one before.

    The last step is at most ``days`` after the click.  A cart action is best
    served by the latest click before it, and an order by the latest cart action,
    so two running maxima over a user's actions with a product decide.
    """
    acts = actions.where("user_id IS NOT NULL AND ts IS NOT NULL")
    products = goods.select("goods_id", "product_id")
    step = lambda kind: F.col("action_type") == kind
    listed = (acts.where(F.col("action_type").isin(CLICK_TYPE, CART_TYPE))
              .select("user_id", F.col("item_id").alias("goods_id"), "ts", "action_type"))
    ordered = (acts.where(step(PURCHASE_TYPE)).select("user_id", F.col("item_id").alias("order_id"), "ts", "action_type")
               .join(order_lines.select("order_id", "goods_id"), "order_id").drop("order_id"))
    # One row per moment, so that rows before it are strictly earlier.
    moments = (
        listed.unionByName(ordered).join(products, "goods_id").groupBy("user_id", "product_id", "ts")
        .agg(*(F.max(step(kind)).alias(name) for name, kind in (("click", CLICK_TYPE), ("cart", CART_TYPE), ("order", PURCHASE_TYPE))))
    )
    earlier = Window.partitionBy("user_id", "product_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    in_time = lambda start: F.col("ts") <= F.col(start) + F.expr(f"INTERVAL {days * 24} HOURS")
    users = (
        moments.withColumn("clicked", F.max(F.when(F.col("click"), F.col("ts"))).over(earlier))
        .withColumn("carted", F.max(F.when(F.col("cart"), F.col("clicked"))).over(earlier))
        .groupBy("user_id", "product_id")
        .agg(F.max("click").alias("click"), F.max(F.col("cart") & in_time("clicked")).alias("cart"),
             F.max(F.col("order") & in_time("carted")).alias("order"))
        .where("click")
    )
    return users.groupBy("product_id").agg(
        *(F.count_if(name).alias(f"n_{name}ed") for name in ("click", "cart", "order")))


def purchase_sequences(purchases: DataFrame, max_gap: int = 30, least_users: int = 3, least_share: int = 10_000) -> DataFrame:
    """Sequences of two or more products that enough users bought in that order, each 1 to ``max_gap`` days after the last.

    ``purchases`` comes from :func:`purchase_days`.  Each frequent sequence keeps
    the days on which a user can have ended it, and grows by what that user bought
    within reach of them.  Blocks of ``max_gap`` days are part of the join key, so
    a long history meets only purchases near in time.  Columns: ``product_ids`` in
    order, joined by commas, ``n_products``, ``n_users`` and ``confidence``, the
    share of those users who followed all but the last product.
    """
    purchases = stored_once(purchases.withColumn("day", F.unix_date("day")), "purchase-days")
    least = max(least_users, -(-purchases.select("user_id").distinct().count() // least_share))

    def frequent(ends: DataFrame) -> DataFrame:
        return ends.select("items", "user_id").distinct().groupBy("items").agg(F.count("*").alias("n_users")).where(F.col("n_users") >= least)

    def block(day: Column) -> Column:
        return F.floor(day / max_gap)

    ends = purchases.select(F.array("product_id").alias("items"), "user_id", "day")
    counts = stored_once(frequent(ends), "purchase-sequences")
    buyers = counts.select(F.col("items")[0].alias("product_id"))
    following = stored_once(purchases.join(buyers, "product_id").select(
        "user_id", "product_id", F.col("day").alias("next_day"), block(F.col("day")).alias("block")), "frequent-purchases")
    result = None
    while not counts.isEmpty():
        reach = ends.join(counts.select("items"), "items").withColumn(
            "block", F.explode(F.array(block(F.col("day")), block(F.col("day")) + 1)))
        ends = stored_once(
            reach.join(following, ["user_id", "block"]).where(F.col("next_day").between(F.col("day") + 1, F.col("day") + max_gap))
            .select(F.array_append("items", F.col("product_id")).alias("items"), "user_id", F.col("next_day").alias("day")).distinct(),
            "sequence-ends")
        shorter, counts = counts, stored_once(frequent(ends), "purchase-sequences")
        begun = F.slice("items", F.lit(1), F.size("items") - 1)
        rows = counts.withColumn("begun", begun).join(shorter.toDF("begun", "n_begun"), "begun").select(
            F.array_join("items", ",").alias("product_ids"), F.size("items").alias("n_products"), "n_users",
            (F.col("n_users") / F.col("n_begun")).alias("confidence"))
        result = rows if result is None else result.unionByName(rows)
    if result is None:
        return counts.select(F.lit("").alias("product_ids"), F.lit(0).alias("n_products"), "n_users", F.lit(0.0).alias("confidence"))
    return result


def repurchase_times(purchases: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Per product type: after how many days customers buy again, as a survival curve.

    Every day with a purchase starts a wait until the user's next one in that
    type.  Those who have not returned by ``as_of`` count as waiting until then.
    Columns: ``product_type``, ``days``, ``at_risk`` (waits of at least that many
    days), ``returned`` (waits that ended then) and ``still_waiting``, the share
    expected to wait longer.
    """
    days = (purchases.where(F.col("day") <= F.lit(as_of)).join(products.select("product_id", "product_type"), "product_id")
            .where("product_type IS NOT NULL").select("user_id", "product_type", "day").distinct())
    next_day = F.lead("day").over(Window.partitionBy("user_id", "product_type").orderBy("day"))
    waits = (days.withColumn("next", next_day)
             .groupBy("product_type", F.date_diff(F.coalesce("next", F.lit(as_of)), "day").alias("days"))
             .agg(F.count("*").alias("n"), F.count("next").alias("returned")))
    # One row per type and number of days from here on.
    by_type = Window.partitionBy("product_type")
    longer = by_type.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = by_type.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (waits.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
            .withColumn("still_waiting", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
            .select("product_type", "days", "at_risk", "returned", "still_waiting"))
