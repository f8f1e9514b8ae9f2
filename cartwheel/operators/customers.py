"""Customer views of the behaviour log: carts left behind, what led to a purchase, and who is one person.

Ids match exactly, without trimming.  Gifts and test goods count here: a
reminder or a credit concerns what a customer did, not what a model may learn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.parse import is_blank
from cartwheel.operators.behaviour import PURCHASE_TYPE, time_range_scan
from cartwheel.operators.components import connected_components
from cartwheel.operators.ranking import salted_join
from cartwheel.session import stored_once

CART_TYPE = 5
#: Click, favourite, share, add to cart, order now.
TOUCH_TYPES = (1, 2, 3, 5, 6)


def abandoned_carts(actions: DataFrame, order_lines: DataFrame, goods: DataFrame, listings: DataFrame,
                    as_of, days: int = 30) -> DataFrame:
    """Listings put in the cart in ``(as_of - days, as_of]`` and still on sale, unless bought since.

    One row per user and listing, with the last time and the number of cart
    actions.  Buying any listing of the same product, at that time or later,
    settles the cart.
    """
    carts = (
        time_range_scan(actions, "dt", as_of=as_of, days=days)
        .where((F.col("action_type") == CART_TYPE) & F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("item_id").alias("goods_id"))
        .agg(F.max("ts").alias("last_ts"), F.count_distinct("action_id").alias("times"))
        .join(listings.select("goods_id", "product_id", "platform_type", "goods_code"), "goods_id")
    )
    bought = (
        actions.where((F.col("action_type") == PURCHASE_TYPE) & F.col("user_id").isNotNull())
        .select("user_id", F.col("item_id").alias("order_id"), "ts")
        .join(order_lines.select("order_id", "goods_id"), "order_id")
        .join(goods.select("goods_id", "product_id"), "goods_id")
        .groupBy("user_id", "product_id").agg(F.max("ts").alias("bought_ts"))
    )
    return (carts.join(bought, ["user_id", "product_id"], "left")
            .where(F.col("bought_ts").isNull() | (F.col("bought_ts") < F.col("last_ts")))
            .select("user_id", "goods_id", "product_id", "platform_type", "goods_code", "last_ts", "times"))


def first_orders(actions: DataFrame, known_users: bool = True) -> DataFrame:
    """``order_id, ts, action_id, user_id, platform_id`` of every order; of several logs the earliest counts.

    With ``known_users``, actions without a user are left out.
    """
    order = F.struct(F.col("ts").isNull().alias("timeless"), "ts", "action_id", "user_id", "platform_id")
    return (actions.where((F.col("action_type") == PURCHASE_TYPE) & (F.col("user_id").isNotNull() | F.lit(not known_users)))
            .groupBy(F.col("item_id").alias("order_id")).agg(F.min(order).alias("first"))
            .select("order_id", "first.ts", "first.action_id", "first.user_id", "first.platform_id"))


def purchase_attribution(actions: DataFrame, order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Every sold order line with the buyer's last earlier touch of the same product.

    An order logged more than once counts at its earliest time.  Touches and
    sales of a user and product are walked through once in time order, so no
    sale is ever paired with all touches before it.  A line without an earlier
    touch keeps NULLs.  Touches without a time get no credit.
    """
    products = goods.select("goods_id", "product_id")
    touch = F.struct("action_id", F.col("ts").alias("touch_ts"), F.col("action_type").alias("touch_type"),
                     F.col("platform_id").alias("touch_platform_id"))
    touches = (
        actions.where(F.col("action_type").isin(*TOUCH_TYPES) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", F.col("item_id").alias("goods_id"), "ts", touch.alias("touch"))
        .join(products, "goods_id")
        .groupBy("user_id", "product_id", "ts").agg(F.max("touch").alias("touch"))
    )
    sold = (
        order_lines.select("line_id", "order_id", "goods_id").distinct()
        .join(products, "goods_id").join(first_orders(actions), "order_id")
        .select("line_id", "product_id", "user_id", "ts", F.col("platform_id").alias("sold_platform_id"))
    )
    # Of one moment, sales come first: a touch must be earlier than the sale.
    so_far = (Window.partitionBy("user_id", "product_id").orderBy("ts", F.col("line_id").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sold.unionByName(touches, allowMissingColumns=True)
            .withColumn("touch", F.last("touch", ignorenulls=True).over(so_far))
            .where(F.col("line_id").isNotNull())
            .select("line_id", "user_id", "product_id", F.col("ts").alias("sold_ts"), "sold_platform_id",
                    "touch.touch_ts", "touch.touch_type", "touch.touch_platform_id"))


def person_groups(users: DataFrame) -> DataFrame:
    """User ids that belong to one person: linked by a shared account or device, through any number of others.

    ``person_id`` is the group's smallest user id.  Blank accounts and devices
    link nobody.  Each shared value links its users to the smallest of them, so
    the links grow with the users and not with their pairs.
    """
    known = users.where(F.col("user_id").isNotNull())
    owned = known.select("user_id", F.explode(F.array(*(
        F.when(~is_blank(F.col(c)), F.concat(F.lit(f"{c} "), c)) for c in ("account_id", "device_id")))).alias("shared"))
    owned = stored_once(owned.where("shared IS NOT NULL").distinct(), "shared-identities")
    first = owned.groupBy("shared").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(salted_join(owned, first, "shared", "user_id"), "user_id", "first")
    people = stored_once(
        known.select("user_id").distinct().join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("person_id")), "people")
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_users"))
    return salted_join(people, sizes, "person_id", "user_id").select("user_id", "person_id", "n_users")
