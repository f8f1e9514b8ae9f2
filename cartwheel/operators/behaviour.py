"""From the behaviour log to scores and ratings.

An action's ``item_id`` is polymorphic: the order id for a purchase
(``action_type`` 0) and a goods id otherwise.  Purchases resolve through the
order lines to goods; every other action resolves to goods directly; goods
resolve to the abstract product the models work on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.decay import recency_weight, weight_hundredths
from cartwheel.operators.ranking import salted_join

# Behaviour score of each non-purchase action type (1 click, 2 favourite,
# 3 share, 5 add to cart, 6 order now).  A purchase scores per order line,
# comments (4) and NULL types are dropped, and other codes score 0.
ACTION_WEIGHTS: dict[int, int] = {1: 1, 2: 2, 3: 3, 5: 4, 6: 5}
PURCHASE_LINE_SCORE = 5
COMMENT_TYPE = 4
PURCHASE_TYPE = 0
CLICK_TYPE = 1


def _lit_date(day) -> Column:
    """A date literal from a date or ISO text."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def time_range_scan(
    df: DataFrame,
    col: str = "dt",
    *,
    day=None,
    start=None,
    end=None,
    as_of=None,
    days: int | None = None,
) -> DataFrame:
    """Select rows of one day, an inclusive range, or a trailing window.

    - ``day``: ``col = day``
    - ``start``/``end``: ``start <= col <= end`` (dates or timestamps; either may be open)
    - ``as_of``/``days``: the half-open trailing window ``(as_of - days, as_of]``

    Literals are typed, so a ``dt`` filter prunes day partitions and reaches the
    Parquet scan as a pushed filter.
    """
    c = F.col(col)
    if day is not None:
        return df.where(c == _lit_date(day))
    if as_of is not None:
        if days is None:
            raise ValueError("a trailing window needs days")
        as_of_lit = _lit_date(as_of)
        return df.where((c > F.date_sub(as_of_lit, days)) & (c <= as_of_lit))
    cond = None
    if start is not None:
        lo = _lit_date(start) if isinstance(start, (str, dt.date)) and not isinstance(start, dt.datetime) else F.lit(start)
        cond = c >= lo
    if end is not None:
        hi = _lit_date(end) if isinstance(end, (str, dt.date)) and not isinstance(end, dt.datetime) else F.lit(end)
        cond = (c <= hi) if cond is None else cond & (c <= hi)
    return df if cond is None else df.where(cond)


def genuine(goods: DataFrame) -> DataFrame:
    """Goods that are neither gifts nor test listings (NULL flags fail)."""
    return goods.where((F.col("is_gift") == 0) & (F.col("is_test") == 0))


def action_score(action_type: Column, weights: dict[int, int]) -> Column:
    case = None
    for code, score in sorted(weights.items()):
        case = F.when(action_type == code, F.lit(score)) if case is None else case.when(action_type == code, F.lit(score))
    return case.otherwise(F.lit(0))


def scored_interactions(
    actions: DataFrame,
    order_lines: DataFrame,
    goods: DataFrame,
    weights: dict[int, int] | None = None,
) -> DataFrame:
    """One scored row per resolved action (per order line for purchases).

    Columns: user_id, product_id, dt, score (int).  Rows with a NULL user,
    comments, NULL types, gifts, test goods and unmatched ids are dropped; no
    de-duplication, so repeated actions or lines each score.
    """
    weights = ACTION_WEIGHTS if weights is None else weights
    g = genuine(goods).select(F.col("goods_id").alias("g_goods_id"), "product_id")
    acts = actions.where(F.col("user_id").isNotNull())

    purchases = (
        acts.where(F.col("action_type") == PURCHASE_TYPE)
        .select("user_id", F.col("item_id").alias("order_id"), "dt")
        .join(order_lines.select("order_id", F.col("goods_id").alias("g_goods_id")), "order_id")
        .join(g, "g_goods_id")
        .select("user_id", "product_id", "dt", F.lit(PURCHASE_LINE_SCORE).alias("score"))
    )
    others = (
        acts.where(
            F.col("action_type").isNotNull()
            & (F.col("action_type") != PURCHASE_TYPE)
            & (F.col("action_type") != COMMENT_TYPE)
        )
        .select("user_id", F.col("item_id").alias("g_goods_id"), "dt",
                action_score(F.col("action_type"), weights).alias("score"))
        .join(g, "g_goods_id")
        .select("user_id", "product_id", "dt", "score")
    )
    return purchases.unionByName(others)


def daily_scores(interactions: DataFrame) -> DataFrame:
    """Sum of scores per user, product and arrival day, uncapped (bigint)."""
    return interactions.groupBy("user_id", "product_id", "dt").agg(F.sum("score").cast("long").alias("score"))


def active_users(daily: DataFrame, as_of, days: int = 30, more_than: int = 1) -> DataFrame:
    """Users scored on strictly more than ``more_than`` distinct days of ``(as_of - days, as_of]``."""
    window = time_range_scan(daily, "dt", as_of=as_of, days=days)
    return (
        window.select("user_id", "dt").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))
        .where(F.col("active_days") > more_than)
    )


def recency_weighted_scores(daily: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Daily scores of the rating window with age, weight and weighted score."""
    as_of_lit = _lit_date(as_of)
    window = time_range_scan(daily, "dt", as_of=as_of, days=days)
    age = F.datediff(as_of_lit, F.col("dt"))
    weight = recency_weight(age, days)
    return window.select(
        "user_id", "product_id", "dt", "score",
        age.cast("int").alias("age"),
        weight.alias("weight"),
        (F.col("score").cast("double") * weight).alias("weighted_score"),
    )


def decayed_ratings(daily: DataFrame, as_of, days: int = 90, active_only: bool = True,
                    active_days: int = 30, more_than: int = 1) -> DataFrame:
    """Recency-weighted mean score per user and product, rounded half up to 0.01.

    Weights are whole hundredths ``h``, so with ``S = sum(score * h)`` and
    ``W = sum(h)`` the rating is ``((200 S + W) div 2W) / 100`` in exact
    integer arithmetic; NULL when every weight floors to 0.
    """
    as_of_lit = _lit_date(as_of)
    window = time_range_scan(daily, "dt", as_of=as_of, days=days)
    if active_only and active_days <= days:
        # The activity gate counts days inside the same window rows, so both
        # branches share one computation of the daily scores (one read of the log).
        recent = F.when(F.col("dt") > F.date_sub(as_of_lit, active_days), F.col("dt"))
        gate = (window.groupBy("user_id").agg(F.count_distinct(recent).alias("_days"))
                .where(F.col("_days") > more_than).select("user_id"))
    elif active_only:
        gate = active_users(daily, as_of, active_days, more_than).select("user_id")
    h = weight_hundredths(F.datediff(as_of_lit, F.col("dt")), days).cast("long")
    sums = window.groupBy("user_id", "product_id").agg(
        F.sum(F.col("score") * h).alias("s"), F.sum(h).alias("w"))
    if active_only:
        sums = salted_join(sums, gate, "user_id", "product_id", "left_semi")
    return sums.select(
        "user_id", "product_id",
        (F.expr("(200 * s + w) div nullif(2 * w, 0)") / F.lit(100.0)).alias("score"),
    )


def purchased_products(actions: DataFrame, order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) ever bought by a known user, gifts and tests excluded."""
    g = genuine(goods).select(F.col("goods_id").alias("g_goods_id"), "product_id")
    return (
        actions.where((F.col("action_type") == PURCHASE_TYPE) & F.col("user_id").isNotNull())
        .select("user_id", F.col("item_id").alias("order_id"))
        .join(order_lines.select("order_id", F.col("goods_id").alias("g_goods_id")), "order_id")
        .join(g, "g_goods_id")
        .select("user_id", "product_id")
        .distinct()
    )


def click_ratings(actions: DataFrame) -> DataFrame:
    """Click count and first click time per (user_id, goods id as stored)."""
    return (
        actions.where(F.col("action_type") == CLICK_TYPE)
        .groupBy("user_id", F.col("item_id").alias("goods_id"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"))
    )


def type_sum_ratings(actions: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Ad hoc user-goods score: raw type codes of non-purchase actions plus 5 per bought line.

    The two sides meet on plain equality, so NULL users or goods never merge
    and their groups stay separate rows.
    """
    a = (
        actions.where(F.col("action_type").isNotNull() & (F.col("action_type") != PURCHASE_TYPE))
        .groupBy(F.col("user_id").alias("a_user"), F.col("item_id").alias("a_goods"))
        .agg(F.sum("action_type").cast("long").alias("a"))
    )
    b = (
        actions.where(F.col("action_type") == PURCHASE_TYPE)
        .select("user_id", F.col("item_id").alias("order_id"))
        .join(order_lines.select("order_id", "goods_id"), "order_id", "left")
        .groupBy(F.col("user_id").alias("b_user"), F.col("goods_id").alias("b_goods"))
        .agg(F.sum(F.lit(PURCHASE_LINE_SCORE)).cast("long").alias("b"))
    )
    joined = a.join(b, (F.col("a_user") == F.col("b_user")) & (F.col("a_goods") == F.col("b_goods")), "full")
    a_present = F.col("a_user").isNotNull()
    return joined.select(
        F.when(a_present, F.col("a_user")).otherwise(F.col("b_user")).alias("user_id"),
        F.when(a_present, F.col("a_goods")).otherwise(F.col("b_goods")).alias("goods_id"),
        F.when(a_present & F.col("b_user").isNotNull(), F.col("a") + F.col("b"))
        .when(a_present, F.col("a"))
        .otherwise(F.col("b")).alias("score"),
    )
