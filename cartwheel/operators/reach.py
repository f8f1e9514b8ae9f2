"""How many users products reach, and which products reach the same users.

For reach over any days, one sketch per product and day stands for the users who touched it.  A sketch
has a fixed size, however many users it covers, and sketches of several days
combine into that of their union, so a user of many days counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import global_row_number
from cartwheel.session import stored_once

#: Sketches have 2^12 registers at most: an error of about 1.6%.
SKETCH_SIZE = 12
#: Pairs of products, repeats included, that one task counts.
PAIRS_PER_TASK = 2_000_000


def reach_summaries(interactions: DataFrame) -> DataFrame:
    """``product_id, dt, users``: a sketch of the distinct users of each product and day."""
    # Sketches pass over empty strings, so they take hashes.
    return interactions.groupBy("product_id", "dt").agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE).alias("users"))


def product_reach(summaries: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct users per product over each inclusive range of days; products without any are left out."""
    spark = summaries.sparkSession
    asked = spark.createDataFrame(list(ranges), "start_day date, end_day date")
    days = asked.select("*", F.explode(F.sequence("start_day", "end_day")).alias("dt"))
    return (summaries.join(F.broadcast(days), "dt").groupBy("start_day", "end_day", "product_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("n_users")))


def audience_overlap(interactions: DataFrame, min_shared: int = 10, min_percent: int = 2) -> DataFrame:
    """``a, b, n_a, n_b, n_both``: pairs of products that share ``min_shared`` users and ``min_percent`` of all their users.

    All counts are exact.  Products meet at the users they share, so a user of very
    many products would bring very many pairs.  Two products that share
    ``min_shared`` users share one besides the ``min_shared - 1`` users of most
    products: those few bring no pairs of their own.  Each product notes which of
    them it has in the bits of one number, and they are counted from there.

    Pairs are not moved.  Each product of a user goes once to the task that counts its
    pairs, with a list of those of the user's products that have a larger audience.
    """
    if not 1 <= min_shared <= 64:
        raise ValueError("min_shared must be from 1 to 64")
    touched = stored_once(interactions.select("user_id", "product_id").distinct(), "audiences")
    widths = touched.groupBy("user_id").agg(F.count("*").alias("n"))
    widest = widths.orderBy(F.desc("n"), "user_id").limit(min_shared - 1).collect()
    n_pairs = (widths.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0) - sum(row["n"] * (row["n"] - 1) for row in widest)
    tasks = max(touched.sparkSession.sparkContext.defaultParallelism, n_pairs // 2 // PAIRS_PER_TASK)
    bit_of = F.coalesce(*(F.when(F.col("user_id") == row["user_id"], F.lit(1 << i)) for i, row in enumerate(widest)),
                        F.lit(0)).cast("long")
    marked = touched.withColumn("bit", bit_of)
    sizes = marked.groupBy("product_id").agg(F.count("*").alias("n"), F.bit_or("bit").alias("bits")).where(F.col("n") >= min_shared)
    # Places count from the largest audience, so a popular product has few others in its lists.
    placed = stored_once(global_row_number(sizes, [F.desc("n"), "product_id"], "place").withColumn("place", F.col("place").cast("int")),
                         "audience-sizes")
    users = (marked.where("bit = 0 AND user_id IS NOT NULL").join(placed.withColumn("n_wide", F.bit_count("bits")), "product_id")
             .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("place", "n", "n_wide"))).alias("products")))
    enough = lambda shared, joint: 100 * shared >= min_percent * joint
    # The smaller audience bounds what two products can share.
    larger = F.filter(F.slice("products", F.lit(1), F.col("at")), lambda other: enough(F.col("product.n"), other["n"]))
    pairs = (
        users.select("products", F.posexplode("products").alias("at", "product"))
        .select(F.col("product.place").alias("x"), "product.n_wide", F.transform(larger, lambda other: other["place"]).alias("others"))
        .where(F.size("others") > 0).repartition(tasks, "x")
        .select("x", "n_wide", F.explode("others").alias("y")).groupBy("x", "y", "n_wide").agg(F.count("*").alias("n"))
        .where(F.col("n") + F.col("n_wide") >= min_shared)
    )
    side = lambda name: placed.select(F.col("place").alias(name), F.struct("product_id", "n").alias(f"of_{name}"),
                                      F.col("bits").alias(f"bits_{name}"))
    both = F.col("n") + F.bit_count(F.col("bits_x").bitwiseAND(F.col("bits_y")))
    first, last = F.least("of_x", "of_y"), F.greatest("of_x", "of_y")
    return (
        pairs.join(side("x"), "x").join(side("y"), "y")
        .select(first["product_id"].alias("a"), last["product_id"].alias("b"), first["n"].alias("n_a"), last["n"].alias("n_b"),
                both.alias("n_both"))
        .where((F.col("n_both") >= min_shared) & enough(F.col("n_both"), F.col("n_a") + F.col("n_b") - F.col("n_both")))
    )
