"""Global positions in a total order without funnelling rows through one task.

``global_row_number`` range-partitions by the ordering, numbers rows inside
each partition, and adds the row counts of the preceding partitions.  Only
the per-partition counts (one row per partition) are combined in one place.
The numbered table is checkpointed, so the sampled range boundaries cannot
change between the counting and the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows by ``order`` (ties must be broken by it)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: a proven size bound for the broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_part", "_local", "_offset")


def dense_index(values: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2 ... in ascending order, as int."""
    ids = values.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = global_row_number(ids, [col], name="_rn")
    return numbered.select(col, (F.col("_rn") - 1).cast("int").alias(name))


def salted_join(rows: DataFrame, small: DataFrame, key: str, spread: str, how: str = "inner", salts: int = 32) -> DataFrame:
    """Join ``rows`` to ``small`` (few rows per ``key``) with each key's rows spread over ``salts`` tasks.

    The salt comes from the column ``spread``; ``small`` is repeated once per
    salt.  A key with a large share of all rows then doesn't end in one task.
    """
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
