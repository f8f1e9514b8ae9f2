"""Relational databases as sources, read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; otherwise it is one query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
