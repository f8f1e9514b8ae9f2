"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared work folder and read it back.

    Cuts the lineage: a lost executor costs a reread, never a recomputation of
    what led to the table.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
