"""Taking in the behaviour log as a stream.

Each action is stored once, under the day that it arrived in; rows without a
usable type or item are set aside with the reason.  The stream's state has the
ids of all actions so far, spread over its partitions, so a copy is never stored
again, however late it comes and whatever day it carries, and a batch never reads
what earlier ones stored.  A batch writes its own folder and replaces it when it
runs again, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.parse import is_blank
from cartwheel.session import work_dir
from cartwheel.sources.tables import read_table, table_path

ACTION_COLUMNS = ("action_id", "user_id", "action_type", "item_id", "platform_id", "ts", "dt")
#: Tasks that share a day of a batch; each writes one file of it.
TASKS_PER_DAY = 8


def with_reason(actions: DataFrame) -> DataFrame:
    """Add ``reason``: 'type' or 'item' for rows without a usable one, else NULL."""
    return actions.withColumn("reason", F.when(F.col("action_type").isNull(), "type").when(is_blank(F.col("item_id")), "item"))


def read_intake(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All stored rows, usable ones and those set aside, with ``usable``, ``batch`` and ``reason``."""
    fields = [*schema, T.StructField("reason", T.StringType()), T.StructField("usable", T.BooleanType()),
              T.StructField("batch", T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(root)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, with the columns of the store."""
    return (spark.createDataFrame([], schema).withColumn("reason", F.lit(None).cast("string"))
            .withColumn("usable", F.lit(True)).withColumn("batch", F.lit(0).cast("long")))


def take_in(spark: SparkSession, source: str, root: str, checkpoint: str, schema: T.StructType,
            max_files_per_trigger: int = 100) -> None:
    """Store what is new in the Parquet stream ``source`` under ``root``, then stop.

    The layout is ``batch=N/usable=true|false/dt=DAY``.
    """
    no_rows(spark, schema).write.mode("append").partitionBy("batch", "usable", "dt").parquet(root)

    def store(batch: DataFrame, number: int) -> None:
        # The search for copies deals rows by id, so every task has rows of every day and would write a file for each.
        share = F.pmod(F.xxhash64("action_id"), F.lit(TASKS_PER_DAY))
        (with_reason(batch).withColumn("usable", F.col("reason").isNull()).repartition("dt", share)
         .write.mode("overwrite").partitionBy("usable", "dt").parquet(f"{root}/batch={number}"))

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    (stream.dropDuplicates(["action_id"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
     .trigger(availableNow=True).start().awaitTermination())


def run_stream_action_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole behaviour log taken in as a stream; every action once, with the reason if it was set aside."""
    root, schema = work_dir(spark, "action-intake"), read_table(spark, tables_dir, "actions").select(*ACTION_COLUMNS).schema
    folder, name = table_path(spark, tables_dir, "actions").rsplit("/", 1)
    # A table may be one file, which a stream takes only as a pattern.
    take_in(spark, f"{folder}/{{{name}}}", f"{root}/actions", f"{root}/checkpoint", schema)
    return read_intake(spark, f"{root}/actions", schema).select(*ACTION_COLUMNS, "reason")


# --- DuckDB statement of the same result, over the tables as views ------------

STREAM_ACTION_INTAKE_SQL = r"""
SELECT DISTINCT action_id, user_id, action_type, item_id, platform_id, ts, dt,
  CASE WHEN action_type IS NULL THEN 'type' WHEN NOT regexp_matches(coalesce(item_id, ''), '\S') THEN 'item' END AS reason
FROM actions
"""
