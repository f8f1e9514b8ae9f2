"""Visits per user from the live behaviour log.

A visit ends when its user has been idle for 30 minutes.  Each batch is summed up
per user and half hour: actions of one such slot always belong together, so a
slot is all that has to be kept of them, and a user with very many actions has
no more slots than time has passed.  The sums of all batches are stored; sums of
the same slot add up, whatever batch they come from.  Visits are read from them,
so a late action lengthens a visit already closed, joins two, or starts one.

Copies of an action are dropped by the stream's own state, by action id.  A batch
writes its own folder and replaces it when it runs again, so a restart neither
loses nor doubles actions.  Actions without a user or a time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.behaviour import PURCHASE_TYPE
from cartwheel.session import work_dir
from cartwheel.sources.tables import read_table, table_path

IDLE_MINUTES = 30
COLUMNS = ("action_id", "user_id", "action_type", "item_id", "ts")
SLOTS = "user_id string, slot long, first timestamp, last timestamp, n_actions long, orders array<string>"


def slot_sums(actions: DataFrame) -> DataFrame:
    """First and last time, number of actions and ordered ids per user and slot of :data:`IDLE_MINUTES`."""
    slot = F.floor(F.unix_micros("ts") / (IDLE_MINUTES * 60_000_000)).alias("slot")
    return (actions.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", slot)
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n_actions"),
                 F.collect_set(F.when(F.col("action_type") == PURCHASE_TYPE, F.col("item_id"))).alias("orders")))


def visits(sums: DataFrame) -> DataFrame:
    """Visits from any number of slot sums, each with whether it is ``closed``: idle for long enough by the newest action."""
    slots = sums.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_actions").alias("n_actions"),
        F.array_distinct(F.flatten(F.collect_list("orders"))).alias("orders"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.expr(f"INTERVAL {IDLE_MINUTES} MINUTES")
    begins = F.col("first") >= F.lag("last").over(in_order) + idle
    newest = sums.agg(F.max("last").alias("newest")).scalar()
    return (slots.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("begins").over(in_order))
            .groupBy("user_id", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n_actions").alias("n_actions"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("orders")))).cast("long").alias("n_orders"))
            .drop("visit").withColumn("closed", F.col("visit_end") + idle <= newest))


def take_in_visits(spark: SparkSession, source: str, root: str, checkpoint: str, schema: T.StructType,
                   max_files_per_trigger: int = 100) -> None:
    """Store the slot sums of what is new in the Parquet stream ``source`` under ``root``, then stop."""
    def store(batch: DataFrame, number: int) -> None:
        slot_sums(batch).write.mode("overwrite").parquet(f"{root}/batch={number}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    (stream.select(*COLUMNS).dropDuplicates(["action_id"]).writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(store).trigger(availableNow=True).start().awaitTermination())


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits so far; later batches may correct them."""
    return visits(spark.read.schema(SLOTS).parquet(root))


def run_stream_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of every user after the whole behaviour log was read as a stream."""
    root = work_dir(spark, "visits")
    spark.createDataFrame([], SLOTS).write.parquet(f"{root}/slots/batch=-1")  # for a log without files
    folder, name = table_path(spark, tables_dir, "actions").rsplit("/", 1)
    # A table may be one file, which a stream takes only as a pattern.
    take_in_visits(spark, f"{folder}/{{{name}}}", f"{root}/slots", f"{root}/checkpoint", read_table(spark, tables_dir, "actions").schema)
    return read_visits(spark, f"{root}/slots").drop("closed")


# --- DuckDB statement of the same result, over the tables as views ------------

STREAM_VISITS_SQL = """
WITH acts AS (
  SELECT *, COALESCE(ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS begins
  FROM (SELECT DISTINCT ON (action_id) * FROM actions) WHERE user_id IS NOT NULL),
numbered AS (
  SELECT *, SUM(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM acts)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS n_actions,
  COUNT(DISTINCT CASE WHEN action_type = 0 THEN item_id END) AS n_orders
FROM numbered GROUP BY user_id, visit
"""
