"""Shards of nearly equal size through fixed virtual slots, with DataFrame functions only.

Every record hashes into one of thousands of slots, and stays there for good.
The bytes of each slot are summed up, and a small table maps slots to shards.
Rebalancing edits that table: slots move from the fullest shard to the emptiest
one, as long as that brings the two closer.  Each version of the table is stored
beside the earlier ones, so a record's shard can be looked up as of any version.

A null text has no bytes of its own; every record counts 16 bytes besides.
Repeated rows and equal texts are records of their own; rows that repeat an id
share a slot.  An empty table gives an empty result and an empty map.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored
from cartwheel.session import work_dir
from cartwheel.sources.tables import read_table

SLOTS, SHARDS = 8192, 40
RECORD_BYTES = 16


def slot_of(id_col: str, slots: int = SLOTS) -> Column:
    """The fixed slot of a record's id."""
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def balance(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A slot-to-shard map with nearly equal bytes per shard.

    Slots without a shard go to the emptiest one, the largest slots first.
    Then single slots move from the fullest to the emptiest shard while a move
    brings them closer; slots that need not move stay where ``current`` has them.
    """
    kept = {s: shard for s, shard in (current or {}).items() if shard < shards}
    load, held = [0] * shards, [dict() for _ in range(shards)]
    for slot, shard in kept.items():
        held[shard][slot] = slot_bytes.get(slot, 0)
        load[shard] += slot_bytes.get(slot, 0)
    emptiest = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in sorted(slot_bytes.keys() - kept.keys(), key=lambda s: (-slot_bytes[s], s)):
        _, shard = heapq.heappop(emptiest)
        held[shard][slot] = slot_bytes[slot]
        load[shard] += slot_bytes[slot]
        heapq.heappush(emptiest, (load[shard], shard))
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        # The best slot to move is the one nearest to half the gap.
        fitting = [(abs(gap - 2 * n), slot) for slot, n in held[full].items() if 0 < n < gap]
        if not fitting:
            return {slot: shard for shard in range(shards) for slot in held[shard]}
        slot = min(fitting)[1]
        n = held[full].pop(slot)
        held[empty][slot] = n
        load[full], load[empty] = load[full] - n, load[empty] + n


class SlotMap:
    """The versions of a slot-to-shard map, stored under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save(self, shard_of: dict[int, int], version: int) -> None:
        """Store a version; an existing one is never replaced."""
        slots, shards = (F.filter(F.split(F.lit(",".join(map(str, x))), ","), lambda n: n != "").cast("array<int>")
                         for x in (shard_of.keys(), shard_of.values()))
        rows = self.spark.range(1).select(F.explode(F.arrays_zip(slots.alias("slot"), shards.alias("shard"))).alias("x"))
        rows.select("x.slot", "x.shard").write.parquet(f"{self.path}/version={version}")

    def load(self, version: int) -> DataFrame:
        """``slot, shard`` of a version: one row per slot at most."""
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")


def rebalance(spark: SparkSession, slot_sizes: DataFrame, slot_map: SlotMap, shards: int, version: int) -> DataFrame:
    """Store the next version of the map for the slots' present sizes (``slot, bytes``), and return it."""
    current = {r["slot"]: r["shard"] for r in slot_map.load(version - 1).collect()} if version else {}
    sizes = {r["slot"]: r["bytes"] for r in slot_sizes.collect()}  # one row per slot
    slot_map.save(balance(sizes, shards, current), version)
    return slot_map.load(version)


def assign_shards(df: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                  slots: int = SLOTS) -> DataFrame:
    """One row per record: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0 on."""
    text = F.coalesce(text_col, F.lit(""))
    records = stored(df.select(
        id_col, (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        slot_of(id_col, slots).alias("_slot")), "shard-records")
    totals = records.groupBy("_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = stored(totals.withColumnRenamed("_slot", "slot"), "slot-sizes")
    shard_of = rebalance(df.sparkSession, totals, SlotMap(df.sparkSession, path), shards, version=0)
    # One row per slot: where the slot's records begin within its shard.
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.join(shard_of, "slot").select(
        F.col("slot").alias("_slot"), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy("_slot").orderBy(id_col, "size", "text_crc32")
    return (records.withColumn("_at", F.row_number().over(within) - 1).join(F.broadcast(places), "_slot")
            .select(id_col, "size", "text_crc32", "shard", (F.col("_begin") + F.col("_at")).alias("slot")))


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, of 40 with nearly equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), work_dir(spark, "shard-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
