"""Exact duplicates by sorting content.

Texts are equal when they are identical after lower-casing A-Z.  The rows are
range-partitioned by their normalised bytes between sampled splitters and
sorted there, spilling to disk where needed, so that equal texts end up next to
each other; every row is then compared in full with its neighbour.  Splitters
are the first bytes, the digest and the id: a text with very many copies spans
several partitions, and the runs that meet at a partition's edge are joined
through a table of at most two rows per partition.

A null text counts as empty, and empty texts are copies of each other.  Of rows
that repeat both id and text one is kept.  Rows with a null id are kept last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.storage import stored
from cartwheel.sources.tables import read_table

HEAD_BYTES = 24
_RUN_COLUMNS = ("text_sha256", "keep", "n", "lead", "edge", "part")


def normalised(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and nulls as empty strings."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _field(batch: pa.RecordBatch, name: str) -> pa.Array:
    return pc.struct_field(batch["row"], [batch.schema.field("row").type.get_field_index(name)])


def _add_keys(text_col: str):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in normalised(_field(batch, text_col)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([t[:HEAD_BYTES] for t in texts], pa.binary()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["row", "head", "digest"])

    return add


def sort_by_content(df: DataFrame, id_col: str, text_col: str, keep: str) -> DataFrame:
    """The rows, each as one struct ``row``, sorted by normalised text, then by the id to keep first."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rows = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"))
    keyed = rows.mapInArrow(_add_keys(text_col), T.StructType(
        [*rows.schema, T.StructField("head", T.BinaryType()), T.StructField("digest", T.BinaryType())]))
    key = F.col("row")[id_col]
    order = ["head", "digest", key.asc_nulls_last() if keep == "smallest" else key.desc_nulls_last()]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)


def _starts(batch: pa.RecordBatch, text_col: str, last: str | None) -> tuple[list[int], str | None]:
    """Rows whose text differs from the row before, by full comparison; and the batch's last text."""
    starts = []
    for i, text in enumerate(normalised(_field(batch, text_col)).to_pylist()):
        if text != last:
            starts.append(i)
        last = text
    return starts, last


def _mark_runs(id_col: str, text_col: str):
    """Per row: the run's first id and size in this partition, and whether the run touches its edge."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, first_run = TaskContext.get().partitionId(), None, True
        ids: list[pa.Array] = []
        digest = b""

        def run(at_end: bool) -> pa.RecordBatch:
            own = pa.concat_arrays(ids)
            n = len(own)
            same = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
            return pa.RecordBatch.from_arrays(
                [own, same(digest.hex(), pa.string()), pa.repeat(own[0], n), same(n, pa.int64()),
                 pa.array([True] + [False] * (n - 1)), same(first_run or at_end, pa.bool_()), same(part, pa.int32())],
                ["id", *_RUN_COLUMNS])

        for batch in batches:
            starts, last = _starts(batch, text_col, last)
            keys, done = _field(batch, id_col), []
            for start, end in zip([0, *starts], [*starts, batch.num_rows]):
                if start in starts[:1] or (starts and start > starts[0]):
                    if ids:
                        done.append(run(False))
                        first_run = False
                    ids, digest = [], batch["digest"][start].as_py()
                if end > start:
                    ids.append(keys.slice(start, end - start))
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if ids:
            yield run(True)

    return mark


def find_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text."""
    kind = df.schema[id_col].dataType.simpleString()
    rows = sort_by_content(df.select(id_col, text_col), id_col, text_col, keep)
    marked = stored(rows.mapInArrow(
        _mark_runs(id_col, text_col),
        f"id {kind}, text_sha256 string, keep {kind}, n long, lead boolean, edge boolean, part int"), "exact-copies")
    # At most two runs of each partition lie at its edges.
    edges = (marked.where("edge AND lead").groupBy("text_sha256")
             .agg(F.min_by("keep", "part").alias("all_keep"), F.sum("n").alias("all_n"), F.min("part").alias("first_part")))
    return marked.join(F.broadcast(edges), "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first_part").isNull(), F.col("keep")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_n", "n").alias("group_size"),
        (F.col("lead") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"), "text_sha256")


def _first_of_runs(text_col: str):
    """The first row of every run in this partition; ``edge`` marks the partition's first run."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, first = TaskContext.get().partitionId(), None, True
        for batch in batches:
            starts, last = _starts(batch, text_col, last)
            if starts:
                rows = batch.take(pa.array(starts))
                edge = [first] + [False] * (len(starts) - 1)
                first = False
                yield pa.RecordBatch.from_arrays(
                    [rows["row"], rows["digest"], pa.array(edge), pa.repeat(pa.scalar(part, pa.int32()), len(starts))],
                    ["row", "digest", "edge", "part"])

    return pick


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``df`` that are kept, with all their columns; texts move once."""
    rows = sort_by_content(df, id_col, text_col, keep)
    firsts = stored(rows.mapInArrow(_first_of_runs(text_col), T.StructType(
        [rows.schema["row"], rows.schema["digest"], T.StructField("edge", T.BooleanType()),
         T.StructField("part", T.IntegerType())])), "exact-kept")
    # A partition's first run may continue one from an earlier partition: one row per partition to look at.
    edge = firsts.where("edge").select("digest", F.col("part").alias("edge_part"))
    again = (firsts.select("digest", "part").join(F.broadcast(edge), "digest").where("part < edge_part")
             .select(F.col("edge_part").alias("part"), F.lit(True).alias("edge")).distinct())
    return firsts.join(F.broadcast(again), ["part", "edge"], "left_anti").select("row.*")


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays, the one with the largest id."""
    return find_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep="largest")
