"""Packing whole documents into as few token sequences as possible, by repeating length patterns.

Only the histogram of lengths decides how documents share sequences, and it has
no more entries than a sequence has tokens.  Patterns of up to three lengths that
fill a sequence exactly are fitted to it by non-negative least squares: how often
to repeat each, so that together they use up the histogram.  Rounded down, these
repeats place nearly all documents of a large corpus; the rest goes into patterns
made by taking the longest length that still fits.

Documents longer than a sequence are cut, the others stay whole.  Each piece has
a number among those of its length, from its place in its task and the counts of
the tasks before, and that number leads to its sequence.  The texts are encoded
once, and neither they nor the pieces pass through the driver.

Null and empty texts become a sole end token.  Repeated rows are packed as rows
of their own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.bpe import text_encoder, vocabulary_text
from cartwheel.llm.storage import stored
from cartwheel.sources.tables import read_table

SEQUENCE_TOKENS, END_TOKEN = 1024, 2
ROUNDS = 60


# --- patterns for a histogram of lengths ---------------------------------------

def best_patterns(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each length the exact pattern of two or three lengths around it that is wanted most, and how much.

    ``wanted`` has a value for each length; a pattern's value is the sum of its
    lengths'.  Length 0 stands for "no third one".
    """
    size = len(wanted) - 1
    lengths = np.arange(size + 1)
    third = size - lengths[:, None] - lengths[None, :]
    value = np.where(third > 0, wanted[:, None] + wanted[None, :] + wanted[np.maximum(third, 0)], -np.inf)
    second = value.argmax(axis=1)
    return np.stack([lengths, second, size - lengths - second], axis=1)[1:-1], value[lengths, second][1:-1]


def fitted_repeats(histogram: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as rows of three lengths, and how often to repeat each: the least squares with no negative repeats.

    An active-set method: the patterns that would lower the error most join the
    set, no two with a common length at a time, and those that come out negative
    leave it.
    """
    size = len(histogram) - 1
    patterns, repeats = np.zeros((0, 3), np.int64), np.zeros(0)

    def used(patterns: np.ndarray) -> np.ndarray:
        """Column ``p``: how many documents of each length pattern ``p`` takes."""
        uses = np.zeros((size + 1, len(patterns)))
        np.add.at(uses, (patterns, np.arange(len(patterns))[:, None]), 1)
        uses[0] = 0
        return uses

    for _ in range(rounds):
        left = histogram - used(patterns) @ repeats
        left[0] = 0
        found, value = best_patterns(left)
        taken, new = np.zeros(size + 1, bool), []
        for i in np.argsort(-value):
            if value[i] < 1:
                break
            lengths = found[i][found[i] > 0]
            if not taken[lengths].any():
                taken[lengths] = True
                new.append(np.sort(found[i]))
        if not new:
            break
        patterns = np.unique(np.concatenate([patterns, new]), axis=0)
        while True:
            uses = used(patterns)
            repeats = np.linalg.solve(uses.T @ uses + 1e-6 * np.eye(len(patterns)), uses.T @ histogram)
            if (repeats > 0).all():
                break
            patterns = patterns[repeats > 0]
    return patterns, repeats


def greedy_pattern(left: np.ndarray, lengths: list[int], size: int) -> dict[int, int]:
    """Documents of each length in a sequence that takes the longest one that fits, again and again."""
    pattern, free, below = {}, size, len(lengths)
    while below := bisect_right(lengths, free, hi=below):
        length = lengths[below - 1]
        pattern[length] = min(int(left[length]), free // length)
        free -= pattern[length] * length
        below -= 1
    return pattern


def sequence_layout(histogram: np.ndarray) -> np.ndarray:
    """Where documents of each length go, as rows of six numbers sorted by length and first document.

    They are: length, number of the first document, documents of this length in
    a sequence, the first sequence, the place of the first one there, and the last
    sequence.  The number of rows depends on the sequence size alone.
    """
    size = len(histogram) - 1
    left, placed, sequence, rows = histogram.copy(), np.zeros(size + 1, np.int64), 0, []

    def place(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, n in pattern.items():
            rows.append((length, placed[length], n, sequence, offset, sequence + times - 1))
            placed[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times

    patterns, repeats = fitted_repeats(histogram)
    for i in np.argsort(-repeats):
        lengths, n = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        times = min(int(repeats[i]), int((left[lengths] // n).min()))
        if times:
            place(dict(zip(lengths.tolist(), n.tolist())), times)
    while len(lengths := np.flatnonzero(left).tolist()):
        pattern = greedy_pattern(left, lengths, size)
        place(pattern, min(int(left[length]) // n for length, n in pattern.items()))
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


# --- pieces ----------------------------------------------------------------------

def _cut(vocabulary, size: int, digest: bool):
    """Encode the texts and cut what is longer than a sequence; ``nth`` counts a task's pieces of each length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = text_encoder(vocabulary.value), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, of = [], []
                for i, text in enumerate(part["_text"]):
                    ids = np.append(encode(text.as_py() or ""), END_TOKEN).astype("<u4")
                    starts = [0, *range(len(ids) % size or size, len(ids), size)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        own, length = ids[start:end], end - start
                        rows.append((piece, start, length, zlib.crc32(own.tobytes()) if digest else own.astype(np.int32), task, seen[length]))
                        seen[length] += 1
                        of.append(i)
                if rows:
                    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64() if digest else pa.list_(pa.int32()), pa.int32(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [part["_id"].take(pa.array(of)), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                        ["_id", "piece", "start", "length", "value", "_task", "_nth"])

    return cut


def _locate(layout: np.ndarray):
    """Add ``sequence_id`` and ``offset`` to pieces numbered among those of their length."""
    length, first, each, sequence, offset, _ = layout.T

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = length << 48 | first
        for batch in batches:
            own, number = (batch[c].to_numpy() for c in ("length", "_number"))
            at = np.searchsorted(starts, own << 48 | number, "right") - 1
            number = number - first[at]
            found = [pa.array(sequence[at] + number // each[at]), pa.array(offset[at] + number % each[at] * own)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return locate


def pack_whole_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None,
                         size: int = SEQUENCE_TOKENS, digest: bool = False) -> DataFrame:
    """One row per piece with its token ids in ``ids``, or with ``digest`` their checksum in ``ids_crc32``.

    Further columns: ``id_col``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``sequence_id`` and ``offset`` in the sequence.
    The checksum takes the ids as little-endian 32-bit numbers.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path))
    kind, value = df.schema[id_col].dataType.simpleString(), "long" if digest else "array<int>"
    columns = f"_id {kind}, piece int, start long, length long, value {value}"
    pieces = stored(df.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                    .mapInArrow(_cut(vocabulary, size, digest), f"{columns}, _task int, _nth long"), "document-pieces")
    tasks = stored(pieces.groupBy("length", "_task").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = np.zeros(size + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    numbered = pieces.join(tasks, ["length", "_task"]).select(
        "_id", "piece", "start", "length", "value", (F.col("_before") + F.col("_nth")).alias("_number"))
    placed = numbered.mapInArrow(_locate(sequence_layout(histogram)), f"{columns}, sequence_id long, offset long")
    return placed.withColumnsRenamed({"_id": id_col, "value": "ids_crc32" if digest else "ids"})


def run_whole_document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens, cutting only longer ones."""
    return pack_whole_documents(read_table(spark, tables_dir, "documents"), digest=True)
