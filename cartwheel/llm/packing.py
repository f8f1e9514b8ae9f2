"""Packing documents into token sequences of a fixed length, by minimum bin slack.

Every document is encoded and ends with an end token.  Whole sequences are cut
off long documents first.  What remains of each document goes into a window of
pieces; a subset-sum over the window's lengths, kept as one bitset, finds the
pieces that fill a sequence closest to its capacity, starting from the longest
one, and backtracking over the bitsets gives how many of each length to take.
If no exact fill exists, one more piece is cut to close the gap.

The last sequence of a task is cut at powers of two, which need no padding, so
packing pads nothing.  A task packs its own partition with a bounded window:
nothing is shuffled, and a lost task gives the same sequences again.

Null and empty texts become a sole end token.  Repeated rows are packed as rows
of their own.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.bpe import text_encoder, vocabulary_text
from cartwheel.sources.tables import read_table

SEQUENCE_TOKENS, END_TOKEN = 2048, 1
WINDOW = 4096


def best_fill(lengths: dict[int, int], capacity: int) -> tuple[dict[int, int], int]:
    """How many pieces of each length come closest to the capacity from below, and what stays free.

    ``lengths`` has the number of pieces of each length.  Bit ``s`` of the
    bitset is set when some pieces sum to ``s``.
    """
    reached, steps, everything = 1, [], (1 << capacity + 1) - 1
    for length in sorted((n for n in lengths if n <= capacity), reverse=True):
        left, take = min(lengths[length], capacity // length), 1
        while left:  # counts in chunks of 1, 2, 4 ... cover every number of pieces
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & everything
            left, take = left - take, take * 2
        if reached >> capacity:
            break
    filled = at = reached.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= length * take
    return dict(chosen), capacity - filled


class Packer:
    """Packs one task's documents; pieces come out as ``(key, ids, start, sequence, offset, document tokens)``."""

    def __init__(self, first_sequence: int = 0, size: int = SEQUENCE_TOKENS, window: int = WINDOW):
        self.sequence, self.size, self.window = first_sequence, size, window
        self.pieces: dict[int, list[tuple]] = defaultdict(list)  # by length: (key, ids, start, document tokens)
        self.waiting = 0

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document in; yields the pieces of the sequences that became full."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield key, ids[start:start + self.size], start, self.sequence, 0, len(ids)
            self.sequence += 1
        if whole < len(ids):
            self._wait((key, ids[whole:], whole, len(ids)))
            if self.waiting > self.window:
                while self.waiting > self.window // 2:
                    yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        """Pack what still waits."""
        while self.waiting:
            yield from self._fill()

    def _wait(self, piece: tuple) -> None:
        self.pieces[len(piece[1])].append(piece)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.waiting -= 1
        return piece

    def _fill(self) -> Iterator[tuple]:
        """One sequence; at the end of the pieces, as many as the rest has powers of two."""
        taken = [self._take(max(self.pieces))]
        chosen, free = best_fill({n: len(p) for n, p in self.pieces.items()}, self.size - len(taken[0][1]))
        taken += [self._take(length) for length, n in chosen.items() for _ in range(n)]
        if free and self.waiting:  # every waiting piece is longer than the gap
            key, ids, start, total = self._take(min(self.pieces))
            taken.append((key, ids[:free], start, total))
            self._wait((key, ids[free:], start + free, total))
            free = 0
        used = self.size - free
        ends = [1 << bit for bit in range(used.bit_length() - 1, -1, -1) if used >> bit & 1]
        offset = 0
        for key, ids, start, total in taken:
            while len(ids):
                n = min(len(ids), ends[0] - offset)
                yield key, ids[:n], start, self.sequence, offset, total
                ids, start, offset = ids[n:], start + n, offset + n
                if offset == ends[0]:
                    ends, offset, self.sequence = ends[1:], 0, self.sequence + 1


def _pack(df: DataFrame, id_col: str, text_col: str, vocabulary_path: str | None, size: int, column: str, kind, value):
    vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path))
    names = [id_col, "start", "length", column, "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        packer = Packer(TaskContext.get().partitionId() << 33, size)
        ids_of = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            keys, ids, starts, sequences, offsets, totals = zip(*pieces)
            columns = [pa.array(keys, ids_of), pa.array(starts, pa.int64()), pa.array(map(len, ids), pa.int64()),
                       pa.array(map(value, ids), kind), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()),
                       pa.array(offsets, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names)

        ready: list[tuple] = []
        for batch in batches:
            ids_of = batch[id_col].type
            for key, text in zip(batch[id_col].to_pylist(), batch[text_col]):
                ready += packer.add(key, np.append(encode(text.as_py() or ""), END_TOKEN).astype("<u4"))
                if len(ready) > 2000:
                    yield rows(ready)
                    ready = []
        ready += packer.finish()
        if ready:
            yield rows(ready)

    return df.select(id_col, text_col).mapInArrow(pack, ", ".join(
        [f"`{id_col}` {df.schema[id_col].dataType.simpleString()}", "start long", "length long",
         f"{column} {'long' if kind == pa.int64() else 'array<int>'}", "doc_tokens long", "sequence_id long", "offset long"]))


def pack_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, with its token ids in ``ids``."""
    return _pack(df, id_col, text_col, vocabulary_path, size, "ids", pa.list_(pa.int32()), lambda ids: ids.astype(np.int32))


def packing_plan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None,
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The same pieces with ``ids_crc32``, a checksum of the ids as little-endian 32-bit numbers, in place of the ids."""
    return _pack(df, id_col, text_col, vocabulary_path, size, "ids_crc32", pa.int64(), lambda ids: zlib.crc32(ids.tobytes()))


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every whole document into sequences of 2048 tokens."""
    return packing_plan(read_table(spark, tables_dir, "documents"))
