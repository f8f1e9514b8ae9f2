"""Phrases whose words occur together far more often than by chance, with exact counts.

Frequent phrases are mined by partitioning.  The partitions of the texts are
dealt into shards.  Each shard is mined completely, with the support divided by
the number of shards; a phrase that is frequent in the corpus reaches that in at
least one of them, however the texts are dealt.  The union of all shards'
phrases is then counted over the whole corpus.

A shard may be of any size, since it is mined by a distributed aggregation, one
phrase length after the other: first words, then pairs of frequent words, then
longer phrases of frequent pairs.  Up to there phrases are hashes, and those found
mark bits of a broadcast map of fixed size.  Phrases that share their bits with
others only cost a needless count, for the last count is by the words
themselves and drops what lacks support.

A candidate is scored at each place where it can be cut in two: how many times
more often it occurs than its parts would side by side by chance.  Its weakest
cut counts.  A candidate that only ever occurs inside a longer one is dropped.

Texts are compared in lower case of A-Z.  Punctuation marks and line ends
separate pieces, and a phrase lies within one piece.  Null and empty texts have
no words.  A null group counts as ``und``.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored
from cartwheel.operators.ranking import salted_join
from cartwheel.sources.tables import read_table

MOST_WORDS, SUPPORT, TOP = 5, 100, 2000
SHARDS = 16
#: Phrase lengths mined in one pass; frequent pairs leave few longer phrases to look at.
MINED_TOGETHER = (range(1, 2), range(2, 3), range(3, MOST_WORDS + 1))
#: The map of frequent phrases has 2^27 bits, as 2^21 numbers; a phrase marks two.
MARK_BITS = 27
#: While mining, a phrase is 40 bits of its hash, of which both marks are part; fewer bytes are shuffled then.
MINED_BITS = 40
#: Text looked at together.
CHUNK_BYTES = 4 << 20

#: By byte: 1 for blanks between words, 2 for marks that end a piece, 0 for all others.
KINDS = bytes(1 if c in b" \t" else 2 if c in b".,;:!?\n\x0b\x0c\r" else 0 for c in range(256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all bits."""
    for factor in _MIX:
        hashes = (hashes ^ hashes >> np.uint64(32)) * factor
    return hashes ^ hashes >> np.uint64(29)


class Words:
    """The words of some texts in lower case, hashed together with their text's group."""

    def __init__(self, texts: list[bytes], groups: list[str]):
        self.data = b"\n".join(texts).lower() + b"\n" + bytes(8)
        kinds = np.frombuffer((b"\n" + self.data[:-8]).translate(KINDS), np.uint8)
        inside = kinds == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        n = len(self.starts)
        # The number of each word's piece; none behind the last word.
        new = np.zeros(n + 1, np.int32)
        new[np.searchsorted(self.starts, np.flatnonzero(kinds[1:] == 2))] = 1
        self.piece = np.cumsum(new, dtype=np.int32)
        self.piece[n] = -1
        first = np.searchsorted(self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        self.groups, self.text = groups, np.repeat(np.arange(len(texts)), np.diff(first))
        seeds = {g: xxhash.xxh3_64_intdigest(g) for g in set(groups)}
        self.hashes = self._hash(np.array([seeds[g] for g in groups], np.uint64)[self.text])

    def _hash(self, hashes: np.ndarray) -> np.ndarray:
        """Take in eight bytes at a time of all words that are that long."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes, at, left = hashes + sizes.astype(np.uint64), np.arange(len(sizes)), sizes
        done = 0
        while len(at):
            unused = np.maximum(0, 8 - left).astype(np.uint64) * np.uint64(8)
            hashes[at] = mixed(hashes[at] ^ (eight[self.starts[at] + done] << unused))
            done += 8
            at, left = at[left > 8], left[left > 8] - 8
        return hashes

    def phrases(self, marks: np.ndarray, marked: int, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size up to ``most``: the phrases whose parts of up to ``marked`` words are marked, as first word and hash."""
        at, hashes = np.arange(len(self.starts)), self.hashes
        for size in range(1, most + 1):
            if size > 1:  # a word more, where the phrase that starts with the next word was found too
                starts = np.zeros(len(self.starts) + 1, bool)
                starts[at] = True
                longer = starts[at + 1] & (self.piece[at] == self.piece[np.minimum(at + size - 1, len(self.starts))])
                at, hashes = at[longer], hashes[longer]
                hashes = mixed(hashes * np.uint64(3) + self.hashes[at + size - 1])
            if size <= marked:
                found = is_marked(marks, hashes)
                at, hashes = at[found], hashes[found]
            yield size, at, hashes

    def phrase(self, first: int, size: int) -> bytes:
        """The words, one blank between them."""
        return b" ".join(self.data[self.starts[first]:self.ends[first + size - 1]].split())


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    found = np.ones(len(hashes), bool)
    for bits in (hashes, hashes >> np.uint64(MINED_BITS - MARK_BITS)):
        bits = bits & np.uint64((1 << MARK_BITS) - 1)
        found &= (marks[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def add_marks(marks: np.ndarray, found: DataFrame) -> None:
    """Set both bits of every ``hash`` in ``found``; what comes to the driver is no larger than the map."""
    bits = [F.shiftrightunsigned("hash", by).bitwiseAND((1 << MARK_BITS) - 1) for by in (0, MINED_BITS - MARK_BITS)]
    words = (found.select(F.explode(F.array(*bits)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
             .toArrow())
    marks[words["at"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)


def _by_chunk(work: Callable[[Words], Iterator[pa.RecordBatch]]):
    """Apply ``work`` to the words of up to ``CHUNK_BYTES`` of text at a time; only one chunk's are in memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, groups, size = [], [], 0
        for batch in batches:
            for group, text in zip(batch["group"], batch["text"]):
                groups.append(group.as_py())
                texts.append(text.as_buffer().to_pybytes())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield from work(Words(texts, groups))
                    texts, groups, size = [], [], 0
        if texts:
            yield from work(Words(texts, groups))

    return run


def _mine(sizes: range, shards: int, marks: Broadcast):
    def mine(words: Words) -> Iterator[pa.RecordBatch]:
        found = [h for size, _, h in words.phrases(marks.value, sizes[0] - 1, sizes[-1]) if size in sizes]
        hashes, n = np.unique(np.concatenate(found) & np.uint64((1 << MINED_BITS) - 1), return_counts=True)
        shard = np.uint64(TaskContext.get().partitionId() % shards << MINED_BITS)  # above the hash
        yield pa.RecordBatch.from_arrays([pa.array((hashes | shard).view(np.int64)), pa.array(n)], ["hash", "n"])

    return _by_chunk(mine)


def _count(marks: Broadcast):
    def rows(words: Words, texts: np.ndarray, phrases: list[bytes], size: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([words.groups[i] for i in texts], pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
             pa.array(np.full(len(n), size, np.int32)), pa.array(n)], ["group", "phrase", "words", "n"])

    def count(words: Words) -> Iterator[pa.RecordBatch]:
        # The phrase of no words occurs at every word.
        texts, n = np.unique(words.text, return_counts=True)
        yield rows(words, texts, [b""] * len(n), 0, n)
        for size, at, hashes in words.phrases(marks.value, MOST_WORDS, MOST_WORDS):
            first, n = np.unique(hashes, return_index=True, return_counts=True)[1:]
            yield rows(words, words.text[at[first]], [words.phrase(i, size) for i in at[first]], size, n)

    return _by_chunk(count)


def frequent_phrases(df: DataFrame, group_col: str, text_col: str = "text", support: int = SUPPORT,
                     shards: int = SHARDS) -> DataFrame:
    """``group, phrase, words, n`` for phrases of up to five words that occur ``support`` times in their group.

    The empty phrase has the number of all words of a group.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"),
                      F.coalesce(text_col, F.lit("")).alias("text"))
    marks = np.zeros(1 << MARK_BITS - 6, np.uint64)
    for sizes in MINED_TOGETHER:
        mined = texts.mapInArrow(_mine(sizes, shards, spark.sparkContext.broadcast(marks)), "hash long, n long")
        add_marks(marks, mined.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-support // shards)))
    counted = texts.mapInArrow(_count(spark.sparkContext.broadcast(marks)), "group string, phrase string, words int, n long")
    return counted.groupBy("group", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("words") == 0))


def strongest_phrases(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each group by score, then count, from :func:`frequent_phrases`.

    Columns: ``group, rank, phrase``, the counts ``a`` of the phrase, ``l`` and
    ``r`` of the parts beside its weakest cut and ``n`` of all words, and
    ``score``, a thousand times ``a * n / (l * r)``, rounded down.
    """
    candidates = counts.where("words > 1").withColumn("word", F.split("phrase", " "))
    part = lambda first, size: F.array_join(F.slice("word", first, size), " ")
    # Of the longer phrases around a candidate one that is a word longer has the highest count.
    around = (candidates.where("words > 2")
              .select("group", "n", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
              .groupBy("group", "phrase").agg(F.max("n").alias("longer")))
    candidates = candidates.join(around, ["group", "phrase"], "left").where("longer IS NULL OR longer < n")
    cuts = (candidates.select("group", "phrase", F.col("n").alias("a"), "words", "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("group", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(side), F.col("n").alias(name)), ["group", side])
    cuts = salted_join(cuts, counts.where("words = 0").select("group", "n"), "group", "phrase")
    exact = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("group", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(df: DataFrame, group_col: str, text_col: str = "text", support: int = SUPPORT, top: int = TOP,
                 shards: int = SHARDS) -> DataFrame:
    """The strongest phrases of each group of texts; the columns are those of :func:`strongest_phrases`."""
    counts = stored(frequent_phrases(df, group_col, text_col, support, shards), "phrase-counts")
    return strongest_phrases(counts, top).withColumnRenamed("group", group_col)


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language, over all whole documents."""
    return collocations(read_table(spark, tables_dir, "documents"), "lang")
