"""Repeated lines across documents, equal or one word apart; the earliest stays.

A line's words are what lies between white space, in lower case.  Two lines are
near when one word is replaced, left out or put in.  Every line then has a
variant, itself or without one word, that equals one of the other's; hashed
variants are joined, the words of each pair are compared, and a line goes when
an earlier one is that near.  "Earlier" is by document id, then line number,
whether or not the earlier line stays itself.

A line has one variant for each word, so two steps come first.  Equal lines are
folded.  Then only lines that share their first or their last words with another,
up to half of the line, are looked at, for one edit leaves one end of a line as
it was; and only the words beyond that end are left out in turn.  Keys that no
other line has are most of all, so a sort drops them before anything is joined.

Lines without words always stay; lines under ``min_words`` words go only when an
equal one is earlier.  Null and empty texts have one line without words.  Rows
that repeat a document id count as one document; rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored
from cartwheel.sources.tables import read_table

MIN_WORDS = 4
#: Size of the broadcast bit map of wanted documents: 2^20 rows of 64 bits at most.
MARK_BITS = 1 << 26
#: Odd multipliers of the two positional hashes of a line's words.
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in _BASES], np.uint64)


def words_of(line: str) -> list[str]:
    return line.lower().split()


def end_words(n_words: int) -> int:
    """How many words at each end of a line are hashed: 1, 2, 3, 4, 6, 8, 12, 16 and so on, half of the line at most.

    The steps keep most lines and those with a word less at the same number.
    """
    half = max(1, n_words // 2)
    power = 1 << half.bit_length() - 1
    return power + power // 2 if half >= power + power // 2 else power


def end_keys(words: list[str]) -> list[int]:
    """Hashes of the first and last words; again for a line of one word less, where that has shorter ends."""
    keys = []
    for n in sorted({end_words(len(words)), end_words(len(words) - 1)}, reverse=True):
        for side, end in enumerate((words[:n], words[-n:])):
            key = xxhash.xxh3_64_intdigest(" ".join(end), seed=2 * n + side)
            keys.append(key - (1 << 64) if key >> 63 else key)
    return keys


def edited_places(n_words: int, sides: int) -> np.ndarray:
    """Which variants can meet another line's: the whole line, then the line without each of its words.

    Bit ``i`` of ``sides`` is set when the line shares ``end_keys(words)[i]``.
    """
    long, short = end_words(n_words), end_words(n_words - 1)
    found = np.zeros(n_words + 1, bool)
    found[0] = True
    for side, (start, end) in enumerate([(long, n_words), (0, n_words - long), (short, n_words), (0, n_words - short)]):
        if sides >> side & 1:
            found[start + 1:end + 1] = True
    return found


def variants(words: list[str]) -> np.ndarray:
    """Two hashes of the whole line, then of the line without each of its words, as signed longs."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    powers = np.multiply.accumulate(np.vstack([np.ones(2, np.uint64), np.broadcast_to(_BASES, (len(words), 2))]), axis=0)
    sums = np.vstack([np.zeros(2, np.uint64), np.add.accumulate(hashes[:, None] * powers[:-1], axis=0)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSES
    return np.vstack([sums[-1], without]).view(np.int64)


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether at most one word is replaced, left out or put in."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _hash_lines(min_words: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, hashes, keys = [], [], [], []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    words = words_of(line)
                    ids.append(doc)
                    numbers.append(number)
                    hashes.append(xxhash.xxh3_128_digest(" ".join(words)) if words else None)
                    keys.append(end_keys(words) if len(words) >= min_words else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(hashes, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc", "line", "hash", "keys"])

    return split


def _keep_shared(*keys: str):
    """Rows of sorted batches whose neighbour has the same keys.

    The first and last row of a batch stay as well, since their neighbours are not at hand.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = np.ones(batch.num_rows + 1, bool)
            for key in keys:
                values = batch[key].to_numpy()
                same[1:-1] &= values[1:] == values[:-1]
            yield batch.filter(pa.array(same[1:] | same[:-1]))

    return keep


def with_shared_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys occur more than once, and a few others; a key with very many rows spans several tasks."""
    order = [*keys, "doc", "line"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_keep_shared(*keys), rows.schema)


def _take_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            lines, sides = (text or "").split("\n"), {}
            for x in wanted:
                sides[x["line"]] = sides.get(x["line"], 0) | 1 << x["side"]
            rows += [(doc, n, " ".join(words_of(lines[n])), shared) for n, shared in sides.items() if n < len(lines)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int32()))],
                ["doc", "line", "words", "sides"])


def _emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each line's variants; ``gone`` is the place of the word left out, -1 for the line itself."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            lines = [words.split(" ") for words in part["words"].to_pylist()]
            places = [np.flatnonzero(edited_places(len(words), sides)) for words, sides in zip(lines, part["sides"].to_pylist())]
            if lines:
                rows = part.select(["doc", "line"]).take(pa.array(np.repeat(np.arange(len(lines)), [len(p) for p in places])))
                both = np.concatenate([variants(words)[p] for words, p in zip(lines, places)])
                gone = (np.concatenate(places) - 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(gone)],
                                                 ["doc", "line", "v", "w", "gone"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["words"].to_pylist()
        near = [one_edit_apart(a.split(" "), b.split(" ")) for a, b in zip(words, batch["other_words"].to_pylist())]
        hashes = pa.array([xxhash.xxh3_128_digest(a) for a in words], pa.binary())
        yield pa.RecordBatch.from_arrays([hashes, batch["earlier"]], ["hash", "earlier"]).filter(pa.array(near, pa.bool_()))


def likely_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents whose id is in ``listed``, and perhaps others, found without moving a text.

    Hashed ids mark bits of a broadcast map of fixed size.  A longer list marks
    more of them, so more other documents pass, but no listed one is ever lost.
    """
    bit = F.pmod(F.xxhash64("doc"), F.lit(MARK_BITS)).alias("bit")
    word, mark = F.expr("bit div 64").alias("word"), F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
    marks = listed.select(bit).groupBy(word).agg(F.bit_or(mark).alias("marks"))
    return (docs.select("*", bit).select("*", word).join(F.broadcast(marks), "word")
            .where(F.col("marks").bitwiseAND(mark) != 0).select(docs.columns))


def near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``hash, earlier`` for the lines that have an earlier line one edit apart.

    ``docs`` has ``doc, text``; ``distinct`` has ``at`` (document and line of
    the first occurrence) and ``keys`` for each different line.
    """
    ends = distinct.where("keys IS NOT NULL").select("at.doc", "at.line", F.posexplode("keys").alias("side", "key"))
    wanted = stored(with_shared_keys(ends, "key").groupBy("doc").agg(F.collect_set(F.struct("line", "side")).alias("wanted")),
                    "lines-to-compare")
    lines = stored(likely_listed(docs, wanted).join(wanted, "doc").select("doc", "text", "wanted")
                   .mapInArrow(_take_lines, "doc long, line int, words string, sides int"), "compared-lines")
    emitted = stored(lines.mapInArrow(_emit_variants, "doc long, line int, v long, w long, gone int"), "line-variants")
    emitted = stored(with_shared_keys(emitted, "v", "w"), "shared-variants")
    at = F.struct("doc", "line").alias("at")
    # One word replaced: the same word is missing from both.  The earliest line of each such group is the partner.
    first = stored(emitted.where("gone >= 0").groupBy("v", "w", "gone").agg(F.min(at).alias("earlier"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "equal-variants")
    replaced = emitted.join(first, ["v", "w", "gone"]).select(at, "earlier")
    # One word left out: the shorter line equals a variant of the longer one.
    whole = emitted.where("gone < 0").select("v", "w", F.struct("doc", "line").alias("short"))
    left_out = emitted.where("gone >= 0").join(whole, ["v", "w"]).select(
        F.greatest(at, "short").alias("at"), F.least(at, "short").alias("earlier"))
    pairs = stored(replaced.unionByName(left_out).where("earlier < at").distinct(), "line-pairs")
    of = lambda name, words: lines.select(F.struct("doc", "line").alias(name), F.col("words").alias(words))
    return (pairs.join(of("at", "words"), "at").join(of("earlier", "other_words"), "earlier")
            .select("earlier", "words", "other_words")
            .mapInArrow(_verify, "hash binary, earlier struct<doc:long,line:int>"))


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: id, ``n_lines`` and ``dropped``, the lines to drop in order.

    Each of these has ``line``, its number from 0 on, and ``keep_id`` and
    ``keep_line``, the earliest line that it repeats.  The id is a whole number.
    """
    docs = df.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    lines = stored(docs.mapInArrow(_hash_lines(min_words), "doc long, line int, hash binary, keys array<long>"), "hashed-lines")
    at = F.struct("doc", "line")
    distinct = stored(lines.where("hash IS NOT NULL").groupBy("hash").agg(
        F.min(at).alias("at"), F.count("*").alias("n"), F.first("keys").alias("keys")), "distinct-lines")
    repeated = distinct.where("n > 1").select("hash", F.col("at").alias("earlier"))
    keep = stored(repeated.unionByName(near_lines(docs, distinct)).groupBy("hash").agg(F.min("earlier").alias("keep")), "kept-lines")
    found = F.struct("line", F.col("keep.doc").alias("keep_id"), F.col("keep.line").alias("keep_line"))
    dropped = (lines.select("doc", "line", "hash").join(keep, "hash").where(F.col("keep") < at)
               .groupBy("doc").agg(F.array_sort(F.collect_list(found)).alias("dropped")))
    none = F.array().cast(dropped.schema["dropped"].dataType)
    return (lines.groupBy("doc").agg(F.count("*").alias("n_lines")).join(dropped, "doc", "left")
            .select(F.col("doc").alias(id_col), "n_lines", F.coalesce("dropped", none).alias("dropped")))


def without_repeated_lines(df: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, less the lines that :func:`repeated_lines` found."""
    numbers = found.where(F.size("dropped") > 0).select(F.col(id_col).alias("_found"), F.col("dropped.line").alias("_dropped"))
    left = F.filter(F.split(text_col, "\n"), lambda line, n: ~F.array_contains("_dropped", n))
    joined = df.join(numbers, df[id_col] == F.col("_found"), "left")
    return joined.select(*(F.when(F.col("_dropped").isNull(), df[c]).otherwise(F.array_join(left, "\n")).alias(c)
                           if c == text_col else df[c] for c in df.columns))


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every whole document that repeat an earlier line."""
    found = repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "dropped")
