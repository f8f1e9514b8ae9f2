"""Near-duplicate documents by SimHash fingerprints within a bit distance.

A fingerprint bit is set when it is set in over half of the 64-bit hashes of a
text's word shingles.  Equal fingerprints are folded first.  The rest are
compared exactly, as tiles: one numpy exclusive-or and bit count compares every
fingerprint of one tile with every one of another, and tile pairs whose
population counts lie further apart than the radius are skipped.

Comparing every tile with every other would grow with the square of the corpus,
so tiles are cut inside buckets that can't separate a linked pair.  The 64 bits
are split into ``radius + k`` blocks; two fingerprints within the radius agree
in ``k`` blocks at least, so each fingerprint joins one bucket for every choice
of ``k`` blocks.  A bucket larger than a tile is dealt out as pairs of tiles, so
no task holds more than two tiles of it.

Null and empty texts have fingerprint zero and link like any other.  A null id
is a node of its own row only.  Repeated rows share a fingerprint and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored
from cartwheel.operators.components import connected_components
from cartwheel.sources.tables import read_table

SHINGLE_WORDS, RADIUS, HASH_SEED = 4, 4, 42
TILE = 4096
_HASH_BLOCK = 1 << 16
_SHORT_RUN = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes split at blanks and \t to \r only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    ends = ends[shingle_words - 1:] or ends[-1:]
    starts = [0, *(i + 1 for i in accumulate(map(len, words), lambda end, n: end + 1 + n))]
    hashed = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, _HASH_BLOCK):
        hashes = np.array([hashed(joined[s:e], HASH_SEED) for s, e in
                           zip(starts[at:at + _HASH_BLOCK], ends[at:at + _HASH_BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and the fingerprint ``fp`` as a signed long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch[text_col].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(found.view(np.int64))], [id_col, "fp"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(add, f"`{id_col}` {kind}, fp long")


def agreeing_blocks(n: int, radius: int) -> int:
    """How many blocks a bucket must agree on for about eight random fingerprints in it at most."""
    k = 2
    while n > 8 * 2 ** (64 * k // (radius + k)) and k < 4:
        k += 1
    return k


def bucket_keys(fp: Column, radius: int, agreeing: int) -> Column:
    """One key for every choice of ``agreeing`` of the ``radius + agreeing`` blocks of bits."""
    blocks = radius + agreeing
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), agreeing)):
        key = F.lit(number).cast("long")
        for i in chosen:
            width = cuts[i + 1] - cuts[i]
            key = F.shiftleft(key, width).bitwiseOR(
                F.shiftrightunsigned(fp, cuts[i]).bitwiseAND(F.lit((1 << width) - 1)))
        keys.append(key)
    return F.array(*keys)


def _near(some: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Which of ``others`` lie within the radius of any of ``some``; both sorted by population count."""
    found = np.zeros(len(others), bool)
    counts, other_counts = np.bitwise_count(some), np.bitwise_count(others)
    for i in range(0, len(some), 256):
        tile, low, high = some[i:i + 256], int(counts[i]), int(counts[min(i + 256, len(some)) - 1])
        for j in range(0, len(others), 2048):
            end = min(j + 2048, len(others))
            if other_counts[j] > high + radius or other_counts[end - 1] < low - radius:
                continue
            found[j:end] |= (np.bitwise_count(tile[:, None] ^ others[None, j:end]) <= radius).any(axis=0)
    return found


def link_tile(fps: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(id, smallest id)`` that join the same fingerprints as all pairs within the radius do."""
    order = np.argsort(np.bitwise_count(fps), kind="stable")
    fps, ids = fps[order], ids[order]
    left, a, b = np.arange(len(fps)), [], []
    while len(left):
        group, left = [left[:1]], left[1:]
        while len(left) and len(group[-1]):
            near = _near(fps[group[-1]], fps[left], radius)
            group.append(left[near])
            left = left[~near]
        members = ids[np.concatenate(group)]
        if len(members) > 1:
            a.append(members)
            b.append(np.full(len(members), members.min()))
    return (np.concatenate(a), np.concatenate(b)) if a else (ids[:0], ids[:0])


def _link_buckets(radius: int):
    """Links within each bucket of a partition sorted by bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            fps, ids = rows[:, 2].copy().view(np.uint64), rows[:, 3]
            starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            sizes = np.diff(np.append(starts, len(rows)))
            a, b = [ids[:0]], [ids[:0]]
            behind = np.repeat(np.where(sizes <= _SHORT_RUN, sizes, 0), sizes) - (np.arange(len(rows)) - np.repeat(starts, sizes))
            for lag in range(1, _SHORT_RUN):  # short buckets all at once: each row with the one ``lag`` further on
                at = np.flatnonzero(behind > lag)
                at = at[np.bitwise_count(fps[at] ^ fps[at + lag]) <= radius]
                a.append(ids[at])
                b.append(ids[at + lag])
            for start, size in zip(starts[sizes > _SHORT_RUN], sizes[sizes > _SHORT_RUN]):
                x, y = link_tile(fps[start:start + size], ids[start:start + size], radius)
                a.append(x)
                b.append(y)
            a, b = np.concatenate(a), np.concatenate(b)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            cut = new[-1] + 1 if len(new) else 0  # the last bucket may go on in the next batch
            rest = rows[cut:]
            if cut:
                yield from links(rows[:cut])
        if len(rest):
            yield from links(rest)

    return link


def near_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` between the ids of ``(fp, id)`` rows with distinct fingerprints within the radius."""
    agreeing = agreeing_blocks(distinct.count(), radius)
    rows = distinct.select("fp", "id", F.explode(bucket_keys(F.col("fp"), radius, agreeing)).alias("bucket"))
    large = stored(rows.groupBy("bucket").count().where(F.col("count") > tile)
                   .select("bucket", F.ceil(F.col("count") / tile).cast("int").alias("tiles")), "large-buckets")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    dealt = (rows.join(large, "bucket", "left").select("*", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
             .select("bucket", (F.least("own", "other") * (1 << 31) + F.greatest("own", "other")).alias("pair"), "fp", "id"))
    return (dealt.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
            .mapInArrow(_link_buckets(radius), "a long, b long"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    The id is a whole number.
    """
    prints = stored(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min(F.col(id_col).cast("long")).alias("id")), "distinct-fingerprints")
    components = connected_components(near_links(distinct.where("id IS NOT NULL"), radius))
    classes = stored(distinct.join(components, F.col("id") == F.col("node"), "left")
                     .select("fp", F.coalesce("component", "id").alias("component_id")), "fingerprint-classes")
    return prints.join(classes, "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
