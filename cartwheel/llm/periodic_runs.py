"""Stretches of words that repeat with a short period, found exactly in whole texts.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that fills it at least four times, has at least six words
and that no neighbouring word extends.

Every period is tried on a grid of its own, so coarse that its points thin out
like a harmonic series and yet every run holds one where three words equal those
a period later.  From there the run reaches as far as the text agrees with
itself a period further on, in both directions.  These common extensions come
from suffixes at sampled places only: the places form a difference cover, so any
two suffixes meet two samples after a few words, which are compared directly.
The sampled suffixes are sorted, and a sparse table of minima over the
agreement of neighbours in that order answers for any two of them.

Texts are searched many at a time, and only those with a matching grid point go
into the sort.  A task holds one group of texts; a text longer than the group
size is one by itself and takes some 150 bytes a word if it has matches.

Words are what lies between ASCII white space.  Null and empty texts have no
words, hence no runs.  Repeated rows and ids each get their own result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Places modulo 16 whose differences give every remainder.
MODULUS, COVER = 16, np.array([0, 1, 2, 5, 8])
#: Bytes of text and grid points looked at together.
GROUP_BYTES, GRID_POINTS = 8 << 20, 2 << 20


def _shifts() -> np.ndarray:
    """By two remainders: after how many words both places lie in the cover."""
    inside = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    ahead = np.lib.stride_tricks.sliding_window_view(inside, MODULUS)[:MODULUS]
    return (ahead[:, None] & ahead[None, :]).argmax(axis=2)


SHIFTS = _shifts()
#: The number of a sampled place within its stretch of MODULUS words.
PLACE_IN_COVER = np.searchsorted(COVER, np.arange(MODULUS))


class CommonExtension:
    """How far any two suffixes of a text agree; the text is an array of word numbers."""

    def __init__(self, text: np.ndarray):
        blocks = len(text) // MODULUS + 2
        # Beyond the end every place has a word of its own.
        beyond = text.max(initial=0) + 1 + np.arange((blocks + 1) * MODULUS - len(text))
        self.text = np.concatenate([text, beyond])
        self.places = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        levels = self._sort()
        self.rank = levels[-1]
        self.minima = self._minima(self._neighbours(levels))

    def _sort(self) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 16, 32, 64 ... words, until all differ."""
        bits = int(self.text.max()).bit_length()
        at_once, keys = max(1, 63 // bits), []
        for first in range(0, MODULUS, at_once):
            key = np.zeros(len(self.places), np.int64)
            for i in range(first, min(first + at_once, MODULUS)):
                key = key << bits | self.text[self.places + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(order), np.int32)
        rank[order] = np.cumsum(new)
        levels, step = [rank], len(COVER)
        while rank.max() < len(rank) - 1:
            following = np.zeros(len(rank), np.int64)
            following[:-step] = rank[step:]
            rank = np.unique(rank * np.int64(len(rank)) + following, return_inverse=True)[1].astype(np.int32)
            levels.append(rank)
            step *= 2
        return levels

    def _neighbours(self, levels: list[np.ndarray]) -> np.ndarray:
        """How many words neighbours in the sorted order have in common."""
        order = np.argsort(levels[-1])
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int32)
        for level in range(len(levels) - 2, -1, -1):
            same = levels[level][a] == levels[level][b]
            common += same * np.int32(MODULUS << level)
            a, b = a + same * (len(COVER) << level), b + same * (len(COVER) << level)
        return common + self._compared(self.places[a], self.places[b], np.full(len(a), MODULUS))

    @staticmethod
    def _minima(values: np.ndarray) -> np.ndarray:
        """Row ``k``, column ``i``: the least of ``values[i:i + 2**k]``."""
        table = [values]
        for k in range(len(values).bit_length() - 1):
            last, half = table[-1], 1 << k
            table.append(np.concatenate([np.minimum(last[:-half], last[half:]), last[-half:]]))
        return np.array(table)

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from two places on, looking at ``most`` at most."""
        same, going = np.zeros(len(a), np.int32), np.ones(len(a), bool)
        for i in range(int(most.max(initial=0))):
            going = going & (i < most) & (self.text[a + i] == self.text[b + i])
            same += going
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that agree from ``a`` and ``b`` on, for arrays of different places."""
        shift = SHIFTS[a % MODULUS, b % MODULUS]
        same = self._compared(a, b, shift)
        met = np.flatnonzero(same == shift)
        a, b = ((p[met] + shift[met]) for p in (a, b))
        a, b = (self.rank[p // MODULUS * len(COVER) + PLACE_IN_COVER[p % MODULUS]] for p in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        same[met] += np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])
        return same


def grid_matches(text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points whose three words equal those a period later, as places and periods.

    ``ends[q - 1]`` is where the texts end that are long enough for a run of period ``q``.
    """
    periods = np.arange(1, len(ends) + 1)
    steps = np.maximum(3, 2 * periods)
    points = np.maximum(0, -(-(ends - periods - 2) // steps))
    total = np.cumsum(points)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(total, total[first] - points[first] + GRID_POINTS, "right")))
        n = points[first:last]
        at = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * np.repeat(steps[first:last], n)
        period = np.repeat(periods[first:last], n)
        for i in range(3):
            same = text[at + i] == text[at + period + i]
            at, period = at[same], period[same]
        yield at, period
        first = last


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of every run, in that order; the texts are arrays of word numbers."""
    def joined(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts one after the other, each with a word of its own behind it, and where they start."""
        sizes = np.array([len(texts[i]) + 1 for i in numbers], np.int64)
        ends = np.cumsum(sizes)
        text = np.empty(int(sizes.sum()), np.int64)
        highest = max((int(texts[i].max(initial=0)) for i in numbers), default=0)
        for k, i in enumerate(numbers):
            text[ends[k] - sizes[k]:ends[k] - 1] = texts[i]
            text[ends[k] - 1] = highest + 1 + k
        return text, ends - sizes

    sizes = np.array([len(t) for t in texts], np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    longest_first = longest_first[:np.count_nonzero(sizes >= LEAST_WORDS)]
    nothing = (np.zeros(0, np.int64),) * 4
    if not len(longest_first):
        return nothing
    text, starts = joined(longest_first)
    periods = np.arange(1, max(1, sizes.max() // LEAST_REPEATS) + 1)
    long_enough = np.searchsorted(-sizes[longest_first], -np.maximum(LEAST_WORDS, LEAST_REPEATS * periods), "right")
    ends = np.append(starts, len(text))[long_enough]
    at, period = (np.concatenate(x) for x in zip(*grid_matches(text, ends)))
    if not len(at):
        return nothing
    # Only texts with a match go on.
    of = np.searchsorted(starts, at, "right") - 1
    matched, of_matched = np.unique(of, return_inverse=True)
    within = at - starts[of]
    text, starts = joined(longest_first[matched])
    at = starts[of_matched] + within
    size = len(text)
    end = at + period + CommonExtension(text)(at, at + period)
    start = at - CommonExtension(text[::-1])(size - at, size - at - period)
    enough = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A stretch found with several periods has the smallest.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[first], (end - start)[first], period[first]
    of = np.searchsorted(starts, start, "right") - 1
    number, start = longest_first[matched[of]], start - starts[of]
    order = np.lexsort((period, start, number))
    return number[order], start[order], length[order], period[order]


def _search(texts: list[bytes | None]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the words that repeat an earlier period of a run."""
    words = [(t or b"").split() for t in texts]
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in words], np.int64)
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
    of, start, length, period = find_runs(np.split(ids, np.cumsum(sizes)[:-1]))
    offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    for i in np.unique(of):
        own = slice(offsets[i], offsets[i + 1])
        change = np.zeros(sizes[i] + 1, np.int64)
        np.add.at(change, start[own] + period[own], 1)
        np.add.at(change, start[own] + length[own], -1)
        words[i] = [words[i][k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return pa.ListArray.from_arrays(offsets, runs), pa.array(map(b" ".join, words), pa.binary()).cast(pa.string())


def periodic_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``id_col``, its ``runs`` by start, then period, and the ``collapsed`` text.

    A run has ``start`` (word number from 0 on), ``length`` and ``period`` in
    words.  The collapsed text has each run's first period only, and one blank
    between words.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"].cast(pa.binary())
            ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + GROUP_BYTES, "right")) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].slice(first, last - first), *_search(texts.slice(first, last - first).to_pylist())],
                    ["_id", "runs", "collapsed"])
                first = last

    kind = df.schema[id_col].dataType.simpleString()
    found = df.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        search, f"_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("_id", id_col)


def run_summaries(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the earliest counts, then the one of the
    shorter period.  Without runs its four columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(df, id_col, text_col).withColumn("_best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"), (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
