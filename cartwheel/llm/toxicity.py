"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits standing for letters become plain Latin letters, everything between
words becomes one blank.  Since "1" is written for "i" and for "l", these two count
as one letter in texts, lexicon entries and exception phrases.  An Aho-Corasick
automaton then finds every lexicon
entry in one pass over the whole text.  Entries are whole words or word
beginnings with a weight; a hit inside an exception phrase does not count.  The
summed weight is divided by a slowly growing function of the word count.

The lexicon is learnt from labelled texts: the log-odds of a word (or word
beginning) between toxic and other texts, where the support is large enough.

Null and empty texts score 0.  Without usable labels the lexicon is empty and
every text scores 0.  Repeated rows are scored one by one; extra columns pass
through :func:`score_texts` unless they carry the name of a result column,
which then holds the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.storage import stored
from cartwheel.sources.tables import read_table

# Letters of other alphabets that look like Latin ones, and digits or signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ո": "n", "ս": "u", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ſ": "s",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOKALIKES | {"​": None, "‌": None, "‍": None, "­": None})
_BETWEEN_WORDS = re.compile(r"[\W_]+")

#: Harmless phrases that contain words otherwise used as insults.
EXCEPTION_PHRASES = ("trash can", "trash bin", "trash collection", "clown fish", "pond scum", "sore loser")

MIN_PREFIX, MAX_PREFIX = 4, 12
HALF_WEIGHT_WORDS = 500
PREDICT_FROM = 0.7


def fold(text: str | None) -> str:
    """The folded words of a text, each with a blank before and after it."""
    return f" {_BETWEEN_WORDS.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


def one_stroke(folded: str) -> str:
    """Folded text with "l" written as "i", the letter that "1" is folded to."""
    return folded.replace("l", "i")


def word_entries(folded: str) -> set[str]:
    """The lexicon entries that a folded text supports: whole words and word beginnings."""
    found = set()
    for word in set(folded.split()):
        if len(word) >= 3:
            found.add(f" {word} ")
            found.update(f" {word[:n]}" for n in range(MIN_PREFIX, min(len(word), MAX_PREFIX) + 1))
    return found


@dataclass
class ToxicityModel:
    """Entry weights, exception phrases and the normalised weight from which a text counts as toxic."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    cut: float = 1.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            # Of entries that become equal, the heaviest stays.
            for entry, weight in sorted(self.weights.items(), key=lambda x: x[1]):
                self._automaton.add_word(one_stroke(entry), (len(entry), weight))
            for phrase in self.exceptions:
                folded = one_stroke(fold(phrase))
                self._automaton.add_word(folded, (len(folded), None))
            self._automaton.make_automaton()
        return self._automaton

    def weight(self, text: str | None) -> float:
        """Summed entry weights outside exception phrases, normalised by length."""
        if not self.weights:
            return 0.0
        folded = one_stroke(fold(text))
        found = sorted(self.automaton().iter(folded), key=lambda match: (-match[0], match[1][1] is not None))
        # From the end on: an entry is excused when a phrase that ends no earlier starts no later.
        total, excused_from = 0.0, len(folded)
        for end, (length, weight) in found:
            start = end - length + 1
            if weight is None:
                excused_from = min(excused_from, start)
            elif start < excused_from:
                total += weight
        return total / math.log2(2 + folded.count(" ") / HALF_WEIGHT_WORDS)

    def score(self, text: str | None) -> float:
        """0 to 1; :data:`PREDICT_FROM` is reached exactly at the model's cut."""
        return 1.0 - (1.0 - PREDICT_FROM) ** (self.weight(text) / self.cut)


def choose_entries(counts: Iterable[tuple[str, int, int]], n_toxic: int, n_other: int,
                   min_weight: float = 3.0) -> dict[str, float]:
    """Lexicon from ``(entry, toxic texts, other texts)``.

    Of nested word beginnings, the longest that keeps nine tenths of the
    support wins; then entries that only repeat a shorter chosen one go.
    """
    counts = {entry: (a, b) for entry, a, b in counts}
    longer: dict[str, int] = {}
    for entry, (a, _) in counts.items():
        longer[entry[:-1]] = max(longer.get(entry[:-1], 0), a)
    chosen: dict[str, float] = {}
    for entry in sorted(counts, key=lambda e: (len(e), e)):
        a, b = counts[entry]
        weight = math.log((a + 0.5) / (n_toxic + 1)) - math.log((b + 0.5) / (n_other + 1))
        covered = any(entry[:n] in chosen for n in range(MIN_PREFIX + 1, len(entry)))
        if weight >= min_weight and longer.get(entry, 0) < 0.9 * a and not covered:
            chosen[entry] = weight
    return chosen


def best_cut(weights: np.ndarray, toxic: np.ndarray) -> float:
    """The normalised weight that separates toxic texts best (highest F1), half-way down to the next lower one."""
    order = np.argsort(-weights, kind="stable")
    w, hit = weights[order], np.cumsum(toxic[order])
    f1 = 2 * hit / (np.arange(1, len(w) + 1) + max(1, toxic.sum()))
    last = np.append(w[1:] != w[:-1], True) & (w > 0)  # a cut can't separate ties
    if not last.any():
        return 1.0
    at = int(np.argmax(np.where(last, f1, -1)))
    return float((w[at] + (w[at + 1] if at + 1 < len(w) else 0.0)) / 2)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(word_entries(one_stroke(fold(text))))
        entries = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.string()), pa.array([counts[1][e] for e in entries], pa.int64()),
             pa.array([counts[0][e] for e in entries], pa.int64())], ["entry", "toxic", "other"])


def learn_lexicon(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_texts: int = 20_000, max_entries: int = 20_000,
                  min_texts: int = 3, min_share: float = 0.01,
                  exceptions: Sequence[str] = EXCEPTION_PHRASES) -> ToxicityModel:
    """Learn entry weights and the cut from labelled texts.

    At most ``max_texts`` labelled ids are used, picked by a hash of the id, so
    the driver and the broadcast hold a bounded table at any corpus size.  An
    entry needs ``min_texts`` toxic texts and ``min_share`` of them all, which
    keeps out the words of a single text with many copies.  Ids with
    conflicting labels count as toxic.
    """
    picked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_texts))
    sample = stored(
        texts.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .join(F.broadcast(picked), "_id").select("text", "toxic"), "toxicity-sample")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ToxicityModel({}, exceptions)
    counts = (sample.mapInArrow(_count_entries, "entry string, toxic long, other long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where(F.col("toxic") >= max(min_texts, min_share * size[1]))
              .where(F.col("toxic") / size[1] > 4 * F.col("other") / size[0])
              .orderBy(F.desc("toxic"), "entry").limit(max_entries))
    model = ToxicityModel(choose_entries(map(tuple, counts.collect()), size[1], size[0]), exceptions)
    weighed = sample.mapInArrow(_weigher(model), "weight double, toxic int").toPandas()
    model.cut = best_cut(weighed["weight"].to_numpy(), weighed["toxic"].to_numpy())
    return model


def _weigher(model: ToxicityModel):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = pa.array([model.weight(x) for x in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([weights, batch["toxic"]], ["weight", "toxic"])

    return weigh


def score_texts(df: DataFrame, model: ToxicityModel, text_col: str = "text", keep: Sequence[str] | None = None,
                score_name: str = "score", predicted_name: str = "predicted") -> DataFrame:
    """Add the score and the prediction (1 from :data:`PREDICT_FROM` on); ``keep`` names the columns to carry."""
    carried = [c for c in (df.columns if keep is None else keep) if c not in (score_name, predicted_name)]
    if text_col not in carried:
        df = df.select(*carried, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(x) for x in batch[text_col].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carried), pa.array(scores, pa.float64()),
                 pa.array([int(s >= PREDICT_FROM) for s in scores], pa.int32())],
                [*carried, score_name, predicted_name])

    schema = T.StructType([*(df.schema[c] for c in carried), T.StructField(score_name, T.DoubleType()),
                           T.StructField(predicted_name, T.IntegerType())])
    return df.mapInArrow(score, schema)


def held_out(id_col: str = "doc_id"):
    """True for the third of all ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def corpus_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """The lexicon learnt from the labelled documents that are not held out."""
    return learn_lexicon(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every whole document; the lexicon is learnt from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = corpus_model(spark, tables_dir, docs)
    scored = score_texts(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
