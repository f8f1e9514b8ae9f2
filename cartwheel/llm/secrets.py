"""Secrets in texts, with DataFrame functions only.

Three patterns find what has a known form: values assigned to names such as
``password`` or ``token``, access key ids and long hexadecimal strings.  Two
character Markov models add what has no known form.  One describes random
strings, the other ordinary words and identifiers; a long token is reported when
its transitions are likelier under the first by a wide enough margin, as the
mean log-likelihood ratio.  Where a whole token is not random enough, its
stretches between signs are tried, so a key is found behind a name or a path too.

The models are learnt from labelled tokens; :func:`labelled_tokens` takes them
from the texts themselves: what the patterns find is random, all other tokens
are ordinary.

Positions count code points, ends are exclusive.  A null text counts as empty
and has no spans.  Repeated rows are scanned one by one; extra columns pass
through :func:`scan_texts` unless they carry the name ``spans`` or ``_scanned``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import read_table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{%d,}"
#: What a token's signs stand between, and a sign.
PART, SIGN = r"[A-Za-z0-9]+", r"[+/_=-]"
#: At least 2,000 characters, up to a place that no secret crosses: behind a sign that none holds, or a blank away from ":" and "=".
PART_OF_TEXT = r"""(?s).{2000,}?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[^:=\x20])\x20(?=[^:=\x20]))|.+"""
PIECE = "struct<start:int,end:int,value:string>"
SHORTEST_TOKEN, SHORTEST_SAMPLE = 18, 8
CODES = 128
#: Mean log-likelihood ratio from which a token counts as random.
REPORT_FROM = 1.6


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of every pair of neighbouring characters, as text; and the mean ratio to report from."""

    ratios: str
    threshold: float = REPORT_FROM

    def steps(self, token: Column) -> Column:
        """Log-likelihood ratio of each of a token's transitions."""
        ratios = F.split(F.lit(self.ratios), ",").cast("array<double>")
        codes = _codes(token)
        return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                          lambda a, b: F.get(ratios, a * CODES + b))

    def mean_ratio(self, token: Column) -> Column:
        """Mean log-likelihood ratio of a token's transitions."""
        return _sum(self.steps(token)) / (F.length(token) - 1)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def _codes(token: Column) -> Column:
    """The ASCII codes of a token's characters."""
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.ascii(c))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _located(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Spans of a pattern's leftmost, non-overlapping matches, each with the match's ``group`` as ``value``.

    Splitting the text by the pattern gives what lies between the matches; the
    lengths of both, summed up, are the positions.
    """
    found = _matches(text, pattern)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, _matches(text, pattern, group))
    parts = parts.cast("array<struct<gap:string,match:string,value:string>>")
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(none)


def _without_values(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and kind."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_located(text, ASSIGNED, "assign", 2), lambda s: F.length(s["value"]) >= ASSIGNED_VALUE_LENGTH)
    return F.array_sort(_without_values(
        F.concat(assigned, _located(text, ACCESS_KEY, "access"), _located(text, HEXADECIMAL, "hex"))))


def _uncovered(token: Column, known: Column) -> Column:
    """What the ``known`` spans, sorted by start, leave of a token, where it is long enough."""
    touching = F.filter(known, lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"]))
    start = F.struct(token["start"].alias("at"), F.array().cast(f"array<{PIECE}>").alias("pieces"))

    def with_piece(state: Column, end: Column) -> Column:
        value = F.substring(token["value"], state["at"] - token["start"] + 1, end - state["at"])
        piece = F.struct(state["at"].alias("start"), end.alias("end"), value.alias("value"))
        return F.when(end - state["at"] >= SHORTEST_TOKEN, F.array_append(state["pieces"], piece)).otherwise(state["pieces"])

    return F.aggregate(touching, start, lambda state, k: F.struct(
        F.greatest(state["at"], k["end"]).alias("at"), with_piece(state, k["start"]).alias("pieces")),
        lambda state: with_piece(state, token["end"]))


def _random_stretches(piece: Column, model: RandomnessModel) -> Column:
    """Stretches of a piece, from the start of one part between signs to the end of another, that are random.

    With the threshold taken off every transition, a stretch is random when its
    sum is not negative.  At each part's end the best start far enough back is
    known from the running sums (``starts`` holds it and the few nearer ones), so
    one pass finds all.  A stretch found grows as long as that raises its sum.
    """
    surplus = F.transform(model.steps(piece["value"]), lambda x: x - model.threshold)
    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.array().cast("array<struct<sum:double,at:int>>").alias("starts"),
                     F.lit(None).cast("double").alias("top"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def advance(state: Column, part: Column) -> Column:
        """The running sums at the part's first and last character."""
        first = state["sum"] + _sum(F.slice(surplus, state["at"] + 1, part["start"] - state["at"]))
        last = first + _sum(F.slice(surplus, part["start"] + 1, part["end"] - part["start"] - 1))
        starts = F.array_append(state["starts"], F.struct(first.alias("sum"), part["start"].alias("at")))
        far = lambda s: part["end"] - s["at"] >= SHORTEST_TOKEN
        return F.struct(last.alias("sum"), F.array_min(F.filter(starts, far)).alias("best"),
                        F.filter(starts, lambda s: ~far(s)).alias("near"))

    def decide(state: Column, part: Column, now: Column) -> Column:
        found, best = state["found"], now["best"]
        grows = F.coalesce(now["sum"] > state["top"], F.lit(False))
        begins = F.coalesce(now["sum"] >= best["sum"], F.lit(False))
        span = lambda at: F.struct(at.alias("start"), part["end"].alias("end"))
        return F.struct(
            (part["end"] - 1).alias("at"), now["sum"].alias("sum"),
            F.when(grows | begins, F.slice(now["near"], 1, 0)).when(best.isNull(), now["near"])
            .otherwise(F.array_prepend(now["near"], best)).alias("starts"),
            F.when(grows | begins, now["sum"]).otherwise(state["top"]).alias("top"),
            F.when(grows, F.array_append(F.slice(found, F.lit(1), F.size(found) - 1), span(F.element_at(found, -1)["start"])))
            .when(begins, F.array_append(found, span(best["at"]))).otherwise(found).alias("found"))

    def step(state: Column, part: Column) -> Column:
        return F.element_at(F.transform(F.array(advance(state, part)), lambda now: decide(state, part, now)), 1)

    return F.aggregate(_located(piece["value"], PART, "random"), start, step, lambda state: F.transform(
        state["found"], lambda s: F.struct((piece["start"] + s["start"]).alias("start"), (piece["start"] + s["end"]).alias("end"))))


def random_spans(text: Column, known: Column, model: RandomnessModel) -> Column:
    """Spans of long random tokens, or of their random stretches, outside the ``known`` spans."""
    tokens = _located(F.coalesce(text, F.lit("")), TOKEN % SHORTEST_TOKEN, "random")
    pieces = F.flatten(F.transform(tokens, lambda s: _uncovered(s, known)))
    spans = F.flatten(F.transform(pieces, lambda p: F.when(
        model.mean_ratio(p["value"]) >= model.threshold, F.array(F.struct(p["start"].alias("start"), p["end"].alias("end"))))
        .when(p["value"].rlike(SIGN), _random_stretches(p, model)).otherwise(F.array().cast("array<struct<start:int,end:int>>"))))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")))


def labelled_tokens(df: DataFrame, text_col: str = "text", max_texts: int = 20_000, id_col: str = "doc_id") -> DataFrame:
    """``token, random`` from about ``max_texts`` texts at most, picked by a hash of id and text, however the rows are stored."""
    share = min(1.0, max_texts / max(1, df.count()))
    picked = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 31)) < int(share * (1 << 31))
    texts = df.where(picked).select(F.coalesce(text_col, F.lit("")).alias("text"))
    text, known = F.col("text"), "|".join((ASSIGNED, ACCESS_KEY, HEXADECIMAL))
    random = F.concat(_matches(text, ASSIGNED, 2), _matches(text, ACCESS_KEY), _matches(text, HEXADECIMAL))
    ordinary = _matches(F.regexp_replace(text, known, " "), TOKEN % SHORTEST_SAMPLE)
    labelled = F.array(F.struct(random.alias("tokens"), F.lit(True).alias("random")),
                       F.struct(ordinary.alias("tokens"), F.lit(False).alias("random")))
    return (texts.select(F.explode(labelled).alias("x")).select(F.explode("x.tokens").alias("token"), "x.random")
            .where(F.length("token") >= SHORTEST_SAMPLE))


def learn_randomness(tokens: DataFrame, threshold: float = REPORT_FROM) -> RandomnessModel:
    """Both Markov models from labelled tokens (``token, random``), as one table of log-likelihood ratios.

    Half of the random model is uniform over the characters of a token, so that
    alphabets absent from the samples count as random too.
    """
    codes = tokens.select("random", _codes(F.col("token")).alias("codes"))
    pairs = codes.select("random", F.explode(F.arrays_zip(
        F.slice("codes", F.lit(1), F.size("codes") - 1).alias("a"),
        F.slice("codes", F.lit(2), F.size("codes") - 1).alias("b"))).alias("pair"))
    counts = {True: {}, False: {}}
    for r in pairs.where("pair.a < 128 AND pair.b < 128").groupBy("random", "pair.a", "pair.b").count().collect():
        counts[r["random"]][r["a"], r["b"]] = r["count"]
    letters = [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]
    uniform = 1 / len(letters)
    ratios = [0.0] * CODES * CODES
    # How often each character follows any other; it stands in for transitions from rarely seen characters.
    follows = {}
    for label, pairs in counts.items():
        total = sum(pairs.values())
        follows[label] = {b: (sum(pairs.get((a, b), 0) for a in letters) + uniform) / (total + 1) for b in letters}
    for a in letters:
        seen = {label: sum(counts[label].get((a, b), 0) for b in letters) for label in counts}
        for b in letters:
            random, ordinary = ((counts[label].get((a, b), 0) + follows[label][b]) / (seen[label] + 1) for label in (True, False))
            ratios[a * CODES + b] = math.log((random + uniform) / 2) - math.log((ordinary + 0.01 * uniform) / 1.01)
    return RandomnessModel(",".join(f"{x:.4f}" for x in ratios), threshold)


def _secrets_of(part: Column, model: RandomnessModel) -> Column:
    """All spans of one part of a text, by start and kind."""
    return _bound(pattern_spans(part), lambda known: F.array_sort(F.concat(known, random_spans(part, known, model))))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def scan_texts(df: DataFrame, model: RandomnessModel, text_col: str = "text", clean_col: str | None = None) -> DataFrame:
    """Add ``spans``, all spans with ``start``, ``kind`` (its place in :data:`KINDS`) and ``end``, sorted.

    ``clean_col`` names a column for the text with its secrets replaced, as :func:`redact`
    gives it; it may be the text's own column.  Texts are scanned in parts that no secret
    crosses, so the time grows with a text's length and not with its square.
    """
    def scan(part: Column) -> Column:
        return _bound(_secrets_of(part, model), lambda spans: F.struct(
            F.length(part).alias("size"), spans.alias("spans"),
            *([redact(part, spans).alias("clean")] if clean_col else [])))

    def joined(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.array_append(at, F.element_at(at, -1) + part["size"]))
        moved = lambda part, at: F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end")))
        spans = F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), moved))
        return F.struct(spans.alias("spans"), *([F.array_join(parts["clean"], "").alias("clean")] if clean_col else []))

    parts = F.transform(_matches(F.coalesce(text_col, F.lit("")), PART_OF_TEXT), scan)
    scanned = df.withColumn("_scanned", _bound(parts, joined))
    added = {"spans": F.col("_scanned.spans")}
    if clean_col:
        added[clean_col] = F.when(F.col(text_col).isNotNull(), F.col("_scanned.clean"))
    return scanned.withColumns(added).drop("_scanned")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.when(s["start"] < state["at"], state["text"])
                        .otherwise(F.concat(state["text"], before, F.lit(mark))).alias("text"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate(spans, start, step, lambda state: F.concat(
        state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every whole document: counts by kind and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = scan_texts(docs, learn_randomness(labelled_tokens(docs)))
    of_kind = lambda n: F.filter("spans", lambda s: s["kind"] == n)
    return scanned.select(
        "doc_id", *(F.size(of_kind(n)).cast("long").alias(f"n_{KINDS[n]}") for n in range(3)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size(of_kind(3)).cast("long").alias("n_random"))
