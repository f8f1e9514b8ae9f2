"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cartwheel.llm import phrase_mining


def plain_collocations(rows, support, top):
    """Group, rank, phrase, its count, those of the parts and of all words, and the score."""
    counts, totals = Counter(), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            for size in range(1, 6):
                counts.update((group, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for (group, *words), a in counts.items():
        if len(words) < 2 or a < support:
            continue
        inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(g == group and len(longer) > len(words) and n >= max(a, support) and inside(longer) for (g, *longer), n in counts.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(group, *words[:k])], counts[(group, *words[k:])]
            cuts.append((1000 * a * totals[group] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((group, -score, -a, " ".join(words).encode(), left, right))
    result, rank = [], Counter()
    for group, score, a, phrase, left, right in sorted(found):
        rank[group] += 1
        if rank[group] <= top:
            result.append((group, rank[group], phrase.decode(), -a, left, right, totals[group], -score))
    return result


@pytest.mark.parametrize("shards,partitions", [(16, 5), (3, 7), (1, 1)])
def test_collocations_equal_a_plain_count(spark, shards, partitions):
    rng = random.Random(shards)
    # Made-up texts of few words, with every kind of blank and mark and words beyond eight bytes.
    words = ["a", "b", "New", "YORK", "new york", "unbelievable", "unbelievably", "é", "É", "日本語の文", "a\x1cb", "x y", "of", "the"]
    between = [" "] * 12 + ["\t", "  ", ". ", ", ", "\n", "\x0b", "; ", " "]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(between) for _ in range(rng.randrange(40)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, "..!"), ("de", "a a a a a a"), ("fr", "in the long run " * 40)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(partitions)
    for support, top in ((4, 2000), (9, 7)):
        got = phrase_mining.collocations(docs, "lang", support=support, top=top, shards=shards)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, support, top))


def test_without_texts(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "lang string, text string"), "lang").count() == 0


def test_scores_beyond_64_bits(spark):
    a, left, right, n = 2 * 10**12 + 1, 3 * 10**12 + 7, 4 * 10**12 + 9, 10**14 + 3
    counts = [("en", "", 0, n), ("en", "a", 1, left), ("en", "b", 1, right), ("en", "a b", 2, a)]
    row, = phrase_mining.strongest_phrases(spark.createDataFrame(counts, "group string, phrase string, words int, n long")).collect()
    assert tuple(row) == ("en", 1, "a b", a, left, right, n, 1000 * a * n // (left * right))
