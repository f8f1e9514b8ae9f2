"""Periodic runs against a plain search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cartwheel.llm import periodic_runs


def plain_runs(words) -> list[tuple[int, int, int]]:
    """Start, length and period of every run."""
    smallest, n = {}, len(words)
    for period in range(n // 4, 0, -1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                smallest[start, end + period] = period
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def made_up_texts(rng: random.Random, n_texts: int) -> list[np.ndarray]:
    """Few different words, half of the texts periodic from some place on."""
    texts = []
    for _ in range(n_texts):
        n, kinds = rng.choice([0, 1, 5, 6, 7, 8, 12, 30, 80, 200]), rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            first = rng.randrange(n)
            period = 1 + rng.randrange(n - first)
            words = words[:first] + [words[first + i % period] for i in range(n - first)]
        texts.append(np.array(words, np.int64))
    return texts


@pytest.mark.parametrize("grid_points", [1, 50, 1 << 20])
def test_runs_equal_a_plain_search(monkeypatch, grid_points):
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", grid_points)
    rng = random.Random(grid_points)
    for _ in range(150):
        texts = made_up_texts(rng, rng.randrange(1, 8))
        found = [[] for _ in texts]
        for text, *run in zip(*(x.tolist() for x in periodic_runs.find_runs(texts))):
            found[text].append(tuple(run))
        assert found == [plain_runs(t.tolist()) for t in texts]


def test_common_extensions():
    rng = np.random.default_rng(5)
    text = np.concatenate([np.tile(rng.integers(0, 3, 37), 20), rng.integers(0, 2, 400)])
    a, b = rng.integers(0, len(text), (2, 3000))
    a, b = a[a != b], b[a != b]
    common = lambda i, j: next((k for k in range(len(text)) if max(i, j) + k == len(text) or text[i + k] != text[j + k]), None)
    assert periodic_runs.CommonExtension(text)(a, b).tolist() == [common(i, j) for i, j in zip(a.tolist(), b.tolist())]


def test_odd_rows(spark):
    long = "one two three " * 30_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\x0b ", "x"), (4, "a b c\x1cd a", "x"), (None, "so so so so so so", "x"),
            (6, "go  so\nso so so\tso so", "x"), (6, "go so so so so so so", "x"), (7, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a b c\x1cd a"), (None, [(0, 6, 1)], "so"),
        (6, [(1, 6, 1)], "go so"), (6, [(1, 6, 1)], "go so"), (7, [(0, 90_000, 3)], "one two three")], key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_summaries(spark):
    # Two runs of five repeats each: the earlier one is named.
    text = "x " + "a b " * 5 + "y " + "c d e " * 5
    docs = spark.createDataFrame([("k", text), ("none", "a b c")], "name string, body string")
    rows = {r["name"]: r for r in periodic_runs.run_summaries(docs, "name", "body").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows["k"]) == ("k", 2, 1, 10, 2, 5000, digest("1,10,2\n12,15,3\n"), digest("x a b y c d e"))
    assert tuple(rows["none"]) == ("none", 0, None, None, None, None, digest(""), digest("a b c"))
