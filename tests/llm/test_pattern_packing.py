"""Packing by repeated patterns: every token in one place, no gaps, and hardly more sequences than tokens need."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import bpe, packing, pattern_packing
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_layout_places_every_document_once():
    rng = np.random.default_rng(1)
    for size, docs in ((8, 50), (64, 3000), (64, 1), (256, 40_000)):
        histogram = np.bincount(rng.integers(1, size + 1, docs), minlength=size + 1)
        filled, placed = defaultdict(list), np.zeros(size + 1, np.int64)
        for length, first, each, sequence, offset, last in pattern_packing.sequence_layout(histogram).tolist():
            assert first == placed[length]
            placed[length] += each * (last - sequence + 1)
            for s in range(sequence, last + 1):
                filled[s].append((offset, offset + each * length))
        assert placed.tolist() == histogram.tolist()
        for places in map(sorted, filled.values()):
            assert [start for start, _ in places] == [0, *(end for _, end in places[:-1])] and places[-1][1] <= size


def test_few_more_sequences_than_tokens_need():
    # Lengths as in a real corpus: most documents shorter than half a sequence.
    rng = np.random.default_rng(2)
    lengths = np.minimum(256, 1 + rng.gamma(2.0, 50.0, 200_000).astype(np.int64))
    histogram = np.bincount(lengths, minlength=257)
    sequences = pattern_packing.sequence_layout(histogram)[:, 5].max() + 1
    assert sequences <= 1.001 * lengths.sum() / 256


def test_packed_documents(spark, tokenizer):
    texts = [None, "", "one", "word " * 3000, "a b", "é 日本 " * 40, "x" * 500, "one", "tail " * 1023] + [f"number {i} " * (i % 90) for i in range(400)]
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length int, value int")
    rows = pattern_packing.pack_whole_documents(docs.repartition(5)).collect()
    digests = pattern_packing.pack_whole_documents(docs.repartition(3), digest=True)
    want = {i if i else None: ids_of(tokenizer, t, 2) for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"] <= 1024
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == want.keys()
    for doc, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(-(-len(want[doc]) // 1024)))
        assert [x for _, _, ids in found for x in ids] == want[doc]
        assert [start for _, start, _ in found] == np.cumsum([0, *(len(ids) for _, _, ids in found)])[:-1].tolist()
        assert all(len(ids) == 1024 for _, _, ids in found[1:])
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(places[-1]) <= 1024
    crc = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in digests.collect()}
    assert crc == {(r["doc_id"], r["piece"]): zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows}
    assert pattern_packing.pack_whole_documents(docs.limit(0)).count() == 0


def test_sequences_of_a_corpus(spark):
    rows = pattern_packing.run_whole_document_packing(spark, os.path.join(data_root(), "sf0.01"))
    tokens, sequences = rows.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert sequences <= 1.02 * tokens / 1024 + 1


def test_very_long_white_space(spark, tokenizer):
    # The compiled encoder gives up on this text.
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_000_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    for end, pack in ((1, packing.pack_documents), (2, pattern_packing.pack_whole_documents)):
        found = sorted((r["start"], r["ids"]) for r in pack(docs).collect())
        assert [x for _, ids in found for x in ids] == ids_of(tokenizer, text, end)
