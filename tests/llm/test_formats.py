"""Encoding, packing, vectors, secrets, archives and shards against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import archives, bpe, embedding_dedup, packing, secrets, sharding

TEXTS = [None, "", " ", "Hello  world \n\n x\t ", "I'll they've 'S", "<|endoftext|>a<|endoftext|> b", "naïve 日本語 😀 ½²",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab", "a　b\u0085c\x1cd", "word " * 9000, "unbroken" * 3000]


def documents(spark, texts, partitions=2):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(partitions)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


# --- encoding -----------------------------------------------------------------

def test_encoding_equals_the_library(spark, tokenizer):
    rng = random.Random(1)
    texts = TEXTS + ["".join(chr(rng.choice([rng.randrange(32, 128), rng.randrange(160, 0x3000)])) for _ in range(80)) for _ in range(200)]
    texts += ["".join(rng.choice("aeinrst  .\n'1") for _ in range(80)) for _ in range(200)]
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in bpe.encode_and_decode(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    digests = {r["doc_id"]: r for r in bpe.code_digests(documents(spark, texts)).collect()}
    assert digests[3]["ids_sha256"] == hashlib.sha256(",".join(map(str, got[3][0])).encode()).hexdigest()
    assert digests[0]["n_tokens"] == 0 and bpe.code_digests(documents(spark, [])).count() == 0


def test_compatible_pairs_are_those_that_encode_to_themselves():
    encoder = bpe.BytePairEncoder(bpe.vocabulary_text())
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3000, (2, 4000))
    joined = encoder.merge([encoder.bytes_of[x] + encoder.bytes_of[y] for x, y in zip(a.tolist(), b.tolist())])
    want = [tokens == [x, y] for tokens, x, y in zip(joined, a.tolist(), b.tolist())]
    assert encoder.compatible(a, b).tolist() == want and 0 < sum(want) < len(want)


def test_long_words_merge_alike():
    encoder = bpe.BytePairEncoder(bpe.vocabulary_text())
    words = [b"abab" * 90, b"thethe" * 70, b"", b"=" * 400, b"q"]
    assert encoder.merge(words) == list(map(encoder._merge_long, words))


def test_longest_matches_equal_a_plain_search():
    encoder = bpe.BytePairEncoder(bpe.vocabulary_text())
    words = [b"unbelievably", b"", "日本語 naïve".encode(), b"q" * 30, b" internationally", b"\xff\x00zzz"]
    want = []
    for word in words:
        tokens = []
        while word:
            size = next(n for n in range(len(word), 0, -1) if word[:n] in encoder.ids)
            tokens.append(encoder.ids[word[:size]])
            word = word[size:]
        want.append(tokens)
    tokens, sizes = encoder.longest_matches(words)
    assert [x.tolist() for x in np.split(tokens, np.cumsum(sizes)[:-1])] == want


# --- packing ------------------------------------------------------------------

def test_best_fill_is_the_best_subset():
    rng = random.Random(1)
    for _ in range(60):
        lengths = [rng.randrange(1, 30) for _ in range(8)]
        capacity = rng.randrange(1, 90)
        counts = {n: lengths.count(n) for n in lengths}
        chosen, free = packing.best_fill(counts, capacity)
        best = max(s for k in range(9) for c in combinations(lengths, k) if (s := sum(c)) <= capacity)
        assert capacity - free == best == sum(n * k for n, k in chosen.items())
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_holds_every_token_once(spark, tokenizer):
    texts = TEXTS + ["some words " * (i % 97) for i in range(500)]
    docs = documents(spark, texts)
    pieces = packing.pack_documents(docs).collect()
    of_doc, of_sequence = {}, {}
    for p in pieces:
        of_doc.setdefault(p["doc_id"], []).append(p)
        of_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(of_doc[i], key=lambda p: p["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert [x for p in own for x in p["ids"]] == ids and {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
    for own in of_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own).bit_count() == 1  # 2048 or a smaller power of two: no padding
    plan = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in packing.packing_plan(docs).collect()}
    assert plan == {(p["doc_id"], p["start"]): zlib.crc32(np.array(p["ids"], "<u4").tobytes()) for p in pieces}
    assert packing.pack_documents(docs.limit(0)).count() == 0


# --- vectors ------------------------------------------------------------------

def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(12, 16))
    vectors = [(centre[i % 12] + rng.normal(scale=0.25, size=16)).tolist() for i in range(700)]
    vectors[:40] = [vectors[0]] * 40
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    labels = [None if i % 50 == 7 else i % 2 for i in range(698)] + [0] * 10
    rows = [(i, v, label, 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in combinations(usable, 2) if labels[a] == labels[b] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] >= 0.93]
    group, counts = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    for _ in range(50):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, unit int").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in embedding_dedup.near_duplicate_vectors(df, cell_size=40).collect()}
    exact = sum(got[i] == (counts[i], group[i], group[i] == i) for i in got)
    assert len(got) == len(rows) and exact >= 0.98 * len(rows)
    assert all(got[i][0] <= counts[i] for i in got)
    assert sum(n for n, *_ in got.values()) >= 0.98 * 2 * len(links) > 0
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


# --- secrets ------------------------------------------------------------------

def test_secrets(spark):
    # All credentials here are made up.
    texts = [None, "", "é password = 'abc' TOKEN:\"abcdef12\" secret=token:abcdefgh", "AKIA" + "A1" * 8 + " AKIAshort",
             "x" + "0f" * 12 + "g " + "0f" * 11, "api_key=" + "0f" * 20, "the key is qX7vR2mK9pLw4TzB8nYc3HdJ here", "secret=abcdef " * 300]
    assign = re.compile(secrets.ASSIGNED, re.ASCII)
    ordinary = "some ordinary_identifier words configuration straightforward " * 50
    docs = documents(spark, texts + [ordinary] + [f"token={random.Random(i).randbytes(20).hex()}" for i in range(50)])
    model = secrets.learn_randomness(secrets.labelled_tokens(docs.where("doc_id <> 6")))  # not from the token to find
    got = {r["doc_id"]: r for r in secrets.scan_texts(docs, model).withColumn("list", secrets.listed(F.col("spans")))
           .withColumn("clean", secrets.redact(F.col("text"), F.col("spans"))).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [tuple(s) for s in got[i]["spans"] if s["kind"] < 3] == sorted(found)
    assert got[6]["list"] == "random:11:35" and got[6]["clean"] == "the key is [secret] here"
    assert got[8]["list"] == "" and got[8]["clean"] == ordinary and got[0]["clean"] is None
    assert got[5]["clean"] == "[secret]"


def test_secrets_joined_to_names_and_paths(spark):
    # All credentials here are made up.
    key, other, access = "qX7vR2mK9pLw4TzB8nYc3HdJ", "Zt5Gk/W8sVq1Mf+6RbXj2PyN", "AKIA" + "A1" * 8
    ordinary = "authorization configuration com/services/incoming some_ordinary_identifier images/thumbnail/large " * 50
    path, tail = "com/services/incoming/", "/images/thumbnail/large"
    texts = [f"authorization={key}", f"see {path}{key} é", f"é {key}{tail}", f"{path}{other}{tail}", f"{access}/{key}",
             f"{key}/{access}/{other}", f"{key}{tail * 3}/{path * 3}{other}", path + tail]
    docs = documents(spark, [ordinary] + [f"token={random.Random(i).randbytes(20).hex()}" for i in range(50)])
    model = secrets.learn_randomness(secrets.labelled_tokens(docs))
    got = {r["doc_id"]: r["clean"] for r in secrets.scan_texts(documents(spark, texts + [ordinary]), model).select(
        "doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    clean = ["authorization=[secret]", f"see {path}[secret] é", f"é [secret]{tail}", f"{path}[secret]{tail}", "[secret][secret]",
             "[secret][secret][secret]", f"[secret]{tail * 3}/{path * 3}[secret]", path + tail]
    assert [got[i] for i in range(len(texts))] == clean
    assert got[len(texts)] == ordinary


def test_secrets_of_long_texts(spark):
    # All credentials here are made up.
    rng = random.Random(5)
    bits = ["password = 'abc123'", "token :  abcdef12", "api_key=", " ", "  ", ": ", "=", "é\U0001f511", "\n", "words and more", "AKIA" + "B7" * 9,
            "0f" * 13, "com/services/incoming/", "qX7vR2mK9pLw4TzB8nYc3HdJ", "secret", '"', ", "]
    texts = ["".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(900)) for _ in range(4)] + ["x=" * 1500 + " secret=abcdefg"]
    model = secrets.learn_randomness(secrets.labelled_tokens(documents(spark, texts)))
    whole = documents(spark, texts).withColumn("known", secrets.pattern_spans(F.col("text")))
    whole = whole.withColumn("want", F.array_sort(F.concat("known", secrets.random_spans(F.col("text"), F.col("known"), model))))
    got = secrets.scan_texts(whole, model, clean_col="clean").withColumn("want_clean", secrets.redact(F.col("text"), F.col("want"))).collect()
    assert all(r["spans"] == r["want"] and r["clean"] == r["want_clean"] for r in got) and sum(len(r["spans"]) for r in got) > 500

    def seconds(size):
        text = documents(spark, ["password=abcdef1 some_identifier_of_a_program " * size])
        started = time.monotonic()
        assert secrets.scan_texts(text, model, clean_col="text").select(F.size("spans"), "text").first()[0] >= size
        return time.monotonic() - started

    seconds(100)
    assert seconds(12_000) < 5 * seconds(3_000)


# --- archives -----------------------------------------------------------------

def arc(version, pages):
    """A made-up ARC file."""
    extra = "" if version == 1 else "200 - - 0 f "
    about = f"{version} 0 test\n".encode()
    out = b"filedesc://f 0.0.0.0 20200101000000 text/plain " + f"{extra}{len(about)}\n".encode() + about + b"\n"
    for key, payload in pages:
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n{archives.KEY_HEADER}: {key}\r\n\r\n".encode() + payload
        out += f"http://a/{key} 1.2.3.4 20200102030405 text/html {extra}{len(block)}\n".encode() + block + b"\n"
    return bytearray(out)


def test_archives_round_trip(spark, scratch_dir):
    long, other = b"<p>\r\n\r\nWARC/1.1\r\n" + b"x" * 100, b"\n\n" + bytes(range(256))
    pages = {5: long, 2: long, 9: long, 3: b"short", 1: b"short", 7: b"", 8: other}
    files = [arc(1, list(pages.items())[:4]), arc(2, list(pages.items())[4:])]
    path = f"{scratch_dir}/warc"
    archives.arc_to_warc(spark.createDataFrame([(f,) for f in files], "content binary"), path, records_per_file=3)
    got = {r["key"]: r for r in archives.read_warc(spark, path).collect()}
    assert got.keys() == pages.keys()
    for key, payload in pages.items():
        first = 2 if payload == long and key != 2 else None
        r = got[key]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if first else "response", first)
        assert r["payload"] == (b"" if first else payload) and r["url"] == f"http://a/{key}"


def test_archives_without_keys(spark, scratch_dir):
    page = b"z" * 200
    file = bytes(arc(1, [(4, page), (6, page), (7, page)])).replace(b"X-Record-Key: 6", b"X-Rekord-Key: 6")
    path = f"{scratch_dir}/warc-without-keys"
    archives.arc_to_warc(spark.createDataFrame([(file,)], "content binary"), path)
    got = sorted((r["key"] or 0, r["record_type"], r["refers_to"]) for r in archives.read_warc(spark, path).collect())
    assert got == [(0, "response", None), (4, "response", None), (7, "revisit", 4)]


def test_damaged_archives_are_refused():
    good = bytes(arc(1, [(1, b"x")]))
    assert len(list(archives.arc_records(good))) == 1 and not list(archives.arc_records(b""))
    for bad in (good[:-10], good.replace(b"filedesc", b"other"), good.replace(b" text/html", b"")):
        with pytest.raises(ValueError):
            list(archives.arc_records(bad))


# --- shards -------------------------------------------------------------------

def test_shards(spark, scratch_dir):
    texts = [None, "", "é"] + ["same"] * 700 + ["y" * (i % 211) for i in range(2000)]
    rows = sharding.assign_shards(documents(spark, texts), f"{scratch_dir}/shard-map", shards=7).collect()
    own = {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        own.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in s) for s in own.values()]
    assert own.keys() == set(range(7)) and max(sizes) - min(sizes) <= 32
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in own.values())


def test_rebalancing_moves_little(spark, scratch_dir):
    rng = random.Random(1)
    sizes = {s: rng.randrange(50, 150) for s in range(1000)}
    before = sharding.balance(sizes, 10)
    grown = sharding.balance(sizes, 11, before)
    assert len(set(grown.values())) == 11
    assert sum(grown[s] != before[s] for s in sizes) <= 1.1 * sum(g == 10 for g in grown.values()) <= 110
    slot_map = sharding.SlotMap(spark, f"{scratch_dir}/versions")
    slot_map.save(before, 0)
    table = spark.createDataFrame(list(sizes.items()), "slot int, bytes long")
    now = {r["slot"]: r["shard"] for r in sharding.rebalance(spark, table, slot_map, 11, version=1).collect()}
    assert now == grown and {r["slot"]: r["shard"] for r in slot_map.load(0).collect()} == before
    assert sharding.assign_shards(documents(spark, []), f"{scratch_dir}/empty-map").count() == 0
