"""Toxicity, exact and near copies and repeated lines against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from cartwheel.llm import exact_dedup, line_dedup, simhash_dedup, toxicity
from cartwheel.operators.components import connected_components
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, head string, score string"


def documents(spark, texts, partitions=3):
    """Rows with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "h", "s") for i, t in enumerate(texts, 1)], SCHEMA).repartition(partitions)


def lower(text):
    return (text or "").encode().lower()


# --- toxicity ----------------------------------------------------------------

def test_fold_undoes_disguises():
    assert toxicity.fold("An 1D10T, а \nfооl!") == " an idiot a fool "
    assert toxicity.fold(None) == "  "


def test_exceptions_and_length():
    model = toxicity.ToxicityModel({" trash ": 5.0, " idio": 5.0}, ["trash can"], cut=5.0)
    assert model.weight("the trash can") == 0
    assert model.weight("trash in the trash can") == pytest.approx(model.weight("tr4sh"), rel=0.01)
    assert model.weight("idiotic") > model.weight("idiotic " + "word " * 5000) > 0
    assert model.score("") == model.score(None) == 0
    assert model.score("idiots") == pytest.approx(toxicity.PREDICT_FROM, abs=0.01)


def test_one_written_for_l():
    model = toxicity.ToxicityModel({" clown ": 5.0, " loser ": 5.0, " worthl": 5.0, " idiot ": 5.0}, ["clown fish"], cut=5.0)
    for disguised, plain in (("c1own", "clown"), ("1oser", "loser"), ("worth1ess", "worthless"), ("1d1ot", "idiot")):
        assert model.score(disguised) == model.score(plain) >= toxicity.PREDICT_FROM - 0.01
    assert model.weight("c1own fish") == model.weight("clown f1sh") == 0


def test_disguise_of_learnt_words(spark):
    texts = [f"plain words {i} " + "blorgle" * (i % 4 == 0) for i in range(80)]
    docs = documents(spark, texts)
    model = toxicity.learn_lexicon(docs, spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int"))
    assert model.score("b1org1e") == model.score("blorgle") >= toxicity.PREDICT_FROM > model.score("plain words")


def test_toxicity_learns_and_keeps_columns(spark):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=30) + ["blorgface"] * (i % 4 == 0)) for i in range(400)]
    docs = documents(spark, [*texts, None, "", "blorgface " * 20_000])
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (1, 1), (2, None)],
                                   "doc_id long, toxic int")
    scored = toxicity.score_texts(docs, toxicity.learn_lexicon(docs, labels))
    assert scored.columns == ["doc_id", "text", "head", "score", "predicted"]
    got = {r["doc_id"]: (r["predicted"], r["score"]) for r in scored.collect()}
    assert all(got[i + 1][0] == (i % 4 == 0) for i in range(400))
    assert got[401] == got[402] == (0, 0.0) and got[403][0] == 1


def test_toxicity_matcher_equals_a_plain_search():
    # Made-up entries and phrases that overlap in every way.
    rng = random.Random(2)
    model = toxicity.ToxicityModel({" aba": 1.0, " ab ": 2.0, " b ": 4.0, " bab": 8.0}, exceptions=("ab b", "b ab a", "aba"))

    def plain(text):
        places = lambda part: [(i, i + len(part)) for i in range(len(text)) if text.startswith(part, i)]
        excused = [place for phrase in model.exceptions for place in places(toxicity.one_stroke(toxicity.fold(phrase)))]
        return sum(weight for entry, weight in model.weights.items() for start, end in places(entry)
                   if not any(a <= start and end <= b for a, b in excused))

    totals = []
    for _ in range(400):
        text = " ".join(rng.choice(["a", "b", "ab", "aba", "bab"]) for _ in range(rng.randrange(1, 12)))
        folded = toxicity.one_stroke(toxicity.fold(text))
        totals.append(plain(folded))
        norm = math.log2(2 + folded.count(" ") / toxicity.HALF_WEIGHT_WORDS)
        assert model.weight(text) * norm == pytest.approx(totals[-1])
    assert len(set(totals)) > 10


def test_toxicity_of_long_texts_full_of_hits():
    model = toxicity.ToxicityModel({" blorg": 1.0}, exceptions=("mild blorg",))
    start = time.process_time()
    assert model.weight("blorg mild blorg " * 300_000) > 0  # 5 MB, half of the hits excused
    assert time.process_time() - start < 60


def test_toxicity_without_labels(spark):
    docs = documents(spark, ["a b", None])
    model = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in toxicity.score_texts(docs, model).collect()} == {0.0}
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark):
    tables = os.path.join(data_root(), "sf0.1")
    scored = toxicity.run_toxicity_scores(spark, tables).where("held_out")
    rows = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("toxic IS NOT NULL").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


# --- exact copies -------------------------------------------------------------

@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(spark, keep, best):
    # One text holds over half the rows, so its run spans partitions.
    texts = ["same Text"] * 150 + ["SAME tEXT", None, "", "É", "é", "x" * 200_000, "X" * 200_000]
    texts += [f"the first twenty-four bytes are alike {i % 40}" for i in range(100)]
    docs = documents(spark, texts)
    groups = {}
    for i, t in enumerate(texts, 1):
        groups.setdefault(lower(t), []).append(i)
    want = {i: (best(g), len(g), i == best(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in exact_dedup.find_copies(docs, keep=keep).collect()}
    assert got == want
    kept = exact_dedup.drop_copies(docs, keep=keep)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(best(g) for g in groups.values())


def test_exact_copies_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (1, "b")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["text"]) for r in exact_dedup.drop_copies(docs).collect()) == [(1, "a"), (1, "b")]
    assert exact_dedup.find_copies(docs).where("kept").count() == 2
    assert exact_dedup.find_copies(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


# --- near copies --------------------------------------------------------------

def plain_fingerprint(text):
    words = [w for w in lower(text).replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_copies(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "a b c", "w " * 50_000]
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = "edited"
        texts.append(" ".join(words) if i % 3 else " ".join(rng.sample(base, 60)))
    docs = documents(spark, texts)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    group = smallest_reachable(prints, links)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


def test_near_links_across_tiles(spark):
    # Made-up fingerprints in one dense cloud, more than fit a tile.
    rng = random.Random(3)
    prints = {rng.getrandbits(64) & 0xFFF for _ in range(400)} | {rng.getrandbits(63) for _ in range(200)}
    rows = [(p, i) for i, p in enumerate(sorted(prints))]
    links = [(a, b) for (p, a), (q, b) in combinations(rows, 2) if (p ^ q).bit_count() <= 4]
    want = smallest_reachable(range(len(rows)), links)
    found = simhash_dedup.near_links(spark.createDataFrame(rows, "fp long, id long"), radius=4, tile=50)
    got = {r["node"]: r["component"] for r in connected_components(found).collect()}
    assert got == {i: g for i, g in want.items() if i in got} and len(got) == len({i for link in links for i in link})


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (1, 0), (1, 0)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# --- lines --------------------------------------------------------------------

def plain_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_one_edit_leaves_a_shared_end_and_variant():
    rng = random.Random(5)
    for _ in range(3000):
        a = rng.choices("abc", k=rng.randrange(5, 40))
        b, at = list(a), rng.randrange(len(a))
        b[at:at + 1] = rng.choices("abcd", k=rng.randrange(2))
        found = []
        keys = [line_dedup.end_keys(words) for words in (a, b)]
        for words, own, others in zip((a, b), keys, reversed(keys)):
            places = line_dedup.edited_places(len(words), sum(1 << i for i, k in enumerate(own) if k in others))
            found.append({tuple(v) for v, wanted in zip(line_dedup.variants(words), places) if wanted})
        assert found[0] & found[1]


def test_listed_documents_pass(spark):
    docs = spark.range(-5000, 5000).select(F.col("id").alias("doc"), F.lit("x").alias("text"))
    passed = {r["doc"] for r in line_dedup.likely_listed(docs, docs.where("doc % 7 = 0").select("doc")).collect()}
    listed = {i for i in range(-5000, 5000) if i % 7 == 0}
    assert listed <= passed and len(passed) < len(listed) + 100
    assert line_dedup.likely_listed(docs, docs.limit(0)).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(4)
    base = [" ".join(f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 9))) for _ in range(25)]
    texts = [None, "", "\n\n", "one Two three four five\none two three four\nfive one two three four"]
    for _ in range(60):
        lines = []
        for line in rng.choices(base, k=4):
            words = line.split()
            if rng.random() < 0.5:
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [f"x{rng.randrange(30)}"] * rng.randrange(2)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    places = [(i, n, line.lower().split()) for i, t in enumerate(texts, 1) for n, line in enumerate((t or "").split("\n"))]
    want = {i: [] for i in range(1, len(texts) + 1)}
    for at, (doc, n, words) in enumerate(places):
        for other, m, earlier in places[:at]:
            near = 1 if min(len(words), len(earlier)) >= 4 else 0
            if words and plain_edit_distance(words, earlier) <= near:
                want[doc].append((n, other, m))
                break
    docs = documents(spark, texts)
    found = line_dedup.repeated_lines(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    # A repeated near line may name its own first occurrence's partner, which can be later than the very earliest.
    assert {i: [d["line"] for d in r["dropped"]] for i, r in got.items()} == {i: [n for n, *_ in w] for i, w in want.items()}
    assert got[1]["n_lines"] == got[2]["n_lines"] == 1 and got[3]["n_lines"] == 3
    clean = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs, found).collect()}
    assert clean[4] == "one Two three four five"
    assert all((clean[i] or "").split("\n") == [
        line for n, line in enumerate((t or "").split("\n")) if n not in {x[0] for x in want[i]}] or not clean[i]
        for i, t in enumerate(texts, 1))
    assert line_dedup.repeated_lines(docs.where(F.lit(False))).count() == 0
