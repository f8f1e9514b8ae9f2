"""Building blocks checked against brute force on small inputs built here."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartwheel.operators.catalog import served_list_audit
from cartwheel.operators.ranking import dense_index, global_row_number


def _vectors(rng, n, dim=3, levels=3):
    return [[float(rng.randrange(levels)) for _ in range(dim)] for _ in range(n)]


def test_global_row_number_and_dense_index(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(50), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, key string").repartition(7)
    got = global_row_number(df, [F.col("n").desc(), F.col("key")], "pos", num_partitions=5)
    want = {key: pos for pos, (_, key) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), start=1)}
    assert {r["key"]: r["pos"] for r in got.collect()} == want
    ids = spark.createDataFrame([(f"id{i % 37}",) for i in range(200)] + [(None,)], "id string")
    idx = {r["id"]: r["idx"] for r in dense_index(ids, "id").collect()}
    assert sorted(idx, key=idx.get) == sorted(idx) and sorted(idx.values()) == list(range(37))


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if not n.startswith(".") and not n.startswith("_"):
                full = os.path.join(root, n)
                out[os.path.relpath(full, path)] = open(full, "rb").read()
    return out


def versions(folder):
    return sorted(name for name in os.listdir(folder) if name.startswith("v-"))


SERVED = "id string, score bigint, goods_code string, create_time bigint"


def test_served_list_audit_names_exactly_the_blocked_codes(spark):
    lists = spark.createDataFrame(
        [("clean", "000000011;000000012"), ("blocked", "000000011;000000013;000000013"), ("prefix", "0000000131"),
         ("gift", "000000014"), ("empty", None)], "id string, goods_codes string")
    goods = spark.createDataFrame(
        [("000000011", 0, 0), ("000000012", None, None), ("000000013", 1, 0), ("000000013", 0, 0), ("000000014", 0, 1), (None, 1, 1)],
        "goods_code string, is_test int, is_gift int")
    found = served_list_audit(lists, goods).collect()
    assert sorted(map(tuple, found)) == [("blocked", "000000013"), ("gift", "000000014")]
