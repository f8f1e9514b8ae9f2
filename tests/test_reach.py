"""Estimated reach against exact counts."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from itertools import combinations

import pytest

from cartwheel.operators.reach import audience_overlap, product_reach, reach_summaries
from cartwheel.plans import reports
from cartwheel.plans.behaviour import SCORED_INTERACTIONS_SQL
from tests.conftest import data_root
from tests.helpers import duckdb_over


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_reach_of_the_log(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    got = {(r["start_day"], r["end_day"], r["product_id"]): r["n_users"] for r in reports.run_product_reach(spark, tables).collect()}
    con, exact = duckdb_over(tables), {}
    for start, end in {key[:2] for key in got}:
        exact |= {(start, end, product): n for product, n in con.sql(
            f"SELECT product_id, COUNT(DISTINCT user_id) FROM ({SCORED_INTERACTIONS_SQL}) WHERE dt BETWEEN '{start}' AND '{end}' GROUP BY ALL").fetchall()}
    assert got.keys() == exact.keys() and len({key[0] for key in got}) == 4
    assert all(abs(got[key] - n) <= 0.1 * n for key, n in exact.items())


def test_users_of_several_days_count_once(spark):
    day = dt.date(2026, 7, 1)
    users = spark.range(60_000).selectExpr("CAST(id % 40000 AS STRING) AS user_id", "'p' AS product_id",
                                          "date_add(DATE '2026-07-01', CAST(id % 3 AS INT)) AS dt")
    empty = spark.createDataFrame([("", "q", day)], users.schema)
    summaries = reach_summaries(users.unionByName(empty))
    found = {r["product_id"]: r["n_users"] for r in product_reach(summaries, [(day, day + dt.timedelta(2))]).collect()}
    assert abs(found["p"] - 40_000) < 2_000 and found["q"] == 1
    assert summaries.selectExpr("max(length(users))").first()[0] < 5_000


def test_overlap_is_counted_without_moving_pairs(spark):
    # Made-up visits, some repeated, some without a user; one user touches everything.
    draw = random.Random(1)
    rows = [(f"u{draw.randrange(60)}", f"p{int(draw.random() ** 2 * 40)}") for _ in range(1500)]
    rows += [("all", f"p{n}") for n in range(40)] + [(None, "p1"), (None, "p2"), ("", "p1"), ("", "p2")]
    found = audience_overlap(spark.createDataFrame(rows, "user_id string, product_id string"), 4, 30)
    audience = {}
    for user, product in set(rows):
        audience.setdefault(product, []).append(user)
    want = []
    for a, b in combinations(sorted(audience), 2):
        n_a, n_b, both = len(audience[a]), len(audience[b]), len({*audience[a]} & {*audience[b]} - {None})
        if both >= 4 and 100 * both >= 30 * (n_a + n_b - both):
            want.append((a, b, n_a, n_b, both))
    assert want and sorted(map(tuple, found.collect())) == want
    # No exchange deals rows by both products of a pair.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\([axy]#\d+L?, [bxy]#", plan)
