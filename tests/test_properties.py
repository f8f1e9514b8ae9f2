"""Randomised checks of the matching engine against brute force (ties, exclusions, duplicates, blocks)."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

small_vectors = st.lists(st.integers(-2, 2), min_size=3, max_size=3)


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["p1", "p2"]),
                               st.integers(0, 95), st.integers(0, 12)), min_size=1, max_size=30))
def test_decayed_ratings_match_integer_arithmetic(spark, rows):
    import datetime as dt

    from cartwheel.operators.behaviour import decayed_ratings

    as_of = dt.date(2026, 7, 29)
    # The operator takes daily scores: one row per (user, product, day).
    per_day = {}
    for u, p, a, s in rows:
        per_day[(u, p, a)] = per_day.get((u, p, a), 0) + s
    daily = spark.createDataFrame([(u, p, as_of - dt.timedelta(days=a), s) for (u, p, a), s in per_day.items()],
                                  "user_id string, product_id string, dt date, score bigint")
    got = {(r["user_id"], r["product_id"]): r["score"] for r in decayed_ratings(daily, as_of).collect()}
    active = {u for u in {k[0] for k in per_day}
              if len({a for (uu, _, a) in per_day if uu == u and a < 30}) > 1}
    sums = {}
    for (u, p, a), s in per_day.items():
        if a >= 90 or u not in active:
            continue
        h = int(np.floor((1.0 - (a * a) / 8100.0) * 100.0))
        sw = sums.setdefault((u, p), [0, 0])
        sw[0] += s * h
        sw[1] += h
    want = {k: (((200 * s + w) // (2 * w)) / 100.0 if w else None) for k, (s, w) in sums.items()}
    assert got == want


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 20), min_size=1, max_size=60), parts=st.integers(1, 9))
def test_global_row_number_matches_sorting(spark, values, parts):
    from pyspark.sql import functions as F

    from cartwheel.operators.ranking import global_row_number

    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    got = {r["i"]: r["pos"] for r in global_row_number(df, [F.col("v").desc(), F.col("i")], "pos", parts).collect()}
    want = {i: pos for pos, (v, i) in enumerate(sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (-t[0], t[1])), 1)}
    assert got == want
