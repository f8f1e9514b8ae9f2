"""Hand-computed cases for the semantic rules, on small inputs built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.name_uuid import uuid3_plain, uuid5
from cartwheel.functions.parse import parse_double, parse_int
from cartwheel.operators import baskets as FB
from cartwheel.operators import behaviour as B
from cartwheel.operators import catalog as C
from cartwheel.operators import trajectory as H

AS_OF = dt.date(2026, 7, 29)


def day(age: int) -> dt.date:
    return AS_OF - dt.timedelta(days=age)


def test_recency_weights(spark):
    ages = [0, 1, 9, 30, 45, 60, 81, 89, 90]
    daily = spark.createDataFrame([("u", "p", day(a), 1) for a in ages], "user_id string, product_id string, dt date, score bigint")
    got = {r["age"]: r["weight"] for r in B.recency_weighted_scores(daily, AS_OF, 90).collect()}
    assert got == {0: 1.0, 1: 0.99, 9: 0.99, 30: 0.88, 45: 0.75, 60: 0.55, 81: 0.18, 89: 0.02}


def test_decayed_ratings_goldens(spark):
    rows = [("u1", "p1", 0, 5), ("u1", "p1", 45, 1), ("u1", "p2", 1, 2), ("u1", "p2", 90, 9),
            ("u1", "p3", 89, 4), ("u2", "p1", 0, 5), ("u2", "p1", 30, 5)]
    daily = spark.createDataFrame([(u, p, day(a), s) for u, p, a, s in rows],
                                  "user_id string, product_id string, dt date, score bigint")
    active = {(r["user_id"], r["product_id"]): r["score"] for r in B.decayed_ratings(daily, AS_OF).collect()}
    assert active == {("u1", "p1"): 3.29, ("u1", "p2"): 2.0, ("u1", "p3"): 4.0}
    everyone = {(r["user_id"], r["product_id"]): r["score"] for r in B.decayed_ratings(daily, AS_OF, active_only=False).collect()}
    assert everyone[("u2", "p1")] == 5.0


def test_scores_by_action_type(spark):
    # Made-up log rows covering every action type, NULLs and orphans.
    actions = spark.createDataFrame([
        ("a0", "u1", 0, "o1", dt.date(2026, 7, 1)), ("a1", "u1", 1, "g1", dt.date(2026, 7, 1)),
        ("a2", "u1", 2, "g1", dt.date(2026, 7, 1)), ("a3", "u1", 3, "g1", dt.date(2026, 7, 1)),
        ("a4", "u1", 4, "g1", dt.date(2026, 7, 1)), ("a5", "u1", 5, "g1", dt.date(2026, 7, 1)),
        ("a6", "u1", 6, "g1", dt.date(2026, 7, 1)), ("a7", "u1", 7, "g1", dt.date(2026, 7, 1)),
        ("a8", "u1", None, "g1", dt.date(2026, 7, 1)), ("a9", None, 1, "g1", dt.date(2026, 7, 1)),
        ("b1", "", 1, "g1", dt.date(2026, 7, 1)), ("b2", "u1", 1, "orphan", dt.date(2026, 7, 1)),
        ("b3", "u1", 1, "g2", dt.date(2026, 7, 1)), ("b4", "u1", 1, " g1", dt.date(2026, 7, 1)),
    ], "action_id string, user_id string, action_type int, item_id string, dt date")
    lines = spark.createDataFrame([("l1", "g1", "o1", 3), ("l2", "g1", "o1", 0), ("l3", "g2", "o1", 1)],
                                  "line_id string, goods_id string, order_id string, quantity int")
    goods = spark.createDataFrame([("g1", "p1", 0, 0), ("g2", "p2", 1, 0)],
                                  "goods_id string, product_id string, is_gift int, is_test int")
    got = sorted((r["user_id"], r["product_id"], r["score"]) for r in B.scored_interactions(actions, lines, goods).collect())
    want = sorted([("u1", "p1", 5), ("u1", "p1", 5), ("u1", "p1", 1), ("u1", "p1", 2), ("u1", "p1", 3),
                   ("u1", "p1", 4), ("u1", "p1", 5), ("u1", "p1", 0), ("", "p1", 1)])
    assert got == want


def test_text_parsing(spark):
    df = spark.createDataFrame([(" 1",), ("",), ("N/A",), ("0.00",), ("12.5",), (None,), ("\t0 ",), ("1e3",)], "v string")
    got = [(r[0], r[1]) for r in df.select(parse_int(F.col("v")), parse_double(F.col("v"))).collect()]
    assert got == [(1, 1.0), (None, None), (None, None), (None, 0.0), (None, 12.5), (None, None), (0, 0.0), (None, 1000.0)]


def test_name_uuids(spark):
    row = spark.range(1).select(uuid3_plain(F.lit("u1@11")).alias("v3"), uuid5(F.lit("u1@11")).alias("v5")).first()
    assert row["v3"] == "ae94bb96-1d89-30cc-bcec-70a152b6c458"
    assert row["v5"] == "bd47f0a4-1641-5e19-adb6-ce55547ea503"


def test_sold_out_expansion(spark):
    stock = spark.createDataFrame([("11", "unit1", 0), ("22", "unit3", 0), ("33", "Unit1 ", 0), ("44", "unit9", 0),
                                   ("55", "unit2", -1), ("66", "unit2", None), ("11", "unit1", 5)],
                                  "goods_code string, business_unit string, units_left int")
    got = sorted((r[0], r[1]) for r in C.sold_out_listings(stock).collect())
    assert got == [("11", t) for t in (11, 12, 13, 14)] + [("22", t) for t in (31, 32, 33, 34)]


def test_identity_resolution(spark):
    # Made-up identities: blank, tab-only and missing accounts.
    users = spark.createDataFrame([("1", "d1", "acc"), ("2", "d2", " \t"), ("3", None, None), ("4", "d4", ""),
                                   ("5", "\t", None), ("1", "d9", "acc")], "user_id string, device_id string, account_id string")
    got = sorted(tuple(r) for r in C.resolve_identity(users).collect())
    assert got == [("1", "acc", ""), ("2", "", "d2"), ("3", "", ""), ("4", "", "d4"), ("5", "", "")]


def test_five_order_baskets(spark):
    orders = {"o1": "ABCE", "o2": "ABC", "o3": "ABEF", "o4": "AE", "o5": "F"}
    baskets = spark.createDataFrame([(o, p, dt.date(2026, 7, 1)) for o, ps in orders.items() for p in ps],
                                    "order_id string, product_id string, dt date")
    rules = FB.association_rules(baskets)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rules.collect()}
    assert len(got) == 18
    assert got[("A", "B")] == (0.6, 0.75, 1.25)
    assert sum(1 for v in got.values() if v[2] > 1) == 10
    for (a, b), (s, c, lift) in got.items():
        assert got[(b, a)][0] == s and math.isclose(got[(b, a)][2], lift) and c <= 1
    pairs = FB.pair_counts(baskets)
    assert sum(r["n_ab"] for r in pairs.collect()) == 6 + 3 + 6 + 1
    listings = spark.createDataFrame([(p, p, 11) for p in "ABCEF"], "product_id string, goods_code string, platform_type int")
    no_stock = spark.createDataFrame([], "goods_code string, platform_type int")
    lists = FB.also_bought_lists(FB.goods_rules(rules, listings), no_stock, 1)
    assert {r["goods_code"]: r["goods_codes"] for r in lists.collect()} == {
        "A": "B:0.6", "B": "A:0.6", "C": "A:0.4", "E": "A:0.6"}


def test_lift_exactly_one(spark):
    baskets = spark.createDataFrame([("o1", "A", dt.date(2026, 7, 1)), ("o1", "B", dt.date(2026, 7, 1))],
                                    "order_id string, product_id string, dt date")
    rules = FB.association_rules(baskets)
    assert FB.top_rules(rules, 1.0).count() == 0
    listings = spark.createDataFrame([("A", "A", 11), ("B", "B", 11)], "product_id string, goods_code string, platform_type int")
    no_stock = spark.createDataFrame([], "goods_code string, platform_type int")
    assert FB.also_bought_lists(FB.goods_rules(rules, listings), no_stock, 1).count() == 2


def test_haversine_steps(spark):
    steps = [0.004, 0.005, 0.1, 1.0]
    # One two-point trajectory per latitude step.
    traj = spark.createDataFrame(
        [("u%d" % i, 1, dt.datetime(2026, 7, 1), 30.0, 114.0) for i in range(4)]
        + [("u%d" % i, 2, dt.datetime(2026, 7, 1, 0, 1), 30.0 + s, 114.0) for i, s in enumerate(steps)],
        "user_id string, seq int, ts timestamp, lat double, lng double")
    got = {r["user_id"]: r["km"] for r in H.hop_distances(traj).where("seq = 2").collect()}
    assert got == {"u0": 0, "u1": 1, "u2": 11, "u3": 111}


def test_stationary_and_stay_points(spark):
    towers = spark.createDataFrame([("X", 30.0, 114.0), ("Y", 30.1, 114.0)], "cell_id string, lat double, lng double")
    pings = spark.createDataFrame([("h", dt.datetime(2026, 7, 1, 0, i), c) for i, c in enumerate("XXXYY")]
                                  + [("2", dt.datetime(2026, 7, 1), "X"), ("h2", dt.datetime(2026, 7, 1), "X"),
                                     ("h2", dt.datetime(2026, 7, 2), "Z")],
                                  "user_id string, ts timestamp, cell_id string")
    hops = H.hop_distances(H.trajectories(pings, towers))
    st = H.stationary_users(hops).collect()
    assert [(r["user_id"], r["n_points"], r["n_still"]) for r in st] == [("h", 5, 4)]
    assert sorted((r["lat"], r["lng"]) for r in H.stay_points(hops, H.stationary_users(hops)).collect()) == [(30.0, 114.0), (30.1, 114.0)]


def test_strict_listings_refuse_unmapped_platforms(spark):
    goods = spark.createDataFrame([("g1", "p1", "1", "c1", 0, 5.0, 1, 0, 0), ("g2", "p1", "2", "c1", 0, 5.0, 1, 0, 0)],
                                  "goods_id string, product_id string, platform_id string, goods_code string, sale_type int, "
                                  "price double, marketable int, is_gift int, is_test int")
    platforms = spark.createDataFrame([("1", 11), ("2", 20)], "platform_id string, platform_type int")
    stock = spark.createDataFrame([], "goods_code string, business_unit string, units_left int")
    assert [r["goods_id"] for r in C.in_stock_listings(goods, platforms, stock).collect()] == ["g1"]
    with pytest.raises(ValueError):
        C.in_stock_listings(goods, platforms, stock, strict=True)


def test_support_text_reads_back(spark):
    from decimal import Decimal

    values = [1 / 3000, 0.6, 1 / 3, 2 / 30000, 0.1 + 0.2, 1e-5, 3 / 7, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(FB.shortest_decimal(F.col("v"))).collect()]
    for v, text in zip(values, texts):
        assert "e" not in text.lower() and float(text) == v
        assert Decimal(text) == Decimal(repr(v))
