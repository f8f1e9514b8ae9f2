"""Purchase sequences against a plain search, and the credit for a sale when times are missing."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import journeys
from cartwheel.operators.customers import purchase_attribution
from cartwheel.operators.journeys import ordered_funnel, purchase_days, purchase_sequences
from cartwheel.sources.tables import Tables
from tests.conftest import data_root

START = dt.date(2026, 4, 1)


def plain_sequences(purchases, gap=30) -> dict[str, tuple[int, int, float]]:
    days = defaultdict(list)
    for user, product, day in set(purchases):
        days[user].append((day, product))
    least = max(3, -(-len(days) // 10_000))

    def grown(ends):
        """Where each user can end each sequence with one more product."""
        longer = defaultdict(lambda: defaultdict(set))
        for sequence, users in ends.items():
            for user, own in users.items():
                for day, product in days[user]:
                    if any(1 <= (day - end).days <= gap for end in own):
                        longer[*sequence, product][user].add(day)
        return {s: u for s, u in longer.items() if len(u) >= least}

    ends = defaultdict(lambda: defaultdict(set))
    for user, own in days.items():
        for day, product in own:
            ends[product,][user].add(day)
    found = {}
    while ends:
        longer = grown({s: u for s, u in ends.items() if len(u) >= least})
        found |= {",".join(s): (len(s), len(u), round(len(u) / len(ends[s[:-1]]), 9)) for s, u in longer.items()}
        ends = longer
    return found


def result(df):
    rows = df.collect()
    found = {r["product_ids"]: (r["n_products"], r["n_users"], round(r["confidence"], 9)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_sequences_of_made_up_purchases(spark):
    rng = random.Random(4)
    rows = [(f"u{rng.randrange(25)}", rng.choice("aabbcdef"), START + dt.timedelta(rng.randrange(110))) for _ in range(260)]
    # One user bought nearly every day; three more bought the same thing again exactly 30 and 31 days later.
    rows += [("busy", rng.choice("abcdef"), START + dt.timedelta(i)) for i in range(60)]
    rows += [(f"r{i}", p, START + dt.timedelta(d)) for i in range(3) for p, d in (("x", 0), ("x", 30), ("x", 61))]
    want = plain_sequences(rows)
    assert result(purchase_sequences(spark.createDataFrame(rows, "user_id string, product_id string, day date"))) == want
    assert want["x,x"] == (2, 3, 1.0) and "x,x,x" not in want and max(n for n, _, _ in want.values()) > 3
    nothing = purchase_sequences(spark.createDataFrame([], "user_id string, product_id string, day date"))
    assert nothing.columns == ["product_ids", "n_products", "n_users", "confidence"] and nothing.count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_sequences_of_the_log(spark, dataset):
    t = Tables(spark, os.path.join(data_root(), dataset))
    purchases = purchase_days(t.actions, t.order_lines, t.goods)
    assert result(purchase_sequences(purchases)) == plain_sequences([tuple(r) for r in purchases.collect()])


def test_missing_times(spark):
    # Made-up actions: a touch and an order without a time beside others that have one.
    at = lambda day: dt.datetime(2026, 5, day)
    rows = [("a1", "u", 1, "g", "p1", at(1)), ("a2", "u", 5, "g", "p2", None), ("a3", "u", 0, "o1", "p3", at(9)),
            ("a4", "u", 0, "o1", "p4", None), ("a5", "u", 0, "o2", "p5", None), ("a6", "u", 5, "g", "p2", at(2))]
    actions = spark.createDataFrame(rows, "action_id string, user_id string, action_type int, item_id string, platform_id string, ts timestamp")
    lines = spark.createDataFrame([("l1", "g", "o1"), ("l2", "g", "o2")], "line_id string, goods_id string, order_id string")
    goods = spark.createDataFrame([("g", "x")], "goods_id string, product_id string")
    found = {r["line_id"]: (r["sold_platform_id"], r["touch_platform_id"]) for r in purchase_attribution(actions, lines, goods).collect()}
    assert found == {"l1": ("p3", "p2"), "l2": ("p5", None)}
    assert [tuple(r) for r in ordered_funnel(actions, lines, goods).collect()] == [("x", 1, 1, 1)]


def test_purchase_days_are_utc_dates(spark):
    actions = spark.createDataFrame([("a", "u", 0, "o", "p", 1_780_000_000)], "action_id string, user_id string, action_type int, item_id string, platform_id string, at long")
    actions = actions.selectExpr("*", "timestamp_seconds(at) AS ts")
    lines, goods = spark.createDataFrame([("o", "g")], "order_id string, goods_id string"), spark.createDataFrame([("g", "x")], "goods_id string, product_id string")
    zone, days = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for other in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
            spark.conf.set("spark.sql.session.timeZone", other)
            days.add(purchase_days(actions, lines, goods).first()["day"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {dt.datetime.fromtimestamp(1_780_000_000, dt.timezone.utc).date()}


def test_a_longer_log_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(journeys, "ORDERS_PER_TASK", 100)
    # Made-up orders: each is logged twice, and some purchases name no order.
    actions = spark.range(2400).selectExpr(
        "string(id) AS action_id", "string(id % 50) AS user_id", "0 AS action_type", "IF(id < 2000, string(id % 1000), NULL) AS item_id",
        "'p' AS platform_id", "timestamp_seconds(1780000000 + 86400 * (id DIV 1000)) AS ts")
    lines = spark.range(1000).selectExpr("string(id) AS order_id", "string(id % 20) AS goods_id")
    goods = spark.range(20).selectExpr("string(id) AS goods_id", "string(id % 10) AS product_id")
    joined = journeys.ordered_goods(actions, lines).groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in joined) == 1000 and len(joined) > 12 and max(n for _, n in joined) <= 100
    found = purchase_days(actions, lines, goods).collect()
    day = dt.datetime.fromtimestamp(1_780_000_000, dt.timezone.utc).date()
    assert sorted(map(tuple, found)) == sorted({(str(i % 50), str(i % 10), day) for i in range(1000)})
