"""Closed product sets against all subsets of small baskets and against intersections of real ones."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

import pytest

from cartwheel.operators.product_sets import closed_sets, frequent_product_sets
from cartwheel.plans import baskets as plans
from cartwheel.sources.tables import Tables
from tests.conftest import data_root

DAY = dt.date(2026, 7, 1)


def all_intersections(baskets: list[frozenset]) -> set[frozenset]:
    """Closed sets are exactly the intersections of baskets."""
    found: set[frozenset] = set()
    for basket in baskets:
        found |= {basket} | {basket & other for other in found}
    return found


def listed(baskets: dict[str, set], least: int) -> dict[str, tuple[int, int]]:
    rows = [frozenset(b) for b in baskets.values()]
    counts = {s: sum(s <= b for b in rows) for s in all_intersections(rows) if len(s) >= 3}
    return {",".join(sorted(s)): (len(s), n) for s, n in counts.items() if n >= least}


def result(df) -> dict[str, tuple[int, int]]:
    rows = df.collect()
    assert len({r["product_ids"] for r in rows}) == len(rows)
    return {r["product_ids"]: (r["n_products"], r["n_orders"]) for r in rows}


def basket_rows(spark, baskets: dict[str, set]):
    return spark.createDataFrame([(o, p, DAY) for o, b in baskets.items() for p in b], "order_id string, product_id string, dt date")


def test_closed_sets_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(200):
        lines = [frozenset(rng.sample("abcdef", rng.randrange(7))) for _ in range(rng.randrange(1, 9))]
        counts, least = [rng.randrange(1, 3) for _ in lines], rng.randrange(1, 4)
        count = lambda s: sum(n for line, n in zip(lines, counts) if set(s) <= line)
        want = {frozenset(s): count(s) for k in range(1, 7) for s in combinations("abcdef", k) if count(s) >= least
                and not any(count({*s, x}) == count(s) for x in set("abcdef") - set(s))}
        found = list(closed_sets(lines, counts, least))
        assert dict(found) == want and len(found) == len(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_sets_of_made_up_baskets(spark, seed):
    rng = random.Random(seed)
    baskets = {f"o{i}": set(rng.choices("abcdefghijk", [9, 9, 7, 5, 4, 3, 2, 2, 1, 1, 1], k=rng.randrange(1, 9))) for i in range(120)}
    assert result(frequent_product_sets(basket_rows(spark, baskets))) == listed(baskets, 3)


def test_larger_set_stands_for_its_parts(spark):
    large = {f"p{i:02}" for i in range(40)}
    baskets = {"1": set("ABCD"), "2": set("ABCD"), "3": set("ABCD"), "4": set("ABC")} | {f"large {i}": large for i in range(5)}
    found = result(frequent_product_sets(basket_rows(spark, baskets)))
    assert found == {"A,B,C": (3, 4), "A,B,C,D": (4, 3), ",".join(sorted(large)): (40, 5)}
    assert frequent_product_sets(basket_rows(spark, {}), DAY, DAY).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_sets_of_the_order_table(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    baskets: dict[str, set] = {}
    for row in plans.baskets(Tables(spark, tables)).collect():
        baskets.setdefault(row["order_id"], set()).add(row["product_id"])
    frequent = listed(baskets, max(3, -(-len(baskets) // 10_000)))
    got = plans.run_frequent_product_sets(spark, tables)
    assert result(got) == frequent
    assert all(abs(r["support"] - r["n_orders"] / len(baskets)) < 1e-12 for r in got.collect())
