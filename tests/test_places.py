"""Dwelling places against a plain search over all pairs of locations."""

from __future__ import annotations

import math
import os
import random

import pytest

from cartwheel.operators.places import dwell_places
from cartwheel.plans import location
from cartwheel.sources.tables import Tables
from tests.conftest import data_root


def km_between(a, b) -> float:
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def plain_places(points) -> set[tuple]:
    at: dict[tuple, set] = {}
    for user, seq, lat, lng, km in points:
        if seq > 1 and km < 1:
            at.setdefault((lat, lng), set()).add(user)
    near = {p: [q for q in at if p == q or km_between(p, q) <= 1] for p in at}
    busy = {p for p in at if len(set().union(*(at[q] for q in near[p]))) >= 3}
    found, seen = set(), set()
    for start in sorted(busy):
        if start in seen:
            continue
        place, todo = {start}, [start]
        while todo:
            new = {q for q in near[todo.pop()] if q in busy} - place
            place |= new
            todo += new
        seen |= place
        users = set().union(*(at[p] for p in place))
        found |= {(*p, *start, len(place), len(users)) for p in place}
    return found


def rows(spark, points):
    return spark.createDataFrame(points, "user_id string, seq int, lat double, lng double, km long")


@pytest.mark.parametrize("centre", [(30.0, 120.0), (0.0, 180.0), (89.995, 0.0), (-41.3, -0.001)])
def test_places_anywhere_on_earth(spark, centre):
    rng = random.Random(str(centre))
    spread = 0.05 / math.cos(math.radians(min(abs(centre[0]), 89.0)))
    points = []
    for _ in range(250):
        lng = round(centre[1] + rng.uniform(-1, 1) * (180 if centre[0] > 89 else spread), 4)
        lat = min(90.0, round(centre[0] + rng.uniform(-0.05, 0.05), 4))
        points.append((f"u{rng.randrange(40)}", rng.randrange(1, 9), lat, lng - 360 if lng > 180 else lng, rng.choice([0, 0, 0, 2])))
    got = [tuple(r) for r in dwell_places(rows(spark, points)).collect()]
    want = plain_places(points)
    assert want and set(got) == want and len(got) == len(want)


def test_chain_is_one_place_and_no_points_give_none(spark):
    chain = [(f"u{u}", 2, 10 + i * 0.008, 20.0, 0) for i in range(40) for u in range(3)]
    got = dwell_places(rows(spark, chain)).collect()
    assert {(r["place_lat"], r["n_locations"], r["n_handsets"]) for r in got} == {(10.0, 40, 3)} and len(got) == 40
    assert dwell_places(rows(spark, [])).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_places_of_the_pings(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    points = [tuple(r) for r in location.hops(Tables(spark, tables)).select("user_id", "seq", "lat", "lng", "km").collect()]
    got = [tuple(r) for r in location.run_dwell_places(spark, tables).collect()]
    assert got and set(got) == plain_places(points) and len(got) == len(set(got))
