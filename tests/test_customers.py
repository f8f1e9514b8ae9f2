"""Persons behind user ids against a plain union-find, and the action stream cut into batches and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cartwheel.operators.components import connected_components
from cartwheel.operators.customers import person_groups
from cartwheel.sources.tables import read_table
from cartwheel.streaming import action_intake
from tests.conftest import data_root


def plain_groups(rows):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for user, *shared in rows:
        root((user,))
        for kind, value in enumerate(shared):
            if value is not None and value.strip():
                parent[root((kind, value))] = root((user,))
    groups = {}
    for user in {r[0] for r in rows}:
        groups.setdefault(root((user,)), []).append(user)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_person_groups(spark, dataset):
    users = read_table(spark, os.path.join(data_root(), dataset), "users")
    got = person_groups(users).collect()
    want = plain_groups([tuple(r) for r in users.select("user_id", "account_id", "device_id").collect()])
    assert {r["user_id"]: (r["person_id"], r["n_users"]) for r in got} == want and len(got) == len(want)


def test_person_groups_chain_and_shared_account(spark):
    # Made-up users: a chain through devices and accounts in turn, one account shared by many, and loners.
    rows = [(f"c{i:02}", f"a{(i + 1) // 2}", f"d{i // 2}") for i in range(40)]
    rows += [(f"s{i:03}", "everyone", None) for i in range(300)] + [("x", " ", ""), ("y", " ", ""), ("z", "d1", "a1")]
    got = {r["user_id"]: (r["person_id"], r["n_users"])
           for r in person_groups(spark.createDataFrame(rows, "user_id string, account_id string, device_id string")).collect()}
    assert got == plain_groups(rows)
    assert got["c39"] == ("c00", 40) and got["s299"] == ("s000", 300) and got["z"] == ("z", 1)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_intake_in_batches_and_after_a_restart(spark, scratch_dir):
    # Made-up actions: copies within a batch, across batches and after a restart; unusable and late rows.
    day, at = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 12)
    row = lambda n, kind=1, item="g1", late=0: (f"a{n}", "u", kind, item, "p", at, day + dt.timedelta(late))
    schema = "action_id string, user_id string, action_type int, item_id string, platform_id string, ts timestamp, dt date"
    source, root = f"{scratch_dir}/intake-source", f"{scratch_dir}/intake"
    deliveries = [[row(1), row(1), row(2, None), row(3, 9, " \t")], [row(2, None), row(4, late=3), row(1)], [row(4, late=3), row(5, late=-9), row(3, 9, " \t")]]
    for n, rows in enumerate(deliveries):
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("append").parquet(source)
        if n != 0:  # the first two deliveries arrive together, in two batches
            action_intake.take_in(spark, source, f"{root}/actions", f"{root}/checkpoint", frame.schema, max_files_per_trigger=1)
    got = sorted((r["action_id"], r["reason"], r["dt"], r["item_id"], r["usable"])
                 for r in action_intake.read_intake(spark, f"{root}/actions", frame.schema).collect())
    assert got == [("a1", None, day, "g1", True), ("a2", "type", day, "g1", False), ("a3", "item", day, " \t", False),
                   ("a4", None, day + dt.timedelta(3), "g1", True), ("a5", None, day - dt.timedelta(9), "g1", True)]


def test_intake_of_copies_under_another_day_and_of_rows_without_one(spark, scratch_dir):
    # Made-up actions: one delivered again under another day, and a batch in which no row has a day.
    day, at = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 12)
    row = lambda n, arrived: (f"a{n}", "u", 1, "g1", "p", at, arrived)
    schema = "action_id string, user_id string, action_type int, item_id string, platform_id string, ts timestamp, dt date"
    source, root = f"{scratch_dir}/days-source", f"{scratch_dir}/days-intake"
    for rows in ([row(1, day)], [row(1, day + dt.timedelta(9)), row(2, day)], [row(3, None), row(4, None), row(1, None)]):
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("append").parquet(source)
        action_intake.take_in(spark, source, f"{root}/actions", f"{root}/checkpoint", frame.schema)
    got = sorted((r["action_id"], r["dt"]) for r in action_intake.read_intake(spark, f"{root}/actions", frame.schema).collect())
    assert got == [("a1", day), ("a2", day), ("a3", None), ("a4", None)]


def test_intake_stores_a_day_in_few_files(spark, scratch_dir):
    # Made-up actions of one day, searched for copies in more tasks than may write that day.
    day, at = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 12)
    schema = "action_id string, user_id string, action_type int, item_id string, platform_id string, ts timestamp, dt date"
    frame = spark.createDataFrame([(f"a{n}", "u", 1, "g1", "p", at, day) for n in range(500)], schema)
    source, root = f"{scratch_dir}/files-source", f"{scratch_dir}/files-intake"
    frame.coalesce(1).write.parquet(source)
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "38")
    try:
        action_intake.take_in(spark, source, f"{root}/actions", f"{root}/checkpoint", frame.schema)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    stored = action_intake.read_intake(spark, f"{root}/actions", frame.schema)
    assert stored.count() == 500
    assert len(stored.inputFiles()) <= action_intake.TASKS_PER_DAY
