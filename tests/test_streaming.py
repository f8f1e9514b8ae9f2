"""The streaming word counts equal the batch counts, also across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from cartwheel.streaming.visits import read_visits, slot_sums, take_in_visits, visits

# Made-up text lines with repeated words, inner and trailing blanks, spread over a minute.
LINES = [("a b a", 10), ("a", 11), ("b", 14), ("c  c ", 14), ("a b", 30), ("", 31), ("b", 59)]


def _frame(spark, rows):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(line, base + dt.timedelta(seconds=s)) for line, s in rows], "line string, ts timestamp")


def _rows(df):
    return sorted((r["window_start"], r["window_end"], r["word"], r["count"]) for r in df.collect())


def test_late_actions_correct_closed_visits(spark):
    # Made-up actions of one user: two visits, later joined by a late action between them, and copies across batches.
    root, start = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2026, 7, 1, 11, 50)
    act = lambda n, minute, kind=1, item="g", user="u": (f"a{n}", user, kind, item, start + dt.timedelta(minutes=minute))
    deliveries = [
        [act(1, 0), act(2, 20, 0, "o1"), act(3, 70, 0, "o1"), act(4, 0, user="v")],
        [act(1, 0), act(5, 45, 0, "o2"), act(6, 500)],
        [act(7, 530), act(8, -29.9), act(3, 70, 0, "o1"), act(9, 9, user=None)],
    ]
    minutes = lambda at: round((at - start).total_seconds() / 60, 1)
    seen, everything = [], []
    for rows in deliveries:
        frame = spark.createDataFrame(rows, "action_id string, user_id string, action_type int, item_id string, ts timestamp")
        frame.coalesce(1).write.mode("append").parquet(f"{root}/source")
        for _ in range(2):  # the second start finds nothing new
            take_in_visits(spark, f"{root}/source", f"{root}/slots", f"{root}/checkpoint", frame.schema)
        everything += rows
        seen.append(sorted((r["user_id"], minutes(r["visit_start"]), minutes(r["visit_end"]), r["n_actions"], r["n_orders"], r["closed"])
                           for r in read_visits(spark, f"{root}/slots").collect()))
    assert seen[0] == [("u", 0, 20, 2, 1, True), ("u", 70, 70, 1, 1, False), ("v", 0, 0, 1, 0, True)]
    assert seen[1] == [("u", 0, 70, 4, 2, True), ("u", 500, 500, 1, 0, False), ("v", 0, 0, 1, 0, True)]
    assert seen[2] == [("u", -29.9, 70, 5, 2, True), ("u", 500, 500, 1, 0, True), ("u", 530, 530, 1, 0, False), ("v", 0, 0, 1, 0, True)]
    at_once = visits(slot_sums(spark.createDataFrame(everything, frame.schema).dropDuplicates(["action_id"])))
    assert sorted(at_once.collect()) == sorted(read_visits(spark, f"{root}/slots").collect())
