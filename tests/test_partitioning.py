"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import os

import pytest

from cartwheel.plans import baskets, behaviour, location
from tests.conftest import data_root
from tests.helpers import rows_of_spark


@pytest.mark.parametrize("run", [behaviour.run_decayed_ratings, baskets.run_top_rules, baskets.run_also_bought_lists,
                                 location.run_trajectories],
                         ids=["decayed_ratings", "top_rules", "also_bought_lists", "trajectories"])
def test_independent_of_partition_count(spark, run):
    tables = os.path.join(data_root(), "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows_of_spark(run(spark, tables)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
