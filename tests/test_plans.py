"""Physical plans: pruning, pushdown, partial top-k before the shuffle, no row-wise Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cartwheel.operators.behaviour import time_range_scan
from cartwheel.plans import baskets, behaviour, catalogue, location, reports
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_window_prunes_partitions(spark, scratch_dir):
    store = f"{scratch_dir}/days"
    rows = [("u", dt.date(2026, 7, 1) + dt.timedelta(days=i), i) for i in range(10)]
    spark.createDataFrame(rows, "user_id string, dt date, score bigint").write.partitionBy("dt").parquet(store)
    df = time_range_scan(spark.read.parquet(store), "dt", as_of=dt.date(2026, 7, 10), days=3)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-07-07" in plan
    assert df.count() == 3


def test_log_filters_reach_the_scan(spark):
    df = behaviour.run_scored_interactions(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    assert "EqualTo(action_type,0)" in plan
    assert "ReadSchema: struct<user_id:string,action_type:int,item_id:string,dt:date>" in plan


@pytest.mark.parametrize("run", [behaviour.run_decayed_ratings, reports.run_category_views_sales,
                                 catalogue.run_popular_goods, baskets.run_also_bought_lists, location.run_stay_points],
                         ids=["decayed_ratings", "category_views_sales", "popular_goods", "also_bought_lists", "stay_points"])
def test_no_row_wise_python(spark, run):
    plan = _plan(run(spark, os.path.join(data_root(), "odd")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
