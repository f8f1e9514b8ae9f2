"""Whole jobs: reruns change nothing and published tables hold only this run's rows."""

from __future__ import annotations

import os
import tempfile

from cartwheel.plans import catalogue
from cartwheel.plans.nightly import nightly_refresh
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of_spark


def test_nightly_refresh_is_idempotent(spark):
    tables = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {k: rows_of_spark(v) for k, v in nightly_refresh(spark, tables, root).items()}
    again = {k: rows_of_spark(v) for k, v in nightly_refresh(spark, tables, root, backfill=False).items()}
    for name in ("top_goods", "goods", "audit"):
        assert_same_rows(again[name], first[name])
    assert len(again["user_lists"]) == len(first["user_lists"])
    assert all(r[-1] == 1785000000000 for r in first["user_lists"])
    assert_same_rows(first["goods"], rows_of_spark(catalogue.run_goods_catalog(spark, tables)))
    top = rows_of_spark(catalogue.run_popular_goods(spark, tables))
    assert {r[0] for r in first["top_goods"]} == {r[0] for r in top}
