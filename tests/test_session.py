"""Session helpers: partition sizing, work folders under the shared root, and finding tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from cartwheel.session import shared_root, shuffle_partitions_for, work_dir
from cartwheel.sources.tables import read_table


def test_shuffle_partition_sizing():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * (256 << 20)) == 10
    assert shuffle_partitions_for(100 * 2**40) == 409_600


def test_cluster_session_without_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getConf=dict, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_table_files_and_folders_are_found_with_and_without_scheme(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/found/one.parquet")
    spark.range(4).write.parquet(f"{scratch_dir}/found/two")
    for root in (f"{scratch_dir}/found", f"file://{scratch_dir}/found/"):
        assert [read_table(spark, root, name).count() for name in ("one", "two")] == [3, 4]


def test_work_dirs_are_fresh_and_shared(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/run-") and b.startswith(root + "/job/run-")
    assert work_dir(spark, "job", fresh=False) == root + "/job"
    assert spark.sparkContext.getCheckpointDir() is not None
