"""Work that publishing and auditing lists must not repeat."""

from __future__ import annotations

from cartwheel.operators.catalog import served_list_audit


def test_lists_are_not_moved_to_be_audited(spark, scratch_dir):
    spark.range(50).selectExpr("string(id) AS id", "'a;b' AS goods_codes").write.parquet(f"{scratch_dir}/audited")
    goods = spark.range(4_000_000).selectExpr("if(id = 0, 'b', 'c') AS goods_code", "int(id = 0) AS is_test", "0 AS is_gift").repartition(4)
    plan = served_list_audit(spark.read.parquet(f"{scratch_dir}/audited"), goods)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
