"""The physical plans have the shape the design relies on."""

from __future__ import annotations

import tempfile

import pytest

from costlayer.operators import costing, quality
from costlayer.operators.structure import structure
from costlayer.operators.validation import route_errors
from costlayer.plans import ingest
from costlayer.plans import queries as q
from costlayer.sources.layers import LayerStore
from costlayer.specs import BASE_DATA, DATASETS, OPTIONS_DATA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stored_raw(spark, data_dir, spec):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="plans-"))
    return spark.read.parquet(ingest.land_raw(store, q.delivered(spark, data_dir, spec), spec))


def test_raw_to_structured_and_error_are_narrow(spark, small_dir):
    raw = stored_raw(spark, small_dir, BASE_DATA)
    for df in (structure(raw, BASE_DATA), route_errors(raw, BASE_DATA)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert plan.count("json_tuple") == 1
        assert not any(node in plan for node in PYTHON_NODES)


def test_costing_has_no_python_and_no_cross_join(spark, small_dir):
    plan = plan_of(q.profit_rows(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_costing_falls_back_to_sort_merge_without_broadcast(spark, small_dir):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for key in saved:
            spark.conf.set(key, "-1")
        df = costing.production_cost_and_profit(q.sales_rows(spark, small_dir), q.catalog_rows(spark, small_dir))
        df.count()
        plan = plan_of(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_landing_scan_reads_only_needed_columns(spark, small_dir):
    scan = q.delivered(spark, small_dir, OPTIONS_DATA).select("Option_Code")
    assert "ReadSchema: struct<Option_Code:string>" in plan_of(scan)
    catalog = q.catalog_rows(spark, small_dir).select("option_code")
    assert "Material_Cost" in plan_of(catalog) and "source_file" not in plan_of(catalog)


def test_profit_table_is_sorted_once_and_scans_are_not_dealt_anew(spark, small_dir):
    plan = plan_of(q.production_cost_and_profit(spark, small_dir))
    assert plan.count("rangepartitioning") == 1 and "Join" not in plan
    assert "RoundRobinPartitioning" not in plan_of(q.delivered(spark, small_dir, BASE_DATA))


def test_reconciliation_notices_a_lost_row(spark, small_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="plans-"))
    run = ingest.ingest_all(store, {spec.name: q.delivered(spark, small_dir, spec) for spec in DATASETS})
    assert all(r.balanced for r in ingest.reconcile(ingest.layer_counts(spark, run)).collect())
    sales = run.paths[BASE_DATA.name]
    stored = spark.read.parquet(sales["structured"])
    sales["structured"] = store.write(stored.limit(stored.count() - 1), BASE_DATA.structured_table)
    balanced = {r.dataset: r.balanced for r in ingest.reconcile(ingest.layer_counts(spark, run)).collect()}
    assert balanced == {"base_data": False, "options_data": True, "vehicle_line_mapping": True}


@pytest.mark.parametrize("few", [quality.FEW_HASHES, 0])
def test_only_lines_whose_hash_repeats_are_shuffled(spark, monkeypatch, few):
    monkeypatch.setattr(quality, "FEW_HASHES", few)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.delivered_duplicates(spark.createDataFrame([("a", None), ("a", None), ("a", "b"), ("c", "d")], "x string, y string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and ("BroadcastHashJoin" in plan) == bool(few)
        assert [tuple(r) for r in found.collect()] == [("a", None, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
