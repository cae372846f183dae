"""Plan shape: no Python UDF anywhere, pruned and filtered scans, no cross product."""

from __future__ import annotations

import pytest
from promiselens.plans import daily, dashboard, decisions, lanes, scans
from promiselens.plans.book import ShipmentBook
from promiselens.streaming.feeds import current_state, write_version

BATCH_QUERIES = [
    (lanes, "lane_scorecard"), (lanes, "lane_trend"), (dashboard, "cod_remittance_queue"), (dashboard, "kpi_core"),
    (scans, "scan_ledger_mismatch"), (scans, "late_scan_report"), (daily, "lane_explanations"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_QUERIES)
def test_no_python_udf_and_no_cartesian(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan, (name, node)
    # nested-loop joins appear only where a single-row aggregate or lookup is attached
    assert "BroadcastNestedLoopJoin BuildRight, Inner" not in plan, name


def test_features_read_the_ledger_once_and_only_the_columns_they_need(spark, data_root):
    features = ShipmentBook(spark, str(data_root / "sf0.001")).features
    plan = _plan(features.select("order_id", "edd_met", "carrier", "has_ndr"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "ingest_seq" in line]
    assert len(scans) == 1 and "Exchange hashpartitioning(order_id" in plan
    for column in ("customer_name", "customer_phone", "customer_address", "warehouse_address", "package_amount"):
        assert column not in plan, column
    assert "SortAggregate" not in plan


def test_watchlist_reads_the_shipments_once_for_each_of_its_lane_tables(spark, data_root):
    watchlist = decisions.carrier_watchlist.__wrapped__(spark, str(data_root / "sf0.001"))
    assert _plan(watchlist).count("InMemoryTableScan") == 2  # transit days and dominant carriers; the scorecard is stored


def test_current_state_reads_only_the_columns_it_returns(spark, scratch_dir):
    for batch_id, rows in enumerate([[(1, "a", "x"), (None, "b", "x"), (2, None, "x")], [(1, None, "y"), (None, "c", "y"), (3, "d", "y")]]):
        write_version(spark.createDataFrame(rows, "id long, status string, address string"), batch_id, scratch_dir)
    state = current_state(spark, scratch_dir, ["id"])
    assert "address" not in _plan(state.select("id", "status"))
    assert {tuple(r) for r in state.collect()} == {(1, None, "y"), (None, "c", "y"), (2, None, "x"), (3, "d", "y")}
    assert current_state(spark, scratch_dir, ["id"], before_batch=1).where("id = 1").first().status == "a"
