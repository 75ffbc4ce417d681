"""Physical plans: pushdown, pruning, partial limits, and no Python evaluation anywhere."""

from __future__ import annotations

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import catalog
from ledgerline.plans import orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_parquet_scan(spark, data_root):
    plan = plan_of(catalog.active_records(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan


def test_projection_prunes_scan_columns(spark, data_root):
    plan = plan_of(catalog.select_order_columns(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in plan


def test_region_read_back_prunes_partitions(spark, data_root):
    df = catalog.write_sales_by_region(spark, str(data_root / "sf0.001"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(region" in plan and "(region" in plan


def test_top_customers_limit_runs_before_the_shuffle(spark, data_root):
    plan = plan_of(catalog.top_customers_by_region(spark, str(data_root / "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summary_is_one_aggregate_without_a_join(spark, data_root):
    plan = plan_of(catalog.sales_summary(spark, str(data_root / "sf0.01")))
    assert "Join" not in plan
    assert plan.count("FileScan") == 1


QUERIES = [
    name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == "ledgerline.catalog" and not name.startswith("_") and name != "table"
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_of(getattr(catalog, name)(spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filter_keeps_nan_rows_the_file_ranges_leave_out(spark, tmp_path):
    path = str(tmp_path / "orders.parquet")
    pq.write_table(pa.table({"amount": [1.0, float("nan")]}), path)
    assert orders.filter_large_orders(spark.read.parquet(path)).count() == 1


def test_orders_are_totalled_before_the_customer_join(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for query in (catalog.sales_by_segment, catalog.orphan_order_customers):
            plan = query(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
            assert "Aggregate [customer_id" in plan[plan.index("Join ") :]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
