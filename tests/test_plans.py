"""Physical plans: filters reach the Parquet scan, scans read only the columns a job needs."""

from __future__ import annotations

import os

from lotledger.plans import dispatch, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_and_pending_filters_are_pushed_down(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    day = _plan(dispatch.day_shipments(spark, base))
    assert "StringStartsWith(out_no,20250630)" in day
    pending = _plan(dispatch.pending_shipments(spark, base))
    assert "LessThan(out_date,2025-07-01T00:00)" in pending


def test_stock_balance_reads_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(stock.stock_balance(spark, base))
    assert "ReadSchema: struct<lot_no:string,out_qty:decimal(10,1),out_date:timestamp_ntz>" in plan
    assert "car_no" not in plan
    assert "partial_sum" in plan
