"""Stock jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from lotledger.plans import stock as plans
from tests.conftest import assert_same, duck

CASES = [
    (plans.stock_balance, plans.STOCK_BALANCE_SQL,
     ["lot_no", "owner_name", "steel_type", "size", "maker", "in_qty", "out_sum", "stock_qty",
      "last_out_date", "last_in_date"]),
    (plans.stock_report, plans.STOCK_REPORT_SQL,
     ["pos", "lot_no", "owner_name", "steel_type", "size", "maker", "in_qty", "out_sum", "stock_qty",
      "last_out_date", "depleted"]),
    (plans.stock_totals, plans.STOCK_TOTALS_SQL,
     ["total_in", "total_out", "total_stock", "total_in_whole", "total_out_whole", "total_stock_whole"]),
    (plans.depleted_lots, plans.DEPLETED_LOTS_SQL, ["lot_no", "owner_name", "stock_qty"]),
    (plans.stock_as_of_date, plans.STOCK_AS_OF_DATE_SQL, ["lot_no", "in_qty", "out_sum", "stock_qty"]),
    (plans.owner_stock_summary, plans.OWNER_STOCK_SUMMARY_SQL,
     ["owner_name", "lots", "in_qty", "out_sum", "stock_qty", "overdrawn"]),
    (plans.unit_weight_gaps, plans.UNIT_WEIGHT_GAPS_SQL, ["lot_no", "lines", "out_qty", "last_out_date"]),
    (plans.available_stock, plans.AVAILABLE_STOCK_SQL, ["lot_no", "known", "stock"]),
    (plans.stock_for_requested_lots, plans.STOCK_FOR_REQUESTED_LOTS_SQL,
     ["pos", "lot_no", "owner_name", "steel_type", "size", "maker", "in_qty", "out_sum", "stock_qty",
      "last_out_date"]),
    (plans.lookup_requested_lots, plans.LOOKUP_REQUESTED_LOTS_SQL, None),
    (plans.list_lots, plans.LIST_LOTS_SQL, None),
    (plans.export_stock_report_text, plans.EXPORT_STOCK_REPORT_TEXT_SQL,
     ["pos", "lot_no", "in_qty", "out_sum", "stock_qty", "last_out"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, columns):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base), sql, columns)


def test_stock_law(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    bal = plans.stock_balance(spark, base)
    bad = bal.where("in_qty IS NOT NULL AND in_qty <> out_sum + stock_qty").count()
    assert bad == 0


def test_totals_on_empty_input(spark):
    from lotledger.operators.stock import stock_balance, stock_totals

    lots = spark.createDataFrame([], "lot_no string, owner_name string, steel_type string, size string, "
                                     "maker string, bundle_qty decimal(10,1), date_at timestamp_ntz")
    shipments = spark.createDataFrame([], "lot_no string, out_qty decimal(10,1), out_date timestamp_ntz")
    rows = stock_totals(stock_balance(lots, shipments)).collect()
    assert len(rows) == 1 and rows[0].total_in == 0 and rows[0].total_stock_whole == 0


def test_export_lots_json_keeps_nulls(spark, data_root):
    import json

    base = os.path.join(data_root, "odd")
    rows = plans.export_lots_json(spark, base).collect()
    keys = {"lot_no", "vessel_name", "bl_no", "owner_name", "cargo_no", "cargo_type", "size", "bundle_qty",
            "mt_weight", "maker", "steel_type", "date"}
    for r in rows:
        obj = json.loads(r.json)
        assert set(obj) == keys
        assert obj["lot_no"] == r.lot_no


def test_export_lots_json_values(spark, data_root):
    import json

    import pandas as pd

    base = os.path.join(data_root, "odd")
    lots = pd.read_parquet(os.path.join(base, "lots.parquet"))
    lots = lots.astype(object).where(lots.notna(), None)
    want = {}
    for r in lots.itertuples():
        want[r.lot_no] = {
            "bundle_qty": None if r.bundle_qty is None else str(r.bundle_qty),
            "mt_weight": None if r.mt_weight is None else str(r.mt_weight),
            "date": None if r.date_at is None else r.date_at.strftime("%Y-%m-%d %H:%M"),
            "steel_type": r.steel_type,
        }
    for row in plans.export_lots_json(spark, base).collect():
        obj = json.loads(row.json)
        assert {k: obj[k] for k in ("bundle_qty", "mt_weight", "date", "steel_type")} == want[row.lot_no]
