"""Dispatch and data-quality jobs against their SQL statements."""

from __future__ import annotations

import math
import os

import pytest

from lotledger.plans import dispatch as plans
from tests.conftest import assert_same, duck

CASES = [
    (plans.shipment_details, plans.SHIPMENT_DETAILS_SQL,
     ["id", "out_no", "lot_no", "car_no", "out_qty", "out_date", "owner_name", "maker", "steel_type", "size",
      "out_wt"]),
    (plans.pending_shipments, plans.PENDING_SHIPMENTS_SQL, None),
    (plans.day_shipments, plans.DAY_SHIPMENTS_SQL, None),
    (plans.daily_dispatch_report, plans.DAILY_DISPATCH_REPORT_SQL,
     ["pos", "grp", "id", "out_no", "owner_name", "maker", "steel_type", "size", "car_no", "out_qty", "out_wt",
      "out_date", "save_time", "run"]),
    (plans.slip_runs, plans.SLIP_RUNS_SQL, ["pos", "grp", "id", "out_no", "run", "run_start", "odd_run"]),
    (plans.slip_lines, plans.SLIP_LINES_SQL,
     ["out_no", "line_pos", "id", "lot_no", "car_no", "out_qty", "out_date", "work_date", "missing_vehicle"]),
    (plans.missing_vehicle_lines, plans.MISSING_VEHICLE_LINES_SQL, ["id", "out_no", "car_no", "out_date"]),
    (plans.tag_work_shift, plans.TAG_WORK_SHIFT_SQL, ["id", "out_date", "shift"]),
    (plans.daily_dispatch_by_owner, plans.DAILY_DISPATCH_BY_OWNER_SQL,
     ["slip_date", "owner_name", "slips", "lines", "out_qty", "out_wt"]),
    (plans.vehicle_daily_loads, plans.VEHICLE_DAILY_LOADS_SQL,
     ["plate", "save_day", "slips", "lines", "out_qty", "out_wt"]),
    (plans.monthly_dispatch_summary, plans.MONTHLY_DISPATCH_SUMMARY_SQL,
     ["month", "grade", "lines", "lots", "out_qty", "out_wt"]),
    (plans.late_saved_shipments, plans.LATE_SAVED_SHIPMENTS_SQL,
     ["id", "out_no", "slip_date", "out_date", "lag_days"]),
    (plans.duplicate_imported_lines, plans.DUPLICATE_IMPORTED_LINES_SQL, None),
    (plans.overdrawn_lot_lines, plans.OVERDRAWN_LOT_LINES_SQL, ["lot_no", "id", "running_out", "excess"]),
    (plans.lot_movement_history, plans.LOT_MOVEMENT_HISTORY_SQL,
     ["lot_no", "seq", "kind", "at", "ref_id", "qty", "balance"]),
    (plans.check_lot_constraints, plans.CHECK_LOT_CONSTRAINTS_SQL, ["lot_no", "column", "rule"]),
    (plans.check_shipment_constraints, plans.CHECK_SHIPMENT_CONSTRAINTS_SQL, ["id", "column", "rule"]),
    (plans.orphan_shipments, plans.ORPHAN_SHIPMENTS_SQL, ["id", "lot_no", "near_match"]),
    (plans.key_case_conflicts, plans.KEY_CASE_CONFLICTS_SQL, ["folded", "variants", "in_lots", "lines"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, columns):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base), sql, columns)


def test_report_has_both_groups(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    groups = {r.grp for r in plans.daily_dispatch_report(spark, base).select("grp").distinct().collect()}
    assert groups == {"PENDING", "DAY"}


def test_approx_distinct_vehicles_within_tolerance(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    con = duck(base)
    exact = dict(con.execute(
        f"SELECT CAST(out_date AS DATE), COUNT(DISTINCT p) FROM (SELECT out_date, "
        f"regexp_replace(car_no, '{plans.strip_ws.__globals__['WS_CLASS']}+', '', 'g') AS p FROM shipments) "
        "WHERE length(p) >= 4 GROUP BY 1").fetchall())
    got = {r.save_day: r.vehicles_est for r in plans.approx_distinct_vehicles_by_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    details = plans.shipment_details(spark, base)
    from lotledger.operators.dispatch import grade_of
    from pyspark.sql import functions as F

    values: dict = {}
    for r in details.select(grade_of(F.col("steel_type")).alias("g"), "out_qty").collect():
        values.setdefault(r.g, []).append(r.out_qty)
    for r in plans.approx_out_qty_quantiles_by_grade(spark, base).collect():
        vals = sorted(values[r.grade])
        assert r.lines == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.grade, got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))
