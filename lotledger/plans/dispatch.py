"""Dispatch jobs over a folder of tables, with SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dispatch as ops
from ..operators import quality
from ..sources.tables import read_lots, read_shipments, read_table
from .sqltext import slip_date, strip_ws, trim_ws

REPORT_DAY = "2025-06-30"
_YMD = REPORT_DAY.replace("-", "")

SHIPMENT_DETAILS_SQL = """
SELECT s.id, s.out_no, s.lot_no, s.car_no, s.out_qty, s.out_date,
       l.owner_name, l.maker, l.steel_type, l.size,
       COALESCE(round(s.out_qty * l.unit_wt, 3), 0) AS out_wt
FROM shipments s LEFT JOIN lots l ON l.lot_no = s.lot_no
"""

PENDING_SHIPMENTS_SQL = f"""
SELECT id, out_no, lot_no, car_no, out_qty, out_date FROM shipments
WHERE out_date < DATE '{REPORT_DAY}' + INTERVAL 1 DAY AND (car_no IS NULL OR strlen(trim(car_no)) < 4)
"""

DAY_SHIPMENTS_SQL = f"""
SELECT id, out_no, lot_no, car_no, out_qty, out_date FROM shipments WHERE starts_with(out_no, '{_YMD}')
"""

_REPORT_ROWS_SQL = f"""
WITH d AS (
  SELECT 'PENDING' AS grp, * FROM ({PENDING_SHIPMENTS_SQL})
  UNION ALL
  SELECT 'DAY' AS grp, * FROM ({DAY_SHIPMENTS_SQL})
), j AS (
  SELECT d.*, l.owner_name, l.maker, l.steel_type, l.size,
         COALESCE(round(d.out_qty * l.unit_wt, 3), 0) AS out_wt
  FROM d LEFT JOIN lots l ON l.lot_no = d.lot_no
), o AS (
  SELECT *, row_number() OVER (ORDER BY CASE grp WHEN 'PENDING' THEN 0 ELSE 1 END,
                                        out_date DESC, out_no DESC, id DESC) AS pos
  FROM j
), r AS (
  SELECT *, CASE WHEN out_no IS NULL OR lag(out_no) OVER (ORDER BY pos) IS NULL
                   OR out_no <> lag(out_no) OVER (ORDER BY pos) THEN 1 ELSE 0 END AS st
  FROM o
)
SELECT *, CAST(sum(st) OVER (ORDER BY pos) AS INTEGER) AS run FROM r
"""

DAILY_DISPATCH_REPORT_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, grp, id, out_no, owner_name, maker, steel_type, size, car_no, out_qty,
       out_wt, out_date, strftime(out_date, '%H:%M:%S') AS save_time, run
FROM ({_REPORT_ROWS_SQL})
"""

SLIP_RUNS_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, grp, id, out_no, run, st = 1 AS run_start, run % 2 = 1 AS odd_run
FROM ({_REPORT_ROWS_SQL})
"""

SLIP_LINES_SQL = f"""
SELECT out_no, CAST(row_number() OVER (PARTITION BY out_no ORDER BY id) AS INTEGER) AS line_pos,
       id, lot_no, car_no, out_qty, out_date,
       CAST(first_value(out_date) OVER (PARTITION BY out_no ORDER BY id) AS DATE) AS work_date,
       car_no IS NULL OR length({trim_ws('car_no')}) < 4 AS missing_vehicle
FROM shipments
"""

MISSING_VEHICLE_LINES_SQL = f"""
SELECT id, out_no, car_no, out_date FROM shipments
WHERE car_no IS NULL OR length({trim_ws('car_no')}) < 4
"""

TAG_WORK_SHIFT_SQL = """
SELECT id, out_date, CASE WHEN hour(out_date) BETWEEN 5 AND 17 THEN '주간' ELSE '야간' END AS shift
FROM shipments
"""

DAILY_DISPATCH_BY_OWNER_SQL = f"""
SELECT {slip_date('out_no')} AS slip_date, {trim_ws('owner_name')} AS owner_name,
       COUNT(DISTINCT out_no) AS slips, COUNT(*) AS lines, SUM(out_qty) AS out_qty, SUM(out_wt) AS out_wt
FROM ({SHIPMENT_DETAILS_SQL}) GROUP BY 1, 2
"""

VEHICLE_DAILY_LOADS_SQL = f"""
SELECT plate, save_day, COUNT(DISTINCT out_no) AS slips, COUNT(*) AS lines,
       SUM(out_qty) AS out_qty, SUM(out_wt) AS out_wt
FROM (SELECT {strip_ws('car_no')} AS plate, CAST(out_date AS DATE) AS save_day, out_no, out_qty, out_wt
      FROM ({SHIPMENT_DETAILS_SQL}))
WHERE length(plate) >= 4
GROUP BY 1, 2
"""

MONTHLY_DISPATCH_SUMMARY_SQL = f"""
SELECT strftime(out_date, '%Y-%m') AS month, NULLIF({trim_ws('steel_type')}, '') AS grade,
       COUNT(*) AS lines, COUNT(DISTINCT lot_no) AS lots, SUM(out_qty) AS out_qty, SUM(out_wt) AS out_wt
FROM ({SHIPMENT_DETAILS_SQL}) GROUP BY 1, 2
"""

LATE_SAVED_SHIPMENTS_SQL = f"""
SELECT * FROM (
  SELECT id, out_no, {slip_date('out_no')} AS slip_date, out_date,
         CAST(date_diff('day', {slip_date('out_no')}, CAST(out_date AS DATE)) AS INTEGER) AS lag_days
  FROM shipments)
WHERE slip_date IS NOT NULL AND lag_days <> 0
"""

DUPLICATE_IMPORTED_LINES_SQL = """
SELECT out_no, lot_no, car_no, out_qty, COUNT(*) AS copies, MIN(id) AS first_id, MAX(id) AS last_id,
       MIN(out_date) AS first_saved, MAX(out_date) AS last_saved
FROM shipments GROUP BY out_no, lot_no, car_no, out_qty HAVING COUNT(*) >= 2
"""

OVERDRAWN_LOT_LINES_SQL = """
SELECT lot_no, id, running_out, running_out - bundle_qty AS excess FROM (
  SELECT s.lot_no, s.id, l.bundle_qty,
         SUM(s.out_qty) OVER (PARTITION BY s.lot_no ORDER BY s.id) AS running_out
  FROM shipments s JOIN lots l ON l.lot_no = s.lot_no WHERE l.bundle_qty IS NOT NULL)
WHERE running_out > bundle_qty
"""

LOT_MOVEMENT_HISTORY_SQL = """
WITH m AS (
  SELECT lot_no, 'in' AS kind, date_at AS "at", CAST(NULL AS BIGINT) AS ref_id, bundle_qty AS qty
  FROM lots WHERE bundle_qty IS NOT NULL
  UNION ALL
  SELECT s.lot_no, 'out', s.out_date, s.id, -s.out_qty
  FROM shipments s JOIN lots l ON l.lot_no = s.lot_no WHERE l.bundle_qty IS NOT NULL
)
SELECT lot_no, row_number() OVER w AS seq, kind, "at", ref_id, qty, SUM(qty) OVER w AS balance
FROM m WINDOW w AS (PARTITION BY lot_no ORDER BY "at", kind, ref_id NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CHECK_LOT_CONSTRAINTS_SQL = """
SELECT DISTINCT lot_no, col AS "column", rule FROM (
  SELECT lot_no, unnest(list_filter([
    CASE WHEN vessel_name IS NULL THEN {'c': 'vessel_name', 'r': 'null_required'} END,
    CASE WHEN owner_name IS NULL THEN {'c': 'owner_name', 'r': 'null_required'} END,
    CASE WHEN bl_no IS NULL THEN {'c': 'bl_no', 'r': 'null_required'} END,
    CASE WHEN maker IS NULL THEN {'c': 'maker', 'r': 'null_required'} END,
    CASE WHEN unit_wt IS NULL THEN {'c': 'unit_wt', 'r': 'null_required'} END,
    CASE WHEN date_at IS NULL THEN {'c': 'date_at', 'r': 'null_required'} END,
    CASE WHEN length(lot_no) > 30 THEN {'c': 'lot_no', 'r': 'too_long'} END,
    CASE WHEN length(vessel_name) > 30 THEN {'c': 'vessel_name', 'r': 'too_long'} END,
    CASE WHEN length(owner_name) > 30 THEN {'c': 'owner_name', 'r': 'too_long'} END,
    CASE WHEN length(cargo_no) > 20 THEN {'c': 'cargo_no', 'r': 'too_long'} END,
    CASE WHEN length(bl_no) > 20 THEN {'c': 'bl_no', 'r': 'too_long'} END,
    CASE WHEN length(maker) > 20 THEN {'c': 'maker', 'r': 'too_long'} END,
    CASE WHEN length(cargo_type) > 20 THEN {'c': 'cargo_type', 'r': 'too_long'} END,
    CASE WHEN length(steel_type) > 20 THEN {'c': 'steel_type', 'r': 'too_long'} END,
    CASE WHEN length(size) > 20 THEN {'c': 'size', 'r': 'too_long'} END
  ], lambda x: x IS NOT NULL), recursive := true) FROM lots
  UNION ALL
  SELECT lot_no, 'lot_no', 'duplicate_key' FROM lots GROUP BY lot_no HAVING COUNT(*) > 1
) t(lot_no, col, rule)
"""

CHECK_SHIPMENT_CONSTRAINTS_SQL = """
SELECT DISTINCT id, col AS "column", rule FROM (
  SELECT id, 'out_no', 'null_required' FROM shipments WHERE out_no IS NULL
  UNION ALL SELECT id, 'lot_no', 'null_required' FROM shipments WHERE lot_no IS NULL
  UNION ALL SELECT id, 'out_qty', 'null_required' FROM shipments WHERE out_qty IS NULL
  UNION ALL SELECT id, 'out_date', 'null_required' FROM shipments WHERE out_date IS NULL
  UNION ALL SELECT id, 'out_no', 'too_long' FROM shipments WHERE length(out_no) > 30
  UNION ALL SELECT id, 'lot_no', 'too_long' FROM shipments WHERE length(lot_no) > 30
  UNION ALL SELECT id, 'car_no', 'too_long' FROM shipments WHERE length(car_no) > 20
  UNION ALL SELECT id, 'id', 'duplicate_key' FROM shipments
            WHERE id IN (SELECT id FROM shipments GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT id, 'lot_no', 'unknown_lot' FROM shipments s
            WHERE NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_no = s.lot_no)
) t(id, col, rule)
"""

ORPHAN_SHIPMENTS_SQL = f"""
SELECT s.id, s.lot_no, f.near_match
FROM shipments s
LEFT JOIN (SELECT lower({trim_ws('lot_no')}) AS fold, MIN(lot_no) AS near_match FROM lots GROUP BY 1) f
  ON f.fold = lower({trim_ws('s.lot_no')})
WHERE NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_no = s.lot_no)
"""

KEY_CASE_CONFLICTS_SQL = f"""
WITH k AS (SELECT lot_no FROM lots UNION SELECT lot_no FROM shipments WHERE lot_no IS NOT NULL),
     f AS (SELECT lower({trim_ws('lot_no')}) AS folded, lot_no FROM k)
SELECT folded, list_sort(list(lot_no)) AS variants,
       CAST((SELECT COUNT(DISTINCT l.lot_no) FROM lots l WHERE lower({trim_ws('l.lot_no')}) = f.folded) AS INTEGER)
         AS in_lots,
       (SELECT COUNT(*) FROM shipments s WHERE lower({trim_ws('s.lot_no')}) = f.folded) AS lines
FROM f GROUP BY folded HAVING COUNT(*) >= 2
"""


def _inputs(spark: SparkSession, base: str):
    return read_shipments(spark, base), read_lots(spark, base)


def shipment_details(spark: SparkSession, base: str) -> DataFrame:
    """Every shipment line with its lot's details and shipped weight."""
    return ops.shipment_details(*_inputs(spark, base))


def pending_shipments(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    """Lines still waiting for a vehicle as of ``day``."""
    return ops.pending_shipments(read_shipments(spark, base), day)


def day_shipments(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    """Lines of the slips dated ``day``."""
    return ops.day_shipments(read_shipments(spark, base), day)


def daily_dispatch_report(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    """The daily dispatch list for ``day``."""
    return ops.daily_dispatch_report(*_inputs(spark, base), day)


def slip_runs(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    """Runs of adjacent equal slips in the daily dispatch list for ``day``."""
    return ops.slip_runs(*_inputs(spark, base), day)


def slip_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every slip's lines with work date and missing-vehicle flag."""
    return ops.slip_lines(read_shipments(spark, base))


def missing_vehicle_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines without a usable plate by character count."""
    return ops.missing_vehicle_lines(read_shipments(spark, base))


def tag_work_shift(spark: SparkSession, base: str) -> DataFrame:
    """Every line tagged with the work shift of its save time."""
    return ops.tag_work_shift(read_shipments(spark, base))


def daily_dispatch_by_owner(spark: SparkSession, base: str) -> DataFrame:
    """Per slip date and owner: slips, lines, bundles and tonnes."""
    return ops.daily_dispatch_by_owner(*_inputs(spark, base))


def vehicle_daily_loads(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle and save day: slips, lines, bundles and tonnes."""
    return ops.vehicle_daily_loads(*_inputs(spark, base))


def monthly_dispatch_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per save month and grade: lines, lots, bundles and tonnes."""
    return ops.monthly_dispatch_summary(*_inputs(spark, base))


def late_saved_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Lines saved on another day than their slip date."""
    return ops.late_saved_shipments(read_shipments(spark, base))


def duplicate_imported_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines repeating slip, lot, plate and quantity."""
    return ops.duplicate_imported_lines(read_shipments(spark, base))


def approx_distinct_vehicles_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct vehicles per save day."""
    return ops.approx_distinct_vehicles_by_day(read_shipments(spark, base))


def approx_out_qty_quantiles_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of bundles per line, per grade."""
    return ops.approx_out_qty_quantiles_by_grade(*_inputs(spark, base))


def overdrawn_lot_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that took a lot past its received bundles, and those after."""
    return ops.overdrawn_lot_lines(*_inputs(spark, base))


def lot_movement_history(spark: SparkSession, base: str) -> DataFrame:
    """Receipt and shipment movements per lot with a running balance."""
    shipments, lots = _inputs(spark, base)
    return ops.lot_movement_history(lots, shipments)


def check_lot_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the lot ledger's declared rules."""
    return quality.check_lot_constraints(read_lots(spark, base))


def check_shipment_constraints(spark: SparkSession, base: str, unique_slips: bool = False) -> DataFrame:
    """Violations of the shipment ledger's declared rules."""
    return quality.check_shipment_constraints(*_inputs(spark, base), unique_slips=unique_slips)


def orphan_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Lines naming no lot, with the lot they probably meant."""
    return quality.orphan_shipments(*_inputs(spark, base))


def key_case_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Lot keys that differ only by case or spacing."""
    shipments, lots = _inputs(spark, base)
    return quality.key_case_conflicts(lots, shipments)


def untidy_lot_text(spark: SparkSession, base: str) -> DataFrame:
    """Lot texts that are padded or blank."""
    return quality.untidy_lot_text(read_lots(spark, base))


def ambiguous_quantities(spark: SparkSession, base: str) -> DataFrame:
    """Request lines whose quantity reads differently as a whole and by its leading number."""
    return quality.ambiguous_quantities(read_table(spark, base, "dispatch_requests"))
