"""Stock-movement jobs over a folder of tables, with SQL that states the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import movement as ops
from ..sources.tables import read_lots, read_shipments
from .sqltext import strip_ws, trim_ws

AGING_DAY = "2025-06-30"
STORAGE_UNTIL = "2025-12-31"

LOT_AGING_SQL = f"""
WITH b AS (
  SELECT l.lot_no, l.owner_name, l.date_at,
         l.bundle_qty - COALESCE((SELECT SUM(out_qty) FROM shipments s
                                  WHERE s.lot_no = l.lot_no AND s.out_date < DATE '{AGING_DAY}' + INTERVAL 1 DAY), 0)
           AS stock_qty
  FROM lots l WHERE l.date_at < DATE '{AGING_DAY}' + INTERVAL 1 DAY)
SELECT lot_no, {trim_ws('owner_name')} AS owner_name, stock_qty,
       CAST(date_diff('day', CAST(date_at AS DATE), DATE '{AGING_DAY}') AS INTEGER) AS age_days,
       CASE WHEN date_diff('day', CAST(date_at AS DATE), DATE '{AGING_DAY}') <= 30 THEN '0-30'
            WHEN date_diff('day', CAST(date_at AS DATE), DATE '{AGING_DAY}') <= 90 THEN '31-90'
            WHEN date_diff('day', CAST(date_at AS DATE), DATE '{AGING_DAY}') <= 180 THEN '91-180'
            WHEN date_diff('day', CAST(date_at AS DATE), DATE '{AGING_DAY}') <= 365 THEN '181-365'
            ELSE '365+' END AS age_band
FROM b WHERE stock_qty > 0
"""

OWNER_MONTHLY_MOVEMENT_SQL = f"""
WITH r AS (SELECT {trim_ws('owner_name')} AS owner_name, strftime(date_at, '%Y-%m') AS month,
                  SUM(COALESCE(bundle_qty, 0)) AS received FROM lots GROUP BY 1, 2),
     s AS (SELECT {trim_ws('l.owner_name')} AS owner_name, strftime(s.out_date, '%Y-%m') AS month,
                  SUM(s.out_qty) AS shipped
           FROM shipments s JOIN lots l ON l.lot_no = s.lot_no GROUP BY 1, 2),
     m AS (SELECT COALESCE(r.owner_name, s.owner_name) AS owner_name, COALESCE(r.month, s.month) AS month,
                  COALESCE(received, 0) AS received, COALESCE(shipped, 0) AS shipped
           FROM r FULL OUTER JOIN s ON r.owner_name = s.owner_name AND r.month = s.month)
SELECT owner_name, month, received, shipped,
       SUM(received) OVER w - SUM(shipped) OVER w AS closing_stock
FROM m WINDOW w AS (PARTITION BY owner_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

VEHICLE_TURNAROUND_SQL = f"""
WITH d AS (SELECT {strip_ws('car_no')} AS plate, CAST(out_date AS DATE) AS day, COUNT(DISTINCT out_no) AS slips
           FROM shipments WHERE length({strip_ws('car_no')}) >= 4 GROUP BY 1, 2),
     g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY plate ORDER BY day), day) AS gap FROM d)
SELECT plate, COUNT(*) AS visit_days, SUM(slips) AS slips, CAST(round(AVG(gap), 2) AS DECIMAL(20,2)) AS mean_gap_days,
       MAX(gap) AS max_gap_days, MIN(day) AS first_day, MAX(day) AS last_day
FROM g GROUP BY plate
"""


def lot_aging(spark: SparkSession, base: str, day: str = AGING_DAY) -> DataFrame:
    """Lots in stock at the end of ``day`` with days since receipt and age band."""
    return ops.lot_aging(read_lots(spark, base), read_shipments(spark, base), dt.date.fromisoformat(day))


def owner_monthly_movement(spark: SparkSession, base: str) -> DataFrame:
    """Per owner and month: received, shipped and closing stock."""
    return ops.owner_monthly_movement(read_lots(spark, base), read_shipments(spark, base))


def vehicle_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle: loading days, slips and gaps between loading days."""
    return ops.vehicle_turnaround(read_shipments(spark, base))


def owner_storage_days(spark: SparkSession, base: str, until: str = STORAGE_UNTIL) -> DataFrame:
    """Per owner and month: bundle-days and tonne-days in the warehouse up to ``until``."""
    return ops.owner_storage_days(read_lots(spark, base), read_shipments(spark, base), dt.date.fromisoformat(until))
