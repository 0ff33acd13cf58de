"""Stock jobs over a folder of tables, with SQL that states the same results.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables. The ``*_SQL`` constants say what the job returns in plain SQL
over views named after the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import stock as ops
from ..sources.tables import read_lots, read_shipments, read_table

REPORT_DAY = "2025-06-30"

STOCK_BALANCE_SQL = """
SELECT l.lot_no, l.owner_name, l.steel_type, l.size, l.maker,
       l.bundle_qty AS in_qty,
       COALESCE(s.out_sum, 0) AS out_sum,
       l.bundle_qty - COALESCE(s.out_sum, 0) AS stock_qty,
       s.last_out_date,
       l.date_at AS last_in_date
FROM lots l
LEFT JOIN (SELECT lot_no, SUM(out_qty) AS out_sum, MAX(out_date) AS last_out_date
           FROM shipments GROUP BY lot_no) s ON s.lot_no = l.lot_no
"""

STOCK_REPORT_SQL = f"""
WITH b AS ({STOCK_BALANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY b.stock_qty DESC NULLS LAST, b.last_in_date DESC, b.lot_no) AS INTEGER) AS pos,
       b.lot_no, b.owner_name, b.steel_type, b.size, b.maker,
       COALESCE(b.in_qty, 0) AS in_qty, b.out_sum,
       COALESCE(b.stock_qty, 0) AS stock_qty, b.last_out_date,
       COALESCE(b.stock_qty, 0) < 0.5 AS depleted
FROM b
"""

STOCK_TOTALS_SQL = f"""
WITH b AS ({STOCK_BALANCE_SQL})
SELECT COALESCE(SUM(COALESCE(in_qty, 0)), 0) AS total_in,
       COALESCE(SUM(COALESCE(out_sum, 0)), 0) AS total_out,
       COALESCE(SUM(COALESCE(stock_qty, 0)), 0) AS total_stock,
       CAST(trunc(COALESCE(SUM(COALESCE(in_qty, 0)), 0)) AS BIGINT) AS total_in_whole,
       CAST(trunc(COALESCE(SUM(COALESCE(out_sum, 0)), 0)) AS BIGINT) AS total_out_whole,
       CAST(trunc(COALESCE(SUM(COALESCE(stock_qty, 0)), 0)) AS BIGINT) AS total_stock_whole
FROM b
"""

DEPLETED_LOTS_SQL = f"""
WITH b AS ({STOCK_BALANCE_SQL})
SELECT lot_no, owner_name, COALESCE(stock_qty, 0) AS stock_qty FROM b WHERE COALESCE(stock_qty, 0) < 0.5
"""

STOCK_AS_OF_DATE_SQL = f"""
SELECT l.lot_no, l.bundle_qty AS in_qty, COALESCE(s.out_sum, 0) AS out_sum,
       l.bundle_qty - COALESCE(s.out_sum, 0) AS stock_qty
FROM lots l
LEFT JOIN (SELECT lot_no, SUM(out_qty) AS out_sum FROM shipments
           WHERE out_date < DATE '{REPORT_DAY}' + INTERVAL 1 DAY GROUP BY lot_no) s ON s.lot_no = l.lot_no
WHERE l.date_at < DATE '{REPORT_DAY}' + INTERVAL 1 DAY
"""

OWNER_STOCK_SUMMARY_SQL = f"""
WITH b AS ({STOCK_BALANCE_SQL})
SELECT regexp_replace(owner_name, '^{{ws}}+|{{ws}}+$', '', 'g') AS owner_name,
       COUNT(*) AS lots,
       SUM(COALESCE(in_qty, 0)) AS in_qty, SUM(COALESCE(out_sum, 0)) AS out_sum,
       SUM(COALESCE(stock_qty, 0)) AS stock_qty,
       COUNT(*) FILTER (WHERE stock_qty < 0) AS overdrawn
FROM b GROUP BY 1
"""

UNIT_WEIGHT_GAPS_SQL = """
SELECT l.lot_no, COUNT(*) AS lines, SUM(s.out_qty) AS out_qty, MAX(s.out_date) AS last_out_date
FROM lots l JOIN shipments s ON s.lot_no = l.lot_no
WHERE l.unit_wt = 0
GROUP BY l.lot_no
"""

AVAILABLE_STOCK_SQL = """
WITH k AS (SELECT DISTINCT lot_no FROM dispatch_requests WHERE lot_no IS NOT NULL)
SELECT k.lot_no, l.lot_no IS NOT NULL AS known,
       CASE WHEN l.lot_no IS NULL THEN 0
            ELSE l.bundle_qty - COALESCE((SELECT SUM(out_qty) FROM shipments s WHERE s.lot_no = k.lot_no), 0) END AS stock
FROM k LEFT JOIN lots l ON l.lot_no = k.lot_no
"""

STOCK_FOR_REQUESTED_LOTS_SQL = f"""
WITH b AS ({STOCK_BALANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY lot_no) AS INTEGER) AS pos,
       lot_no, owner_name, steel_type, size, maker, in_qty, out_sum, stock_qty, last_out_date
FROM b WHERE lot_no IN (SELECT lot_no FROM dispatch_requests WHERE lot_no IS NOT NULL)
"""

LOOKUP_REQUESTED_LOTS_SQL = """
SELECT lot_no, vessel_name, bl_no, owner_name, cargo_no, cargo_type, size, bundle_qty, mt_weight,
       maker, steel_type, date_at
FROM lots WHERE lot_no IN (SELECT lot_no FROM dispatch_requests WHERE lot_no IS NOT NULL)
"""

LIST_LOTS_SQL = """
SELECT row_number() OVER (ORDER BY date_at DESC, lot_no) AS pos, * FROM lots
"""

EXPORT_STOCK_REPORT_TEXT_SQL = f"""
WITH r AS ({STOCK_REPORT_SQL})
SELECT pos, lot_no, CAST(in_qty AS VARCHAR) AS in_qty, CAST(out_sum AS VARCHAR) AS out_sum,
       CAST(stock_qty AS VARCHAR) AS stock_qty,
       COALESCE(strftime(last_out_date, '%Y-%m-%d %H:%M'), '') AS last_out
FROM r
"""


def _ws_sql(sql: str) -> str:
    from ..functions.text import WS_CLASS

    return sql.replace("{ws}", WS_CLASS)


OWNER_STOCK_SUMMARY_SQL = _ws_sql(OWNER_STOCK_SUMMARY_SQL)


def stock_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per lot: received, shipped and current stock with last shipment and receipt times."""
    return ops.stock_balance(read_lots(spark, base), read_shipments(spark, base))


def stock_report(spark: SparkSession, base: str) -> DataFrame:
    """The ordered stock page with a depleted flag (see :func:`stock_report_with_totals`)."""
    return ops.stock_report(read_lots(spark, base), read_shipments(spark, base))


def stock_report_with_totals(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The stock page and its grand totals, the two outputs the page shows."""
    lots, shipments = read_lots(spark, base), read_shipments(spark, base)
    return ops.stock_report(lots, shipments), ops.stock_totals(ops.stock_balance(lots, shipments))


def stock_totals(spark: SparkSession, base: str) -> DataFrame:
    """Grand totals received, shipped and in stock, exact and truncated to whole bundles."""
    return ops.stock_totals(stock_balance(spark, base))


def depleted_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots below half a bundle of stock, including zero, negative and unknown stock."""
    return ops.depleted_lots(stock_balance(spark, base))


def stock_as_of_date(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    """Stock of every lot at the end of ``day``."""
    return ops.stock_as_of(read_lots(spark, base), read_shipments(spark, base), day)


def owner_stock_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stock per cargo owner."""
    return ops.owner_stock_summary(stock_balance(spark, base))


def unit_weight_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Shipped lots without a unit weight."""
    return ops.unit_weight_gaps(read_lots(spark, base), read_shipments(spark, base))


def available_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stock per lot key named by shipment requests, 0 for unknown keys."""
    keys = ops.requested_keys(read_table(spark, base, "dispatch_requests"))
    return ops.available_stock(keys, read_lots(spark, base), read_shipments(spark, base))


def stock_for_requested_lots(spark: SparkSession, base: str) -> DataFrame:
    """Stock of the lots named in shipment requests, ordered by lot."""
    keys = ops.requested_keys(read_table(spark, base, "dispatch_requests"))
    return ops.stock_for_lots(read_lots(spark, base), read_shipments(spark, base), keys)


def lookup_requested_lots(spark: SparkSession, base: str) -> DataFrame:
    """The lots named by shipment requests, as the shipment form shows them."""
    keys = ops.requested_keys(read_table(spark, base, "dispatch_requests"))
    return ops.lookup_lots(read_lots(spark, base), keys)


def list_lots(spark: SparkSession, base: str) -> DataFrame:
    """Every lot, newest receipt first, numbered."""
    return ops.list_lots(read_lots(spark, base))


def export_lots_json(spark: SparkSession, base: str) -> DataFrame:
    """Every lot as one JSON object."""
    return ops.export_lots_json(read_lots(spark, base))


def export_stock_report_text(spark: SparkSession, base: str) -> DataFrame:
    """The stock report as export text."""
    return ops.stock_report_text(stock_report(spark, base))
