"""Pasted dispatch-sheet jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pastes as ops
from ..operators import sheet_checks
from ..sources.sheets import split_dispatch_pastes as split_pastes
from ..sources.tables import read_lots, read_shipments, read_table

IMPORT_NOW = "2026-01-01 00:00:00"


def _sheets(spark: SparkSession, base: str) -> DataFrame:
    return ops.paste_sheets(read_table(spark, base, "dispatch_pastes"))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return ops.normalize_dispatch_rows(_sheets(spark, base))


def split_dispatch_pastes(spark: SparkSession, base: str) -> DataFrame:
    """Each paste as headers and positional data rows."""
    return split_pastes(read_table(spark, base, "dispatch_pastes"))


def resolve_dispatch_columns(spark: SparkSession, base: str) -> DataFrame:
    """The column that supplies each dispatch field, per paste."""
    return ops.resolve_dispatch_columns(_sheets(spark, base))


def missing_dispatch_columns(spark: SparkSession, base: str) -> DataFrame:
    """Required dispatch fields each paste lacks."""
    return ops.missing_dispatch_columns(_sheets(spark, base))


def normalize_dispatch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Pasted rows as dispatch lines."""
    return _lines(spark, base)


def slip_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per paste and slip: lots in order and subtotals."""
    return ops.slip_groups(_lines(spark, base))


def dispatch_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per paste: slips, lines and totals."""
    return ops.dispatch_totals(_lines(spark, base))


def distinct_sheet_lots(spark: SparkSession, base: str) -> DataFrame:
    """Per paste, distinct lots in first-seen order."""
    return ops.distinct_sheet_lots(_lines(spark, base))


def unknown_sheet_lots(spark: SparkSession, base: str) -> DataFrame:
    """Per paste, lots the ledger lacks, in first-seen order."""
    return ops.unknown_sheet_lots(_lines(spark, base), read_lots(spark, base))


def unknown_lot_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per paste with unknown lots: count and first 50."""
    return ops.unknown_lot_summary(unknown_sheet_lots(spark, base))


def weight_discrepancy_by_slip(spark: SparkSession, base: str) -> DataFrame:
    """Per pasted slip: sheet weight against ledger unit weights."""
    return ops.weight_discrepancy_by_slip(_lines(spark, base), read_lots(spark, base))


def preview_dispatch_pastes(spark: SparkSession, base: str) -> DataFrame:
    """Per paste: lines, slip subtotals and a grand total."""
    return ops.preview_dispatch_pastes(_lines(spark, base))


def last_shipment_id(shipments: DataFrame) -> int:
    """The highest line id in the ledger (0 when empty); a single scalar."""
    v = shipments.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def import_dispatch_pastes_with_rejects(
    spark: SparkSession, base: str, now: str = IMPORT_NOW
) -> tuple[DataFrame, DataFrame]:
    """Appended lines and the reject table of a dispatch-paste import."""
    sheets = _sheets(spark, base)
    last_id = last_shipment_id(read_shipments(spark, base))
    return ops.import_dispatch_pastes(sheets, read_lots(spark, base), now, last_id)


def import_dispatch_pastes(spark: SparkSession, base: str) -> DataFrame:
    """Lines appended to the shipment ledger by importing every paste."""
    return import_dispatch_pastes_with_rejects(spark, base)[0]


def suggest_lots_for_unknown(spark: SparkSession, base: str) -> DataFrame:
    """For each unknown lot of a pasted sheet, the known lots one typing error or less away."""
    return sheet_checks.suggest_lots(_lines(spark, base), read_lots(spark, base))


def reconcile_sheets_with_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Pasted sheets against the shipment ledger, slip by slip and lot by lot."""
    pastes = sheet_checks.first_of_equal_pastes(read_table(spark, base, "dispatch_pastes"))
    lines = ops.normalize_dispatch_rows(ops.paste_sheets(pastes))
    return sheet_checks.reconcile_with_ledger(lines, read_shipments(spark, base))


def mismatched_sheet_lines(spark: SparkSession, base: str) -> DataFrame:
    """Pasted lines whose owner, size or mill contradicts their lot."""
    return sheet_checks.mismatched_lines(_lines(spark, base), read_lots(spark, base))
