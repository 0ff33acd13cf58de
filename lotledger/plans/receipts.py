"""Receipt-upload jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import receipts as ops
from ..sources.tables import read_lots, read_table
from ..sources.uploads import parse_uploads, upload_grid, upload_verdicts

UPSERT_NOW = "2026-01-01 00:00:00"


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return parse_uploads(read_table(spark, base, "receipt_uploads"))


def _resolved(spark: SparkSession, base: str) -> DataFrame:
    return ops.with_receipt_columns(_parsed(spark, base))


def parse_receipt_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Per upload: verdict, array sizes and declared totals."""
    return upload_verdicts(_parsed(spark, base))


def receipt_upload_grid(spark: SparkSession, base: str) -> DataFrame:
    """Accepted uploads as positional rows of text cells."""
    return upload_grid(_parsed(spark, base))


def resolve_receipt_columns(spark: SparkSession, base: str) -> DataFrame:
    """The column that supplies each lot field, per upload."""
    return ops.resolve_receipt_columns(_resolved(spark, base))


def missing_receipt_columns(spark: SparkSession, base: str) -> DataFrame:
    """Required lot fields each upload lacks."""
    return ops.missing_receipt_columns(_resolved(spark, base))


def reconcile_control_totals(spark: SparkSession, base: str) -> DataFrame:
    """Re-added totals against the declared ones, per upload."""
    return ops.reconcile_control_totals(_resolved(spark, base))


def normalize_receipt_rows(spark: SparkSession, base: str) -> DataFrame:
    """Upload rows as lot rows."""
    return ops.normalize_receipt_rows(_resolved(spark, base)).select(*ops.RECEIPT_ROW_COLUMNS)


def latest_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Per lot key, the winning receipt row."""
    resolved = _resolved(spark, base)
    rows = ops.accepted_receipt_rows(resolved, ops.reconcile_control_totals(resolved))
    return ops.latest_receipts(rows).select("lot_no", "upload_id", "seq", "vessel_name", "owner_name",
                                            "bundle_qty", "mt_weight")


def upsert_receipt_uploads_with_rejects(
    spark: SparkSession, base: str, now: str = UPSERT_NOW
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lot ledger after the upsert, the reject table and processed-row counts."""
    parsed = _parsed(spark, base)
    resolved = ops.with_receipt_columns(parsed)
    reconciled = ops.reconcile_control_totals(resolved)
    rows = ops.accepted_receipt_rows(resolved, reconciled)
    ledger = ops.upsert_lots(read_lots(spark, base), ops.latest_receipts(rows), now)
    return ledger, ops.receipt_rejects(parsed, resolved, reconciled), ops.processed_counts(rows)


def upsert_receipt_uploads(spark: SparkSession, base: str) -> DataFrame:
    """The lot ledger after applying every acceptable receipt upload."""
    return upsert_receipt_uploads_with_rejects(spark, base)[0]


def normalize_workbook_rows(spark: SparkSession, base: str) -> DataFrame:
    """Upload rows on the workbook preview fields."""
    return ops.normalize_workbook_rows(_parsed(spark, base))


def validate_workbook_rows(spark: SparkSession, base: str) -> DataFrame:
    """Workbook rows without a lot or positive quantity."""
    return ops.validate_workbook_rows(normalize_workbook_rows(spark, base))


def receipt_batch_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per upload: row count and totals."""
    return ops.receipt_batch_totals(normalize_workbook_rows(spark, base))


def preview_receipt_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 workbook rows of each upload."""
    return ops.preview_receipt_rows(normalize_workbook_rows(spark, base))


def preview_receipt_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Per upload: preview verdict and totals."""
    parsed = _parsed(spark, base)
    return ops.preview_receipt_uploads(parsed, ops.normalize_workbook_rows(parsed))
