"""Replaying all that was sent to the shipment ledger, or to both ledgers, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import shipment_log as ops
from ..operators import warehouse_log
from ..operators.stock import stock_balance
from ..sources.tables import read_lots, read_shipments, read_table


SHIPMENT_EVENTS = ["dispatch_pastes", "dispatch_requests", "shipment_edits", "slip_deletes"]


def replay_shipment_log_with_outcomes(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The final shipment ledger and the outcome of every event."""
    tables = [read_table(spark, base, t) for t in SHIPMENT_EVENTS]
    return ops.replay_shipment_log(*tables, read_lots(spark, base), read_shipments(spark, base))


def replay_shipment_log(spark: SparkSession, base: str) -> DataFrame:
    """The shipment ledger after all pasted sheets, request batches, line edits and slip deletions, in order of arrival."""
    return replay_shipment_log_with_outcomes(spark, base)[0]


def replay_warehouse_log_with_outcomes(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both final ledgers and the outcome of every event."""
    tables = [read_table(spark, base, t) for t in ("receipt_uploads", "lot_changes", *SHIPMENT_EVENTS)]
    return warehouse_log.replay_warehouse_log(*tables, read_lots(spark, base), read_shipments(spark, base))


def replay_warehouse_log(spark: SparkSession, base: str) -> DataFrame:
    """Every lot's stock after all that the warehouse was ever sent, in order of arrival."""
    lots, shipments, _ = replay_warehouse_log_with_outcomes(spark, base)
    return stock_balance(lots, shipments).select("lot_no", "owner_name", "in_qty", "out_sum", "stock_qty", "last_out_date", "last_in_date")
