"""Lot change-log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lot_changes as ops
from ..sources.tables import read_lots, read_shipments, read_table

CHANGE_NOW = "2026-01-01 00:00:00"


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lot_changes")


def insert_lots_with_rejects(spark: SparkSession, base: str, now: str = CHANGE_NOW) -> tuple[DataFrame, DataFrame]:
    """Added lots and refused insert requests."""
    return ops.insert_lots(_changes(spark, base), read_lots(spark, base), now)


def insert_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots added by the insert requests."""
    return insert_lots_with_rejects(spark, base)[0]


def update_lots(spark: SparkSession, base: str) -> DataFrame:
    """The lot ledger after the update requests."""
    return ops.update_lots(_changes(spark, base), read_lots(spark, base))


def delete_lots(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each delete request."""
    return ops.delete_lots(_changes(spark, base), read_lots(spark, base), read_shipments(spark, base))[0]


def rename_lots(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each rename request."""
    return ops.rename_lots(_changes(spark, base), read_lots(spark, base), read_shipments(spark, base))[0]


def duplicate_lot_inserts(spark: SparkSession, base: str) -> DataFrame:
    """Insert requests for keys already in the ledger."""
    return ops.duplicate_lot_inserts(_changes(spark, base), read_lots(spark, base))


def undeletable_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots named for deletion that shipment lines still refer to."""
    return ops.undeletable_lots(_changes(spark, base), read_lots(spark, base), read_shipments(spark, base))


def replay_lot_change_log_all(
    spark: SparkSession, base: str, now: str = CHANGE_NOW
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final lots, final shipments and per-change outcomes of replaying the whole log."""
    return ops.replay_lot_change_log(_changes(spark, base), read_lots(spark, base), read_shipments(spark, base), now)


def replay_lot_change_log(spark: SparkSession, base: str) -> DataFrame:
    """The lot ledger after replaying the whole change log in order."""
    return replay_lot_change_log_all(spark, base)[0]
