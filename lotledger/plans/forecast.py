"""Forecast jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast as ops
from ..sources.tables import read_lots, read_shipments


def forecast_lot_depletion(spark: SparkSession, base: str) -> DataFrame:
    """Per lot with stock, the day it runs out at its trailing 90-day rate."""
    return ops.forecast_lot_depletion(read_lots(spark, base), read_shipments(spark, base))


def forecast_daily_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Bundles per owner and day for the next two weeks, by trailing same-weekday means."""
    return ops.forecast_daily_dispatch(read_shipments(spark, base), read_lots(spark, base))
