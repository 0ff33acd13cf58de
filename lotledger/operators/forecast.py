"""Forecasts from shipment history: when each lot runs out, and bundles per day and owner.

Both are plain aggregate models computed with built-in aggregations: a
trailing mean rate per lot, and a trailing same-weekday mean per owner. The
reference date is a parameter; by default it is the latest date in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import slip_date, utrim
from .stock import stock_balance


def latest_save_day(shipments: DataFrame) -> dt.date | None:
    """The day of the latest save time (a single scalar)."""
    v = shipments.agg(F.max("out_date")).first()[0]
    return v.date() if v is not None else None


def forecast_lot_depletion(lots: DataFrame, shipments: DataFrame, as_of: dt.date | None = None,
                           window_days: int = 90) -> DataFrame:
    """Per lot with stock above 0: the day its stock runs out at its recent shipping rate.

    The rate is the lot's bundles shipped in the ``window_days`` days up to
    ``as_of`` (by save time) divided by ``window_days``. Lots without recent
    shipments get no depletion day.
    """
    as_of = as_of or latest_save_day(shipments)
    end = F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    start = F.date_sub(F.lit(as_of), window_days - 1).cast("timestamp_ntz")
    recent = (shipments.where((F.col("out_date") >= start) & (F.col("out_date") < end))
              .groupBy("lot_no").agg(F.sum("out_qty").alias("_recent")))
    past = shipments.where(F.col("out_date") < end)
    bal = stock_balance(lots.where(F.col("date_at") < end), past).where(F.col("stock_qty") > F.lit(0))
    j = bal.join(recent, "lot_no", "left")
    rate = (F.coalesce(F.col("_recent"), F.lit(0)) / F.lit(window_days)).cast("decimal(24,6)")
    days_left = F.when(rate > F.lit(0), F.ceil(F.col("stock_qty") / rate))
    return j.select(
        "lot_no", "owner_name", "stock_qty",
        rate.alias("daily_rate"),
        days_left.cast("bigint").alias("days_left"),
        F.when(days_left.isNotNull(), F.date_add(F.lit(as_of), days_left.cast("int"))).alias("depletion_day"),
        F.lit(as_of).alias("as_of"),
    )


def daily_owner_series(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Bundles shipped per slip date and trimmed owner (NULL owner for lines without a lot)."""
    owners = lots.select("lot_no", utrim("owner_name").alias("owner_name"))
    return (
        shipments.select("lot_no", slip_date(F.col("out_no")).alias("day"), "out_qty")
        .where(F.col("day").isNotNull())
        .join(owners, "lot_no", "left")
        .groupBy("owner_name", "day").agg(F.sum("out_qty").alias("qty"))
    )


def forecast_daily_dispatch(shipments: DataFrame, lots: DataFrame, as_of: dt.date | None = None,
                            horizon_days: int = 14, weeks: int = 8) -> DataFrame:
    """Bundles per owner for each of the ``horizon_days`` days after ``as_of``.

    Each forecast is the mean of the same weekday over the ``weeks`` weeks up
    to ``as_of``, days without slips counting as 0. Owners with no slip in
    that window get no forecast.
    """
    series = daily_owner_series(shipments, lots)
    if as_of is None:
        v = series.agg(F.max("day")).first()[0]
        as_of = v
    if as_of is None:
        return shipments.sparkSession.createDataFrame(
            [], "owner_name string, day date, weekday string, forecast_qty decimal(20,2)")
    first = as_of - dt.timedelta(days=7 * weeks - 1)
    window = series.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(as_of)))
    by_weekday = window.groupBy(F.col("owner_name").alias("_owner"), F.dayofweek("day").alias("_wd")).agg(
        (F.sum("qty") / F.lit(weeks)).alias("_mean"))
    owners = window.select("owner_name").distinct()
    future = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon_days)))
    days = owners.select("owner_name", F.explode(future).alias("day")).withColumn("_dow", F.dayofweek("day"))
    cond = F.col("owner_name").eqNullSafe(F.col("_owner")) & (F.col("_dow") == F.col("_wd"))
    return days.join(by_weekday, cond, "left").select(
        "owner_name", "day", F.date_format("day", "EEE").alias("weekday"),
        F.coalesce(F.col("_mean"), F.lit(0)).cast("decimal(20,2)").alias("forecast_qty"),
    )
