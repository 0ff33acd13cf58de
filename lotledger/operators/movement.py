"""Stock movement over time: aging of what is in stock, monthly movement per owner, vehicle visits.

All three aggregate first (per lot, per owner and month, per plate and day)
and only then order or window over the small aggregated rows, so a bulk lot,
a large owner or a busy vehicle never becomes a single-task group of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utrim
from .dispatch import real_plate
from .stock import stock_balance

# Age bands of stock in days since receipt: upper bounds, inclusive.
AGE_BANDS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]
OLDEST_BAND = "365+"


def lot_aging(lots: DataFrame, shipments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per lot in stock at the end of ``as_of``: days since receipt and its age band."""
    end = F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    bal = stock_balance(lots.where(F.col("date_at") < end), shipments.where(F.col("out_date") < end))
    age = F.datediff(F.lit(as_of), F.to_date("last_in_date"))
    band = F.lit(OLDEST_BAND)
    for upper, name in reversed(AGE_BANDS):
        band = F.when(age <= F.lit(upper), F.lit(name)).otherwise(band)
    return bal.where(F.col("stock_qty") > F.lit(0)).select(
        "lot_no", utrim("owner_name").alias("owner_name"), "stock_qty", age.alias("age_days"),
        band.alias("age_band"),
    )


def owner_monthly_movement(lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per trimmed owner and month: bundles received, bundles shipped and closing stock.

    Receipts count in the month of ``date_at`` (NULL bundles as 0); shipments
    of lines with a lot count in the month of ``out_date``. Closing stock is
    everything received minus everything shipped up to the month's end.
    """
    owners = lots.select("lot_no", utrim("owner_name").alias("owner_name"))
    received = lots.select(utrim("owner_name").alias("owner_name"),
                           F.date_format("date_at", "yyyy-MM").alias("month"),
                           F.coalesce(F.col("bundle_qty"), F.lit(0)).alias("q")) \
        .groupBy("owner_name", "month").agg(F.sum("q").alias("received"))
    shipped = shipments.select("lot_no", F.date_format("out_date", "yyyy-MM").alias("month"), "out_qty") \
        .groupBy("lot_no", "month").agg(F.sum("out_qty").alias("q")) \
        .join(owners, "lot_no").groupBy("owner_name", "month").agg(F.sum("q").alias("shipped"))
    both = received.join(shipped, ["owner_name", "month"], "full_outer").select(
        "owner_name", "month",
        F.coalesce("received", F.lit(0)).cast("decimal(38,1)").alias("received"),
        F.coalesce("shipped", F.lit(0)).cast("decimal(38,1)").alias("shipped"),
    )
    w = Window.partitionBy("owner_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("closing_stock", (F.sum("received").over(w) - F.sum("shipped").over(w))
                           .cast("decimal(38,1)"))


def vehicle_turnaround(shipments: DataFrame) -> DataFrame:
    """Per real plate: loading days, slips, and mean and longest gap in days between loading days."""
    days = (shipments.select(real_plate(F.col("car_no")).alias("plate"), F.to_date("out_date").alias("day"), "out_no")
            .where(F.col("plate").isNotNull())
            .groupBy("plate", "day").agg(F.count_distinct("out_no").alias("slips")))
    w = Window.partitionBy("plate").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("plate").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.sum("slips").cast("bigint").alias("slips"),
        F.round(F.avg(F.col("gap").cast("decimal(20,0)")), 2).cast("decimal(20,2)").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def owner_storage_days(lots: DataFrame, shipments: DataFrame, until: dt.date) -> DataFrame:
    """Per owner and month up to ``until``, the bundle-days and tonne-days that its lots lay in the warehouse.

    A lot counts from its day of receipt with its stock at the end of each day, never below 0. Lines are summed per lot and
    day; the stock then stands still until the lot's next such day, and that gap is cut at the ends of months, so there
    is no row per day. ``unweighed_days`` are the bundle-days of lots without a unit weight.
    """
    end = F.date_add(F.lit(until), 1)
    kept = lots.where(F.col("bundle_qty").isNotNull() & (F.col("date_at") < end.cast("timestamp_ntz"))).select(
        "lot_no", utrim("owner_name").alias("owner_name"), "bundle_qty", "unit_wt", F.to_date("date_at").alias("received"))
    daily = shipments.where(F.col("out_date") < end.cast("timestamp_ntz")).groupBy("lot_no", F.to_date("out_date").alias("day")).agg(
        F.sum("out_qty").alias("shipped"))
    # What left before the receipt counts from then on.
    steps = kept.join(daily, "lot_no").withColumn("day", F.greatest("received", "day"))
    steps = steps.unionByName(kept.withColumns({"day": F.col("received"), "shipped": F.lit(0).cast("decimal(20,1)")}))
    steps = steps.groupBy(*kept.columns, "day").agg(F.sum("shipped").alias("shipped"))
    w = Window.partitionBy("lot_no").orderBy("day")  # a row per day at most
    stock = F.col("bundle_qty") - F.coalesce(F.sum("shipped").over(w), F.lit(0))
    gaps = steps.withColumns({"stock": stock, "next": F.coalesce(F.lead("day").over(w), end)}).where("stock > 0")
    months = gaps.withColumn("month", F.explode(F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("next", 1), "month"), F.expr("interval 1 month"))))
    days = F.datediff(F.least("next", F.add_months("month", 1)), F.greatest("day", "month"))
    spent = months.withColumn("days", (F.col("stock") * days).try_cast("decimal(17,1)"))
    return spent.groupBy("owner_name", F.date_format("month", "yyyy-MM").alias("month")).agg(
        F.sum("days").cast("decimal(38,1)").alias("bundle_days"),
        F.round(F.sum(F.col("days") * F.col("unit_wt")), 3).cast("decimal(38,3)").alias("tonne_days"),
        F.sum(F.when(F.col("unit_wt") == 0, F.col("days")).otherwise(0)).cast("decimal(38,1)").alias("unweighed_days"))
