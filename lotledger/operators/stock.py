"""Stock: received bundles minus shipped bundles, per lot and in total.

Shipments are aggregated per lot *before* they meet the lot ledger. The
aggregation is partial (map-side) first, so a bulk lot that draws a large share
of all lines is combined inside each task and never becomes a hot shuffle key;
the join afterwards sees one row per lot on both sides. Lot keys match exactly
(binary, untrimmed): shipment lines naming no lot are ignored by stock figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import format_report_columns
from ..functions.ordering import with_position
from ..functions.text import utrim

BALANCE_COLUMNS = [
    "lot_no", "owner_name", "steel_type", "size", "maker",
    "in_qty", "out_sum", "stock_qty", "last_out_date", "last_in_date",
]


def shipped_per_lot(shipments: DataFrame) -> DataFrame:
    """One row per shipped lot key: ``out_sum``, ``lines`` and ``last_out_date``."""
    return shipments.groupBy("lot_no").agg(
        F.sum("out_qty").alias("out_sum"),
        F.count(F.lit(1)).alias("lines"),
        F.max("out_date").alias("last_out_date"),
    )


def stock_balance(lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per lot: received, shipped and current stock with last shipment and receipt times.

    Pending lines count as shipped. Stock may be negative and is NULL when
    ``bundle_qty`` is NULL.
    """
    shipped = shipped_per_lot(shipments.select("lot_no", "out_qty", "out_date"))
    out_sum = F.coalesce(F.col("out_sum"), F.lit(0).cast("decimal(20,1)"))
    return lots.join(shipped, "lot_no", "left").select(
        "lot_no", "owner_name", "steel_type", "size", "maker",
        F.col("bundle_qty").cast("decimal(10,1)").alias("in_qty"),
        out_sum.cast("decimal(20,1)").alias("out_sum"),
        (F.col("bundle_qty") - out_sum).cast("decimal(21,1)").alias("stock_qty"),
        "last_out_date",
        F.col("date_at").alias("last_in_date"),
    )


def stock_report(lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """The stock page: ordered by stock (NULL last), receipt time, key; with ``pos`` and ``depleted``.

    NULL quantities become 0 only after sorting, so a lot of unknown stock
    sorts last yet shows 0.
    """
    bal = stock_balance(lots, shipments).join(lots.select("lot_no", "date_at"), "lot_no")
    ordered = with_position(
        bal, [F.col("stock_qty").desc_nulls_last(), F.col("date_at").desc_nulls_last(), F.col("lot_no").asc()]
    )
    stock = F.coalesce(F.col("stock_qty"), F.lit(0).cast("decimal(21,1)")).cast("decimal(21,1)")
    return ordered.select(
        F.col("pos").cast("int").alias("pos"),
        "lot_no", "owner_name", "steel_type", "size", "maker",
        F.coalesce(F.col("in_qty"), F.lit(0).cast("decimal(10,1)")).cast("decimal(10,1)").alias("in_qty"),
        "out_sum",
        stock.alias("stock_qty"),
        "last_out_date",
        (stock < F.lit(0.5)).alias("depleted"),
    )


def stock_totals(balance: DataFrame) -> DataFrame:
    """Grand totals over a stock balance; exactly one row, also for empty input."""
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast("decimal(38,1)")

    t = balance.agg(
        total("in_qty").alias("total_in"),
        total("out_sum").alias("total_out"),
        total("stock_qty").alias("total_stock"),
    )
    return t.select(
        "total_in", "total_out", "total_stock",
        *[F.col(c).cast("bigint").alias(f"{c}_whole") for c in ("total_in", "total_out", "total_stock")],
    )


def depleted_lots(balance: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Lots whose stock, NULL taken as 0, is below ``threshold``."""
    stock = F.coalesce(F.col("stock_qty"), F.lit(0)).cast("decimal(21,1)")
    return balance.where(stock < F.lit(threshold)).select("lot_no", "owner_name", stock.alias("stock_qty"))


def stock_as_of(lots: DataFrame, shipments: DataFrame, day: str) -> DataFrame:
    """Stock of every lot received before the end of ``day`` (``yyyy-MM-dd``), by save times."""
    bound = F.date_add(F.to_date(F.lit(day)), 1).cast("timestamp_ntz")
    past_lines = shipments.where(F.col("out_date") < bound)
    bal = stock_balance(lots.where(F.col("date_at") < bound), past_lines)
    return bal.select("lot_no", "in_qty", "out_sum", "stock_qty")


def owner_stock_summary(balance: DataFrame) -> DataFrame:
    """Stock per cargo owner (owner name trimmed of Unicode white space, case kept)."""
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    return (
        balance.withColumn("owner_name", utrim("owner_name"))
        .groupBy("owner_name")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.sum(z("in_qty")).cast("decimal(38,1)").alias("in_qty"),
            F.sum(z("out_sum")).cast("decimal(38,1)").alias("out_sum"),
            F.sum(z("stock_qty")).cast("decimal(38,1)").alias("stock_qty"),
            F.count_if(F.col("stock_qty") < F.lit(0)).alias("overdrawn"),
        )
    )


def unit_weight_gaps(lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipped lots whose unit weight is 0, so their dispatch weights report as zero."""
    gaps = lots.where(F.col("unit_wt") == F.lit(0)).select("lot_no")
    return shipped_per_lot(shipments).join(gaps, "lot_no", "left_semi").select(
        "lot_no", "lines", F.col("out_sum").cast("decimal(20,1)").alias("out_qty"), "last_out_date"
    )


def requested_keys(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL exact lot keys named by requests."""
    return requests.where(F.col("lot_no").isNotNull()).select("lot_no").distinct()


def available_stock(keys: DataFrame, lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """One stock figure per requested key; 0 for a key the ledger lacks, NULL for unknown quantity.

    Shipment lines are summed per lot before they meet the keys, so a bulk lot's lines stay spread over tasks.
    """
    keys = keys.select("lot_no").distinct()
    shipped = shipped_per_lot(shipments)
    known = lots.select("lot_no", "bundle_qty", F.lit(True).alias("_known"))
    j = keys.join(known, "lot_no", "left").join(shipped.select("lot_no", "out_sum"), "lot_no", "left")
    stock = F.when(
        F.col("_known").isNull(), F.lit(0)
    ).otherwise(F.col("bundle_qty") - F.coalesce(F.col("out_sum"), F.lit(0)))
    return j.select(
        "lot_no",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        stock.cast("decimal(21,1)").alias("stock"),
    )


def stock_for_lots(lots: DataFrame, shipments: DataFrame, keys: DataFrame) -> DataFrame:
    """Stock of the chosen lots ordered by key, numbered from 1; repeated or unknown keys add nothing."""
    keys = keys.select("lot_no").distinct()
    bal = stock_balance(lots.join(keys, "lot_no", "left_semi"), shipments).drop("last_in_date")
    ordered = with_position(bal, [F.col("lot_no").asc()])
    return ordered.select(F.col("pos").cast("int").alias("pos"), *[c for c in BALANCE_COLUMNS if c != "last_in_date"])


def lookup_lots(lots: DataFrame, keys: DataFrame) -> DataFrame:
    """Lots named by ``keys`` (exact match) as the lookup shows them: every column but ``unit_wt``."""
    return lots.join(keys.select("lot_no").distinct(), "lot_no", "left_semi").select(
        "lot_no", "vessel_name", "bl_no", "owner_name", "cargo_no", "cargo_type", "size",
        "bundle_qty", "mt_weight", "maker", "steel_type", "date_at",
    )


def list_lots(lots: DataFrame) -> DataFrame:
    """Every lot with all columns, newest receipt first, then by key; ``pos`` from 1."""
    cols = lots.columns
    ordered = with_position(lots, [F.col("date_at").desc_nulls_last(), F.col("lot_no").asc()])
    return ordered.select(F.col("pos").cast("bigint").alias("pos"), *cols)


def export_lots_json(lots: DataFrame) -> DataFrame:
    """One JSON object per lot, NULLs kept as ``null``; quantities as strings with full scale."""
    obj = F.struct(
        "lot_no", "vessel_name", "bl_no", "owner_name", "cargo_no", "cargo_type", "size",
        F.col("bundle_qty").cast("string").alias("bundle_qty"),
        F.col("mt_weight").cast("string").alias("mt_weight"),
        "maker", "steel_type",
        F.date_format("date_at", "yyyy-MM-dd HH:mm").alias("date"),
    )
    return lots.select("lot_no", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def stock_report_text(report: DataFrame) -> DataFrame:
    """The stock report as export text: one decimal for bundles, minute-precision times."""
    text = format_report_columns(report, {"in_qty": "qty", "out_sum": "qty", "stock_qty": "qty", "last_out_date": "minute"})
    return text.select("pos", "lot_no", "in_qty", "out_sum", "stock_qty", F.col("last_out_date").alias("last_out"))
