"""Checks of pasted sheets before and after saving: mistyped lots, contradicted lots, and what the ledger holds of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.partitioning import join_ledger
from ..functions.text import strip_ws, utrim

UNKNOWN = "미상"  # stands for an unknown value
COMPARED_FIELDS = ["owner_name", "size", "maker"]


def _bare(text: Column | str) -> Column:
    """Text without white space, upper-cased."""
    return F.upper(strip_ws(text))


def _shortened(text: Column) -> Column:
    """The text itself and the text without each one of its characters."""
    size = F.char_length(text)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    return F.array_distinct(F.concat(F.array(text), without))


def suggest_lots(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """For each lot that sheet lines name and the ledger lacks, the lots one typing error or less away.

    Keys compare without white space and case. Two keys that differ in one character at most become equal when each loses
    one character or none, so an equi-join on the shortened keys finds all pairs worth measuring. Lots at distance 0
    exclude those at distance 1. ``pastes`` counts the sheets that name the unknown lot.
    """
    unknown = lines.select("paste_id", "lot_no").distinct()
    unknown = join_ledger(unknown, lots.select("lot_no"), "lot_no", "left_anti")
    unknown = unknown.groupBy("lot_no").agg(F.count(F.lit(1)).alias("pastes")).select(
        F.col("lot_no").alias("unknown_lot"), "pastes", _bare("lot_no").alias("_typed"))
    known = lots.select("lot_no", _bare("lot_no").alias("_known"))
    # Shortening makes many rows of each key, so neither side may be broadcast, however small it was before.
    near = unknown.withColumn("_key", F.explode(_shortened(F.col("_typed")))).join(
        known.withColumn("_key", F.explode(_shortened(F.col("_known")))).hint("merge"), "_key")
    pairs = near.select("unknown_lot", "lot_no", "pastes", F.levenshtein("_typed", "_known").alias("distance")).where(
        "distance <= 1").distinct()
    least = pairs.groupBy("unknown_lot").agg(F.min("distance").alias("distance"))
    return pairs.join(least, ["unknown_lot", "distance"], "left_semi").select("unknown_lot", "lot_no", "distance", "pastes")


def first_of_equal_pastes(pastes: DataFrame) -> DataFrame:
    """``pastes`` without those whose body repeats that of one with a lower id."""
    return pastes.join(pastes.groupBy(F.sha2("body", 256)).agg(F.min("paste_id").alias("paste_id")).select("paste_id"), "paste_id", "left_semi")


def reconcile_with_ledger(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per slip and lot, what the sheets say and what the shipment ledger holds of the slips they name.

    ``status`` is ``missing`` without a ledger line, ``extra`` without a sheet line, ``differs`` where the sums are unequal, else
    ``saved``. Both sides are summed before they meet. Sheet quantities count as an import would store them.
    """
    keys = ["out_no", "lot_no"]

    def summed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*[utrim(k).alias(k) for k in keys], F.round("out_qty", 1).alias("q")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{side}_lines"), F.sum("q").cast("decimal(38,1)").alias(f"{side}_qty"))

    sheet = summed(lines, "sheet")
    ledger = summed(shipments, "ledger").join(sheet.select("out_no").distinct(), "out_no", "left_semi")
    both = sheet.join(ledger, keys, "full_outer")
    status = (F.when(F.col("ledger_lines").isNull(), "missing").when(F.col("sheet_lines").isNull(), "extra")
              .when(F.col("sheet_qty") != F.col("ledger_qty"), "differs").otherwise("saved"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sheet_lines", "ledger_lines")]
    sums = [F.coalesce(c, F.lit(0)).cast("decimal(38,1)").alias(c) for c in ("sheet_qty", "ledger_qty")]
    return both.select(*keys, *counts, *sums, status.alias("status"))


def mismatched_lines(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Sheet lines whose owner, size or mill contradicts the lot they name, one row per line and field.

    White space and case do not matter, and an empty or unknown value on either side contradicts nothing.
    """
    def stated(value: Column) -> Column:
        return F.when(~_bare(value).isin("", UNKNOWN), _bare(value))

    both = join_ledger(lines, lots.select("lot_no", F.struct(*COMPARED_FIELDS).alias("lot")), "lot_no", "inner")
    found = F.array(*[F.when(stated(F.col(f)) != stated(F.col(f"lot.{f}")), F.struct(
        F.lit(f).alias("field"), F.col(f).alias("sheet_value"), F.col(f"lot.{f}").alias("lot_value"))) for f in COMPARED_FIELDS])
    return both.select("paste_id", "seq", "out_no", "lot_no", F.explode(F.array_compact(found)).alias("m")).select(
        "paste_id", "seq", "m.field", "out_no", "lot_no", "m.sheet_value", "m.lot_value")
