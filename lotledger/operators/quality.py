"""Data-quality jobs: the ledgers' declared rules and key hygiene as reports.

Rules are evaluated per row into an array of violations and exploded, so a
table is scanned once per rule family. Uniqueness and known-key checks use
grouped counts and anti joins rather than collecting keys anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import clean_text_columns, parse_number_columns
from ..functions.text import utrim

LOT_REQUIRED = ["vessel_name", "owner_name", "bl_no", "maker", "unit_wt", "date_at"]
# Declared text widths of the lot ledger, in characters.
LOT_LIMITS = {
    "lot_no": 30, "vessel_name": 30, "owner_name": 30,
    "cargo_no": 20, "bl_no": 20, "maker": 20, "cargo_type": 20, "steel_type": 20, "size": 20,
}
SHIPMENT_REQUIRED = ["out_no", "lot_no", "out_qty", "out_date"]
# Declared text widths of the shipment ledger, in characters.
SHIPMENT_LIMITS = {"out_no": 30, "lot_no": 30, "car_no": 20}


def _violation(cond: F.Column, column: str, rule: str) -> F.Column:
    return F.when(cond, F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule")))


def _row_rules(required: list[str], limits: dict[str, int]) -> F.Column:
    checks = [_violation(F.col(c).isNull(), c, "null_required") for c in required]
    checks += [_violation(F.char_length(c) > F.lit(n), c, "too_long") for c, n in limits.items()]
    return F.explode(F.array_compact(F.array(*checks)))


def _duplicates(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where(F.col("count") > F.lit(1)).select(key)


def check_lot_constraints(lots: DataFrame) -> DataFrame:
    """One row per distinct (lot_no, column, rule) violation of the lot ledger's rules."""
    per_row = lots.select("lot_no", _row_rules(LOT_REQUIRED, LOT_LIMITS).alias("v")).select(
        "lot_no", "v.column", "v.rule"
    )
    dup = _duplicates(lots, "lot_no").select("lot_no", F.lit("lot_no").alias("column"),
                                             F.lit("duplicate_key").alias("rule"))
    return per_row.unionByName(dup).distinct()


def check_shipment_constraints(shipments: DataFrame, lots: DataFrame, unique_slips: bool = False) -> DataFrame:
    """One row per distinct (id, column, rule) violation of the shipment ledger's rules."""
    per_row = shipments.select("id", _row_rules(SHIPMENT_REQUIRED, SHIPMENT_LIMITS).alias("v")).select(
        "id", "v.column", "v.rule"
    )
    dup_ids = shipments.join(_duplicates(shipments, "id"), "id", "left_semi").select(
        "id", F.lit("id").alias("column"), F.lit("duplicate_key").alias("rule")
    )
    unknown = shipments.join(lots.select("lot_no"), "lot_no", "left_anti").select(
        "id", F.lit("lot_no").alias("column"), F.lit("unknown_lot").alias("rule")
    )
    out = per_row.unionByName(dup_ids).unionByName(unknown)
    if unique_slips:
        shared = shipments.join(_duplicates(shipments, "out_no"), "out_no", "left_semi").select(
            "id", F.lit("out_no").alias("column"), F.lit("duplicate_slip").alias("rule")
        )
        out = out.unionByName(shared)
    return out.distinct()


def fold_key(c: F.Column) -> F.Column:
    """A lot key trimmed of Unicode white space and lower-cased."""
    return F.lower(utrim(c))


def orphan_shipments(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Lines whose lot key matches no lot exactly, with the lot they probably meant."""
    orphans = shipments.select("id", "lot_no").join(lots.select("lot_no"), "lot_no", "left_anti")
    folded_lots = lots.groupBy(fold_key(F.col("lot_no")).alias("_fold")).agg(F.min("lot_no").alias("near_match"))
    return orphans.withColumn("_fold", fold_key(F.col("lot_no"))).join(folded_lots, "_fold", "left").select(
        "id", "lot_no", "near_match"
    )


def key_case_conflicts(lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Folded keys with at least two exact spellings among lot and shipment keys.

    Shipment lines are counted per exact key first (partial aggregation), so
    the folding only sees one row per distinct key.
    """
    line_keys = shipments.groupBy("lot_no").agg(F.count(F.lit(1)).alias("lines"))
    lot_keys = lots.select("lot_no").distinct().withColumn("in_lots", F.lit(1))
    keys = line_keys.join(lot_keys, "lot_no", "full_outer").where(F.col("lot_no").isNotNull())
    return (
        keys.groupBy(fold_key(F.col("lot_no")).alias("folded"))
        .agg(
            F.sort_array(F.collect_list("lot_no")).alias("variants"),
            F.sum(F.coalesce(F.col("in_lots"), F.lit(0))).cast("int").alias("in_lots"),
            F.sum(F.coalesce(F.col("lines"), F.lit(0))).cast("bigint").alias("lines"),
        )
        .where(F.size("variants") >= F.lit(2))
    )


TYPED_LOT_FIELDS = ["vessel_name", "owner_name", "cargo_no", "bl_no", "maker", "cargo_type", "steel_type", "size"]


def untidy_lot_text(lots: DataFrame) -> DataFrame:
    """Lot texts that cleaning would change, one row per lot and column: padded values, and blank ones that should be NULL."""
    cleaned = clean_text_columns(lots.select("lot_no", *TYPED_LOT_FIELDS, F.struct(*TYPED_LOT_FIELDS).alias("_typed")), TYPED_LOT_FIELDS, blank=None)
    found = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_typed.{c}")), F.struct(
        F.lit(c).alias("field"), F.col(f"_typed.{c}").alias("value"), F.col(c).alias("cleaned"))) for c in TYPED_LOT_FIELDS])
    return cleaned.select("lot_no", F.explode(F.array_compact(found)).alias("f")).select("lot_no", "f.*")


def ambiguous_quantities(requests: DataFrame) -> DataFrame:
    """Request lines whose typed quantity is one number as a whole cell and another by its leading digits, such as ``5t``.

    The request form takes the first reading and the edit page the second, so these lines are worth asking about.
    """
    typed = requests.select("line_id", "batch_id", "out_qty", F.col("out_qty").alias("whole"), F.col("out_qty").alias("leading"))
    read = parse_number_columns(parse_number_columns(typed, ["whole"]), ["leading"], mode="prefix")
    return read.where(F.col("whole") != F.col("leading"))
