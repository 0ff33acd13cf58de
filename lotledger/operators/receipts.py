"""Receipt uploads: header aliases, control totals, lot rows, workbook preview and the upsert.

Column resolution and control totals are computed inside each upload's row
(array functions over its headers and rows), so they need no shuffle; only
the per-row jobs explode the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.partitioning import keep_rows, spread
from ..functions.text import WS_CLASS, parse_strict_or_zero, utrim
from ..sources.tables import LOT_NAMES

NUM = "decimal(38,9)"
NUM28 = "decimal(28,9)"
UNKNOWN = "미상"  # placeholder for an unknown bill of lading or mill

# Normalised header aliases per lot field, in priority order (headers lose all
# white space and every '/', then are upper-cased).
RECEIPT_ALIASES = {
    "lot_no": ["LOTNO", "LOT"],
    "vessel_name": ["선명"],
    "owner_name": ["원화주", "화주"],
    "bundle_qty": ["재고수량", "수량"],
    "mt_weight": ["재고중량", "중량"],
    "size": ["규격"],
    "bl_no": ["CN"],
    "maker": ["원산지"],
    "cargo_no": ["통관"],
    "cargo_type": ["수탁품"],
    "steel_type": ["강종", "재질", "STEEL"],
    "unit_wt": ["단위중량"],
}
REQUIRED_RECEIPT_FIELDS = ["lot_no", "vessel_name", "owner_name", "bundle_qty", "mt_weight"]
# Exact workbook headers of the receipt preview.
WORKBOOK_HEADERS = {
    "owner_name": "화주",
    "cargo_type": "수탁품",
    "size": "규격",
    "unit_wt": "단위중량",
    "stock_qty": "재고수량",
    "stock_wt": "재고중량",
}
WORKBOOK_LOT_HEADERS = ["LOT / NO", "LOT/NO"]
ATTRIBUTES = ["vessel_name", "owner_name", "cargo_no", "bl_no", "maker", "cargo_type", "steel_type", "size",
              "bundle_qty", "mt_weight"]


def _idx(pos: F.Column) -> F.Column:
    return F.nullif(pos, F.lit(0)).cast("int") - F.lit(1)


def normalized_headers(headers: F.Column) -> F.Column:
    """Headers without any white space or '/', upper-cased."""
    return F.transform(headers, lambda h: F.upper(F.regexp_replace(h, f"{WS_CLASS}|/", "")))


def receipt_columns(norm: F.Column) -> F.Column:
    """A struct of 0-based column indexes per lot field, by the earliest alias any normalised header equals."""
    return F.struct(*[
        F.coalesce(*[_idx(F.array_position(norm, a)) for a in aliases]).alias(f)
        for f, aliases in RECEIPT_ALIASES.items()
    ])


def with_receipt_columns(parsed: DataFrame) -> DataFrame:
    """Uploads with ``cols`` (field indexes), ``missing`` (unresolved required fields) and ``complete``.

    Every upload keeps its row; ``cols`` and ``missing`` only mean something
    where ``ok``, and ``complete`` marks accepted uploads with every required
    column. Jobs select rows through these flags inside explodes rather than
    with filters (see :func:`keep_rows`).
    """
    staged = (parsed.withColumn("_norm", normalized_headers(F.col("headers")))
              .withColumn("cols", receipt_columns(F.col("_norm"))).drop("_norm"))
    missing = F.filter(F.array(*[F.when(F.col(f"cols.{f}").isNull(), F.lit(f)) for f in REQUIRED_RECEIPT_FIELDS]),
                       lambda x: x.isNotNull())
    staged = staged.withColumn("missing", missing)
    return staged.withColumn("complete", F.col("ok") & (F.size("missing") == F.lit(0)))


def resolve_receipt_columns(resolved: DataFrame) -> DataFrame:
    """One row per accepted upload and lot field: the supplying column or NULL."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"cols.{f}").alias("col_idx"))
                      for f in RECEIPT_ALIASES])
    return resolved.select("upload_id", F.explode_outer(F.when(F.col("ok"), pairs)).alias("p")).where(
        F.col("p").isNotNull()).select("upload_id", "p.field", "p.col_idx")


def missing_receipt_columns(resolved: DataFrame) -> DataFrame:
    """Required lot fields each accepted upload does not supply."""
    return resolved.select("upload_id", F.explode_outer(F.when(F.col("ok"), F.col("missing"))).alias("field")).where(
        F.col("field").isNotNull())


def reconcile_control_totals(resolved: DataFrame, tol: float = 0.0001) -> DataFrame:
    """Re-add quantity and weight over every raw row and compare with the declared totals.

    Rows are exploded and summed per upload; the partial aggregation adds up
    each task's share of a large upload before the shuffle.
    """
    rows = resolved.select("upload_id", F.col("cols.bundle_qty").alias("_qi"), F.col("cols.mt_weight").alias("_wi"),
                           F.posexplode_outer(F.when(F.col("complete"), F.col("rows"))).alias("_pos", "_row")).where(
        F.col("_pos").isNotNull())
    sums = rows.groupBy("upload_id").agg(
        F.sum(parse_strict_or_zero(F.get(F.col("_row"), F.col("_qi")))).cast(NUM).alias("server_qty"),
        F.sum(parse_strict_or_zero(F.get(F.col("_row"), F.col("_wi")))).cast(NUM).alias("server_wt"),
    )
    declared = resolved.select("upload_id", "declared_qty", "declared_wt")
    j = declared.join(sums, "upload_id").select(
        "upload_id",
        F.coalesce("server_qty", F.lit(0).cast(NUM)).alias("server_qty"),
        F.coalesce("server_wt", F.lit(0).cast(NUM)).alias("server_wt"),
        "declared_qty", "declared_wt",
    )
    ok = (F.abs(F.col("server_qty") - F.col("declared_qty")) <= F.lit(tol)) & (
        F.abs(F.col("server_wt") - F.col("declared_wt")) <= F.lit(tol)
    )
    return j.withColumn("ok", ok)


def _cell(idx: F.Column) -> F.Column:
    return utrim(F.coalesce(F.get(F.col("_row"), idx), F.lit("")))


def _rounded(idx: F.Column, scale: int, precision: int) -> F.Column:
    return F.round(parse_strict_or_zero(F.get(F.col("_row"), idx)), scale).try_cast(f"decimal({precision},{scale})")


def normalize_receipt_rows(resolved: DataFrame) -> DataFrame:
    """Lot rows of complete uploads; rows with a blank or ``nan`` lot are skipped.

    Also carries ``uploaded_at`` and ``has_unit_wt`` for the upsert.
    """
    rows = resolved.select("upload_id", "uploaded_at", "cols",
                           F.posexplode_outer(F.when(F.col("complete"), F.col("rows"))).alias("_pos", "_row")).where(
        F.col("_pos").isNotNull())
    rows = spread(rows, "upload_id", "_pos")

    def placeholder(idx: F.Column) -> F.Column:
        v = _cell(idx)
        return F.when(v == F.lit(""), F.lit(UNKNOWN)).otherwise(v)

    out = rows.select(
        "upload_id",
        (F.col("_pos") + F.lit(1)).cast("bigint").alias("seq"),
        _cell(F.col("cols.lot_no")).alias("lot_no"),
        _cell(F.col("cols.vessel_name")).alias("vessel_name"),
        _cell(F.col("cols.owner_name")).alias("owner_name"),
        _cell(F.col("cols.cargo_no")).alias("cargo_no"),
        placeholder(F.col("cols.bl_no")).alias("bl_no"),
        placeholder(F.col("cols.maker")).alias("maker"),
        _cell(F.col("cols.cargo_type")).alias("cargo_type"),
        _cell(F.col("cols.steel_type")).alias("steel_type"),
        _cell(F.col("cols.size")).alias("size"),
        _rounded(F.col("cols.bundle_qty"), 1, 10).alias("bundle_qty"),
        _rounded(F.col("cols.mt_weight"), 3, 10).alias("mt_weight"),
        F.when(F.col("cols.unit_wt").isNotNull(), _rounded(F.col("cols.unit_wt"), 6, 20)).alias("unit_wt"),
        "uploaded_at",
        F.col("cols.unit_wt").isNotNull().alias("has_unit_wt"),
    )
    return keep_rows(out, (F.col("lot_no") != F.lit("")) & (F.lower("lot_no") != F.lit("nan")))


RECEIPT_ROW_COLUMNS = ["upload_id", "seq", "lot_no", "vessel_name", "owner_name", "cargo_no", "bl_no", "maker",
                       "cargo_type", "steel_type", "size", "bundle_qty", "mt_weight", "unit_wt"]


def accepted_receipt_rows(resolved: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Normalised rows of uploads that also pass their control totals."""
    good = reconciled.where(F.col("ok")).select("upload_id")
    return normalize_receipt_rows(resolved).join(good, "upload_id", "left_semi")


def latest_receipts(rows: DataFrame) -> DataFrame:
    """Per exact lot key, the row that wins when rows apply one by one: the last by (uploaded_at, upload_id, seq).

    ``max_by`` aggregates partially on the map side, so a key repeated across
    many uploads never gathers in one task.
    """
    order = F.struct("uploaded_at", "upload_id", "seq")
    payload = F.struct(*[c for c in rows.columns if c != "lot_no"])
    return rows.groupBy("lot_no").agg(F.max_by(payload, order).alias("w")).select("lot_no", "w.*")


def upsert_lots(lots: DataFrame, winners: DataFrame, now: str | None) -> DataFrame:
    """The lot ledger after applying the winning receipt rows.

    Existing keys take the ten attributes (keeping ``date_at``, and
    ``unit_wt`` unless the upload had a unit-weight column); new keys are
    added with ``date_at = now`` and ``unit_wt`` from the upload or 0.
    """
    w = winners.select("lot_no", *[F.col(c).alias(f"_n_{c}") for c in ATTRIBUTES],
                       F.col("unit_wt").alias("_n_unit_wt"), F.col("has_unit_wt").alias("_n_has"),
                       F.lit(True).alias("_hit"))
    updated = lots.join(w, "lot_no", "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in LOT_NAMES:
        if c in ATTRIBUTES:
            cols.append(F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "unit_wt":
            cols.append(F.when(hit & F.col("_n_has"), F.col("_n_unit_wt")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    kept = updated.select(*cols)
    new = winners.join(lots.select("lot_no"), "lot_no", "left_anti").select(
        "lot_no", *ATTRIBUTES,
        F.coalesce(F.col("unit_wt"), F.lit(0)).cast("decimal(20,6)").alias("unit_wt"),
        F.lit(now).cast("timestamp_ntz").alias("date_at"),
    )
    return kept.unionByName(new.select(*LOT_NAMES))


def receipt_rejects(parsed: DataFrame, resolved: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Per refused upload, the first reason: the parse reason, ``missing_columns`` or ``control_totals``."""
    reason = F.when(~F.col("ok"), F.col("reason")).when(~F.col("complete"), F.lit("missing_columns"))
    first = keep_rows(resolved.select("upload_id", reason.alias("reason")), F.col("reason").isNotNull())
    bad_totals = keep_rows(reconciled, ~F.col("ok")).select("upload_id", F.lit("control_totals").alias("reason"))
    return first.unionByName(bad_totals)


def processed_counts(rows: DataFrame) -> DataFrame:
    """Per accepted upload, how many rows it applied (repeats and updates included)."""
    return rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("processed"))


# ---- workbook preview ---------------------------------------------------------------------

def normalize_workbook_rows(parsed: DataFrame) -> DataFrame:
    """Every data row of accepted uploads on the workbook preview fields, by exact header names."""
    ok = parsed
    lot_idx = F.coalesce(*[_idx(F.array_position("headers", h)) for h in WORKBOOK_LOT_HEADERS])
    idx = {f: _idx(F.array_position("headers", h)) for f, h in WORKBOOK_HEADERS.items()}
    rows = ok.select("upload_id", lot_idx.alias("_lot"), *[i.alias(f"_{f}") for f, i in idx.items()],
                     F.posexplode_outer(F.when(F.col("ok"), F.col("rows"))).alias("_pos", "_row")).where(
        F.col("_pos").isNotNull())
    rows = spread(rows, "upload_id", "_pos")

    def num(f: str) -> F.Column:
        return parse_strict_or_zero(F.get(F.col("_row"), F.col(f"_{f}"))).try_cast(NUM28)

    return rows.select(
        "upload_id", (F.col("_pos") + F.lit(1)).cast("bigint").alias("seq"),
        _cell(F.col("_lot")).alias("lot_no"),
        _cell(F.col("_owner_name")).alias("owner_name"),
        _cell(F.col("_cargo_type")).alias("cargo_type"),
        _cell(F.col("_size")).alias("size"),
        num("unit_wt").alias("unit_wt"), num("stock_qty").alias("stock_qty"), num("stock_wt").alias("stock_wt"),
    )


def validate_workbook_rows(rows: DataFrame) -> DataFrame:
    """Rows without a lot (``no_lot``) or without positive stock quantity (``bad_qty``)."""
    reason = F.when(F.col("lot_no") == F.lit(""), F.lit("no_lot")).when(
        F.col("stock_qty") <= F.lit(0), F.lit("bad_qty")
    )
    return rows.select("upload_id", "seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def receipt_batch_totals(rows: DataFrame) -> DataFrame:
    """Per upload: row count, exact quantity total, weight total rounded after summing."""
    return rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("stock_qty").cast(NUM).alias("total_qty"),
        F.round(F.sum("stock_wt"), 3).cast("decimal(38,3)").alias("total_wt"),
    )


def preview_receipt_rows(rows: DataFrame, limit: int = 1000) -> DataFrame:
    """The first ``limit`` rows of each upload, for display; totals elsewhere use every row."""
    return rows.where(F.col("seq") <= F.lit(limit))


def preview_receipt_uploads(parsed: DataFrame, rows: DataFrame) -> DataFrame:
    """Per accepted upload: the preview's row count, totals, bad rows and verdict."""
    bad = (F.col("lot_no") == F.lit("")) | (F.col("stock_qty") <= F.lit(0))
    per = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("stock_qty").cast(NUM).alias("total_qty"),
        F.round(F.sum("stock_wt"), 3).cast("decimal(38,3)").alias("total_wt"),
        F.count_if(bad).alias("bad_rows"),
    )
    ups = keep_rows(parsed.select("upload_id", "ok"), F.col("ok")).select("upload_id")
    j = ups.join(per, "upload_id", "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return j.select(
        "upload_id", n.alias("row_count"),
        F.coalesce(F.col("total_qty"), F.lit(0).cast(NUM)).alias("total_qty"),
        F.coalesce(F.col("total_wt"), F.lit(0).cast("decimal(38,3)")).alias("total_wt"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        ((n > F.lit(0)) & (F.coalesce(F.col("bad_rows"), F.lit(0)) == F.lit(0))).alias("valid"),
    )
