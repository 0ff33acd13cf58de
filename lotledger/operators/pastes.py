"""Pasted dispatch sheets: header resolution, normalised lines, slip groups, previews and import.

Header resolution runs inside each paste's row: for every field the leftmost
matching column is found with array functions over that paste's headers, and
the resulting column indexes travel with the paste into its exploded lines.
Mapping cells to fields therefore needs neither a join nor a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import derive_slip_numbers
from ..functions.ordering import freeze, running_sum, with_position
from ..functions.partitioning import keep_rows, spread
from ..functions.text import WS_CLASS, parse_leading, utrim_bom
from ..sources.sheets import explode_lines, split_sheet

# Loose header patterns per dispatch field (case-insensitive regex search on the
# header without white space, or on that header without ( ) _ - / upper-cased).
DISPATCH_PATTERNS = {
    "date": ["^일자$", "작업일자", "출고일자", "DATE"],
    "number": ["^번호$", "전표번호", "출고번호", "NO$"],
    "lot_no": ["LOTNO", "^LOT/?NO$", "LOT_NO", "^LOT$"],
    "owner_name": ["화주명", "^화주$", "OWNER"],
    "item_name": ["품명", "강종", "ITEM"],
    "size": ["규격", "사이즈", "SIZE"],
    "maker": ["제강사", "MAKER"],
    "car_no": ["차량번호", "^차량$", "차량NO", "CAR"],
    "inout_wt": ["수불중량", "INOUTWT", "중량t"],
}
# Shipped-quantity patterns by tier: the first tier with a match wins.
OUT_QTY_TIERS = [["출고수량", "OUTQTY"], ["운송수량", "TRANSQTY"], ["수불수량"], ["^수량$"]]
DISPATCH_FIELDS = ["date", "number", "lot_no", "owner_name", "item_name", "size", "maker", "car_no",
                   "out_qty", "inout_wt"]
REQUIRED_DISPATCH_FIELDS = ["date", "number", "lot_no", "owner_name", "out_qty", "inout_wt"]
TEXT_FIELDS = ["lot_no", "owner_name", "item_name", "size", "maker", "car_no"]
NUM28 = "decimal(28,9)"
NUM38 = "decimal(38,9)"


def _leftmost(h1: F.Column, h2: F.Column, patterns: list[str]) -> F.Column:
    rx = "(?i)(" + "|".join(patterns) + ")"
    hits = F.zip_with(h1, h2, lambda a, b: F.regexp_like(a, F.lit(rx)) | F.regexp_like(b, F.lit(rx)))
    return F.nullif(F.array_position(hits, True), F.lit(0)).cast("int") - F.lit(1)


def compact_header(h: F.Column) -> F.Column:
    """A header without white space."""
    return F.regexp_replace(h, f"{WS_CLASS}+", "")


def bare_header(compact: F.Column) -> F.Column:
    """A compact header without ( ) _ - / and upper-cased."""
    return F.upper(F.regexp_replace(compact, r"[()_\-/]", ""))


def resolve_columns(h1: F.Column, h2: F.Column) -> F.Column:
    """A struct of 0-based column indexes, one field per dispatch field (NULL when unresolved)."""
    idx = {f: _leftmost(h1, h2, p) for f, p in DISPATCH_PATTERNS.items()}
    idx["out_qty"] = F.coalesce(*[_leftmost(h1, h2, tier) for tier in OUT_QTY_TIERS])
    return F.struct(*[idx[f].alias(f) for f in DISPATCH_FIELDS])


def paste_sheets(pastes: DataFrame) -> DataFrame:
    """One row per paste: ``paste_id``, ``pasted_at``, ``headers``, raw ``lines``, ``cols`` and ``missing``.

    Pastes without any non-blank line keep a row with NULL headers so that
    they can be reported as missing every required column.
    """
    sheets = split_sheet(spread(pastes.select("paste_id", "pasted_at", "body"), "paste_id"), "paste_id").drop("body")
    allp = (
        sheets.withColumn("_h1", F.transform("headers", compact_header))
        .withColumn("_h2", F.transform("_h1", bare_header))
        .withColumn("cols", resolve_columns(F.col("_h1"), F.col("_h2")))
        .drop("_h1", "_h2")
    )
    missing = F.filter(
        F.array(*[F.when(F.col("headers").isNull() | F.col(f"cols.{f}").isNull(), F.lit(f))
                  for f in REQUIRED_DISPATCH_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return allp.withColumn("missing", missing)


def resolve_dispatch_columns(sheets: DataFrame) -> DataFrame:
    """One row per paste with a header line and dispatch field: the supplying column or NULL."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"cols.{f}").alias("col_idx"))
                      for f in DISPATCH_FIELDS])
    gated = F.when(F.col("headers").isNotNull(), pairs)
    return sheets.select("paste_id", F.explode_outer(gated).alias("p")).where(F.col("p").isNotNull()).select(
        "paste_id", "p.field", "p.col_idx")


def missing_dispatch_columns(sheets: DataFrame) -> DataFrame:
    """Required dispatch fields each paste does not supply."""
    return sheets.select("paste_id", F.explode_outer("missing").alias("field")).where(F.col("field").isNotNull())


def _cell(idx: F.Column) -> F.Column:
    return F.coalesce(F.get(F.col("cells"), idx), F.lit(""))


def _leading(cell: F.Column) -> F.Column:
    return F.coalesce(parse_leading(cell).try_cast(NUM28), F.lit(0).cast(NUM28))


def normalize_dispatch_rows(sheets: DataFrame) -> DataFrame:
    """Dispatch lines of pastes with every required column: slip number, trimmed text, leading numbers.

    Rows whose slip number or lot is empty are dropped; ``seq`` keeps its value.
    """
    ok = sheets.withColumn("lines", F.when(F.size("missing") == F.lit(0), F.col("lines")))
    rows = explode_lines(ok, ["paste_id", "cols"])
    rows = derive_slip_numbers(rows.withColumns({"_date": _cell(F.col("cols.date")), "_no": _cell(F.col("cols.number"))}), "_date", "_no")
    text = [utrim_bom(_cell(F.col(f"cols.{f}"))).alias(f) for f in TEXT_FIELDS]
    parsed = rows.select(
        "paste_id", "seq", "out_no", *text,
        _leading(_cell(F.col("cols.out_qty"))).alias("out_qty"),
        _leading(_cell(F.col("cols.inout_wt"))).alias("inout_wt"),
    )
    return keep_rows(parsed, (F.col("out_no") != F.lit("")) & (F.col("lot_no") != F.lit("")))


def slip_groups(lines: DataFrame) -> DataFrame:
    """Per paste and slip: lots in (lot, seq) order, line count and exact subtotals."""
    return lines.groupBy("paste_id", "out_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.transform(F.sort_array(F.collect_list(F.struct("lot_no", "seq"))), lambda x: x["lot_no"]).alias("lot_nos"),
        F.sum("out_qty").cast(NUM38).alias("sum_qty"),
        F.sum("inout_wt").cast(NUM38).alias("sum_wt"),
    )


def dispatch_totals(lines: DataFrame) -> DataFrame:
    """Per paste: distinct slips, lines and exact totals across all its dates."""
    return lines.groupBy("paste_id").agg(
        F.count_distinct("out_no").alias("slips"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("out_qty").cast(NUM38).alias("total_qty"),
        F.sum("inout_wt").cast(NUM38).alias("total_wt"),
    )


def _numbered(df: DataFrame) -> DataFrame:
    return running_sum(df, ["paste_id"], ["first_seq", "lot_no"], {"pos": F.lit(1)}).withColumn(
        "pos", F.col("pos").cast("int")
    )


def distinct_sheet_lots(lines: DataFrame) -> DataFrame:
    """Per paste, the distinct lots it names, numbered in first-seen order."""
    firsts = lines.groupBy("paste_id", "lot_no").agg(F.min("seq").alias("first_seq"))
    return _numbered(firsts).select("paste_id", "lot_no", "first_seq", "pos")


def unknown_sheet_lots(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Per paste, the distinct lots the ledger lacks (exact keys), renumbered in first-seen order."""
    firsts = lines.groupBy("paste_id", "lot_no").agg(F.min("seq").alias("first_seq"))
    unknown = firsts.join(lots.select("lot_no"), "lot_no", "left_anti")
    return _numbered(unknown).select("paste_id", "lot_no", "first_seq", "pos")


def unknown_lot_summary(unknown: DataFrame, sample_size: int = 50) -> DataFrame:
    """Per paste with unknown lots: how many, and the first ``sample_size`` in first-seen order."""
    return unknown.groupBy("paste_id").agg(
        F.count(F.lit(1)).alias("unknown_count"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("pos") <= F.lit(sample_size), F.struct("pos", "lot_no")))),
            lambda x: x["lot_no"],
        ).alias("sample"),
    )


def weight_discrepancy_by_slip(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Per paste and slip: sheet weight against bundles times the ledger's unit weights."""
    unit = lots.select("lot_no", "unit_wt")
    j = lines.join(unit, "lot_no", "left")
    # At these widths the product keeps all its places; wider factors would round each line.
    exact = F.expr("try_cast(out_qty as decimal(22,9)) * try_cast(unit_wt as decimal(15,6))")
    ledger = F.coalesce(exact, F.expr("try_cast(out_qty * unit_wt as decimal(38,15))"), F.lit(0))
    no_unit = F.col("unit_wt").isNull() | (F.col("unit_wt") == F.lit(0))
    g = j.groupBy("paste_id", "out_no").agg(
        F.sum("inout_wt").cast(NUM38).alias("sheet_wt"),
        F.round(F.sum(ledger), 3).cast("decimal(38,3)").alias("ledger_wt"),
        F.count_if(no_unit).alias("no_unit_wt"),
    )
    return g.select("paste_id", "out_no", "sheet_wt", "ledger_wt",
                    (F.col("sheet_wt") - F.col("ledger_wt")).cast(NUM38).alias("diff"), "no_unit_wt")


def preview_dispatch_pastes(lines: DataFrame) -> DataFrame:
    """Per paste: each slip's lines, the slip subtotal, and a grand total last, numbered from 1."""
    line_rows = lines.select(
        "paste_id", F.lit("line").alias("row_type"), "out_no", "lot_no", "seq",
        F.col("out_qty").cast(NUM38).alias("out_qty"), F.col("inout_wt").cast(NUM38).alias("inout_wt"),
        F.lit(0).alias("_last"), F.lit(0).alias("_sub"),
    )
    subs = lines.groupBy("paste_id", "out_no").agg(
        F.sum("out_qty").cast(NUM38).alias("out_qty"), F.sum("inout_wt").cast(NUM38).alias("inout_wt")
    ).select(
        "paste_id", F.lit("subtotal").alias("row_type"), "out_no", F.lit(None).cast("string").alias("lot_no"),
        F.lit(None).cast("bigint").alias("seq"), "out_qty", "inout_wt", F.lit(0).alias("_last"),
        F.lit(1).alias("_sub"),
    )
    totals = lines.groupBy("paste_id").agg(
        F.sum("out_qty").cast(NUM38).alias("out_qty"), F.sum("inout_wt").cast(NUM38).alias("inout_wt")
    ).select(
        "paste_id", F.lit("total").alias("row_type"), F.lit(None).cast("string").alias("out_no"),
        F.lit(None).cast("string").alias("lot_no"), F.lit(None).cast("bigint").alias("seq"),
        "out_qty", "inout_wt", F.lit(1).alias("_last"), F.lit(1).alias("_sub"),
    )
    rows = line_rows.unionByName(subs).unionByName(totals)
    ordered = running_sum(
        rows, ["paste_id"],
        ["_last", F.col("out_no").asc_nulls_last(), "_sub", F.col("lot_no").asc_nulls_last(),
         F.col("seq").asc_nulls_last()],
        {"pos": F.lit(1)},
    )
    return ordered.select("paste_id", F.col("pos").cast("int").alias("pos"), "row_type", "out_no", "lot_no", "seq",
                          "out_qty", "inout_wt")


def ledger_quantity(quantity: F.Column) -> F.Column:
    """A quantity as the shipment ledger stores it: rounded half up to tenths, NULL if it is too large."""
    return F.round(quantity, 1).try_cast("decimal(10,1)")


def judge_pastes(sheets: DataFrame, lines: DataFrame, lots: DataFrame, sample_size: int = 50) -> DataFrame:
    """Per paste, the first reason it is refused (NULL when accepted), with the unknown-lot sample.

    A paste with a quantity too large for the shipment ledger is refused as ``quantity_too_large``.
    """
    too_large = F.col("out_qty").isNotNull() & ledger_quantity(F.col("out_qty")).isNull()
    has_lines = lines.groupBy("paste_id").agg(F.bool_or(too_large).alias("_too_large"))
    summary = unknown_lot_summary(unknown_sheet_lots(lines, lots), sample_size)
    j = sheets.select("paste_id", "missing").join(has_lines, "paste_id", "left").join(summary, "paste_id", "left")
    reason = (
        F.when(F.size("missing") > F.lit(0), F.lit("missing_columns"))
        .when(F.col("_too_large").isNull(), F.lit("no_lines"))
        .when(F.col("unknown_count") > F.lit(0), F.lit("unknown_lots"))
        .when(F.col("_too_large"), F.lit("quantity_too_large"))
    )
    return j.select("paste_id", reason.alias("reason"), "missing",
                    F.coalesce("unknown_count", F.lit(0)).alias("unknown_count"), "sample")


def import_dispatch_pastes(
    sheets: DataFrame, lots: DataFrame, now: str, last_id: int | F.Column, sample_size: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Append every line of every acceptable paste, with no stock check; each paste all or nothing.

    The normalised lines are checkpointed once, since the verdicts and the
    appended lines both read them. Returns ``(appended, rejects)``. Appended
    lines get ``out_date = now`` and
    ids ``last_id + 1, 2, ...`` in (paste_id, seq) order. ``rejects`` has the
    first reason per refused paste and up to ``sample_size`` unknown lots
    with their full count.
    """
    lines = freeze(normalize_dispatch_rows(sheets))
    verdicts = judge_pastes(sheets, lines, lots, sample_size)
    rejects = verdicts.where(F.col("reason").isNotNull()).select(
        "paste_id", "reason", "unknown_count", F.col("sample").alias("unknown_sample")
    )
    good = lines.join(verdicts.where(F.col("reason").isNull()).select("paste_id"), "paste_id", "left_semi")
    numbered = with_position(good, [F.col("paste_id").asc(), F.col("seq").asc()], name="_rank")
    base = last_id if isinstance(last_id, F.Column) else F.lit(last_id)
    car = F.when(F.col("car_no") != F.lit(""), F.col("car_no"))
    appended = numbered.select(
        (base.cast("bigint") + F.col("_rank")).alias("id"), "paste_id", "seq", "out_no", "lot_no",
        car.alias("car_no"),
        ledger_quantity(F.col("out_qty")).alias("out_qty"),
        F.lit(now).cast("timestamp_ntz").alias("out_date"),
    )
    return appended, rejects
