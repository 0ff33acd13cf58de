"""Pasted tab-separated sheets: one table row per paste becomes header and cell rows.

Splitting happens inside each paste's row with array functions; only the
final explode fans out, so no shuffle is needed to find a paste's header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.partitioning import spread
from ..functions.text import WS_CLASS, utrim_bom


def sheet_lines(body: F.Column) -> F.Column:
    """Lines split at LF with a CR before each LF removed, blank lines dropped."""
    lines = F.split(body, "\r?\n", -1)
    return F.filter(lines, lambda line: ~F.regexp_like(line, F.lit(f"^{WS_CLASS}*$")))


def split_sheet(df: DataFrame, id_col: str, body_col: str = "body") -> DataFrame:
    """One row per input row: ``headers`` and raw data ``lines``.

    Headers are trimmed of Unicode white space and byte-order marks; data
    lines are kept as they are. A body without any non-blank line gets NULL
    headers and no lines.
    """
    kept = sheet_lines(F.col(body_col))
    staged = df.select("*", kept.alias("_lines"))
    has_header = F.size("_lines") > F.lit(0)
    headers = F.transform(F.split(F.element_at("_lines", 1), "\t", -1), lambda h: utrim_bom(h))
    return staged.select(
        "*",
        F.when(has_header, headers).alias("headers"),
        F.when(has_header, F.slice("_lines", F.lit(2), F.size("_lines") - F.lit(1)))
        .otherwise(F.array().cast("array<string>")).alias("lines"),
    ).drop("_lines")


def explode_lines(sheets: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data line: ``keep`` columns, 1-based ``seq`` and tab-split ``cells``.

    An outer explode plus a filter on its output keeps the optimizer from
    pushing a derived "has lines" test down into the parsing of the sheet.
    Lines are hash-partitioned by (sheet, line) right after the explode, so the
    per-cell parsing that follows is spread over many tasks even when one
    sheet holds most of the lines or the input is a single file.
    """
    lines = sheets.select(*keep, F.posexplode_outer("lines").alias("_pos", "_line")).where(
        F.col("_pos").isNotNull()
    ).select(*keep, (F.col("_pos") + F.lit(1)).cast("bigint").alias("seq"), "_line")
    return spread(lines, F.col(keep[0]), F.col("seq")).select(
        *keep, "seq", F.split("_line", "\t", -1).alias("cells")
    )


def split_dispatch_pastes(pastes: DataFrame) -> DataFrame:
    """Each paste as a header list and positional data rows: ``paste_id, seq, headers, cells``."""
    sheets = split_sheet(pastes.select("paste_id", "body"), "paste_id")
    return explode_lines(sheets, ["paste_id", "headers"]).select("paste_id", "seq", "headers", "cells")
