"""Table-level cleansing: apply the column rules to chosen columns of any DataFrame.

Each function takes and returns a DataFrame and uses built-in column
expressions only, so the work stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import NUM, clean_text, parse_leading_or_zero, parse_strict_or_zero, utrim_bom

SHIFT_DAY = "주간"  # day shift
SHIFT_NIGHT = "야간"  # night shift
# Export formats: quantities with one decimal, weights with three, times as minutes, clock or day.
REPORT_FORMATS = {
    "qty": "qty",
    "weight": "weight",
    "total": "total",
    "minute": "yyyy-MM-dd HH:mm",
    "clock": "HH:mm:ss",
    "day": "yyyy-MM-dd",
    "korean_day": "yyyy년 M월 d일",
}


def clean_text_columns(df: DataFrame, cols: Sequence[str], blank: str | None = "") -> DataFrame:
    """Trim Unicode white space; NULL or blank becomes ``blank`` (None keeps NULL)."""
    return df.withColumns({c: clean_text(F.col(c), blank) for c in cols})


def parse_number_columns(df: DataFrame, cols: Sequence[str], mode: str = "strict") -> DataFrame:
    """Numbers after removing commas and trimming; anything else is 0.

    ``strict`` needs the whole cell to be a number (``12.5t`` is 0);
    ``prefix`` takes the leading number (``12.5t`` is 12.5).
    """
    parse = parse_strict_or_zero if mode == "strict" else parse_leading_or_zero
    return df.withColumns({c: parse(F.col(c)).cast(NUM) for c in cols})


def normalize_date_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim and remove every '-' and '/' (no validation: 2026-1-9 gives 202619)."""
    return df.withColumns({c: F.translate(utrim_bom(F.col(c)), "-/", "") for c in cols})


def derive_slip_numbers(df: DataFrame, date_col: str, no_col: str, out: str = "out_no") -> DataFrame:
    """Slip number: the cleaned date followed by the trimmed number, zero-padded to at least 4 (never cut)."""
    number = utrim_bom(F.coalesce(F.col(no_col), F.lit("")))
    number = F.when(F.char_length(number).between(1, 3), F.lpad(number, 4, "0")).otherwise(number)
    dated = normalize_date_columns(df.withColumn("_day", F.coalesce(F.col(date_col), F.lit(""))), ["_day"])
    return dated.withColumn(out, F.concat("_day", number)).drop("_day")


def format_report_columns(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Export text per column: ``qty`` one decimal, ``weight`` three, ``total`` with thousands
    separators and one decimal; time formats from :data:`REPORT_FORMATS`. NULL times give ''."""
    out = {}
    for c, kind in spec.items():
        if kind == "qty":
            out[c] = F.round(F.col(c), 1).cast("decimal(38,1)").cast("string")
        elif kind == "weight":
            out[c] = F.round(F.col(c), 3).cast("decimal(38,3)").cast("string")
        elif kind == "total":
            out[c] = F.format_number(F.round(F.col(c), 1).cast("double"), 1)
        else:
            out[c] = F.coalesce(F.date_format(F.col(c), REPORT_FORMATS[kind]), F.lit(""))
    return df.withColumns(out)


def tag_work_shift(df: DataFrame, ts_col: str, out: str = "shift") -> DataFrame:
    """Day shift for hours 05 to 17 of ``ts_col``, night otherwise."""
    return df.withColumn(out, F.when(F.hour(ts_col).between(5, 17), F.lit(SHIFT_DAY)).otherwise(F.lit(SHIFT_NIGHT)))
