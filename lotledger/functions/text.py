"""Column expressions for cleansing typed-in text and numbers.

Everything here is a plain ``Column`` built from Spark SQL built-ins, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as str.isspace() sees it: ASCII blanks, the separator
# controls U+001C..U+001F, NEL, NBSP, the U+2000 block, line/paragraph
# separators, narrow NBSP, medium math space and the ideographic space.
# The \x{...} escapes are understood by Java regex and by RE2 alike.
WS_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same class plus the byte-order mark U+FEFF, which spreadsheets paste.
WS_BOM_CLASS = WS_CLASS[:-1] + r"\x{feff}]"

# A plain or exponent-notation decimal number: 12, -3.5, .5, 1., 1.2e+02.
NUMBER_BODY = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
STRICT_NUMBER = "^" + NUMBER_BODY + "$"
LEADING_NUMBER = "^" + NUMBER_BODY

NUM = "decimal(38,9)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (NULL stays NULL)."""
    return F.regexp_replace(_c(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def utrim_bom(c: Column | str) -> Column:
    """Trim Unicode white space and byte-order marks at both ends."""
    return F.regexp_replace(_c(c), f"^{WS_BOM_CLASS}+|{WS_BOM_CLASS}+$", "")


def strip_ws(c: Column | str) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(_c(c), f"{WS_CLASS}+", "")


def space_trim(c: Column | str) -> Column:
    """Trim U+0020 only, as SQL TRIM does."""
    return F.trim(_c(c))


def is_blank(c: Column | str) -> Column:
    """True when NULL, empty or only Unicode white space."""
    return F.coalesce(utrim(c) == F.lit(""), F.lit(True))


def clean_text(c: Column | str, blank: str | None = "") -> Column:
    """Trimmed text; NULL or blank becomes ``blank``."""
    t = utrim(c)
    if blank is None:
        return F.when(t != F.lit(""), t)
    return F.when(F.coalesce(t, F.lit("")) == F.lit(""), F.lit(blank)).otherwise(t)


def parse_strict(c: Column | str) -> Column:
    """Whole-cell number after removing commas and trimming; NULL if not a number."""
    s = utrim(F.regexp_replace(_c(c), ",", ""))
    return F.when(F.regexp_like(s, F.lit(STRICT_NUMBER)), s.try_cast(NUM))


def parse_strict_or_zero(c: Column | str) -> Column:
    """Strict number, 0 for anything else (blank, nan, inf, 12.5t, NULL)."""
    return F.coalesce(parse_strict(c), F.lit(0).cast(NUM))


def parse_leading(c: Column | str) -> Column:
    """Longest leading number after removing commas and trimming; NULL if none."""
    s = utrim_bom(F.regexp_replace(_c(c), ",", ""))
    m = F.regexp_extract(s, LEADING_NUMBER, 0)
    return F.when(m != F.lit(""), m.try_cast(NUM))


def parse_leading_or_zero(c: Column | str) -> Column:
    return F.coalesce(parse_leading(c), F.lit(0).cast(NUM))


def slip_date(out_no: Column | str) -> Column:
    """The first eight characters of a slip number as a date, NULL if not a valid yyyyMMdd."""
    head = F.substring(_c(out_no), 1, 8)
    return F.when(F.regexp_like(head, F.lit("^[0-9]{8}$")), F.try_to_date(head, "yyyyMMdd"))


def day_prefix(day: str) -> str:
    """``2025-06-30`` -> ``20250630``."""
    return day.replace("-", "")
