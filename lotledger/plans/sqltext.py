"""Small SQL text builders shared by the statements that describe job results.

The statements are written for DuckDB over views named after the tables.
"""

from __future__ import annotations

from ..functions.text import WS_CLASS


def trim_ws(expr: str) -> str:
    """Trim Unicode white space at both ends."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def strip_ws(expr: str) -> str:
    """Remove all Unicode white space."""
    return f"regexp_replace({expr}, '{WS_CLASS}+', '', 'g')"


def slip_date(expr: str) -> str:
    """The first 8 characters as a yyyyMMdd date, NULL when not valid."""
    head = f"substr({expr}, 1, 8)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({head}, '%Y%m%d') AS DATE) END)")
