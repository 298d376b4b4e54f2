"""Measurement parsing: delivered height text to inches.

Each function has a SQL-text form (``*_sql``, taking a SQL expression) for wide
projections, and a Column form taking a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import HEIGHT_RANGE
from .sqltext import ident, text

# Height text forms: feet-inches with a dash, feet'inches" with quote marks, or bare inches.
_DASH = r"^(\d+)-(\d+(?:\.\d+)?)$"
_QUOTES = r"^(\d+)'\s*(\d+(?:\.\d+)?)\"$"
_INCHES = r"^(\d+(?:\.\d+)?)$"


def parsed_height_sql(ht: str) -> str:
    """Inches from height text, or NULL when the text has none of the accepted forms."""
    h = f"trim(BOTH ' \\t\\n\\r\\u000B\\f' FROM {ht})"

    def part(pattern: str, group: int) -> str:
        return f"CAST(regexp_extract({h}, {text(pattern)}, {group}) AS DOUBLE)"

    return (
        f"CASE WHEN {h} RLIKE {text(_DASH)} THEN {part(_DASH, 1)} * 12 + {part(_DASH, 2)} "
        f"WHEN {h} RLIKE {text(_QUOTES)} THEN {part(_QUOTES, 1)} * 12 + {part(_QUOTES, 2)} "
        f"WHEN {h} RLIKE {text(_INCHES)} THEN {part(_INCHES, 1)} END"
    )


def height_inches_sql(ht: str, lo: float = HEIGHT_RANGE[0], hi: float = HEIGHT_RANGE[1]) -> str:
    """Inches within [lo, hi], else NULL."""
    v = parsed_height_sql(ht)
    return f"CASE WHEN ({v}) BETWEEN {lo!r}D AND {hi!r}D THEN ({v}) END"


def height_status_sql(ht: str, lo: float = HEIGHT_RANGE[0], hi: float = HEIGHT_RANGE[1]) -> str:
    """'missing' for NULL text, 'ok' for a height in range, else 'rejected'."""
    v = parsed_height_sql(ht)
    return f"CASE WHEN {ht} IS NULL THEN 'missing' WHEN ({v}) BETWEEN {lo!r}D AND {hi!r}D THEN 'ok' ELSE 'rejected' END"


def height_inches(column: str, lo: float = HEIGHT_RANGE[0], hi: float = HEIGHT_RANGE[1]) -> Column:
    return F.expr(height_inches_sql(ident(column), lo, hi))


def height_status(column: str, lo: float = HEIGHT_RANGE[0], hi: float = HEIGHT_RANGE[1]) -> Column:
    return F.expr(height_status_sql(ident(column), lo, hi))
