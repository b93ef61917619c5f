"""Numeric expressions that never throw under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, anchored at the very end
# (\z, so a trailing newline is not accepted either).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: str | Column) -> Column:
    """Parse a signed 32-bit integer from text, or null.

    Text must be an optional ``+``/``-`` and ASCII digits; blanks, tabs,
    decimals and values past 32 bits give null instead of an error.
    """
    v = _col(c)
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast("int"))


def or_else(c: str | Column, default) -> Column:
    """Replace null with a default value."""
    return F.coalesce(_col(c), F.lit(default))


def is_finite(c: str | Column) -> Column:
    """True for a number that is not null, not NaN and not infinite."""
    v = _col(c)
    return (v.isNotNull() & ~F.isnan(v)
            & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))))
