"""Text expressions: decoding, single-space splitting and row rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Binary message field to text, byte for byte; null stays null."""
    return _col(c).cast("string")


def split_words(c: str | Column) -> Column:
    """Split on single spaces the way a JVM ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ``'a b '`` gives ``[a, b]``, ``' a'`` gives ``['', a]``, ``''`` gives
    ``['']`` and a line of spaces gives ``[]``. Only the space character
    separates; tabs are ordinary characters. Null gives null.
    """
    v = _col(c)
    trimmed = F.rtrim(v)  # rtrim removes trailing spaces only, not tabs
    return (F.when(v == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def ts_text(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss[.fraction]`` without trailing zeros.

    This is Spark's own timestamp-to-string rendering in the session time
    zone; jobs run with the session in UTC.
    """
    return _col(c).cast("string")


def format_row(*cols: str | Column) -> Column:
    """Render columns as ``[a,b,c]`` text; a null value is written ``null``.

    Timestamps use :func:`ts_text`, other values their string cast.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def label(index: str | Column, labels: list[str]) -> Column:
    """Look a category up by zero-based index; out-of-range gives null."""
    return F.get(F.array(*[F.lit(x) for x in labels]), _col(index))
