"""Event-time aggregates with watermarks, for streams and tables alike.

On a stream the watermark bounds state and, outside complete mode, drops
rows that arrive after their group was closed. On a table it has no effect,
so the same function gives the all-rows answer there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_lateness(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Declare event time: the watermark trails the newest event time by ``delay``."""
    return df.withWatermark(time_col, delay)


def count_by_time(df: DataFrame, time_col: str, delay: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Count rows per exact event time (and further keys) under a watermark."""
    return with_lateness(df, time_col, delay).groupBy(time_col, *keys).count()


def count_by_key(df: DataFrame, time_col: str, delay: str, keys: tuple[str, ...]) -> DataFrame:
    """Count rows per key with a watermark declared but no event time in the key.

    The watermark then closes nothing, so late rows keep counting; such a
    query runs in update or complete mode and is refused in append mode.
    """
    return with_lateness(df, time_col, delay).groupBy(*keys).count()


def window_columns(win: Column | str = "window") -> list[Column]:
    w = F.col(win) if isinstance(win, str) else win
    return [w.start.alias("window_start"), w.end.alias("window_end")]


def sliding_count(df: DataFrame, time_col: str, size: str, slide: str, delay: str,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Count rows per event-time window ``[start, start + size)`` and keys.

    Window starts are multiples of ``slide`` since the epoch, so a row falls
    in ``ceil(size / slide)`` or fewer windows; lateness is judged by the
    window's end. Returns ``window_start, window_end, *keys, count``.
    """
    agg = (with_lateness(df, time_col, delay)
           .groupBy(F.window(time_col, size, slide), *keys).count())
    return agg.select(*window_columns(), *keys, "count")


def arrival_window(df: DataFrame, tick_col: str, size: str, slide: str, cols: tuple[str, ...]) -> DataFrame:
    """Rows of the last ``size`` of ticks, emitted every ``slide``, without aggregating.

    Windows are ``[s, s + size)`` for ``s`` a multiple of ``slide`` since the
    epoch; each is emitted at ``s + slide`` (the tick that closes it when
    ticks start at ``slide``), as ``emit_time``. Every row is copied into
    each window holding its tick.
    """
    win = F.window(tick_col, size, slide)
    return df.select((win.start + F.expr(f"INTERVAL {slide}")).alias("emit_time"), *cols)
