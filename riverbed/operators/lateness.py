"""What a watermarked stream would keep, computed over a whole table at once.

A live query sees its input in arrival batches. After each batch its
watermark becomes the greatest event time seen so far (in whole
milliseconds) minus the delay, never below the epoch, and a batch's rows are
judged against the watermark left by the batches before it. Backfilling
history through hundreds of micro-batches costs a fixed overhead per batch;
these functions give the same answer in one pass:

1. one row per arrival batch with the batch's greatest event time
   (a table as long as the number of batches, not the data);
2. a running maximum over that small table gives each batch's watermark
   before and after it, and the final watermark;
3. joining it back marks every row late or not. Spark broadcasts the small
   side only when its measured size allows it (adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.time import interval_micros

WM_BEFORE = "_wm_before_us"
WM_FINAL = "_wm_final_us"


def _micros(delay: str | int) -> int:
    if isinstance(delay, int):
        return delay
    return interval_micros(delay)


def millis_floor(ts: Column) -> Column:
    """Event time in microseconds, cut to whole milliseconds toward zero."""
    us = F.unix_micros(ts)
    return us - us % F.lit(1000)


def _watermark_table(per_batch_max: DataFrame, batch_col: str, delay_us: int, start: int = 0) -> DataFrame:
    """Watermarks from one row per batch holding its greatest event time (µs, whole ms)."""
    order = Window.orderBy(batch_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    floor = F.lit(max(start, 0))
    m = F.col("_m") - F.lit(delay_us)
    return per_batch_max.select(
        batch_col,
        F.greatest(F.coalesce(F.max(m).over(before), floor), floor).alias(WM_BEFORE),
        F.greatest(F.max(m).over(whole), floor).alias(WM_FINAL))


def watermarks(df: DataFrame, batch_col: str, time_col: str, delay: str | int,
               start: int = 0) -> DataFrame:
    """Per arrival batch: the watermark before it and the final watermark (µs).

    ``start`` is the watermark before the first batch (the epoch, or what
    earlier input left behind when the batches continue a stream).
    """
    per_batch = (df.where(F.col(time_col).isNotNull())
                   .groupBy(batch_col)
                   .agg(F.max(millis_floor(F.col(time_col))).alias("_m")))
    return _watermark_table(per_batch, batch_col, _micros(delay), start)


def judge(df: DataFrame, batch_col: str, time_col: str, delay: str | int, start: int = 0) -> DataFrame:
    """Add the watermark before each row's batch and the final watermark.

    Rows whose ``time_col`` is null do not move the watermark; they keep
    both columns too.
    """
    return df.join(watermarks(df, batch_col, time_col, delay, start), batch_col, "left")


def on_time(end: Column) -> Column:
    """True if a group ending at ``end`` (event time or window end) is still open."""
    return F.unix_micros(end) > F.col(WM_BEFORE)


def closed(end: Column) -> Column:
    """True if the final watermark has passed ``end``, so append mode emitted it."""
    return F.unix_micros(end) <= F.col(WM_FINAL)


def backfill_counts(df: DataFrame, batch_col: str, time_col: str, delay: str | int,
                    keys: tuple[str, ...], mode: str,
                    window: tuple[str, str] | None = None) -> DataFrame:
    """Counts per group as a watermarked stream in ``mode`` ends up with.

    Groups are ``(time_col, *keys)``, or with ``window=(size, slide)`` the
    event-time windows ``[start, start + size)`` and ``keys``. A row counts
    unless its group's time (the window's end) is at or below the watermark
    before its batch. Append keeps only groups the final watermark has
    closed; update keeps every group with a counted row; complete counts
    every row, late ones too.

    Rows are first counted per (arrival batch, group): all rows of such a
    cell share their lateness, so the watermark table is joined to these
    partial counts, not to the rows.
    """
    if mode not in ("append", "update", "complete"):
        raise ValueError(mode)
    base = df.where(F.col(time_col).isNotNull())
    rows = base
    if window is not None:
        rows = base.withColumn("_win", F.window(time_col, *window))
        group = [F.col("_win.start").alias("window_start"), F.col("_win.end").alias("window_end")]
        names, end = ["window_start", "window_end"], "window_end"
    else:
        group, names, end = [F.col(time_col)], [time_col], time_col
    if mode == "complete":
        return rows.groupBy(*group, *keys).count()
    cells = rows.groupBy(batch_col, *group, *keys).agg(F.count(F.lit(1)).alias("_n"))
    # The per-batch maxima come straight from the rows: partial aggregation
    # leaves one row per batch and task, so no task ever holds a whole batch.
    per_batch = base.groupBy(batch_col).agg(F.max(millis_floor(F.col(time_col))).alias("_m"))
    marks = _watermark_table(per_batch, batch_col, _micros(delay))
    judged = cells.join(marks, batch_col).where(on_time(F.col(end)))
    counted = (judged.groupBy(*names, *keys)
                     .agg(F.sum("_n").alias("count"), F.max(WM_FINAL).alias(WM_FINAL)))
    if mode == "append":
        counted = counted.where(closed(F.col(end)))
    return counted.drop(WM_FINAL)
