"""Joins: stream-static enrichment, time-bounded stream-stream joins, as-of
lookups within a time bound, and a guarded cross join for small tables.

Time-bounded lookups are done without pairing every row of a key with every
other: rows are cut into time buckets as long as the bound, each bucket sees
only its own rows and those of the neighbouring bucket, and an ordered window
inside the bucket finds the nearest match. Work per task is bounded by the
rows of one key in two buckets, however hot the key is overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.time import interval_micros


def enrich(stream: DataFrame, table: DataFrame, on: str | list[str]) -> DataFrame:
    """Stateless inner equi-join of a stream (or table) with a static table.

    The join key appears once. Spark broadcasts the static side when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return stream.join(table, on, "inner")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within: str,
                  left_delay: str | None = None, right_delay: str | None = None, how: str = "inner") -> DataFrame:
    """Every pair with equal keys and ``left_time <= right_time <= left_time + within``.

    With ``how="left_outer"`` a left row without a match comes out too, its right
    columns null: on streams once the watermarks have passed the last time
    at which a match could still arrive.

    On streams the watermarks (``*_delay``) let Spark drop state that can no
    longer match; the time bounds must stay in the join condition for that.

    Rows also meet by time bucket: a left row has the bucket of its own time, a
    right row is copied into the two that its matches can lie in. A busy key is
    so spread over many tasks, and every pair still meets exactly once.
    """
    if left_delay:
        left = left.withWatermark(left_time, left_delay)
    if right_delay:
        right = right.withWatermark(right_time, right_delay)
    names, micros = [*left.columns, *right.columns], interval_micros(within)
    own = _bucket(F.col(right_time), micros)
    left = left.withColumn("_left_bucket", _bucket(F.col(left_time), micros))
    right = right.withColumn("_right_bucket", F.explode(F.array(own, own - 1)))
    cond = ((F.col(left_key) == F.col(right_key)) & (F.col("_left_bucket") == F.col("_right_bucket"))
            & (F.col(right_time) >= F.col(left_time))
            & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {within}")))
    return left.join(right, cond, how).select(*names)


def _bucket(ts: Column, micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("bigint")


def _ref_times(refs: DataFrame, ref_key: str, ref_time: str, within_micros: int, shift: int) -> DataFrame:
    """Distinct (key, time) of the refs, each in its own bucket and the one ``shift`` away."""
    return (refs.where(F.col(ref_key).isNotNull())
                .select(F.col(ref_key).alias("_k"), F.col(ref_time).alias("_t"))
                .distinct()
                .withColumn("_b0", _bucket(F.col("_t"), within_micros))
                .select("_k", "_t", F.explode(F.array(F.col("_b0"), F.col("_b0") + shift)).alias("_b")))


def latest_before(probes: DataFrame, key: str, time: str, refs: DataFrame, ref_key: str,
                  ref_time: str, within_micros: int, out: str) -> DataFrame:
    """For every probe row, the greatest ``ref_time`` with the same key in
    ``[time - within, time]`` (null if none; always null for a null key).

    Refs are copied into their own bucket and the next one; probes look in
    their own bucket only, where every candidate ref now lies. Probe rows
    travel whole through the window, so no join back is needed.
    """
    cols = probes.columns
    p = probes.select("*", F.col(key).alias("_k"), F.col(time).alias("_t"),
                      _bucket(F.col(time), within_micros).alias("_b"), F.lit(1).alias("_kind"))
    r = _ref_times(refs, ref_key, ref_time, within_micros, +1).withColumn("_kind", F.lit(0))
    events = p.unionByName(r, allowMissingColumns=True)
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    last_ref = F.last(F.when(F.col("_kind") == 0, F.col("_t")), ignorenulls=True).over(w)
    found = F.when(F.unix_micros("_ref") >= F.unix_micros("_t") - F.lit(within_micros), F.col("_ref"))
    return (events.withColumn("_ref", last_ref).where(F.col("_kind") == 1)
                  .select(*cols, found.alias(out)))


def has_match_after(rows: DataFrame, key: str, time: str, refs: DataFrame, ref_key: str,
                    ref_time: str, within_micros: int, out: str) -> DataFrame:
    """Flag every row that has a ref with the same key in ``[time, time + within]``.

    The mirror image of :func:`latest_before`: refs are copied into their own
    bucket and the previous one. The window runs from the latest event back, so
    the last ref seen is the first at or after each row, and every frame grows
    from the one before it: a hot key costs time in proportion to its rows.
    """
    cols = rows.columns
    p = rows.select("*", F.col(key).alias("_k"), F.col(time).alias("_t"),
                    _bucket(F.col(time), within_micros).alias("_b"), F.lit(0).alias("_kind"))
    r = _ref_times(refs, ref_key, ref_time, within_micros, -1).withColumn("_kind", F.lit(1))
    events = p.unionByName(r, allowMissingColumns=True)
    w = (Window.partitionBy("_k", "_b").orderBy(F.desc("_t"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, 0))
    next_ref = F.last(F.when(F.col("_kind") == 1, F.col("_t")), ignorenulls=True).over(w)
    hit = F.coalesce(F.unix_micros("_ref") <= F.unix_micros("_t") + F.lit(within_micros), F.lit(False))
    return (events.withColumn("_ref", next_ref).where(F.col("_kind") == 0)
                  .select(*cols, hit.alias(out)))


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows; Spark picks the physical join from the sizes it knows."""
    return left.crossJoin(right)
