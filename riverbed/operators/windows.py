"""Row-frame lookups and per-group top-k that stay balanced under key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def value_ahead(df: DataFrame, key: str, time: str, n: int, out: str,
                bucket_micros: int = HOUR_US) -> DataFrame:
    """Per row, ``time`` of the row ``n`` places later in its key, newest first.

    This is ``last(time) over (partition by key order by time desc rows
    between current row and n following)``: the row ``n`` places later, or
    the key's last row when fewer follow. Rows tied on time are assumed equal.

    A window over a whole key would put a hot key in one task. Instead rows
    are numbered per (key, time bucket); a small table of bucket sizes gives
    each bucket its offset within the key, so every row knows its position
    and the position of its frame's end; an equi-join on (key, position)
    then fetches that row's time. Every step spreads over keys and buckets.
    """
    b = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_micros)).cast("bigint")
    rows = df.withColumn("_b", b)
    counts = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(key).orderBy(F.col("_b").desc())
    offsets = counts.select(
        F.col(key).alias("_ok"), F.col("_b").alias("_ob"),
        F.coalesce(F.sum("_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    placed = rows.join(offsets, F.col(key).eqNullSafe(F.col("_ok")) & (F.col("_b") == F.col("_ob")))
    local = F.row_number().over(Window.partitionBy(key, "_b").orderBy(F.col(time).desc()))
    placed = (placed.withColumn("_idx", F.col("_off") + local)
                    .withColumn("_target", F.least(F.col("_idx") + F.lit(n), F.col("_total"))))
    ends = placed.select(F.col(key).alias("_ek"), F.col("_idx").alias("_ei"), F.col(time).alias(out))
    joined = placed.join(ends, F.col(key).eqNullSafe(F.col("_ek")) & (F.col("_target") == F.col("_ei")))
    return joined.select(*df.columns, out)


def top_k(df: DataFrame, group: str, score: str, tie: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``score`` per group, ties by ascending ``tie``.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in each
    task before the shuffle, so a busy group never ships everything.
    """
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie).asc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
