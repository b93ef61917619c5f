"""Operators over sensor readings ``(device, deviceType, signal, time)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions import hour_start, is_finite


def strong_signals(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Readings whose signal is at least ``threshold`` (inclusive), as ``(device, signal)``.

    Ordinary number comparison: NaN and null never pass, +Infinity does.
    """
    s = F.col("signal")
    return df.where((s >= threshold) & ~F.isnan(s)).select("device", "signal")


def devices_above(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Device names of readings whose signal is strictly above ``threshold``."""
    s = F.col("signal")
    return df.where((s > threshold) & ~F.isnan(s)).select("device")


def select_where(df: DataFrame, cols: list[str], predicate: str | Column) -> DataFrame:
    """Project, then filter on a column the projection dropped.

    The analyzer resolves the predicate against the input, so the filter is
    pushed below the projection and down to the scan.
    """
    return df.select(*cols).where(predicate)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Rename and cast columns by position to a DDL schema such as ``"a INT, b STRING"``."""
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, struct.fields)])


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))


def avg_by(df: DataFrame, key: str | Column, col: str = "signal", out: str = "avg_signal") -> DataFrame:
    """Mean of ``col`` per key; NaN if any value is NaN, nulls ignored."""
    return df.groupBy(key).agg(F.avg(col).alias(out))


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per key; on a stream, a running count."""
    return df.groupBy(*keys).count()


def hourly_signal_stats(df: DataFrame) -> DataFrame:
    """Per device type and UTC hour: rows, finite signals and their min, max and mean."""
    s = F.col("signal")
    finite = F.when(is_finite(s), s)
    return (df.groupBy("deviceType", hour_start("time").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count(finite).alias("n_finite"),
                   F.min(finite).alias("min_signal"), F.max(finite).alias("max_signal"),
                   F.avg(finite).alias("mean_signal")))


def signal_quantiles(df: DataFrame, probs: tuple[float, ...] = (0.5, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of finite signals per device type.

    ``percentile_approx`` keeps a mergeable summary per group, so the work
    is partial per task and only summaries are shuffled; a value's rank is
    off by at most ``n / accuracy``.
    """
    s = F.col("signal")
    finite = df.where(is_finite(s))
    q = F.percentile_approx(s, list(probs), accuracy)
    return (finite.groupBy("deviceType")
                  .agg(F.count(F.lit(1)).alias("n_finite"), q.alias("_q"))
                  .select("deviceType", "n_finite",
                          *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)]))


def qualifying_signal(signal: str = "signal") -> Column:
    """A signal that may enter a running maximum that starts at 0.0: > 0 and not NaN."""
    s = F.col(signal)
    return F.when((s > 0) & ~F.isnan(s), s)


def max_signal_entries(df: DataFrame, key: str = "deviceType", sub: str = "device") -> DataFrame:
    """Highest qualifying signal per key and device (null when none qualified).

    A native aggregation, partial on the map side, so a busy device or type
    costs no more than a quiet one; on a stream its state is keyed by
    ``(key, device)``.
    """
    return df.groupBy(key, sub).agg(F.max(qualifying_signal()).alias("max_signal"))


def entries_to_map(entries: DataFrame, key: str = "deviceType", sub: str = "device",
                   value: str = "max_signal", out: str = "mapDeviceSignal") -> DataFrame:
    """One row per key with a map of its non-null entries; empty when there are none.

    ``collect_list`` skips the null entries, and an empty list gives an
    empty map.
    """
    entry = F.when(F.col(value).isNotNull(), F.struct(F.col(sub), F.col(value)))
    return (entries.groupBy(key)
                   .agg(F.map_from_entries(F.collect_list(entry)).alias(out)))


def latest_order(time: str = "time") -> Column:
    """Ordering of readings for "latest": time, then signal with NaN above all
    numbers and null below, then device type with null lowest."""
    s = F.col("signal")
    return F.struct(
        F.col(time),
        F.when(s.isNull(), 0).when(F.isnan(s), 2).otherwise(1),
        F.when(F.isnan(s) | s.isNull(), F.lit(0.0)).otherwise(s),
        F.col("deviceType").isNotNull(),
        F.coalesce(F.col("deviceType"), F.lit("")))


def signal_outliers(df: DataFrame, z: float = 3.0) -> DataFrame:
    """Finite readings more than ``z`` population standard deviations from
    the mean of their device type's finite signals in the same UTC hour.

    The statistics are one row per (type, hour), partial per task; joining
    them back is a broadcast of that small table chosen from its measured
    size, so the readings themselves are not shuffled.
    """
    s = F.col("signal")
    finite = df.where(is_finite(s)).withColumn("hour_start", hour_start("time"))
    stats = (finite.groupBy(F.col("deviceType").alias("_t"), F.col("hour_start").alias("_h"))
                   .agg(F.avg(s).alias("mean_signal"), F.stddev_pop(s).alias("std_signal")))
    joined = finite.join(stats, F.col("deviceType").eqNullSafe(F.col("_t")) & (F.col("hour_start") == F.col("_h")))
    far = F.abs(F.col("signal") - F.col("mean_signal")) > F.lit(z) * F.col("std_signal")
    return joined.where(far).select("deviceType", "hour_start", "device", "time", "signal",
                                    "mean_signal", "std_signal")
