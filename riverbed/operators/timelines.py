"""What happened to each device over time: silences, alerts and regular series.

Each operator first reduces the rows of a device within a cell of time (an hour
or a day), in parallel for all cells. Only the few rows that are left per cell
are then put in order per device, so a device with a large share of all
readings costs its tasks no more than its number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions import hour_start, is_finite
from riverbed.functions.time import floor_to

DAY_US = 86_400_000_000


def silence_gaps(df: DataFrame, longest_us: int = DAY_US) -> DataFrame:
    """Stretches in which a device sent nothing for longer than ``longest_us``.

    Two times within one cell of that length are never so far apart, so a gap
    runs from the last time of one cell to the first time of the next cell in
    use. A device silent until the table's last time has a gap without an end.
    Readings without a time are ignored.
    """
    cells = (df.where(F.col("time").isNotNull())
               .groupBy("device", floor_to("time", longest_us).alias("_cell"))
               .agg(F.min("time").alias("_first"), F.max("time").alias("gap_start")))
    end = cells.agg(F.max("gap_start").alias("_end"))  # one row
    later = F.lead("_first").over(Window.partitionBy("device").orderBy("_cell"))
    length = F.unix_micros(F.coalesce("gap_end", "_end")) - F.unix_micros("gap_start")
    return (cells.withColumn("gap_end", later).crossJoin(end).where(length > longest_us)
                 .select("device", "gap_start", "gap_end", (length / F.lit(1_000_000.0)).alias("silence_seconds")))


def hourly_series(df: DataFrame) -> DataFrame:
    """The last finite signal of every hour per device, carried over hours without one."""
    finite = df.where(is_finite(F.col("signal")) & F.col("time").isNotNull())
    hours = (finite.groupBy("device", hour_start("time").alias("_hour"))
                   .agg(F.max_by("signal", F.struct("time", "signal")).alias("signal")))
    later = F.lead("_hour").over(Window.partitionBy("device").orderBy("_hour"))
    hour = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(later - hour, F.col("_hour"))
    return (hours.withColumn("_until", until)
                 .select("device", "_hour", "signal", F.explode(F.sequence("_hour", "_until", hour)).alias("hour_start"))
                 .select("device", "hour_start", "signal", (F.col("hour_start") != F.col("_hour")).alias("is_filled")))


def alert_episodes(df: DataFrame, threshold: float = 10.0, cell_us: int = DAY_US) -> DataFrame:
    """Runs of successive times at which a device's signal was above ``threshold``.

    Null and NaN signals are ignored. Runs are found within each cell of time.
    A run with another one before and after it in its cell is complete; only
    the first and last run of a cell can go on in its neighbours, so only those
    are put in order per device and joined up.
    """
    s = F.col("signal")
    times = (df.where(s.isNotNull() & ~F.isnan(s) & F.col("time").isNotNull())
               .groupBy("device", floor_to("time", cell_us).alias("_cell"), "time").agg(F.max("signal").alias("_peak"))
               .withColumn("_high", F.col("_peak") > threshold))
    in_cell = Window.partitionBy("device", "_cell").orderBy("time")
    turn = F.coalesce(F.col("_high") != F.lag("_high").over(in_cell), F.lit(True))
    runs = (times.withColumn("_turn", turn.cast("int"))
                 .withColumn("_run", F.sum("_turn").over(in_cell))
                 .groupBy("device", "_cell", "_run", "_high")
                 .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.max("_peak").alias("peak_signal")))
    by_run = Window.partitionBy("device", "_cell").orderBy("_run")
    runs = runs.withColumn("cleared_time", F.lead("start_time").over(by_run))
    inner = (F.col("_run") > 1) & F.col("cleared_time").isNotNull()
    out = ["device", "start_time", "end_time", "cleared_time", "peak_signal"]

    by_device = Window.partitionBy("device").orderBy("start_time")
    goes_on = F.col("_high") & F.lag("_high").over(by_device) & (F.lag("_cell").over(by_device) != F.col("_cell"))
    edges = (runs.where(~inner)
                 .withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                 .withColumn("cleared_time", F.coalesce("cleared_time", F.lead("start_time").over(by_device)))
                 .withColumn("_alert", F.sum("_new").over(by_device))
                 .where("_high").groupBy("device", "_alert")
                 .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                      F.max_by("cleared_time", "start_time").alias("cleared_time"), F.max("peak_signal").alias("peak_signal")))
    return runs.where(inner & F.col("_high")).select(*out).unionByName(edges.select(*out))


def trailing_mean(df: DataFrame, length_us: int = 3_600_000_000) -> DataFrame:
    """At every finite reading, the number and mean of the device's signals in the ``length_us`` up to it, both ends included.

    Time is cut into cells of that length, so such a stretch is the end of one
    cell and the start of the next. Both are running sums within their cells:
    a busy device's cells are summed in parallel, and no sum is taken apart
    again, which would cost precision.
    """
    cell = F.floor(F.col("_t") / F.lit(length_us))
    rows = (df.where(is_finite(F.col("signal")) & F.col("time").isNotNull())
              .select("device", "time", "signal", F.unix_micros("time").alias("_t")).withColumn("_cell", cell))
    own = Window.partitionBy("device", "_cell")
    upto, onward = own.orderBy("_t"), own.orderBy(F.desc("_t"))
    summed = rows.select("*", F.count("*").over(upto).alias("_n"), F.sum("signal").over(upto).alias("_sum"),
                         F.struct(F.count("*").over(onward).alias("n"), F.sum("signal").over(onward).alias("sum")).alias("_rest"))
    # every reading looks up what its stretch covers of the cell before
    asking = summed.select("device", "time", "signal", "_n", "_sum", (F.col("_t") - length_us).alias("_t"), (F.col("_cell") - 1).alias("_cell"),
                           F.lit(None).cast(summed.schema["_rest"].dataType).alias("_rest"))
    known = summed.select("device", F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("double").alias("signal"),
                          F.lit(None).cast("long").alias("_n"), F.lit(None).cast("double").alias("_sum"), "_t", "_cell", "_rest")
    since = own.orderBy(F.desc("_t"), F.col("_rest").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asking.unionByName(known).withColumn("_rest", F.last("_rest", ignorenulls=True).over(since)).where(F.col("_n").isNotNull())
    n = F.col("_n") + F.coalesce("_rest.n", F.lit(0))
    return found.select("device", "time", "signal", n.alias("n_readings"),
                        ((F.col("_sum") + F.coalesce("_rest.sum", F.lit(0.0))) / n).alias("smoothed_signal"))
