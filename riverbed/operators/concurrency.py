"""How many intervals are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.time import hour_start


def hourly_peak(df: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC hour, the most intervals ``[start, end)`` open at one moment, and the first such moment.

    Returns ``hour_start``, ``peak`` and ``peak_time``; hours in which none is
    open are absent.

    Starts and ends are summed up per moment, then per hour. How many are open
    when an hour begins follows from the hours before it, a table of one row
    per hour, so that each hour can be worked through by itself.
    """
    change = df.select(F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("by")),
                                         F.struct(F.col(end).alias("at"), F.lit(-1).alias("by")))).alias("c"))
    moments = (change.groupBy(F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
                     .withColumn("hour_start", hour_start("at")))
    in_order = Window.orderBy("hour_start")
    hours = (moments.groupBy("hour_start").agg(F.sum("by").alias("by"))
             .select("hour_start", "by", F.sum("by").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("left"),
                     F.lead("hour_start").over(in_order).alias("next")))
    hour = F.expr("INTERVAL 1 HOUR")
    # hours without a start or end of their own go on as the one before them left off
    quiet = (hours.where((F.col("left") > 0) & (F.col("next") > F.col("hour_start") + hour))
             .select(F.explode(F.sequence(F.col("hour_start") + hour, F.col("next") - hour, hour)).alias("hour_start"),
                     F.col("left").alias("by")))
    begun = hours.select("hour_start", (F.col("left") - F.col("by")).alias("by")).unionByName(quiet)
    steps = (moments.unionByName(begun.withColumn("at", F.col("hour_start")))
             .groupBy("hour_start", "at").agg(F.sum("by").alias("by")))
    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    best = F.max(F.struct(F.col("open"), (-F.unix_micros("at")).alias("early"), F.col("at")))
    return (steps.withColumn("open", F.sum("by").over(so_far)).where("open > 0")
                 .groupBy("hour_start").agg(best.alias("best"))
                 .select("hour_start", F.col("best.open").alias("peak"), F.col("best.at").alias("peak_time")))
