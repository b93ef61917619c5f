"""Runs of numbers that a sequence should hold and doesn't."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_runs(df: DataFrame, keys: list[str], number: str, time: str, span: int = 1 << 16) -> DataFrame:
    """Longest runs of whole numbers between a key's smallest and greatest ``number`` that no row has.

    One row per run: ``keys``, ``first_missing``, ``last_missing``,
    ``n_missing``, and the ``time`` of the rows right before and after it
    (``time_before``, ``time_after``; the earliest, if a number repeats). Rows
    without a number are ignored.

    A key may hold most of the rows, so its rows are ordered only within
    stretches of ``span`` numbers. What lies between stretches follows from
    the first and last row of each, at most one row in ``span``.
    """
    rows = (df.where(F.col(number).isNotNull()).groupBy(*keys, F.col(number).cast("bigint").alias("_n"))
              .agg(F.min(time).alias("_t")))
    rows = rows.select(*keys, F.floor(F.col("_n") / F.lit(span)).alias("_stretch"), F.struct("_n", "_t").alias("_at"))
    within = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    edges = rows.groupBy(*keys, "_stretch").agg(F.min("_at").alias("_first"), F.max("_at").alias("_at"))
    across = Window.partitionBy(*keys).orderBy("_stretch")
    steps = (rows.select(*keys, "_at", F.lead("_at").over(within).alias("_next"))
             .unionByName(edges.select(*keys, "_at", F.lead("_first").over(across).alias("_next"))))
    missing = F.col("_next._n") - F.col("_at._n") - 1
    return (steps.where(missing > 0)
                 .select(*keys, (F.col("_at._n") + 1).alias("first_missing"), (F.col("_next._n") - 1).alias("last_missing"),
                         missing.alias("n_missing"), F.col("_at._t").alias("time_before"), F.col("_next._t").alias("time_after")))
