"""Exact positions of values in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import scratch_dir


def scaled_position(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Each row's share of the group's other rows with a smaller ``value``: 0 for the smallest, as ``percent_rank`` gives it.

    No task sorts a whole group. Rows are first counted by value. These counts
    are sorted by range over all partitions, and each partition's sum of rows
    tells the next ones where they start. Null is a group of its own; ``value``
    must not be null. A value that many rows share is joined to them by
    adaptive execution, which splits such a key.
    """
    spark = df.sparkSession
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # null apart from all texts
    rows = df.withColumn("_group", key).withColumn("_value", F.col(value) + F.lit(0.0))  # -0.0 becomes 0.0
    path = scratch_dir(spark, "positions")
    (rows.groupBy("_group", "_value").agg(F.count("*").alias("_n")).repartitionByRange("_group", "_value")
         .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    counts = spark.read.schema("_group string, _value double, _n long, _part int").parquet(path)
    in_group = Window.partitionBy("_group")
    starts = counts.groupBy("_group", "_part").agg(F.sum("_n").alias("_size")).select(  # one row per group and partition
        "_group", "_part", (F.sum("_size").over(in_group.orderBy("_part")) - F.col("_size")).alias("_start"),
        F.sum("_size").over(in_group).alias("_all"))
    before = F.sum("_n").over(Window.partitionBy("_group", "_part").orderBy("_value")) - F.col("_n")
    places = counts.withColumn("_before", before).join(starts, ["_group", "_part"]).select(
        "_group", "_value", F.when(F.col("_all") > 1, (F.col("_start") + F.col("_before")) / (F.col("_all") - 1)).otherwise(0.0).alias(out))
    return rows.join(places, ["_group", "_value"]).select(*df.columns, out)
