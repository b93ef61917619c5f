"""Keyed tables that keep every version of a row.

The current version of each key lies in a keyed table (:mod:`riverbed.sinks.tables`),
of which a merge rewrites the parts that it touches. Versions that were
replaced never change again: each merge writes those that it closed to a folder
of their own. Readers take the folders of merges that the keyed table's layout
knows, so a merge that stopped midway doesn't show.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from riverbed.sinks.tables import VERSION, read_latest, rewrite_parts, versions


def _schema(rows: StructType, keys: list[str], place: list[str]) -> StructType:
    """Columns of a version: keys, number, values, and where the row stood that opened it and the one that replaced it."""
    of = lambda names, prefix="": [StructField(prefix + n, rows[n].dataType) for n in names]
    values = [n for n in rows.names if n not in keys and n not in place]
    return StructType([*of(keys), StructField("version", IntegerType()), *of(values), *of(place, "from_"), *of(place, "to_")])


def merge_history(spark: SparkSession, target: str, batch: DataFrame, batch_id: int, keys: list[str], place: list[str],
                  parts: int = 16) -> None:
    """Add the versions that the rows of ``batch`` open to the history in ``target``.

    Rows are taken in the order of the columns ``place``, which tell where a
    row stood in its source. One that differs from its key's row before it, in
    any other column, closes that version and opens the next; nulls equal each
    other. Rows at or before the last place that their key was seen at are
    skipped, so merging a source again changes nothing. Rows must not come
    before others of their key that were merged earlier. ``parts`` must stay
    the same for the life of a table.
    """
    full = _schema(batch.schema, keys, place)
    seen = [f"seen_{p}" for p in place]
    values = [f.name for f in full.fields if f.name not in {*keys, "version"} and not f.name.startswith(("from_", "to_"))]
    current = StructType([f for f in full.fields if not f.name.startswith("to_")]
                         + [StructField(s, batch.schema[p].dataType) for s, p in zip(seen, place)])
    new = batch.select(*keys, F.lit(None).cast("int").alias("version"), *values, *[F.col(p).alias(f"from_{p}") for p in place],
                       *[F.col(p).alias(s) for s, p in zip(seen, place)]).persist(StorageLevel.MEMORY_AND_DISK)
    started = [f"from_{p}" for p in place]
    made = []

    def merged(old: DataFrame | None) -> DataFrame:
        rows = new if old is None else new.unionByName(old)
        of_key = W.partitionBy(*keys)
        # the version that is already there comes first, then the rows behind the last one seen
        in_order = of_key.orderBy(F.col("version").isNull(), *started)
        last_seen = F.max(F.when(F.col("version").isNotNull(), F.struct(*seen))).over(of_key)
        rows = rows.withColumn("_last", last_seen).where(
            F.col("version").isNotNull() | F.col("_last").isNull() | (F.struct(*seen) > F.col("_last")))
        state = F.struct(*values)
        rows = (rows.withColumn("_before", F.lag(F.struct(state.alias("v"))).over(in_order))
                    .withColumn("_latest", F.max(F.struct(*seen)).over(of_key))
                    .where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before.v"))))
        number = F.coalesce(F.max("version").over(of_key), F.lit(1)) + F.row_number().over(in_order) - 1
        opened = rows.select(*keys, number.cast("int").alias("version"), *values, *started,
                             *[F.lead(s).over(in_order).alias(f"to_{p}") for s, p in zip(started, place)], "_latest")
        opened = opened.persist(StorageLevel.MEMORY_AND_DISK)
        made.append(opened)
        still = F.col(f"to_{place[0]}").isNull()
        opened.where(~still).select(*full.names).write.mode("overwrite").parquet(f"{target}/closed/{VERSION}{batch_id}")
        return opened.where(still).select(*[f.name for f in current.fields if f.name not in seen],
                                          *[F.col(f"_latest.{s}").alias(s) for s in seen])

    try:
        rewrite_parts(spark, target, new, batch_id, keys, merged, current, parts)
    finally:
        new.unpersist()
        for rows in made:
            rows.unpersist()


def read_history(spark: SparkSession, target: str, rows: StructType, keys: list[str], place: list[str]) -> DataFrame:
    """Every version of every key, for a history of ``rows``; the current versions have no end."""
    full = _schema(rows, keys, place)
    current = read_latest(spark, target, StructType([f for f in full.fields if not f.name.startswith("to_")]))
    current = current.select(*[c for c in current.columns], *[F.lit(None).cast(rows[p].dataType).alias(f"to_{p}") for p in place])
    merges = versions(spark, target)
    if not merges:
        return current
    return current.unionByName(spark.read.schema(full).parquet(*[f"{target}/closed/{VERSION}{v}" for v in merges]))
