"""Merging micro-batches into keyed tables kept as Parquet folders.

A table is cut into parts by a hash of its key. Merging batch N rewrites only
the parts that hold one of the batch's keys, into ``v=N/part=P``, and then
writes where each part now lies, into ``layout/v=N``. Readers follow the newest
layout, so they never see half a merge. A retried batch starts from the layout
before it and rewrites its own folders, which changes nothing. This gives
upsert semantics without a table-format library.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed import fs

VERSION, PART = "v=", "part"


def versions(spark: SparkSession, target: str) -> list[int]:
    """Batches that changed the table, oldest first."""
    return fs.numbered(spark, f"{target}/layout", VERSION)


def _folders(spark: SparkSession, target: str, version: int) -> dict[int, str]:
    """The folder of every part as of a version: at most as many rows as there are parts."""
    rows = spark.read.schema(f"{PART} int, version bigint").parquet(f"{target}/layout/{VERSION}{version}").collect()
    return {r[PART]: f"{target}/{VERSION}{r['version']}/{PART}={r[PART]}" for r in rows}


def read_latest(spark: SparkSession, target: str, schema) -> DataFrame:
    """The merged table as the newest batch left it (empty if nothing was merged yet)."""
    vs = versions(spark, target)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*_folders(spark, target, vs[-1]).values())


def latest_per_key(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: the row greatest in ``order`` (ties: any, as they are equal)."""
    values = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*values), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def rewrite_parts(spark: SparkSession, target: str, new: DataFrame, batch_id: int, keys: list[str],
                  merged: Callable[[DataFrame | None], DataFrame], schema: StructType, parts: int) -> None:
    """Replace every part that holds a key of ``new`` by what ``merged`` makes of its rows.

    ``merged`` gets the touched parts' rows as of the batch before, None if
    there are none. ``parts`` must stay the same for the life of a table;
    raise it so that a part stays a few files in size.
    """
    earlier = [v for v in versions(spark, target) if v < batch_id]
    folders = _folders(spark, target, earlier[-1]) if earlier else {}
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    touched = [r[0] for r in new.select(part).distinct().collect()]
    if not touched:
        return
    old = [folders[p] for p in touched if p in folders]
    rows = merged(spark.read.schema(schema).parquet(*old) if old else None)
    (rows.withColumn(PART, part).repartition(PART)
         .write.mode("overwrite").partitionBy(PART).parquet(f"{target}/{VERSION}{batch_id}"))
    kept = {p: int(path.rsplit("/", 2)[1].removeprefix(VERSION)) for p, path in folders.items()}
    layout = sorted((kept | dict.fromkeys(touched, batch_id)).items())
    (spark.createDataFrame(layout, f"{PART} int, version bigint").coalesce(1)
          .write.mode("overwrite").parquet(f"{target}/layout/{VERSION}{batch_id}"))


def merge_latest(spark: SparkSession, target: str, batch: DataFrame, batch_id: int,
                 keys: list[str], order: Column, parts: int = 16) -> None:
    """Upsert ``batch`` into ``target``: per key, keep the row greatest in ``order``.

    ``order`` is evaluated on the rows of both, so it must only use the
    table's own columns.
    """
    new = latest_per_key(batch, keys, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rewrite_parts(spark, target, new, batch_id, keys,
                      lambda old: new if old is None else latest_per_key(new.unionByName(old), keys, order), new.schema, parts)
    finally:
        new.unpersist()
