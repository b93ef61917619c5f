"""Delivering one stream to several sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from riverbed.sinks.files import JSON_OPTIONS
from riverbed.streaming.query import start
from riverbed.streaming.replay import Replay


def fan_out(spark: SparkSession, src: DataFrame, batch_by: Column,
            transform: Callable[[DataFrame], DataFrame], root: str,
            formats: Iterable[str] = ("json", "parquet")) -> dict[str, DataFrame]:
    """Independent queries, one per sink, on one stream definition.

    Every sink has its own query and checkpoint, so one can fail or be
    restarted alone. They share nothing at run time: each evaluates
    ``transform`` itself, which must therefore be deterministic for the
    sinks to agree (use :func:`cached_fan_out` when it is not). Returns each
    sink's rows as read back.
    """
    replay = Replay(spark, {"input": (src, batch_by)}, root=f"{root}/replay")
    queries, schemas = {}, {}
    for fmt in formats:
        out = transform(replay.stream())
        schemas[fmt] = out.schema
        queries[fmt] = start(out, sink=fmt, path=f"{root}/{fmt}", checkpoint=f"{root}/checkpoint-{fmt}",
                             name=None, options=JSON_OPTIONS if fmt == "json" else None)
    try:
        replay.run(list(queries.values()))
    finally:
        for q in queries.values():
            q.stop()
    replay.discard()
    return {fmt: spark.read.schema(schemas[fmt]).format(fmt).load(f"{root}/{fmt}") for fmt in formats}


def cached_fan_out(sinks: dict[str, Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback that computes each micro-batch once for all sinks.

    The batch is persisted, written by every sink, then released, even when
    a write fails. Each sink should overwrite its own per-batch output so
    that a retried batch replaces, not adds.
    """
    from pyspark import StorageLevel

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for sink in sinks.values():
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return write
