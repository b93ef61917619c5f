"""Intermediate tables in the folder that the whole cluster shares, and workers that hand back memory."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame

from riverbed import fs
from riverbed.session import scratch_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return a reader of the files.

    Later steps start from the files: nothing before them runs again when an
    executor is lost, and steps that use the table twice compute it once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.staged_path = path
    return out


def discard(df: DataFrame) -> None:
    """Remove the files of a table that :func:`staged` wrote in this run and no later step reads."""
    fs.delete(df.sparkSession, df.staged_path)


def returning_memory(run):
    """``run`` for ``mapInArrow``, after which the worker hands its freed memory back to the system.

    Workers stay for later tasks, and their allocators keep what was freed: a
    hundred megabytes and more in each, which the executor then lacks.
    """
    def wrapped(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)
    return wrapped
