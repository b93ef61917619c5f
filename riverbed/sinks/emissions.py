"""Keeping what a streaming query emits, and reading the final result back.

Update and complete output cannot go to a file sink, so each micro-batch is
written by ``foreachBatch`` to its own folder named by batch id, in overwrite
mode: a retried batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import fs

BATCH_ID = "batch_id"


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` callback writing each batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_ID}={batch_id}")
    return write


def read_emissions(spark: SparkSession, path: str, schema) -> DataFrame:
    """All emitted rows with their ``batch_id``."""
    from pyspark.sql.types import LongType, StructField, StructType
    full = StructType(list(schema.fields) + [StructField(BATCH_ID, LongType())])
    return spark.read.schema(full).parquet(path)


def last_per_key(emissions: DataFrame, keys: list[str]) -> DataFrame:
    """Update-mode result: the row emitted last for every key."""
    values = [c for c in emissions.columns if c not in keys and c != BATCH_ID]
    latest = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v")
    return emissions.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def last_batch(spark: SparkSession, path: str, schema) -> DataFrame:
    """Complete-mode result: the whole table as emitted by the newest batch."""
    prefix = f"{BATCH_ID}="
    ids = fs.numbered(spark, path, prefix)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{prefix}{max(ids)}")
