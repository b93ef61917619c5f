"""Sinks for streams and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.streaming.query import start


def to_console(df: DataFrame, mode: str = "append", truncate: bool = False, num_rows: int = 20,
               checkpoint: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Print every micro-batch (at most ``num_rows`` rows) on the driver's console."""
    w = (df.writeStream.outputMode(mode).format("console")
         .option("truncate", str(truncate).lower()).option("numRows", num_rows))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    from riverbed.streaming.query import with_trigger
    return with_trigger(w, trigger).start()


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             trigger: str | None = None, **options) -> StreamingQuery:
    """Append a stream to files exactly once (the sink's log plus the checkpoint)."""
    return start(df, sink=fmt, path=path, checkpoint=checkpoint, mode="append",
                 trigger=trigger, options=options)


def to_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str,
             trigger: str | None = None) -> StreamingQuery:
    """Publish ``key`` and ``value`` columns to a broker topic (at-least-once).

    Needs the ``spark-sql-kafka`` connector on the classpath. Values are
    cast to text, so encode the message first.
    """
    msgs = df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return start(msgs, sink="kafka", checkpoint=checkpoint, mode="append", trigger=trigger,
                 options={"kafka.bootstrap.servers": servers, "topic": topic})
