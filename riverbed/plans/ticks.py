"""Jobs over rate ticks ``(timestamp, value)`` and the code lookup table:
running counts, SQL over a stream, lookups, triggers and restartable sinks."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import bucket, to_second
from riverbed.operators.joins import cross_join, enrich
from riverbed.operators.sql import sql_over
from riverbed.plans.common import load
from riverbed.session import scratch_dir
from riverbed.sinks.emissions import last_per_key, read_emissions
from riverbed.sources import read_rate
from riverbed.streaming.query import start
from riverbed.streaming.replay import day_batch
from riverbed.streaming.runs import ReplayRun




def _ticks(spark, data_dir):
    return load(spark, data_dir, "rate_ticks")


def _lookup(spark, data_dir):
    return load(spark, data_dir, "code_lookup")


def rate_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact timestamp; the full result table of a running count."""
    return _ticks(spark, data_dir).groupBy("timestamp").count()


RATE_TICK_COUNTS_SQL = """
SELECT "timestamp", count(*) AS count FROM rate_ticks GROUP BY 1"""


def sql_running_total_count(spark: SparkSession, data_dir: str, view: str = "rate_ticks_stream") -> DataFrame:
    """A running total row count, by SQL over a stream registered as a view, in update mode.

    The ticks are replayed as a stream (one batch per day); the final
    result is the last count emitted.
    """
    def count_sql(stream: DataFrame) -> DataFrame:
        return sql_over(stream, view, f"SELECT count(*) AS count FROM {view}").withColumn("_one", F.lit(1))

    run = ReplayRun(spark, _ticks(spark, data_dir), day_batch("timestamp"), count_sql,
                    mode="update", name="sql-count")
    run.run()
    return last_per_key(read_emissions(spark, run.out, run.schema), ["_one"]).select("count")


SQL_RUNNING_TOTAL_COUNT_SQL = """
SELECT count(*) AS count FROM rate_ticks"""


def ticks_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks enriched with a code from the lookup table on ``id = value mod 10``.

    The lookup side is a small static table, so Spark broadcasts it from its
    measured size; nothing is forced.
    """
    ticks = _ticks(spark, data_dir).select(bucket("value", 10).alias("id"), "timestamp")
    return enrich(ticks, _lookup(spark, data_dir), "id").select("id", "timestamp", "code")


TICKS_LOOKUP_JOIN_SQL = """
SELECT l.id, t."timestamp", l.code FROM rate_ticks t JOIN code_lookup l ON l.id = t.value % 10"""


def ticks_cross_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick paired with every lookup row; the lookup table is fixed, so the output grows with the ticks."""
    lookup = _lookup(spark, data_dir).select(F.col("id").alias("lookup_id"), F.col("code").alias("lookup_code"))
    return cross_join(_ticks(spark, data_dir), lookup)


TICKS_CROSS_LOOKUP_SQL = """
SELECT t."timestamp", t.value, l.id AS lookup_id, l.code AS lookup_code FROM rate_ticks t, code_lookup l"""


TRIGGERS = (None, "every:1 second", "available_now")


def truncate_ticks(stream: DataFrame) -> DataFrame:
    """Rate rows with the timestamp cut to the whole second."""
    return stream.select(to_second("timestamp").alias("timestamp"), "value")


def trigger_second_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks truncated to the second, run under each kind of trigger.

    The ticks are written once to a folder and streamed from it three times:
    with the default trigger, a fixed 1-second interval, and an available-now
    run that stops by itself. Continuous processing reads no files, so it
    runs the same projection on a live rate source (:func:`continuous_truncation`)
    and fails the job if the stream failed. The result is the default trigger's
    output; :func:`truncated_by` gives each one's.
    """
    root = scratch_dir(spark, "triggers")
    ticks = _ticks(spark, data_dir)
    ticks.write.parquet(f"{root}/input")
    outputs = [truncated_by(spark, f"{root}/input", f"{root}/{i}", trigger) for i, trigger in enumerate(TRIGGERS)]
    continuous_truncation(spark, f"{root}/continuous")
    return outputs[0]


def truncated_by(spark: SparkSession, folder: str, root: str, trigger: str | None) -> DataFrame:
    """The ticks in ``folder`` streamed through :func:`truncate_ticks` under one micro-batch trigger."""
    schema = "timestamp timestamp, value bigint"
    q = start(truncate_ticks(spark.readStream.schema(schema).parquet(folder)), sink="parquet", path=f"{root}/out",
              checkpoint=f"{root}/checkpoint", trigger=trigger)
    if trigger == "available_now":
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    return spark.read.schema(schema).parquet(f"{root}/out")


TRIGGER_SECOND_TRUNCATION_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 1000000 * 1000000) AS "timestamp", value FROM rate_ticks"""


def continuous_truncation(spark: SparkSession, checkpoint: str, rows: int = 20, rows_per_second: int = 20, patience: float = 60.0) -> DataFrame:
    """A one-partition rate stream truncated under the continuous trigger, until at least ``rows`` rows came out.

    Continuous mode runs record at a time, with at-least-once delivery. Neither
    file sinks nor Python row writers support it, so this short trial keeps its
    rows in a view in memory. Raises if the stream fails or takes more than
    ``patience`` seconds.
    """
    view = f"continuous_{uuid.uuid4().hex}"
    q = start(truncate_ticks(read_rate(spark, rows_per_second, partitions=1)), sink="memory", name=view,
              checkpoint=checkpoint, trigger="continuous:1 second")
    until = time.monotonic() + patience
    try:
        while spark.table(view).count() < rows:
            if q.exception() is not None:
                raise q.exception()
            if time.monotonic() > until:
                raise TimeoutError(f"continuous processing gave fewer than {rows} rows in {patience} seconds")
            time.sleep(0.5)
    finally:
        q.stop()
    return spark.table(view)


def parquet_sink_with_restart(spark: SparkSession, data_dir: str, restart_every: int = 2) -> DataFrame:
    """Ticks appended to Parquet exactly once, the query stopped and resumed along the way."""
    run = ReplayRun(spark, _ticks(spark, data_dir), day_batch("timestamp"), lambda s: s,
                    mode="append", name="parquet-restart")
    return run.run(restart_every=restart_every).result()


PARQUET_SINK_WITH_RESTART_SQL = """
SELECT "timestamp", value FROM rate_ticks"""


def rate_source_ingest(spark: SparkSession, data_dir: str, seconds: float = 5.0) -> DataFrame:
    """A live rate stream beside the recorded ticks: ``(timestamp, value, recorded)``, to compare their pace.

    The stream counts up at a rate that reaches the table's number of ticks in
    about ``seconds``. Every counter that it wrote is returned, with the time
    that the table has for it, null past the table's end.
    """
    ticks = _ticks(spark, data_dir)
    n = ticks.count()
    root = scratch_dir(spark, "rate")
    q = start(read_rate(spark, max(1, int(n / seconds))), sink="parquet", path=f"{root}/out",
              checkpoint=f"{root}/checkpoint", trigger="every:1 second")
    try:
        produced, seen = 0, set()
        while produced < n:
            if q.exception() is not None:
                raise q.exception()
            time.sleep(0.5)
            for p in q.recentProgress:
                if p.batchId not in seen:
                    seen.add(p.batchId)
                    produced += p.numInputRows
    finally:
        q.stop()
    out = spark.read.schema("timestamp timestamp, value bigint").parquet(f"{root}/out")
    return out.join(ticks.select("value", F.col("timestamp").alias("recorded")), "value", "left").select("timestamp", "value", "recorded")
