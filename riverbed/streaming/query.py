"""Starting streaming queries: output mode, trigger, name and checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

MODES = ("append", "update", "complete")
# Above this many folders Spark lists files with a distributed job; a file
# stream lists its folder on every trigger, which is cheaper on the driver.
SERIAL_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"}
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Stateful queries keep their state outside the heap and write only its changes to each checkpoint;
#: a join of streams has one store for each partition in place of four.
STATE_STORE = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

#: For replays, whose progress nobody watches and whose files only this run reads: a state change doesn't look up the old row
#: just to count the state's rows, a state takes disk space as it needs it and not ahead, and times are written as plain numbers.
LIGHT_REPLAY = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Apply SQL settings while queries start; a query keeps the values it started with."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger given as text.

    ``None``: next micro-batch as soon as the previous one ends;
    ``"every:5 seconds"``: fixed processing-time interval;
    ``"available_now"``: process what is there, in as many batches as the
    source limits allow, then stop; ``"once"``: the same in one batch;
    ``"continuous:1 second"``: record-at-a-time with that checkpoint interval
    (projections and filters only, at-least-once).
    """
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    kind, _, interval = trigger.partition(":")
    if kind == "every":
        return writer.trigger(processingTime=interval)
    if kind == "continuous":
        return writer.trigger(continuous=interval)
    raise ValueError(f"unknown trigger {trigger!r}")


def start(df: DataFrame, *, checkpoint: str, sink: str = "parquet", path: str | None = None,
          mode: str = "append", trigger: str | None = None, name: str | None = None,
          options: dict[str, str] | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          foreach: object | None = None) -> StreamingQuery:
    """Start ``df`` as a streaming query with a checkpoint.

    ``sink`` is a file format (``parquet``, ``orc``, ``json``, ``csv``; append
    mode only), ``console``, ``kafka`` or ``noop``; ``foreach_batch`` or
    ``foreach`` replace it with caller code. The checkpoint makes the query
    resume where it stopped after a restart; use one per query. State is kept
    as ``STATE_STORE`` says, unless the session names a store of its own or the
    checkpoint was begun with another one.
    """
    if mode not in MODES:
        raise ValueError(f"output mode must be one of {MODES}")
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = with_trigger(w, trigger)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif foreach is not None:
        w = w.foreach(foreach)
    else:
        w = w.format(sink)
    spark = df.sparkSession
    with session_settings(spark, {} if spark.conf.get(_PROVIDER, None) else STATE_STORE):
        return w.start(path) if path else w.start()
