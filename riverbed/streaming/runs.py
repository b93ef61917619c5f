"""Running a streaming pipeline over a replayed table and reading its result.

This is how the jobs backfill history through exactly the code a live stream
runs: the table is released in arrival batches (see :mod:`replay`), the query
writes to a checkpointed sink, and the result is read back from that sink.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riverbed import fs
from riverbed.session import scratch_dir
from riverbed.sinks.emissions import batch_writer, last_batch, last_per_key, read_emissions
from riverbed.streaming.query import start
from riverbed.streaming.replay import Replay, lean_batches


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions for queries started inside the block.

    The first run of a stateful query fixes its number of state partitions
    in the checkpoint; later settings are ignored on restart.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def partitions_for(spark: SparkSession) -> int:
    """State partitions of a new stateful query: the session's shuffle partitions.

    A checkpoint keeps the number of its first run, so it must suit the feed's
    future size, not the input at hand.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class ReplayRun:
    """One pipeline, one sink, one checkpoint, fed by a :class:`Replay`.

    ``lean`` starts the query without the empty batches Spark runs after each
    watermark move (see :func:`replay.lean_batches`) and closes the replay
    with one empty batch; results are the same with half the micro-batches.
    Queries with processing-time timeouts need those empty batches, so they
    run with ``lean=False``.
    """

    def __init__(self, spark: SparkSession, df: DataFrame | dict[str, tuple[DataFrame, Column]],
                 batch_by: Column | None, transform: Callable[..., DataFrame], *,
                 mode: str = "append", name: str = "run", partitions: int | None = None,
                 root: str | None = None,
                 foreach_batch: Callable[[str], Callable[[DataFrame, int], None]] | None = None,
                 trigger: str | None = None, wait: str = "all", writer: object | None = None,
                 lean: bool = True):
        self.spark = spark
        self.root = root or scratch_dir(spark, name)
        self.mode = mode
        self.partitions = partitions
        inputs = df if isinstance(df, dict) else {"input": (df, batch_by)}
        self.replay = Replay(spark, inputs, root=f"{self.root}/replay")
        if partitions is None:
            self.partitions = partitions_for(spark)
        self.lean = lean
        self.transform = transform
        self.foreach_batch = foreach_batch
        self.trigger = trigger
        self.writer = writer
        self.wait = wait
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"
        self.query = None
        self.schema = None

    def start(self) -> None:
        streams = [self.replay.stream(n) for n in self.replay.schemas]
        result = self.transform(*streams)
        self.schema = result.schema
        with state_partitions(self.spark, self.partitions), \
                (lean_batches(self.spark) if self.lean else nullcontext()):
            if self.writer is not None:
                self.query = start(result, foreach=self.writer, checkpoint=self.checkpoint,
                                   mode=self.mode, trigger=self.trigger)
            elif self.foreach_batch is not None:
                self.query = start(result, foreach_batch=self.foreach_batch(self.out),
                                   checkpoint=self.checkpoint, mode=self.mode, trigger=self.trigger)
            elif self.mode == "append":
                self.query = start(result, sink="parquet", path=self.out,
                                   checkpoint=self.checkpoint, mode="append", trigger=self.trigger)
            else:
                self.query = start(result, foreach_batch=batch_writer(self.out),
                                   checkpoint=self.checkpoint, mode=self.mode, trigger=self.trigger)

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
            self.query = None

    def run(self, restart_every: int | None = None,
            finish: Callable[[StreamingQuery], None] | None = None) -> "ReplayRun":
        """Replay every batch; optionally stop and restart every few batches.

        ``finish`` is called with the running query after the last batch.
        """
        try:
            while True:
                if self.query is None:
                    self.start()
                self.replay.run([self.query], stop_after=restart_every, wait=self.wait)
                if self.replay.done:
                    if self.lean:
                        self.replay.close()
                        self.query.processAllAvailable()
                    if finish:
                        finish(self.query)
                    self.stop()
                    self.replay.discard()
                    break
                self.stop()
        finally:
            self.stop()
        return self

    def result(self, keys: list[str] | None = None) -> DataFrame:
        """The final result as the sink holds it.

        Append: every emitted row. Complete: the newest full table. Update:
        the row emitted last for each of ``keys``.
        """
        if self.mode == "append":
            return self.spark.read.schema(self.schema).parquet(self.out)
        if self.mode == "complete":
            return last_batch(self.spark, self.out, self.schema)
        return last_per_key(read_emissions(self.spark, self.out, self.schema), keys or [])


def replay_result(spark: SparkSession, df, batch_by: Column | None,
                  transform: Callable[[DataFrame], DataFrame], *, mode: str = "append",
                  keys: list[str] | None = None, name: str = "run",
                  partitions: int | None = None, restart_every: int | None = None) -> DataFrame:
    """Replay ``df`` in arrival batches through ``transform`` and return the result."""
    run = ReplayRun(spark, df, batch_by, transform, mode=mode, name=name, partitions=partitions)
    return run.run(restart_every=restart_every).result(keys)
