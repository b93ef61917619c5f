"""Ordered replay of a historical table through streaming queries.

A table is written once, partitioned by an arrival-batch number, to a staging
folder below the shared checkpoint root. The streaming queries read an
initially empty sibling folder. Batches are then released one at a time, in
order, by renaming the batch's folder into the watched folder, and every query
processes all that is available before the next release. No row passes
through the driver: it only renames folders and waits.

Waiting for each release with ``processAllAvailable`` also lets Spark run the
empty batch that moves the watermark forward, so that each data batch is
judged against the watermark left by the batches before it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed import fs
from riverbed.streaming.query import SERIAL_LISTING, session_settings
from riverbed.session import scratch_dir

BATCH_COL = "_arrival_batch"
#: Rows whose batch is unknown, such as those without an arrival time, are released last.
UNDATED = (1 << 62)


def hour_batch(ts: str | Column) -> Column:
    """Arrival batch number of a timestamp: its UTC hour since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(3_600_000_000)).cast("bigint")


def day_batch(ts: str | Column) -> Column:
    """Arrival batch number of a timestamp: its UTC day since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("bigint")


class Replay:
    """Release tables to file-stream readers one arrival batch at a time.

    ``inputs`` maps a name to ``(table, batch_by)``, where ``batch_by`` is a
    ``bigint`` column that orders batches; rows where it is null come with
    the last batch. Several tables share one batch sequence, so two streams can be
    replayed in step. Use :meth:`stream` to build streaming DataFrames, start
    the queries, then call :meth:`run`.
    """

    def __init__(self, spark: SparkSession, inputs: dict[str, tuple[DataFrame, Column]],
                 root: str | None = None, shuffle: bool = False):
        self.spark = spark
        self.root = root or scratch_dir(spark, "replay")
        self.schemas = {}
        found: set[int] = set()
        for name, (df, batch_by) in inputs.items():
            self.schemas[name] = df.schema
            staged = df.withColumn(BATCH_COL, F.coalesce(batch_by.cast("long"), F.lit(UNDATED)))
            if shuffle:
                # Any input order: range-partition on the batch number plus a row
                # hash, so each batch is written by few tasks and a hot batch
                # still spreads over several.
                staged = staged.repartitionByRange(F.col(BATCH_COL), F.xxhash64(*df.columns))
            else:
                # Input in arrival order (the usual case for logs and topics):
                # one pass, each task writing the few batches it spans.
                staged = staged.sortWithinPartitions(BATCH_COL)
            (staged.write.partitionBy(BATCH_COL).mode("errorifexists")
                   .parquet(f"{self.root}/staged/{name}"))
            fs.mkdirs(spark, f"{self.root}/live/{name}")
            found.update(fs.numbered(spark, f"{self.root}/staged/{name}", f"{BATCH_COL}="))
        self.batches = sorted(found)
        self.released = 0

    def stream(self, name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
        """A streaming DataFrame over the released batches of one input.

        A batch arrives as one atomic folder rename, so a trigger never sees
        half a batch.
        """
        name = name or next(iter(self.schemas))
        reader = (self.spark.readStream.schema(self.schemas[name])
                  .option("recursiveFileLookup", "true"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.root}/live/{name}")

    def release_next(self) -> int:
        """Move the next batch of every input into its watched folder."""
        b = self.batches[self.released]
        part = f"{BATCH_COL}={b}"
        for name in self.schemas:
            if part in fs.list_names(self.spark, f"{self.root}/staged/{name}"):
                fs.rename(self.spark, f"{self.root}/staged/{name}/{part}", f"{self.root}/live/{name}/{part}")
        self.released += 1
        return b

    def close(self) -> None:
        """Release one empty batch so that queries run once more on the final watermark.

        Needed when no-data batches are switched off (see :func:`lean_batches`):
        append mode then emits the groups the last watermark closed.
        """
        for name, schema in self.schemas.items():
            empty = self.spark.createDataFrame([], schema)
            closing = f"{self.root}/closing/{name}"
            empty.coalesce(1).write.mode("errorifexists").parquet(closing)
            fs.rename(self.spark, closing, f"{self.root}/live/{name}/{BATCH_COL}=closing")

    def discard(self) -> None:
        """Remove the staged and released copies (made by this replay) once queries are done."""
        fs.delete(self.spark, self.root)

    @property
    def done(self) -> bool:
        return self.released >= len(self.batches)

    def run(self, queries: list[StreamingQuery], stop_after: int | None = None,
            wait: str = "all") -> None:
        """Release batches in order, letting every query finish each one.

        ``wait="all"`` waits with ``processAllAvailable``. Queries with a
        processing-time timeout always have another batch to run, so for them
        ``wait="offset"`` waits until the released files have been committed.
        With ``stop_after`` only that many further batches are released, so a
        caller can stop the queries and restart them from their checkpoints.
        """
        todo = len(self.batches) - self.released
        if stop_after is not None:
            todo = min(todo, stop_after)
        settle = _processed if wait == "all" else _committed
        # a file source reads this setting whenever it lists its folder, not only when a query starts
        with session_settings(self.spark, SERIAL_LISTING):
            for q in queries:
                settle(q, self.released)
            for _ in range(todo):
                self.release_next()
                for q in queries:
                    settle(q, self.released)


@contextmanager
def lean_batches(spark: SparkSession):
    """Start queries that run only when data arrives and judge lateness by the
    watermark left by the previous batch.

    Without the empty batches Spark otherwise runs after every watermark
    move, a replay needs half the micro-batches; finish it with
    :meth:`Replay.close`. Settings are taken when a query starts, so only
    queries started inside the block are affected.
    """
    keys = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
            "spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    with session_settings(spark, keys):
        yield


def _processed(q: StreamingQuery, released: int) -> None:
    q.processAllAvailable()


def wait_past(q: StreamingQuery, seconds: float, poll: float = 0.5) -> None:
    """Wait until ``q`` has finished a micro-batch that began over ``seconds`` after the last one with input.

    By then every processing-time timeout of that length has fired.
    """
    import datetime as dt
    import time

    fed = None
    while True:
        if q.exception() is not None:
            raise q.exception()
        began = None
        for p in q.recentProgress:
            began = dt.datetime.fromisoformat(p.timestamp)
            if p.numInputRows:
                fed = began
        if fed and (began - fed).total_seconds() > seconds:
            return
        time.sleep(poll)


def _committed(q: StreamingQuery, released: int, poll: float = 0.05) -> None:
    """Wait until a file-source query has committed its ``released``-th file batch."""
    import re
    import time

    if released == 0:
        return
    while True:
        if q.exception() is not None:
            raise q.exception()
        for p in reversed(q.recentProgress):
            sources = p.sources
            found = re.search(r"logOffset\D*(\d+)", str(sources[0].endOffset)) if sources else None
            if found and int(found.group(1)) >= released - 1:
                return
        time.sleep(poll)
