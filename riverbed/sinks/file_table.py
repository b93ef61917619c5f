"""Partitioned Parquet tables that a stream appends to and a maintenance job merges.

A table folder holds ``data/w=<write>/<partition>=<value>/*.parquet`` and a log.
A log entry names the files that one write added and those that it replaced,
and appears under its final name in one rename. Readers take all added files
less all replaced ones, so a write counts as a whole or not at all, and a job
that stops midway leaves files behind that nobody reads. Appending and merging
may go on at the same time; run one merge of a table at a time.

Replaced files stay on disk for readers that started before; :func:`unused_files`
lists what a clean-up may delete once these are done.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed import fs

#: Size that merged files should reach.
TARGET_BYTES = 128 << 20
WRITE = "w"


def _record(spark: SparkSession, table: str, entry: str, added: dict[str, int], replaced: list[str]) -> None:
    text = json.dumps({"added": added, "replaced": replaced})
    aside = f"{table}/log-unfinished/{entry}-{uuid.uuid4().hex}"
    fs.write_text(spark, aside, text)
    fs.mkdirs(spark, f"{table}/log")
    fs.rename(spark, aside, f"{table}/log/{entry}")


def live_files(spark: SparkSession, table: str) -> dict[str, int]:
    """Size of every file that belongs to the table now, by its path below ``data`` (as a URI has it)."""
    added, replaced = {}, set()
    for name in fs.list_names(spark, f"{table}/log"):
        if name.startswith("."):
            continue  # checksums that local file systems keep
        entry = json.loads(fs.read_text(spark, f"{table}/log/{name}"))
        added |= entry["added"]
        replaced.update(entry["replaced"])
    return {path: size for path, size in added.items() if path not in replaced}


def unused_files(spark: SparkSession, table: str) -> list[str]:
    """Files below ``data`` that no reader starting now would open: replaced ones and those of unfinished writes."""
    live = live_files(spark, table)
    return sorted(path for path in fs.file_sizes(spark, f"{table}/data") if path not in live)


def read_table(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The table's rows as of now; ``schema`` includes the partition column."""
    return _read(spark, table, schema, list(live_files(spark, table)))


def _read(spark: SparkSession, table: str, schema: StructType | str, files: list[str]) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    if not files:
        return empty
    paths = [f"{table}/data/{unquote(path)}" for path in files]
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths).select(*empty.columns)


def appender(partition_by: str) -> Callable[[str], Callable[[DataFrame, int], None]]:
    """For a table folder, a ``foreachBatch`` callback that appends each micro-batch once.

    A retried batch that is in the log already changes nothing.
    """
    def to(table: str) -> Callable[[DataFrame, int], None]:
        def append(batch: DataFrame, batch_id: int) -> None:
            spark, entry = batch.sparkSession, f"batch-{batch_id}"
            if entry in fs.list_names(spark, f"{table}/log"):
                return
            folder = f"{table}/data/{WRITE}={entry}"
            batch.write.mode("overwrite").partitionBy(partition_by).parquet(folder)
            _record(spark, table, entry, _written(spark, table, entry), [])
        return append
    return to


def _written(spark: SparkSession, table: str, write: str) -> dict[str, int]:
    folder = f"{WRITE}={write}"
    return {f"{folder}/{path}": size for path, size in fs.file_sizes(spark, f"{table}/data/{folder}").items()
            if path.endswith(".parquet")}


def pack(files: dict[str, int], target: int) -> list[list[str]]:
    """Groups of small files to merge, each from one folder's worth of ``files``.

    Files are taken by size, smallest first, and a group is closed once it has
    reached ``target``. Nothing is left to do when no two files together are
    smaller than ``target``.
    """
    groups, held = [[]], 0
    for path, size in sorted(files.items(), key=lambda f: (f[1], f[0])):
        if held >= target:
            groups.append([])
            held = 0
        if not groups[-1] and size >= target:
            break
        groups[-1].append(path)
        held += size
    groups = [g for g in groups if len(g) > 1]
    smallest = sorted(files.values())[:2]
    return groups if len(smallest) == 2 and sum(smallest) < target else []


def merge_small_files(spark: SparkSession, table: str, schema: StructType | str, partition_by: str,
                      target: int = TARGET_BYTES) -> int:
    """Merge the files of each partition until no two of them together are smaller than ``target`` bytes.

    Returns the number of files that were replaced: 0 if there was nothing to
    do. Only small files are read. The driver handles their names and sizes,
    the rows go from the old files to the new ones in one shuffle. As merged
    files turn out smaller than their parts, another pass may follow; each
    is published by itself.
    """
    replaced = 0
    while True:
        partitions: dict[str, dict[str, int]] = defaultdict(dict)
        for path, size in live_files(spark, table).items():
            partitions[path.split("/")[1]][path] = size
        groups = [group for files in partitions.values() for group in pack(files, target)]
        if not groups:
            return replaced
        old = [path for group in groups for path in group]
        # a file's rows go to the task of its group, which writes one file
        places = spark.createDataFrame([(path, n) for n, group in enumerate(groups) for path in group], "_file string, _group int")
        rows = _read(spark, table, schema, old)
        rows = rows.withColumn("_file", F.substring_index(F.col("_metadata.file_path"), f"/data/{WRITE}=", -1))
        rows = rows.join(places.withColumn("_file", F.expr(f"substr(_file, {len(WRITE) + 2})")), "_file")
        write = f"merge-{uuid.uuid4().hex}"
        (rows.repartitionById(len(groups), F.col("_group")).drop("_file", "_group")
             .write.partitionBy(partition_by).parquet(f"{table}/data/{WRITE}={write}"))
        _record(spark, table, write, _written(spark, table, write), old)
        replaced += len(old)
