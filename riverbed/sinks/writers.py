"""Row-at-a-time delivery through a per-partition writer (``foreach``).

This is the slow path, for external systems that only take rows one by one.
Each writer runs in an executor's Python worker; it opens one file per
partition and epoch, streams rows into it as JSON lines and closes it, so a
retried epoch rewrites its own files. Files go through ``pyarrow.fs`` and so
work on local disks, HDFS and object stores alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType, LongType


def row_file_writer(out: str):
    """A ``foreach`` writer writing ``out/epoch=E/part-P.jsonl`` per partition and epoch.

    ``out`` names its file system (see :func:`riverbed.fs.qualified`); without
    one it is a local folder, which only a local session shares.

    Timestamps are written as microseconds since the epoch so that nothing
    is lost; nulls are kept.
    """

    class RowFileWriter:
        def open(self, partition_id, epoch_id):
            import pyarrow.fs as pafs

            if "://" in out:
                self.fs, root = pafs.FileSystem.from_uri(out)
            else:
                self.fs, root = pafs.LocalFileSystem(), out.removeprefix("file:")
            folder = f"{root}/epoch={epoch_id}"
            self.fs.create_dir(folder, recursive=True)
            self.path = f"{folder}/part-{partition_id:05d}.jsonl"
            self.tmp = self.path + ".inprogress"
            self.stream = self.fs.open_output_stream(self.tmp)
            return True

        def process(self, row):
            import datetime as dt
            import json

            rec = {}
            for k, v in row.asDict().items():
                if isinstance(v, dt.datetime):
                    v = v.astimezone(dt.timezone.utc)  # Spark hands out the worker's local time
                    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
                    delta = v - epoch
                    v = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
                rec[k] = v
            self.stream.write((json.dumps(rec) + "\n").encode("utf-8"))

        def close(self, error):
            self.stream.close()
            if error is None:
                self.fs.move(self.tmp, self.path)
            else:
                self.fs.delete_file(self.tmp)

    return RowFileWriter()


def read_row_files(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Read back the files of :func:`row_file_writer` with the original schema."""
    raw = StructType([StructField(f.name, LongType() if isinstance(f.dataType, TimestampType) else f.dataType)
                      for f in schema.fields])
    df = spark.read.schema(raw).option("pathGlobFilter", "*.jsonl").option("recursiveFileLookup", "true").json(out)
    return df.select(*[F.timestamp_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType)
                       else F.col(f.name) for f in schema.fields])
