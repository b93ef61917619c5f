"""Stream and table sources: rate, socket, broker topics and CSV files.

Each function returns a DataFrame and starts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_rate(spark: SparkSession, rows_per_second: int, partitions: int | None = None) -> DataFrame:
    """A stream of ``(timestamp, value)`` with ``value`` counting up from 0.

    For continuous processing use one partition: continuous mode cannot
    coalesce, so set ``partitions=1`` here instead.
    """
    r = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        r = r.option("numPartitions", partitions)
    return r.load()


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines from a TCP socket, one row ``(value)`` per line.

    The socket source keeps no offsets, so it cannot replay after a failure;
    it suits demonstrations and tests, not production ingestion.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of broker records ``(key, value, topic, partition, offset, timestamp, timestampType)``.

    Needs the ``spark-sql-kafka`` connector on the classpath.
    """
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("subscribe", topic))
    if starting:
        r = r.option("startingOffsets", starting)
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load()


def read_csv_stream(spark: SparkSession, folder: str, schema: StructType | str, header: bool = True,
                    max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """CSV files ingested as they appear in ``folder``, with a declared schema.

    A field that does not parse as its type becomes null without affecting
    the other fields of the row.
    """
    r = spark.readStream.schema(schema).option("header", header)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.options(**options).csv(folder)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """A CSV table with a header line and column types inferred from the data."""
    return spark.read.options(**options).csv(path, sep=sep, header=True, inferSchema=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
             **options) -> DataFrame:
    """A CSV table with declared types, read permissively."""
    return spark.read.schema(schema).options(**options).csv(path, header=header)
