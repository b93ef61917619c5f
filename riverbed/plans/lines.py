"""Jobs over timed text lines ``(eventTime, receivedTime, line)``: tokens, word
counts by event time and window under watermarks, lateness reports, arrival
windows and per-batch delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions import format_row, hour_start, to_second
from riverbed.operators import lateness
from riverbed.operators.event_time import arrival_window
from riverbed.operators.tokens import tokenize, word_count
from riverbed.plans.common import load, tokens_sql, ts_text_sql
from riverbed.session import scratch_dir
from riverbed.sinks.emissions import read_emissions
from riverbed.sinks.file_table import TARGET_BYTES, appender, merge_small_files, read_table
from riverbed import fs
from riverbed.sinks.writers import read_row_files, row_file_writer
from riverbed.streaming.replay import day_batch, hour_batch
from riverbed.streaming.runs import ReplayRun, partitions_for

ARRIVAL = "_arrival_hour"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "timed_lines")



def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token of every line."""
    return tokenize(_lines(spark, data_dir), "line")


TOKENIZE_LINES_SQL = f"""
SELECT unnest({tokens_sql('line')}) AS word FROM timed_lines WHERE line IS NOT NULL"""


def tokenize_lines_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with their line's event time copied onto each."""
    return tokenize(_lines(spark, data_dir), "line", keep=("eventTime",))


TOKENIZE_LINES_WITH_TIME_SQL = f"""
SELECT eventTime, unnest({tokens_sql('line')}) AS word FROM timed_lines WHERE line IS NOT NULL"""


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every token over all lines, as a line stream's complete table ends up."""
    return word_count(_lines(spark, data_dir), "line", out="value")


SOCKET_WORD_COUNT_SQL = f"""
SELECT value, count(*) AS count
FROM (SELECT unnest({tokens_sql('line')}) AS value FROM timed_lines WHERE line IS NOT NULL)
GROUP BY value"""


def word_count_per_arrival_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts that restart every arrival second, as a tick-based stream reports them."""
    tokens = tokenize(_lines(spark, data_dir), "line", keep=(to_second("receivedTime").alias("batch_time"),))
    return tokens.groupBy("batch_time", "word").count()


WORD_COUNT_PER_ARRIVAL_SECOND_SQL = f"""
SELECT make_timestamp(epoch_us(receivedTime) // 1000000 * 1000000) AS batch_time, word, count(*) AS count
FROM (SELECT receivedTime, unnest({tokens_sql('line')}) AS word FROM timed_lines WHERE line IS NOT NULL)
GROUP BY 1, 2"""


def _timed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).where(F.col("eventTime").isNotNull() & F.col("line").isNotNull())
    return tokenize(lines, "line", keep=("eventTime", hour_batch("receivedTime").alias(ARRIVAL)))


def timed_word_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (event time, word) a 5-second-watermark stream emits in append mode.

    The stream sees one micro-batch per arrival hour; see
    :mod:`riverbed.operators.lateness` for how this is computed in one pass.
    """
    out = lateness.backfill_counts(_timed_tokens(spark, data_dir), ARRIVAL, "eventTime",
                                   "5 seconds", ("word",), "append")
    return out.select("eventTime", "word", "count")


def timed_word_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last counts per (event time, word) a 5-second-watermark stream emits in update mode."""
    out = lateness.backfill_counts(_timed_tokens(spark, data_dir), ARRIVAL, "eventTime",
                                   "5 seconds", ("word",), "update")
    return out.select("eventTime", "word", "count")


def sliding_word_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 10-second windows sliding by 5, 10-second watermark, append mode."""
    out = lateness.backfill_counts(_timed_tokens(spark, data_dir), ARRIVAL, "eventTime",
                                   "10 seconds", ("word",), "append", window=("10 seconds", "5 seconds"))
    return out.select("window_start", "window_end", "word", "count")


def sliding_word_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 10-second windows sliding by 5, 10-second watermark, update mode."""
    out = lateness.backfill_counts(_timed_tokens(spark, data_dir), ARRIVAL, "eventTime",
                                   "10 seconds", ("word",), "update", window=("10 seconds", "5 seconds"))
    return out.select("window_start", "window_end", "word", "count")


def late_lines_per_hour(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Per arrival hour: lines, lines a 5-second watermark would drop, and the largest delay."""
    lines = (_lines(spark, data_dir).where(F.col("eventTime").isNotNull())
             .withColumn(ARRIVAL, hour_batch("receivedTime")))
    judged = lateness.judge(lines, ARRIVAL, "eventTime", delay)
    late = F.unix_micros("eventTime") <= F.col(lateness.WM_BEFORE)
    delay_s = (F.unix_micros("receivedTime") - F.unix_micros("eventTime")) / F.lit(1_000_000.0)
    return (judged.groupBy(hour_start("receivedTime").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(late).alias("n_late"),
                       F.max(delay_s).alias("max_delay")))


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per arrival hour (HyperLogLog++, mergeable per task)."""
    tokens = tokenize(_lines(spark, data_dir), "line", keep=(hour_start("receivedTime").alias("hour_start"),))
    return tokens.groupBy("hour_start").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def hourly_word_sketches(lines: DataFrame, log2_size: int = 14) -> DataFrame:
    """``(hour_start, words)``: a mergeable sketch of the distinct words that arrived in each hour.

    A sketch takes up to ``2**log2_size`` bytes; with 14 its estimates are within 1 % in most cases.
    """
    words = tokenize(lines, "line", keep=(hour_start("receivedTime").alias("hour_start"),))
    # sketches skip empty text, so they count the words' hashes
    return words.groupBy("hour_start").agg(F.hll_sketch_agg(F.xxhash64("word"), log2_size).alias("words"))


def distinct_words_by_span(sketches: DataFrame, hours: int) -> DataFrame:
    """From stored hourly sketches alone: distinct words of the ``hours`` that end with each hour in the table."""
    later = F.explode(F.sequence("hour_start", F.col("hour_start") + F.make_dt_interval(hours=F.lit(hours - 1)), F.expr("INTERVAL 1 HOUR")))
    spans = sketches.select(later.alias("hour_start"), "words").join(sketches.select("hour_start"), "hour_start", "left_semi")
    merged = F.hll_sketch_estimate(F.hll_union_agg("words"))
    return spans.groupBy("hour_start").agg(merged.cast("double").alias("distinct_words"))


def distinct_words_rolling_day(spark: SparkSession, data_dir: str, sketch_path: str | None = None) -> DataFrame:
    """Estimated distinct words of the last 24 hours, for every hour in which lines arrived.

    The lines are read once, into a table of hourly sketches at ``sketch_path``
    (a new folder unless given), which serves any other span of hours as well.
    """
    path = sketch_path or scratch_dir(spark, "word-sketches")
    hourly_word_sketches(_lines(spark, data_dir)).write.parquet(path)
    return distinct_words_by_span(spark.read.schema("hour_start timestamp, words binary").parquet(path), 24)


def arrival_window_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two arrival seconds, all lines that arrived in the last three, upper-cased.

    Ticks are arrival seconds; windows are ``[s, s + 3 s)`` for even ``s``
    and are emitted at ``s + 2 s``. Each row is copied into its windows; no
    aggregation.
    """
    lines = _lines(spark, data_dir).select(to_second("receivedTime").alias("_tick"),
                                           F.upper("line").alias("line"))
    return arrival_window(lines, "_tick", "3 seconds", "2 seconds", ("line",))


def per_batch_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of every arrival-hour batch, for inspection.

    Spark keeps at most ``n`` rows per hour in each task before the shuffle,
    so a busy hour never moves more than ``n`` rows per task.
    """
    lines = _lines(spark, data_dir).withColumn("batch_start", hour_start("receivedTime"))
    pick = Window.partitionBy("batch_start").orderBy("receivedTime")
    return (lines.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= n)
                 .select("batch_start", "eventTime", "receivedTime", "line"))


def format_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch code run on every micro-batch, rendering each row as text.

    The callback gets each micro-batch with its id (one per hour of arrival
    here), renders ``[eventTime,receivedTime,line]`` and writes the batch to
    its own folder, so a retried batch replaces its output.
    """
    def render(out: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            (batch.select(hour_start("receivedTime").alias("batch_start"),
                          format_row("eventTime", "receivedTime", "line").alias("text"))
                  .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        return write

    src = _lines(spark, data_dir)
    run = ReplayRun(spark, src, hour_batch("receivedTime"), lambda s: s, name="format-rows",
                    foreach_batch=render)
    run.run()
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType
    schema = StructType([StructField("batch_start", TimestampType()), StructField("text", StringType())])
    return read_emissions(spark, run.out, schema).drop("batch_id")


def for_each_row_file_writer(spark: SparkSession, data_dir: str, partitions: int | None = None,
                             out_path: str | None = None) -> DataFrame:
    """Every streamed row through a per-partition writer, one file per partition and epoch.

    Every epoch has the same number of partitions (the session's shuffle
    partitions unless given), so a retried one overwrites all of its files.
    They lie below ``out_path``, a new folder unless given.
    """
    src = _lines(spark, data_dir)
    out = fs.qualified(spark, out_path or scratch_dir(spark, "row-files"))
    n = partitions or partitions_for(spark)
    run = ReplayRun(spark, src, day_batch("receivedTime"), lambda s: s.repartition(n), name="row-writer",
                    writer=row_file_writer(out))
    run.run()
    return read_row_files(spark, out, src.schema)


TIMED_WORD_TOKENS_SQL = f"""
SELECT eventTime, epoch_us(receivedTime) // 3600000000 AS b, unnest({tokens_sql('line')}) AS word
FROM timed_lines WHERE eventTime IS NOT NULL AND line IS NOT NULL"""


def _late_sql(rows: str, delay_us: int, end: str) -> str:
    return f"""
    WITH p AS ({rows}),
    m AS (SELECT b, max(epoch_us(eventTime) - epoch_us(eventTime) % 1000) - {delay_us} AS mx
          FROM p GROUP BY b),
    wm AS (SELECT b, greatest(coalesce(max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING
                                                       AND 1 PRECEDING), 0), 0) AS wb,
                  greatest(max(mx) OVER (), 0) AS wf FROM m)
    SELECT * FROM p JOIN wm USING (b) WHERE epoch_us({end}) > wb"""


def _windowed(rows: str, size_s: int, slide_s: int) -> str:
    return f"""
    SELECT *, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_s} * 1000000) AS window_end
    FROM (SELECT *, (epoch_us(eventTime) // ({slide_s} * 1000000)) * ({slide_s} * 1000000)
                     - k * {slide_s} * 1000000 AS ws
          FROM ({rows}) q, range({-(-size_s // slide_s)}) r(k)) x
    WHERE epoch_us(eventTime) >= ws AND epoch_us(eventTime) < ws + {size_s} * 1000000"""


TIMED_WORD_COUNTS_APPEND_SQL = f"""
SELECT eventTime, word, count(*) AS count FROM ({_late_sql(TIMED_WORD_TOKENS_SQL, 5_000_000, 'eventTime')})
WHERE epoch_us(eventTime) <= wf GROUP BY 1, 2"""

TIMED_WORD_COUNTS_UPDATE_SQL = f"""
SELECT eventTime, word, count(*) AS count FROM ({_late_sql(TIMED_WORD_TOKENS_SQL, 10**6 * 5, 'eventTime')})
GROUP BY 1, 2"""

SLIDING_WORD_COUNTS_APPEND_SQL = f"""
SELECT window_start, window_end, word, count(*) AS count
FROM ({_late_sql(_windowed(TIMED_WORD_TOKENS_SQL, 10, 5), 10_000_000, 'window_end')})
WHERE epoch_us(window_end) <= wf GROUP BY 1, 2, 3"""

SLIDING_WORD_COUNTS_UPDATE_SQL = f"""
SELECT window_start, window_end, word, count(*) AS count
FROM ({_late_sql(_windowed(TIMED_WORD_TOKENS_SQL, 10, 5), 10_000_000, 'window_end')})
GROUP BY 1, 2, 3"""

LATE_LINES_PER_HOUR_SQL = f"""
WITH p AS (SELECT *, epoch_us(receivedTime) // 3600000000 AS b FROM timed_lines WHERE eventTime IS NOT NULL),
m AS (SELECT b, max(epoch_us(eventTime) - epoch_us(eventTime) % 1000) - 5000000 AS mx FROM p GROUP BY b),
wm AS (SELECT b, greatest(coalesce(max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS wb FROM m)
SELECT make_timestamp(b * 3600000000) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch_us(eventTime) <= wb) AS n_late,
       max((epoch_us(receivedTime) - epoch_us(eventTime)) / 1000000.0) AS max_delay
FROM p JOIN wm USING (b) GROUP BY b"""

FORMAT_ROWS_PER_BATCH_SQL = f"""
SELECT make_timestamp(epoch_us(receivedTime) // 3600000000 * 3600000000) AS batch_start,
       '[' || coalesce({ts_text_sql('eventTime')}, 'null') || ',' || coalesce({ts_text_sql('receivedTime')}, 'null')
           || ',' || coalesce(line, 'null') || ']' AS text
FROM timed_lines"""

FOR_EACH_ROW_FILE_WRITER_SQL = """
SELECT eventTime, receivedTime, line FROM timed_lines"""



def streamed_table_compaction(spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES,
                              table_path: str | None = None) -> DataFrame:
    """Lines streamed into a table by arrival date, hour by hour, and its small files merged.

    The stream leaves at least one file per hour. Afterwards no two files of a
    date are together smaller than ``target_bytes``; readers see the same rows
    before, during and after the merge. The table is kept in ``table_path``
    (a new folder unless given) and returned as read back.
    """
    source = _lines(spark, data_dir)
    by_date = lambda stream: stream.withColumn("arrival_date", F.to_date("receivedTime"))
    table = table_path or scratch_dir(spark, "lines-by-date")
    run = ReplayRun(spark, source, hour_batch("receivedTime"), by_date, name="lines-by-date",
                    foreach_batch=lambda _: appender("arrival_date")(table)).run()
    merge_small_files(spark, table, run.schema, "arrival_date", target_bytes)
    return read_table(spark, table, run.schema)


STREAMED_TABLE_COMPACTION_SQL = """
SELECT eventTime, receivedTime, line, CAST(timezone('UTC', receivedTime) AS DATE) AS arrival_date FROM timed_lines"""
