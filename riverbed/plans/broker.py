"""Jobs over broker messages: decoding, key skew, payload parsing and counts.

``broker_messages`` holds records as a message broker delivers them: binary
key and value, topic, partition, offset and the broker (arrival) time.
Redelivered records repeat whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions import decode_utf8, floor_to, hour_start
from riverbed.operators import lateness
from riverbed.operators.concurrency import hourly_peak
from riverbed.operators.gaps import missing_runs
from riverbed.operators.payloads import TIMED_TOPICS, decode_messages as decode_op
from riverbed.operators.payloads import payload_reason, timed_payloads
from riverbed.plans.common import load, timed_payload_sql
from riverbed.streaming.replay import hour_batch

ARRIVAL = "_arrival_hour"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "broker_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with key and value as UTF-8 text, source position kept."""
    return decode_op(_messages(spark, data_dir))


DECODE_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset" FROM broker_messages"""


def messages_per_producer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per producer key, null keys as one group, to expose key skew.

    A plain hash aggregation: partial counts are combined on the map side,
    so a key holding a large share of the records costs no more shuffle
    than any other.
    """
    return (_messages(spark, data_dir)
            .groupBy(decode_utf8("key").alias("key")).count())


MESSAGES_PER_PRODUCER_KEY_SQL = """
SELECT decode(key) AS key, count(*) AS count FROM broker_messages GROUP BY 1"""


def broker_message_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per decoded value over all topics; the full result table."""
    return (_messages(spark, data_dir)
            .groupBy(decode_utf8("value").alias("value")).count())


BROKER_MESSAGE_VALUE_COUNTS_SQL = """
SELECT decode(value) AS value, count(*) AS count FROM broker_messages GROUP BY 1"""


def parse_timed_payloads_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``"<epoch seconds> <word>"`` payloads as ``(eventTime, value)``; bad ones dropped."""
    return timed_payloads(_messages(spark, data_dir), "seconds")


PARSE_TIMED_PAYLOADS_SECONDS_SQL = timed_payload_sql("timed-words", 1)


def parse_timed_payloads_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``"<epoch minutes> <word>"`` payloads as ``(eventTime, value)``; bad ones dropped."""
    return timed_payloads(_messages(spark, data_dir), "minutes")


PARSE_TIMED_PAYLOADS_MINUTES_SQL = timed_payload_sql("timed-words-min", 60)


def payload_parse_rates_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour and timed topic: records, parsed records and rejects."""
    msgs = _messages(spark, data_dir).where(F.col("topic").isin(*TIMED_TOPICS.values()))
    # Both topics share one rule for what parses; only the time unit differs.
    parsed = payload_reason("value").isNull()
    return (msgs.groupBy(hour_start("timestamp").alias("hour_start"), "topic")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(parsed).alias("n_parsed"))
                .withColumn("n_rejected", F.col("n_rows") - F.col("n_parsed")))


PAYLOAD_PARSE_RATES_PER_HOUR_SQL = f"""
WITH a AS (
  SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start, topic
  FROM broker_messages WHERE topic IN ('timed-words', 'timed-words-min')),
p AS (
  SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start, topic, count(*) AS n
  FROM ({timed_payload_sql('timed-words', 1, ', "timestamp" AS ts, topic')}
        UNION ALL {timed_payload_sql('timed-words-min', 60, ', "timestamp" AS ts, topic')}) x
  GROUP BY 1, 2)
SELECT hour_start, topic, count(*) AS n_rows, coalesce(any_value(p.n), 0) AS n_parsed,
       count(*) - coalesce(any_value(p.n), 0) AS n_rejected
FROM a LEFT JOIN p USING (hour_start, topic) GROUP BY 1, 2"""


def _payloads_with_arrival(spark: SparkSession, data_dir: str, unit: str = "seconds") -> DataFrame:
    """Parsed payloads with the arrival-hour batch of their record."""
    return timed_payloads(_messages(spark, data_dir), unit,
                          keep=(hour_batch("timestamp").alias(ARRIVAL),))


def _backfill(spark, data_dir, delay, keys, mode, window=None, unit="seconds"):
    rows = _payloads_with_arrival(spark, data_dir, unit)
    return lateness.backfill_counts(rows, ARRIVAL, "eventTime", delay, keys, mode, window)


def payload_counts_by_time_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per exact event time that a 2-second-watermark stream emits in append mode.

    The stream sees one micro-batch per arrival hour; late rows are dropped
    and only groups the final watermark has closed are emitted.
    """
    return _backfill(spark, data_dir, "2 seconds", (), "append").select("eventTime", "count")


def payload_counts_by_time_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last counts per event time a 2-second-watermark stream emits in update mode."""
    return _backfill(spark, data_dir, "2 seconds", (), "update").select("eventTime", "count")


def payload_counts_by_time_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per event time in complete mode, where the watermark drops nothing."""
    return _backfill(spark, data_dir, "2 seconds", (), "complete").select("eventTime", "count")


def payload_counts_by_word_lateness_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per word: with no event time in the key, late rows still count."""
    return parse_timed_payloads_seconds(spark, data_dir).groupBy("value").count()


def payload_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-payload counts per word in 10-minute windows sliding by 5, append mode.

    A window is emitted once, when a 10-minute watermark over arrival-hour
    batches has passed its end.
    """
    out = _backfill(spark, data_dir, "10 minutes", ("value",), "append",
                    window=("10 minutes", "5 minutes"), unit="minutes")
    return out.select("window_start", "window_end", "value", "count", F.lit("append").alias("mode"))


def payload_uneven_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per word in 30-second windows every 20 seconds, zero delay, append mode."""
    out = _backfill(spark, data_dir, 0, ("value",), "append", window=("30 seconds", "20 seconds"))
    return out.select("window_start", "window_end", "value", "count")


def payload_lateness_by_key(spark: SparkSession, data_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Per producer key and arrival hour: parsed payloads, how many a watermark would drop, and the worst lag.

    Shows which producers deliver late. The watermark is the stream's (one
    micro-batch per arrival hour, greatest event time minus ``delay``);
    ``max_lag_s`` is the largest broker time minus event time, in seconds.
    """
    rows = timed_payloads(_messages(spark, data_dir), "seconds",
                          keep=(decode_utf8("key").alias("key"), "timestamp",
                                hour_batch("timestamp").alias(ARRIVAL)))
    judged = lateness.judge(rows, ARRIVAL, "eventTime", delay)
    late = F.unix_micros("eventTime") <= F.col(lateness.WM_BEFORE)
    lag = (F.unix_micros("timestamp") - F.unix_micros("eventTime")) / F.lit(1_000_000.0)
    return (judged.groupBy("key", hour_start("timestamp").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("n_parsed"), F.count_if(late).alias("n_late"),
                       F.max(lag).alias("max_lag_s")))


PAYLOAD_LATENESS_BY_KEY_SQL = f"""
SELECT key, make_timestamp(b * 3600000000) AS hour_start, count(*) AS n_parsed,
       count(*) FILTER (WHERE epoch_us(eventTime) <= wb) AS n_late,
       max((epoch_us(ts) - epoch_us(eventTime)) / 1000000.0) AS max_lag_s
FROM (WITH p AS ({timed_payload_sql('timed-words', 1, ', decode(key) AS key, "timestamp" AS ts, epoch_us("timestamp") // 3600000000 AS b')}),
      m AS (SELECT b, max(epoch_us(eventTime) - epoch_us(eventTime) % 1000) - 120000000 AS mx FROM p GROUP BY b),
      wm AS (SELECT b, greatest(coalesce(max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS wb FROM m)
      SELECT * FROM p JOIN wm USING (b))
GROUP BY key, b"""


def producer_activity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Sessions of activity per producer key, closed after a gap of ``gap_minutes``.

    Rows within one gap-long slot of time are always in one session, so the
    first step is a plain aggregation per (key, slot) to first time, last
    time and count: skew-proof, with map-side combining. Only these slots,
    at most one per gap of time per key, are then ordered per key and
    merged where the next slot starts less than a gap after the previous
    one ends.
    """
    gap = gap_minutes * 60_000_000
    rows = timed_payloads(_messages(spark, data_dir), "seconds",
                          keep=(decode_utf8("key").alias("key"),)).where(F.col("key").isNotNull())
    slots = (rows.groupBy("key", floor_to("eventTime", gap).alias("_slot"))
                 .agg(F.min("eventTime").alias("first"), F.max("eventTime").alias("last"),
                      F.count(F.lit(1)).alias("n")))
    per_key = Window.partitionBy("key").orderBy("first")
    prev_last = F.max(F.unix_micros("last")).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_last.isNull() | (F.unix_micros("first") - prev_last >= gap), 1).otherwise(0)
    numbered = slots.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("key", "_session")
                    .agg(F.min("first").alias("session_start"),
                         (F.max("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                         F.sum("n").alias("n_messages"))
                    .drop("_session"))


def trending_words_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` words by count in each 10-minute event-time window.

    Ties go to the word with the smaller UTF-8 bytes. Spark keeps only the
    first ``k`` per window before the shuffle that ranks them, so a busy
    window never ships its whole vocabulary to one task.
    """
    counts = (parse_timed_payloads_seconds(spark, data_dir)
              .groupBy(floor_to("eventTime", 600_000_000).alias("window_start"), "value").count())
    rank = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(rank))
                  .where(F.col("rank") <= k)
                  .select("window_start", F.col("rank").cast("int").alias("rank"), "value", "count"))


_SECONDS_WITH_HOUR = timed_payload_sql("timed-words", 1, ', epoch_us("timestamp") // 3600000000 AS b')


def _late_filter_sql(parsed: str, delay_us: int, end: str) -> str:
    return f"""
    WITH p AS ({parsed}),
    m AS (SELECT b, max(epoch_us(eventTime) - epoch_us(eventTime) % 1000) - {delay_us} AS mx
          FROM p GROUP BY b),
    wm AS (SELECT b, greatest(coalesce(max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING
                                                       AND 1 PRECEDING), 0), 0) AS wb,
                  greatest(max(mx) OVER (), 0) AS wf FROM m)
    SELECT * FROM p JOIN wm USING (b) WHERE epoch_us({end}) > wb"""


PAYLOAD_COUNTS_BY_TIME_APPEND_SQL = f"""
SELECT eventTime, count(*) AS count FROM ({_late_filter_sql(_SECONDS_WITH_HOUR, 2_000_000, 'eventTime')})
WHERE epoch_us(eventTime) <= wf GROUP BY eventTime"""

PAYLOAD_COUNTS_BY_TIME_UPDATE_SQL = f"""
SELECT eventTime, count(*) AS count FROM ({_late_filter_sql(_SECONDS_WITH_HOUR, 2_000_000, 'eventTime')})
GROUP BY eventTime"""

PAYLOAD_COUNTS_BY_TIME_COMPLETE_SQL = f"""
SELECT eventTime, count(*) AS count FROM ({timed_payload_sql('timed-words', 1)}) GROUP BY eventTime"""

PAYLOAD_COUNTS_BY_WORD_LATENESS_IGNORED_SQL = f"""
SELECT value, count(*) AS count FROM ({timed_payload_sql('timed-words', 1)}) GROUP BY value"""


def _window_sql(parsed: str, size_s: int, slide_s: int, delay_us: int) -> str:
    windows = f"""
    SELECT *, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_s} * 1000000) AS window_end
    FROM (SELECT *, (epoch_us(eventTime) // ({slide_s} * 1000000)) * ({slide_s} * 1000000)
                     - k * {slide_s} * 1000000 AS ws
          FROM ({parsed}) q, range({-(-size_s // slide_s)}) r(k)) x
    WHERE epoch_us(eventTime) >= ws AND epoch_us(eventTime) < ws + {size_s} * 1000000"""
    return f"""
    SELECT window_start, window_end, value, count(*) AS count
    FROM ({_late_filter_sql(windows, delay_us, 'window_end')})
    WHERE epoch_us(window_end) <= wf GROUP BY ALL"""


PAYLOAD_WINDOW_COUNTS_SQL = f"""
SELECT *, 'append' AS mode FROM ({_window_sql(
    timed_payload_sql('timed-words-min', 60, ', epoch_us("timestamp") // 3600000000 AS b'),
    600, 300, 600_000_000)})"""

PAYLOAD_UNEVEN_WINDOW_COUNTS_SQL = _window_sql(_SECONDS_WITH_HOUR, 30, 20, 0)

TRENDING_WORDS_PER_WINDOW_SQL = f"""
SELECT window_start, rank::INTEGER AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, encode(value)) AS rank
  FROM (SELECT make_timestamp(epoch_us(eventTime) // 600000000 * 600000000) AS window_start,
               value, count(*) AS count
        FROM ({timed_payload_sql('timed-words', 1)}) GROUP BY 1, 2))
WHERE rank <= 10"""

PRODUCER_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT key, eventTime, epoch_us(eventTime) AS t
           FROM ({timed_payload_sql('timed-words', 1, ', decode(key) AS key')}) WHERE key IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w >= 300000000 THEN 1 ELSE 0 END AS nw
      FROM r WINDOW w AS (PARTITION BY key ORDER BY t)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY key ORDER BY t, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT key, min(eventTime) AS session_start, max(eventTime) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS n_messages
FROM g GROUP BY key, sid"""


def redeliveries_per_topic_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and arrival hour: records, distinct records and redelivered copies.

    A record is identified by (topic, partition, offset); copies are counted
    per record first (map-side combined), then summed per topic and hour of
    the record's broker time.
    """
    per_record = (_messages(spark, data_dir)
                  .groupBy("topic", "partition", "offset", hour_start("timestamp").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_record.groupBy("topic", "hour_start")
                      .agg(F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("n_distinct"))
                      .withColumn("n_redelivered", F.col("n_records") - F.col("n_distinct")))


REDELIVERIES_PER_TOPIC_HOUR_SQL = """
SELECT topic, hour_start, sum(n) AS n_records, count(*) AS n_distinct, sum(n) - count(*) AS n_redelivered
FROM (SELECT topic, "partition", "offset",
             make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start, count(*) AS n
      FROM broker_messages GROUP BY ALL)
GROUP BY 1, 2"""


def broker_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets that a topic's partition lacks between its first and last, with the broker times around them.

    Shows which records were lost and when; offsets that were delivered again change nothing.
    """
    return missing_runs(_messages(spark, data_dir), ["topic", "partition"], "offset", "timestamp")


BROKER_OFFSET_GAPS_SQL = """
SELECT topic, "partition", o + 1 AS first_missing, next_o - 1 AS last_missing, next_o - o - 1 AS n_missing,
       t AS time_before, next_t AS time_after
FROM (SELECT *, lead(o) OVER w AS next_o, lead(t) OVER w AS next_t
      FROM (SELECT topic, "partition", "offset" AS o, min("timestamp") AS t FROM broker_messages
            WHERE "offset" IS NOT NULL GROUP BY ALL)
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY o))
WHERE next_o > o + 1"""


def producer_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, the most producers in a session at one moment, and when that was first so.

    Tells how many consumers the busiest moment needs. Sessions are those of
    :func:`producer_activity_sessions`, without their end.
    """
    sessions = producer_activity_sessions(spark, data_dir)
    return hourly_peak(sessions, "session_start", "session_end").withColumnRenamed("peak", "peak_sessions")


# Counts the open sessions at every session start and every full hour.
PRODUCER_PEAK_CONCURRENCY_SQL = f"""
WITH s AS (SELECT epoch_us(session_start) AS a, epoch_us(session_end) AS b FROM ({PRODUCER_ACTIVITY_SESSIONS_SQL})),
m AS (SELECT DISTINCT a AS t FROM s
      UNION SELECT DISTINCT unnest(range(a // 3600000000 + 1, (b - 1) // 3600000000 + 1)) * 3600000000 FROM s),
n AS (SELECT t, count(*) AS n FROM m JOIN s ON s.a <= t AND t < s.b GROUP BY t)
SELECT make_timestamp(t // 3600000000 * 3600000000) AS hour_start, max(n) AS peak_sessions,
       make_timestamp(arg_min(t, (-n, t))) AS peak_time
FROM n GROUP BY 1"""
