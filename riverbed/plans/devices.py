"""Jobs over sensor readings: filters, per-device and per-type statistics,
running maxima in streaming state, upserts, fan-out and file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import decode_utf8, hour_start, is_finite, ts_text
from riverbed.functions.time import interval_micros
from riverbed.operators import readings, timelines
from riverbed.operators.sql import sql_over
from riverbed.operators.ranking import scaled_position
from riverbed.operators.state import overdue_alerts, running_max_map
from riverbed.plans.common import load, ts_text_sql
from riverbed.session import scratch_dir
from riverbed.sinks.emissions import last_per_key, read_emissions
from riverbed.sinks.fan_out import fan_out
from riverbed.sinks.files import round_trip
from riverbed.sinks.tables import merge_latest, read_latest
from riverbed.streaming.replay import day_batch, wait_past
from riverbed.streaming.runs import ReplayRun



def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "device_readings")



def device_strong_signals(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Readings with signal >= threshold (0.5), as ``(device, signal)``."""
    return readings.strong_signals(_readings(spark, data_dir), threshold)


DEVICE_STRONG_SIGNALS_SQL = """
SELECT device, signal FROM device_readings WHERE signal >= 0.5 AND NOT isnan(signal)"""


def devices_above_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Device names of readings with signal strictly above the threshold (0.5)."""
    return readings.devices_above(_readings(spark, data_dir), threshold)


DEVICES_ABOVE_THRESHOLD_SQL = """
SELECT device FROM device_readings WHERE signal > 0.5 AND NOT isnan(signal)"""


def device_sql_signal_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a named view: devices whose signal exceeds 10.

    The filter uses a column the projection drops; SQL ordering puts NaN
    above every number, so NaN readings pass.
    """
    return sql_over(_readings(spark, data_dir), "device_readings",
                    "SELECT device FROM device_readings WHERE signal > 10")


DEVICE_SQL_SIGNAL_FILTER_SQL = """
SELECT device FROM device_readings WHERE signal > 10"""


def device_mean_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signal per device; NaN wins over +Infinity, all-null gives null."""
    return readings.avg_by(_readings(spark, data_dir), "device")


DEVICE_MEAN_SIGNAL_SQL = """
SELECT device, avg(signal) AS avg_signal FROM device_readings GROUP BY device"""


def device_type_mean_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signal per device type, compared as exact text."""
    return readings.avg_by(_readings(spark, data_dir), "deviceType")


DEVICE_TYPE_MEAN_SIGNAL_SQL = """
SELECT deviceType, avg(signal) AS avg_signal FROM device_readings GROUP BY deviceType"""


def device_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per device type, null types as one group."""
    return readings.count_by(_readings(spark, data_dir), "deviceType")


DEVICE_TYPE_COUNTS_SQL = """
SELECT deviceType, count(*) AS count FROM device_readings GROUP BY deviceType"""


def device_hourly_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type and UTC hour: rows and min, max, mean of finite signals."""
    return readings.hourly_signal_stats(_readings(spark, data_dir))


DEVICE_HOURLY_SIGNAL_STATS_SQL = """
SELECT deviceType, make_timestamp(epoch_us("time") // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n_rows, count(f) AS n_finite, min(f) AS min_signal, max(f) AS max_signal,
       avg(f) AS mean_signal
FROM (SELECT *, CASE WHEN isfinite(signal) THEN signal END AS f FROM device_readings)
GROUP BY 1, 2"""


def device_signal_outliers(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Readings far (more than 3 standard deviations) from their type's hourly mean, for fault finding."""
    return readings.signal_outliers(_readings(spark, data_dir), z)


DEVICE_SIGNAL_OUTLIERS_SQL = """
WITH f AS (SELECT *, make_timestamp(epoch_us("time") // 3600000000 * 3600000000) AS hour_start
           FROM device_readings WHERE isfinite(signal)),
s AS (SELECT deviceType, hour_start, avg(signal) AS mean_signal, stddev_pop(signal) AS std_signal
      FROM f GROUP BY ALL)
SELECT f.deviceType, f.hour_start, device, "time", signal, mean_signal, std_signal
FROM f JOIN s ON f.deviceType IS NOT DISTINCT FROM s.deviceType AND f.hour_start = s.hour_start
WHERE abs(signal - mean_signal) > 3.0 * std_signal"""


def device_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of over 24 hours without a reading, per device, to find sensors that went quiet."""
    return timelines.silence_gaps(_readings(spark, data_dir))


DEVICE_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT device, "time" FROM device_readings),
n AS (SELECT device, "time" AS gap_start, lead("time") OVER (PARTITION BY device ORDER BY "time") AS gap_end,
             max("time") OVER () AS last_time FROM t)
SELECT device, gap_start, gap_end,
       (epoch_us(coalesce(gap_end, last_time)) - epoch_us(gap_start)) / 1000000.0 AS silence_seconds
FROM n WHERE epoch_us(coalesce(gap_end, last_time)) - epoch_us(gap_start) > 86400000000"""


def device_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device's signal rose above 10, how high it went and when it came back."""
    return timelines.alert_episodes(_readings(spark, data_dir))


DEVICE_ALERT_EPISODES_SQL = """
WITH t AS (SELECT device, "time", max(signal) AS peak, max(signal) > 10 AS high FROM device_readings
           WHERE signal IS NOT NULL AND NOT isnan(signal) GROUP BY 1, 2),
r AS (SELECT *, lead("time") OVER (PARTITION BY device ORDER BY "time") AS following,
             row_number() OVER (PARTITION BY device ORDER BY "time")
             - row_number() OVER (PARTITION BY device, high ORDER BY "time") AS run FROM t)
SELECT device, min("time") AS start_time, max("time") AS end_time,
       CASE WHEN count(following) = count(*) THEN max(following) END AS cleared_time, max(peak) AS peak_signal
FROM r WHERE high GROUP BY device, run"""


def device_alert_escalations(spark: SparkSession, data_dir: str, patience: str = "6 hours", restart_every: int = 3) -> DataFrame:
    """Alerts that stayed open for ``patience``, reported while the stream runs.

    A device that has gone quiet is reported too, by a timer on event time. The
    query stops and resumes from its checkpoint along the way.
    """
    run = ReplayRun(spark, _readings(spark, data_dir), day_batch("time"), lambda s: overdue_alerts(s, patience=patience), name="escalations")
    return run.run(restart_every=restart_every).result()


DEVICE_ALERT_ESCALATIONS_SQL = f"""
WITH a AS ({DEVICE_ALERT_EPISODES_SQL}),
e AS (SELECT device, start_time, start_time + INTERVAL 6 HOUR AS escalated_at FROM a
      WHERE (cleared_time IS NULL OR cleared_time > start_time + INTERVAL 6 HOUR)
        AND epoch_us(start_time) + 21600000000 < (SELECT max(epoch_us("time")) // 1000 * 1000 FROM device_readings))
SELECT e.device, start_time, escalated_at, max("time") AS last_high_time, max(signal) AS peak_signal
FROM e JOIN device_readings r ON r.device = e.device AND "time" BETWEEN start_time AND escalated_at
 AND signal > 10 AND NOT isnan(signal) GROUP BY ALL"""


def device_smoothed_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the mean signal of the device over the hour up to it, to smooth noisy sensors."""
    return timelines.trailing_mean(_readings(spark, data_dir))


DEVICE_SMOOTHED_SIGNAL_SQL = """
SELECT device, "time", signal, count(*) OVER w AS n_readings, avg(signal) OVER w AS smoothed_signal
FROM device_readings WHERE isfinite(signal)
WINDOW w AS (PARTITION BY device ORDER BY "time" RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)"""


def device_signal_common_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite readings with their exact position among all of their type, from 0 to 1, to compare unlike sensors."""
    return scaled_position(_readings(spark, data_dir).where(is_finite(F.col("signal"))), "deviceType", "signal", "scaled_signal")


DEVICE_SIGNAL_COMMON_SCALE_SQL = """
SELECT device, deviceType, signal, "time", percent_rank() OVER (PARTITION BY deviceType ORDER BY signal) AS scaled_signal
FROM device_readings WHERE isfinite(signal)"""


def device_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A value for every hour per device, carried over hours without readings."""
    return timelines.hourly_series(_readings(spark, data_dir))


DEVICE_HOURLY_SERIES_SQL = """
WITH r AS (SELECT device, epoch_us("time") // 3600000000 AS h, signal,
                  row_number() OVER (PARTITION BY device, epoch_us("time") // 3600000000
                                     ORDER BY "time" DESC, signal DESC) AS place
           FROM device_readings WHERE isfinite(signal)),
n AS (SELECT device, h, signal, coalesce(lead(h) OVER (PARTITION BY device ORDER BY h), h + 1) AS until
      FROM r WHERE place = 1),
f AS (SELECT *, unnest(range(h, until)) AS hour FROM n)
SELECT device, make_timestamp(hour * 3600000000) AS hour_start, signal, hour <> h AS is_filled FROM f"""


def device_type_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of finite signals per device type."""
    return readings.signal_quantiles(_readings(spark, data_dir))


# Timestamps written as text: date, time and an optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def device_type_message_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-type messages read back from the broker, counted per type and hour.

    The key is the device type, the value a UTC time as text; values that are
    not such a time are dropped.
    """
    msgs = load(spark, data_dir, "broker_messages").where(F.col("topic") == "device-types")
    v = decode_utf8("value")
    t = F.when(v.rlike(TIMESTAMP_TEXT), v.try_cast("timestamp"))
    return (msgs.select(decode_utf8("key").alias("deviceType"), t.alias("_t"))
                .where(F.col("_t").isNotNull())
                .groupBy("deviceType", hour_start("_t").alias("hour_start")).count())


DEVICE_TYPE_MESSAGE_HOURLY_COUNTS_SQL = """
SELECT deviceType, make_timestamp(epoch_us(t) // 3600000000 * 3600000000) AS hour_start, count(*) AS count
FROM (SELECT decode(key) AS deviceType,
             CASE WHEN regexp_full_match(decode(value), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                  THEN TRY_CAST(decode(value) AS TIMESTAMP) END AS t
      FROM broker_messages WHERE topic = 'device-types')
WHERE t IS NOT NULL GROUP BY 1, 2"""


def running_max_signal_map(spark: SparkSession, data_dir: str, restart_every: int = 4) -> DataFrame:
    """Per device type, a map from device to its highest positive signal, kept in streaming state.

    The readings are replayed as a stream (one batch per day of reading
    time). The running maximum is a native streaming aggregation keyed by
    (type, device): partial per task, so a busy type or device spreads like
    any other. Its updates are kept per batch; the query is stopped and
    restarted from its checkpoint every ``restart_every`` batches. The final
    map per type is assembled from the last value of every entry.
    """
    run = ReplayRun(spark, _readings(spark, data_dir), day_batch("time"),
                    readings.max_signal_entries, mode="update", name="running-max")
    run.run(restart_every=restart_every)
    entries = last_per_key(read_emissions(spark, run.out, run.schema), ["deviceType", "device"])
    return readings.entries_to_map(entries)


RUNNING_MAX_SIGNAL_MAP_SQL = """
SELECT deviceType,
       map_from_entries(coalesce(list(struct_pack(k := device, v := m)) FILTER (WHERE m IS NOT NULL),
                                 [])) AS mapDeviceSignal
FROM (SELECT deviceType, device,
             max(CASE WHEN signal > 0 AND NOT isnan(signal) THEN signal END) AS m
      FROM device_readings GROUP BY 1, 2)
GROUP BY 1"""


# The idle re-emission repeats a type's map unchanged.
RUNNING_MAX_SIGNAL_IDLE_EMIT_SQL = f"""
SELECT deviceType, idle, mapDeviceSignal FROM ({RUNNING_MAX_SIGNAL_MAP_SQL}), (VALUES (false), (true)) f(idle)"""


def running_max_signal_idle_emit(spark: SparkSession, data_dir: str,
                                 idle: str = "60 seconds") -> DataFrame:
    """The running maximum map per device type as a custom stateful operator.

    State per type is its map; a key with input emits its whole map, and a
    key idle for ``idle`` of processing time emits it once more. The query
    runs on after the last reading until every type has been idle that long.
    Returns per type the last map that input caused and the idle one.
    """
    run = ReplayRun(spark, _readings(spark, data_dir), day_batch("time"),
                    lambda s: running_max_map(s, idle=idle), mode="update", name="running-max-idle",
                    trigger="every:1 second", wait="offset", lean=False)
    run.run(finish=lambda query: wait_past(query, interval_micros(idle) / 1_000_000 + 1))
    return last_per_key(read_emissions(spark, run.out, run.schema), ["deviceType", "idle"])


def device_latest_reading_upsert(spark: SparkSession, data_dir: str, restart_every: int = 3) -> DataFrame:
    """A table of the latest reading per device, merged from the stream of readings.

    Each micro-batch (a day of readings) is reduced to its latest row per
    device and merged into the target table by device; late readings never
    replace newer ones because the merge keeps the greatest in the same order.
    The query is stopped and resumed from its checkpoint along the way.
    """
    order = readings.latest_order()

    def merger(target: str):
        def merge(batch: DataFrame, batch_id: int) -> None:
            merge_latest(spark, target, batch, batch_id, ["device"], order)
        return merge

    src = _readings(spark, data_dir)
    run = ReplayRun(spark, src, day_batch("time"), lambda s: s, mode="append",
                    name="latest-reading", foreach_batch=merger)
    run.run(restart_every=restart_every)
    return read_latest(spark, run.out, src.schema).select("device", "deviceType", "signal", "time")


DEVICE_LATEST_READING_UPSERT_SQL = """
SELECT device, deviceType, signal, "time" FROM (
  SELECT *, row_number() OVER (PARTITION BY device ORDER BY "time" DESC,
      CASE WHEN signal IS NULL THEN 0 WHEN isnan(signal) THEN 2 ELSE 1 END DESC,
      CASE WHEN signal IS NULL OR isnan(signal) THEN 0 ELSE signal END DESC,
      deviceType DESC NULLS LAST) AS rn
  FROM device_readings) WHERE rn = 1"""


def device_type_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings encoded as ``(key=deviceType, value=time text)`` messages for two sinks.

    Two independent queries start on one stream definition, each with its
    own checkpoint: one writes broker-shaped JSON records (the shape a
    broker sink takes), the other Parquet. The encoding is deterministic,
    so both sinks receive the same rows. Returns the Parquet sink's rows.
    """
    src = _readings(spark, data_dir)

    def encode(stream: DataFrame) -> DataFrame:
        return stream.select(F.col("deviceType").alias("key"), ts_text("time").alias("value"))

    root = scratch_dir(spark, "fan-out")
    outputs = fan_out(spark, src, day_batch("time"), encode, root, formats=("json", "parquet"))
    return outputs["parquet"]


DEVICE_TYPE_FAN_OUT_SQL = f"""
SELECT deviceType AS key, {ts_text_sql('"time"')} AS value FROM device_readings"""


def file_sink_formats_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written to ORC, JSON and CSV folders and read back, tagged by format."""
    src = _readings(spark, data_dir)
    root = scratch_dir(spark, "formats")
    parts = [round_trip(src, f"{root}/{fmt}", fmt).select(F.lit(fmt).alias("format"), *src.columns)
             for fmt in ("orc", "json", "csv")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FILE_SINK_FORMATS_ROUND_TRIP_SQL = """
SELECT f.format, device, deviceType, signal, "time"
FROM device_readings, (VALUES ('orc'), ('json'), ('csv')) f(format)"""

