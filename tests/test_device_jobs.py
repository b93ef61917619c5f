"""Device-reading jobs against DuckDB SQL and against their contracts."""

from __future__ import annotations

import math
import os

import pytest

from riverbed.plans import devices
from tests.oracle import duck, duck_rows, spark_rows

CASES = [
    (devices.device_strong_signals, devices.DEVICE_STRONG_SIGNALS_SQL),
    (devices.devices_above_threshold, devices.DEVICES_ABOVE_THRESHOLD_SQL),
    (devices.device_sql_signal_filter, devices.DEVICE_SQL_SIGNAL_FILTER_SQL),
    (devices.device_mean_signal, devices.DEVICE_MEAN_SIGNAL_SQL),
    (devices.device_type_mean_signal, devices.DEVICE_TYPE_MEAN_SIGNAL_SQL),
    (devices.device_type_counts, devices.DEVICE_TYPE_COUNTS_SQL),
    (devices.device_hourly_signal_stats, devices.DEVICE_HOURLY_SIGNAL_STATS_SQL),
    (devices.device_signal_outliers, devices.DEVICE_SIGNAL_OUTLIERS_SQL),
    (devices.device_type_message_hourly_counts, devices.DEVICE_TYPE_MESSAGE_HOURLY_COUNTS_SQL),
    (devices.device_silence_gaps, devices.DEVICE_SILENCE_GAPS_SQL),
    (devices.device_alert_episodes, devices.DEVICE_ALERT_EPISODES_SQL),
    (devices.device_alert_escalations, devices.DEVICE_ALERT_ESCALATIONS_SQL),
    (devices.device_smoothed_signal, devices.DEVICE_SMOOTHED_SIGNAL_SQL),
    (devices.device_signal_common_scale, devices.DEVICE_SIGNAL_COMMON_SCALE_SQL),
    (devices.device_hourly_series, devices.DEVICE_HOURLY_SERIES_SQL),
    (devices.running_max_signal_map, devices.RUNNING_MAX_SIGNAL_MAP_SQL),
    (devices.device_latest_reading_upsert, devices.DEVICE_LATEST_READING_UPSERT_SQL),
    (devices.device_type_fan_out, devices.DEVICE_TYPE_FAN_OUT_SQL),
    (devices.file_sink_formats_round_trip, devices.FILE_SINK_FORMATS_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    result = job(spark, data_dir)
    assert spark_rows(result) == duck_rows(data_dir, sql, result.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["deviceType"]: r for r in devices.device_type_signal_quantiles(spark, data_dir).collect()}
    signals = duck(data_dir, "SELECT deviceType, signal FROM device_readings WHERE isfinite(signal)")
    groups = signals.groupby(signals["deviceType"].fillna("\0null"))
    assert len(got) == groups.ngroups
    for key, g in groups:
        row = got[None if key == "\0null" else key]
        values = sorted(g["signal"])
        n = len(values)
        assert row["n_finite"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = row[col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_every_type_is_emitted_again_when_idle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = devices.running_max_signal_idle_emit(spark, data_dir, idle="4 seconds")
    assert spark_rows(got) == duck_rows(data_dir, devices.RUNNING_MAX_SIGNAL_IDLE_EMIT_SQL, got.columns)
