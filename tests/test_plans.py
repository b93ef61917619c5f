"""Plan checks: batch jobs stay JVM-side and read only what they use."""

from __future__ import annotations

import os

import pytest

from riverbed.plans import ads, broker, devices, lines, ticks

BATCH_JOBS = [
    broker.decode_messages, broker.messages_per_producer_key, broker.parse_timed_payloads_seconds,
    broker.payload_parse_rates_per_hour, broker.payload_counts_by_time_append, broker.payload_window_counts,
    broker.producer_activity_sessions, broker.trending_words_per_window, broker.payload_lateness_by_key,
    devices.device_strong_signals, devices.device_hourly_signal_stats, devices.device_type_signal_quantiles,
    devices.device_type_message_hourly_counts, lines.tokenize_lines, lines.sliding_word_counts_update,
    lines.late_lines_per_hour, lines.approx_distinct_words_per_hour, lines.arrival_window_upper,
    lines.per_batch_preview, ads.ad_click_last_impression, ads.ad_click_through_hourly,
    ads.impression_last_in_frame, ticks.ticks_lookup_join,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_on_the_data_path(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_used_columns_and_pushes_the_topic_filter(spark, data_root):
    plan = _plan(broker.parse_timed_payloads_seconds(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(topic,timed-words)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_small_lookup_is_broadcast(spark, data_root):
    plan = _plan(ticks.ticks_lookup_join(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
