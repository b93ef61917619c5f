"""Broker jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from riverbed.plans import broker
from tests.oracle import duck_rows, spark_rows

CASES = [
    (broker.decode_messages, broker.DECODE_MESSAGES_SQL),
    (broker.messages_per_producer_key, broker.MESSAGES_PER_PRODUCER_KEY_SQL),
    (broker.broker_message_value_counts, broker.BROKER_MESSAGE_VALUE_COUNTS_SQL),
    (broker.parse_timed_payloads_seconds, broker.PARSE_TIMED_PAYLOADS_SECONDS_SQL),
    (broker.parse_timed_payloads_minutes, broker.PARSE_TIMED_PAYLOADS_MINUTES_SQL),
    (broker.payload_parse_rates_per_hour, broker.PAYLOAD_PARSE_RATES_PER_HOUR_SQL),
    (broker.payload_counts_by_time_append, broker.PAYLOAD_COUNTS_BY_TIME_APPEND_SQL),
    (broker.payload_counts_by_time_update, broker.PAYLOAD_COUNTS_BY_TIME_UPDATE_SQL),
    (broker.payload_counts_by_time_complete, broker.PAYLOAD_COUNTS_BY_TIME_COMPLETE_SQL),
    (broker.payload_counts_by_word_lateness_ignored, broker.PAYLOAD_COUNTS_BY_WORD_LATENESS_IGNORED_SQL),
    (broker.payload_window_counts, broker.PAYLOAD_WINDOW_COUNTS_SQL),
    (broker.payload_uneven_window_counts, broker.PAYLOAD_UNEVEN_WINDOW_COUNTS_SQL),
    (broker.trending_words_per_window, broker.TRENDING_WORDS_PER_WINDOW_SQL),
    (broker.producer_activity_sessions, broker.PRODUCER_ACTIVITY_SESSIONS_SQL),
    (broker.payload_lateness_by_key, broker.PAYLOAD_LATENESS_BY_KEY_SQL),
    (broker.redeliveries_per_topic_hour, broker.REDELIVERIES_PER_TOPIC_HOUR_SQL),
    (broker.broker_offset_gaps, broker.BROKER_OFFSET_GAPS_SQL),
    (broker.producer_peak_concurrency, broker.PRODUCER_PEAK_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    result = job(spark, data_dir)
    assert spark_rows(result) == duck_rows(data_dir, sql, result.columns)
