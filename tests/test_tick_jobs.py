"""Tick jobs against DuckDB SQL, plus the rate source and continuous trigger."""

from __future__ import annotations

import os

import pytest

from riverbed.plans import ticks
from tests.oracle import duck_rows, spark_rows

CASES = [
    (ticks.rate_tick_counts, ticks.RATE_TICK_COUNTS_SQL),
    (ticks.sql_running_total_count, ticks.SQL_RUNNING_TOTAL_COUNT_SQL),
    (ticks.ticks_lookup_join, ticks.TICKS_LOOKUP_JOIN_SQL),
    (ticks.ticks_cross_lookup, ticks.TICKS_CROSS_LOOKUP_SQL),
    (ticks.trigger_second_truncation, ticks.TRIGGER_SECOND_TRUNCATION_SQL),
    (ticks.parquet_sink_with_restart, ticks.PARQUET_SINK_WITH_RESTART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    result = job(spark, data_dir)
    assert spark_rows(result) == duck_rows(data_dir, sql, result.columns)


def test_rate_source_counts_up(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ticks_at = {r.value: r.timestamp for r in spark.read.parquet(os.path.join(data_dir, "rate_ticks.parquet")).collect()}
    rows = ticks.rate_source_ingest(spark, data_dir, seconds=2.0).orderBy("value").collect()
    assert len(rows) >= len(ticks_at) and [r.value for r in rows] == list(range(len(rows)))
    assert [r.recorded for r in rows] == [ticks_at.get(r.value) for r in rows]
    times = [r.timestamp for r in rows]
    assert times == sorted(times)


def test_all_triggers_agree(spark, data_root, tmp_path):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "rate_ticks.parquet"))
    source.write.parquet(str(tmp_path / "in"))
    want = spark_rows(ticks.truncate_ticks(source))
    for i, trigger in enumerate(ticks.TRIGGERS):
        assert spark_rows(ticks.truncated_by(spark, str(tmp_path / "in"), str(tmp_path / f"{i}"), trigger)) == want


def test_continuous_trigger_writes_whole_seconds(spark, tmp_path):
    rows = ticks.continuous_truncation(spark, str(tmp_path / "live"), rows=30).collect()
    assert {r.value for r in rows} == set(range(len({r.value for r in rows}))) and len(rows) >= 30
    assert all(r.timestamp.microsecond == 0 for r in rows)


def test_cross_join_has_every_pair(spark):
    from riverbed.operators.joins import cross_join

    assert cross_join(spark.range(3), spark.range(20).withColumnRenamed("id", "other")).distinct().count() == 60
