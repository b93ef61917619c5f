"""Timed-line jobs against DuckDB SQL, and against brute force where SQL cannot say it."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from riverbed.plans import lines
from tests.oracle import duck, duck_rows, spark_rows

CASES = [
    (lines.tokenize_lines, lines.TOKENIZE_LINES_SQL),
    (lines.tokenize_lines_with_time, lines.TOKENIZE_LINES_WITH_TIME_SQL),
    (lines.socket_word_count, lines.SOCKET_WORD_COUNT_SQL),
    (lines.word_count_per_arrival_second, lines.WORD_COUNT_PER_ARRIVAL_SECOND_SQL),
    (lines.timed_word_counts_append, lines.TIMED_WORD_COUNTS_APPEND_SQL),
    (lines.timed_word_counts_update, lines.TIMED_WORD_COUNTS_UPDATE_SQL),
    (lines.sliding_word_counts_append, lines.SLIDING_WORD_COUNTS_APPEND_SQL),
    (lines.sliding_word_counts_update, lines.SLIDING_WORD_COUNTS_UPDATE_SQL),
    (lines.late_lines_per_hour, lines.LATE_LINES_PER_HOUR_SQL),
    (lines.format_rows_per_batch, lines.FORMAT_ROWS_PER_BATCH_SQL),
    (lines.for_each_row_file_writer, lines.FOR_EACH_ROW_FILE_WRITER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    result = job(spark, data_dir)
    assert spark_rows(result) == duck_rows(data_dir, sql, result.columns)


def _py_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def _table(data_root, folder):
    return duck(os.path.join(data_root, folder), "SELECT * FROM timed_lines")


def _utc(ts):
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime() if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_window_upper_brute_force(spark, data_root, folder):
    expected = collections.Counter()
    for rec in _table(data_root, folder).itertuples():
        tick = _utc(rec.receivedTime).replace(microsecond=0)
        secs = int((tick - dt.datetime(1970, 1, 1)).total_seconds())
        for s in {secs - secs % 2, secs - secs % 2 - 2}:
            if s <= secs < s + 3:
                line = None if rec.line is None else rec.line.upper()
                expected[(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s + 2), line)] += 1
    got = collections.Counter((r["emit_time"], r["line"])
                              for r in lines.arrival_window_upper(spark, os.path.join(data_root, folder)).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    exact = collections.defaultdict(set)
    for rec in _table(data_root, folder).itertuples():
        if rec.line is None:
            continue
        hour = _utc(rec.receivedTime).replace(minute=0, second=0, microsecond=0)
        exact[hour].update(_py_tokens(rec.line))
    exact = {h: len(w) for h, w in exact.items() if w}
    got = {r["hour_start"]: r["distinct_words"]
           for r in lines.approx_distinct_words_per_hour(spark, os.path.join(data_root, folder)).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_batch_preview_takes_up_to_ten_real_rows(spark, data_root, folder):
    table = _table(data_root, folder)
    per_hour = collections.defaultdict(collections.Counter)
    for rec in table.itertuples():
        hour = _utc(rec.receivedTime).replace(minute=0, second=0, microsecond=0)
        per_hour[hour][(_utc(rec.eventTime) if rec.eventTime is not None and str(rec.eventTime) != "NaT" else None,
                        _utc(rec.receivedTime), rec.line)] += 1
    got = collections.defaultdict(collections.Counter)
    for r in lines.per_batch_preview(spark, os.path.join(data_root, folder)).collect():
        got[r["batch_start"]][(r["eventTime"], r["receivedTime"], r["line"])] += 1
    assert set(got) == set(per_hour)
    for hour, rows in per_hour.items():
        assert sum(got[hour].values()) == min(10, sum(rows.values()))
        for key, n in got[hour].items():
            assert rows[key] >= n


def test_compacted_table_holds_the_lines(spark, data_root, tmp_path):
    from riverbed.sinks.file_table import live_files

    data_dir = os.path.join(data_root, "odd")
    result = lines.streamed_table_compaction(spark, data_dir, table_path=str(tmp_path / "table"))
    assert spark_rows(result) == duck_rows(data_dir, lines.STREAMED_TABLE_COMPACTION_SQL, result.columns)
    dates = [path.split("/")[1] for path in live_files(spark, str(tmp_path / "table"))]
    assert len(dates) == len(set(dates)) > 6  # far below the target size: one file for each date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_words_of_any_span(spark, data_root, folder, tmp_path):
    words = {}
    for line, received in duck(os.path.join(data_root, folder),
                               "SELECT line, epoch_us(receivedTime) // 3600000000 AS h FROM timed_lines WHERE line IS NOT NULL").itertuples(index=False):
        words.setdefault(received, set()).update(_py_tokens(line))
    words = {h: w for h, w in words.items() if w}
    day = lines.distinct_words_rolling_day(spark, os.path.join(data_root, folder), sketch_path=str(tmp_path / "sketches"))
    for hours, result in ((24, day), (5, lines.distinct_words_by_span(spark.read.parquet(str(tmp_path / "sketches")), 5))):
        got = {int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600: r.distinct_words for r in result.collect()}
        want = {h: len(set().union(*[words.get(h - i, set()) for i in range(hours)])) for h in words}
        assert set(got) == set(want) and all(abs(got[h] - want[h]) <= 0.05 * want[h] for h in want)


def test_every_epoch_writes_the_same_files(spark, data_root, tmp_path):
    """A retried epoch then replaces all of its files, however its rows are spread."""
    source = os.path.join(data_root, "sf0.001")
    lines.for_each_row_file_writer(spark, source, partitions=3, out_path=str(tmp_path / "rows"))
    epochs = [sorted(f for f in os.listdir(tmp_path / "rows" / e) if f.endswith(".jsonl")) for e in os.listdir(tmp_path / "rows")]
    assert len(epochs) > 3 and all(files == [f"part-0000{p}.jsonl" for p in range(3)] for files in epochs)
