"""Tables that a stream appends to: packing, merging, stops midway and retries."""

from __future__ import annotations

import datetime as dt

import pytest

from riverbed import fs
from riverbed.sinks.file_table import appender, live_files, merge_small_files, pack, read_table, unused_files

SCHEMA = "n int, line string, day date"


def _append(spark, table, batch_id, n=40):
    rows = [(i, None if i % 3 else " ", dt.date(2026, 3, 1 + i % 2)) for i in range(n)]
    appender("day")(table)(spark.createDataFrame(rows, SCHEMA).coalesce(2), batch_id)
    return rows


def _rows(spark, table):
    return sorted(map(tuple, read_table(spark, table, SCHEMA).collect()), key=str)


def _merged(spark, table, target):
    sizes: dict[str, list[int]] = {}
    for path, size in live_files(spark, table).items():
        sizes.setdefault(path.split("/")[1], []).append(size)
    return all(len(s) < 2 or sum(sorted(s)[:2]) >= target for s in sizes.values())


def test_merging_keeps_every_row(spark, tmp_path):
    table = str(tmp_path / "table")
    want = sorted(sum([_append(spark, table, b) for b in range(5)], []), key=str)
    _append(spark, table, 3)  # a retried batch
    assert _rows(spark, table) == want and not _merged(spark, table, 3000)
    files = live_files(spark, table)
    assert merge_small_files(spark, table, SCHEMA, "day", 3000) >= len(files) - 2
    assert _rows(spark, table) == want and _merged(spark, table, 3000)
    assert len(live_files(spark, table)) < len(files) and set(files) & set(unused_files(spark, table))
    assert merge_small_files(spark, table, SCHEMA, "day", 3000) == 0
    want = sorted(want + _append(spark, table, 5), key=str)
    assert _rows(spark, table) == want


def test_a_merge_that_stops_midway_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    want = sorted(_append(spark, table, 0) + _append(spark, table, 1), key=str)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(fs, "rename", stop)  # the new files are written, but not yet in the log
        merge_small_files(spark, table, SCHEMA, "day", 10 ** 6)
    assert _rows(spark, table) == want and unused_files(spark, table)
    merge_small_files(spark, table, SCHEMA, "day", 10 ** 6)
    assert _rows(spark, table) == want and len(live_files(spark, table)) == 2


def test_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "table")
    assert _rows(spark, table) == [] and merge_small_files(spark, table, SCHEMA, "day") == 0


@pytest.mark.parametrize("sizes, groups", [([], 0), ([5], 0), ([99, 99], 0), ([1, 50, 99], 1), ([50, 50], 0), ([1, 99, 400], 0), ([10] * 30, 3), ([1, 1, 200], 1)])
def test_packing(sizes, groups):
    files = {f"f{i}": s for i, s in enumerate(sizes)}
    found = pack(files, 100)
    assert len(found) == groups and all(len(g) > 1 for g in found)
