"""Merging batches into keyed tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riverbed.sinks.tables import merge_latest, read_latest

SCHEMA = "id int, at int, v string"


def _merge(spark, out, batch_id, rows):
    merge_latest(spark, out, spark.createDataFrame(rows, SCHEMA), batch_id, ["id"], F.struct("at", "v"))


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "table")
    first = [(i, 1, "old") for i in range(50)] + [(None, 1, "no id")]
    second = [(3, 2, "new"), (3, 1, "late"), (4, 0, "late"), (99, 1, "added")]
    _merge(spark, out, 0, first)
    want = {i: "old" for i in range(50)} | {None: "no id", 3: "new", 99: "added"}
    for _ in range(2):
        _merge(spark, out, 1, second)
        rows = read_latest(spark, out, SCHEMA).collect()
        assert {r.id: r.v for r in rows} == want and len(rows) == len(want)
    _merge(spark, out, 2, [])
    assert read_latest(spark, out, SCHEMA).count() == len(want)


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    out = str(tmp_path / "table")
    _merge(spark, out, 0, [(i, 1, "old") for i in range(200)])
    _merge(spark, out, 1, [(7, 2, "new")])
    parts = lambda v: [n for n in os.listdir(f"{out}/v={v}") if n.startswith("part=")]
    assert len(parts(0)) == 16 and len(parts(1)) == 1
