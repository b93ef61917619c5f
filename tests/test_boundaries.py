"""Boundary cases on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbed.functions import safe_int, split_words
from riverbed.operators.joins import interval_join, latest_before
from riverbed.operators.payloads import parse_timed_words
from riverbed.operators.readings import entries_to_map, max_signal_entries

EPOCH = dt.datetime(1970, 1, 1)


def test_single_space_split(spark):
    cases = {"a b ": ["a", "b"], " a": ["", "a"], "a  b": ["a", "", "b"], "": [""], "  ": [],
             "a\tb": ["a\tb"], "a \t": ["a", "\t"]}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.t for r in df.select("v", split_words("v").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_safe_int(spark):
    cases = {"5": 5, "+5": 5, "-0": 0, "005": 5, "2147483647": 2147483647, "2147483648": None,
             "-2147483648": -2147483648, "1.5": None, " 5": None, "5\t": None, "5\n": None, "": None, "x": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert {r.v: r.n for r in df.select("v", safe_int("v").alias("n")).collect()} == cases


def test_timed_payload_parsing(spark):
    keep = {"5 cat": (5, "cat"), "+5 cat": (5, "cat"), "005 cat": (5, "cat"), "5 cat ": (5, "cat"),
            "0 cat": (0, "cat"), "1704067200 cat": (1704067200, "cat"), "5 Caт": (5, "Caт")}
    drop = ["5", "5 ", "5 cat dog", "5  cat", " 5 cat", "x cat", "1.5 cat", "2147483648 cat", " cat",
            "-1 cat", "5\tcat", ""]
    rows = [(k.encode(),) for k in list(keep) + drop] + [(None,)]
    df = spark.createDataFrame(rows, "value binary")
    got = sorted((int((r.eventTime - EPOCH).total_seconds()), r.value)
                 for r in parse_timed_words(df, "seconds").collect())
    assert got == sorted(keep.values())
    minutes = parse_timed_words(spark.createDataFrame([(b"3 owl",)], "value binary"), "minutes").first()
    assert minutes.eventTime == EPOCH + dt.timedelta(minutes=3)


def test_interval_join_bounds_are_inclusive(spark):
    t = EPOCH + dt.timedelta(seconds=1000)
    imps = spark.createDataFrame([(t, 1), (t, None)], "impressionTime timestamp, impressionAdId bigint")
    offsets = [0, 3600, -1, 3601, 0.000001]
    clicks = spark.createDataFrame([(t + dt.timedelta(seconds=s), 1) for s in offsets]
                                   + [(t, 2), (t, None)], "clickTime timestamp, clickAdId bigint")
    got = sorted((r.clickTime - t).total_seconds() for r in
                 interval_join(imps, clicks, "impressionAdId", "clickAdId", "impressionTime", "clickTime",
                               "1 hour").collect())
    assert got == [0.0, 1e-06, 3600.0]


def test_latest_impression_within_hour(spark):
    base = EPOCH + dt.timedelta(hours=10)
    imps = spark.createDataFrame(
        [(base, 1), (base + dt.timedelta(minutes=30), 1), (base + dt.timedelta(minutes=30), 1), (base, None)],
        "impressionTime timestamp, impressionAdId bigint")
    clicks = spark.createDataFrame(
        [(base + dt.timedelta(minutes=30), 1), (base + dt.timedelta(minutes=90), 1),
         (base + dt.timedelta(minutes=91), 1), (base - dt.timedelta(seconds=1), 1), (base, None),
         (base + dt.timedelta(minutes=30), 1)],
        "clickTime timestamp, clickAdId bigint")
    got = sorted(((r.clickTime - base).total_seconds(), r.clickAdId,
                  None if r.impressionTime is None else (r.impressionTime - base).total_seconds())
                 for r in latest_before(clicks, "clickAdId", "clickTime", imps, "impressionAdId",
                                        "impressionTime", 3_600_000_000, "impressionTime").collect())
    assert got == sorted([(1800.0, 1, 1800.0), (1800.0, 1, 1800.0), (5400.0, 1, 1800.0), (5460.0, 1, None),
                          (-1.0, 1, None), (0.0, None, None)])


def test_running_max_map_entries(spark):
    rows = [("pc", "a", 3.0), ("pc", "a", 5.0), ("pc", "b", 0.0), ("cam", "a", -1.0), ("pc", "a", 4.0),
            ("pc", "b", 2.0), ("pc", "a", float("nan")), ("pc", "c", None), ("pc", "d", float("inf")),
            (None, "z", 1.0)]
    df = spark.createDataFrame(rows, "deviceType string, device string, signal double")
    got = {r.deviceType: r.mapDeviceSignal for r in entries_to_map(max_signal_entries(df)).collect()}
    assert got == {"pc": {"a": 5.0, "b": 2.0, "d": float("inf")}, "cam": {}, None: {"z": 1.0}}


def test_arrival_window_letters(spark):
    """Letters a..z arrive one per tick from tick 1; every 2 ticks the last 3 are emitted."""
    import string

    from riverbed.operators.event_time import arrival_window

    rows = [(EPOCH + dt.timedelta(seconds=i + 1), c) for i, c in enumerate(string.ascii_lowercase)]
    df = spark.createDataFrame(rows, "tick timestamp, c string").select("tick", F.upper("c").alias("c"))
    out = arrival_window(df, "tick", "3 seconds", "2 seconds", ("c",)).collect()
    by_tick = {}
    for r in out:
        by_tick.setdefault(int((r.emit_time - EPOCH).total_seconds()), []).append(r.c)
    assert len(by_tick) == 14 and len(out) == 39
    assert sorted(by_tick[2]) == ["A", "B"] and sorted(by_tick[4]) == ["B", "C", "D"]
    assert sorted(by_tick[26]) == ["X", "Y", "Z"] and by_tick[28] == ["Z"]


def test_small_helpers(spark):
    from riverbed.functions import label, or_else
    from riverbed.operators.readings import conform, select_where, tag
    from riverbed.operators.udf import filter_batches, map_batches

    df = spark.createDataFrame([(0, 0.7), (2, 20.0), (5, None), (None, 11.0)], "i int, s double")
    names = {r.i: r.name for r in df.select("i", label("i", ["router", "meter", "camera"]).alias("name")).collect()}
    assert names == {0: "router", 2: "camera", 5: None, None: None}
    assert sorted(r.i for r in select_where(df, ["i"], "s > 10").collect() if r.i is not None) == [2]
    assert conform(df, "n BIGINT, signal DOUBLE").dtypes == [("n", "bigint"), ("signal", "double")]
    assert tag(df, "mode", "append").select("mode").distinct().first().mode == "append"
    assert sorted(r.x for r in df.select(or_else("i", -1).alias("x")).collect()) == [-1, 0, 2, 5]
    doubled = map_batches(df, lambda p: p.assign(s=p.s * 2), "i int, s double")
    assert sorted(r.s for r in doubled.collect() if r.s is not None) == [1.4, 22.0, 40.0]
    assert filter_batches(df, lambda p: p.s > 10).count() == 2


def test_fan_out_sinks_receive_the_same_rows(spark, tmp_path):
    from riverbed.sinks.fan_out import fan_out

    rows = [(i % 3, EPOCH + dt.timedelta(hours=i), None if i == 4 else f"t{i % 2}") for i in range(10)] * 2
    df = spark.createDataFrame(rows, "day bigint, time timestamp, kind string")
    out = fan_out(spark, df, F.col("day"), lambda s: s.select("kind", F.col("time").cast("string").alias("v")),
                  str(tmp_path / "fan"), formats=("json", "parquet"))
    a = sorted((str(r.kind), r.v) for r in out["json"].collect())
    b = sorted((str(r.kind), r.v) for r in out["parquet"].collect())
    assert a == b and len(a) == 20
