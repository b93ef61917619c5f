"""Step-by-step streaming timelines: what each micro-batch emits.

Inputs are small rows built here. Each step is released as one micro-batch
and the query processes everything available before the next step, so the
watermark moves between steps exactly as it would between batches.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riverbed.operators.event_time import count_by_key, count_by_time, sliding_count
from riverbed.operators.lateness import backfill_counts
from riverbed.operators.readings import strong_signals
from riverbed.session import scratch_dir
from riverbed.sinks.emissions import batch_writer, read_emissions
from riverbed.streaming.query import start
from riverbed.streaming.replay import Replay

EPOCH = dt.datetime(1970, 1, 1)


def ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def run_steps(spark, steps, schema, transform, mode):
    """Emitted rows per step, as sorted lists of tuples."""
    rows = [(i, *r) for i, step in enumerate(steps) for r in step]
    df = spark.createDataFrame(rows, f"step bigint, {schema}")
    replay = Replay(spark, {"input": (df, F.col("step"))})
    result = transform(replay.stream().drop("step"))
    out = f"{scratch_dir(spark, 'timeline')}/out"
    q = start(result, foreach_batch=batch_writer(out), checkpoint=f"{out}-checkpoint", mode=mode)
    emitted, seen = [], -1
    try:
        for _ in steps:
            replay.release_next()
            q.processAllAvailable()
            em = read_emissions(spark, out, result.schema)
            new = em.where(F.col("batch_id") > seen).drop("batch_id").collect()
            seen = max([seen] + [r.batch_id for r in em.select("batch_id").collect()])
            emitted.append(sorted(tuple(r) for r in new))
    finally:
        q.stop()
    return emitted


A = [[(10, 1), (10, 2), (9, 3), (10, 4)], [(4, 5), (9, 6), (1.1, 7)], [(11, 8)]]
B = [[(10, 1), (10, 2), (10, 3), (10, 4)], [(4, 5), (5, 6), (11, 7)]]
C = [[(10, 1), (10, 2), (10, 3), (10, 3)], [(4, 6), (5, 6), (11, 7)]]
NUMBERED = "created timestamp, number int"


def _numbered(steps):
    return [[(ts(t), n) for t, n in step] for step in steps]


def _counts(step):
    return [(ts(t), c) if isinstance(t, (int, float)) else (t, c) for t, c in step]


def test_append_by_time_emits_closed_groups_once(spark):
    got = run_steps(spark, _numbered(A), NUMBERED, lambda s: count_by_time(s, "created", "1 second"), "append")
    assert got == [[(ts(9), 1)], [], [(ts(10), 3)]]


def test_append_without_event_time_is_refused(spark):
    df = spark.createDataFrame([(ts(1), 1)], NUMBERED)
    replay = Replay(spark, {"input": (df, F.lit(0).cast("bigint"))})
    counts = count_by_key(replay.stream(), "created", "1 second", ("number",))
    out = scratch_dir(spark, "refused")
    with pytest.raises(AnalysisException) as err:
        start(counts, foreach_batch=batch_writer(out), checkpoint=f"{out}-checkpoint", mode="append")
    assert err.value.getCondition() == "STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION"


def test_update_by_time_drops_late_rows(spark):
    got = run_steps(spark, _numbered(B), NUMBERED, lambda s: count_by_time(s, "created", "1 second"), "update")
    assert got == [[(ts(10), 4)], [(ts(11), 1)]]


def test_update_by_number_counts_late_rows(spark):
    got = run_steps(spark, _numbered(C), NUMBERED,
                    lambda s: count_by_key(s, "created", "1 second", ("number",)), "update")
    assert got == [[(1, 1), (2, 1), (3, 2)], [(6, 2), (7, 1)]]


def test_complete_by_time_counts_late_rows(spark):
    got = run_steps(spark, _numbered(B), NUMBERED, lambda s: count_by_time(s, "created", "1 second"), "complete")
    assert got == [[(ts(10), 4)], [(ts(4), 1), (ts(5), 1), (ts(10), 4), (ts(11), 1)]]


def test_complete_by_number(spark):
    got = run_steps(spark, _numbered(B), NUMBERED,
                    lambda s: count_by_key(s, "created", "1 second", ("number",)), "complete")
    assert got == [[(n, 1) for n in range(1, 5)], [(n, 1) for n in range(1, 8)]]


def test_strong_signals_threshold_is_inclusive(spark):
    df = spark.createDataFrame([("ala", "t", 0.1, ts(1)), ("ala1", "t", 0.5, ts(2)), ("ala2", "t", 0.7, ts(3))],
                               "device string, deviceType string, signal double, time timestamp")
    assert sorted(tuple(r) for r in strong_signals(df).collect()) == [("ala1", 0.5), ("ala2", 0.7)]


def test_append_two_second_delay_timeline(spark):
    steps = [[(ts(5), 1), (ts(7), 2)], [(ts(2), 3), (ts(6), 4), (ts(0), 5), (ts(7), 6)], [(ts(5), 7), (ts(9), 8)]]
    got = run_steps(spark, steps, NUMBERED, lambda s: count_by_time(s, "created", "2 seconds"), "append")
    assert got == [[(ts(5), 1)], [], [(ts(6), 1), (ts(7), 2)]]


WORD_STEPS = [[(2, "cat dog"), (3, "dog dog")], [(7, "owl cat")],
              [(4, "dog"), (13, "owl"), (2, "not included"), (8, "included")],
              [(2, "not included"), (8, "not included")]]


def _lines(steps):
    return [[(ts(t), line) for t, line in step] for step in steps]


def _windows(stream):
    out = sliding_count(stream, "eventTime", "10 seconds", "5 seconds", "10 seconds", ("word",))
    return out.select("window_start", "word", "count")


WINDOW_APPEND = [[(7, "dog"), (8, "owl"), (-5.001, "not included"), (-5, "included")],
                 [(14, "dog"), (9, "cat")], [(15, "cat"), (8, "dog"), (13, "owl")], [(21, "owl")],
                 [(4, "donkey"), (17, "owl"), (26, "owl")]]


def test_sliding_windows_append_timeline(spark):
    steps = [[(ts(t), w) for t, w in step] for step in WINDOW_APPEND]
    got = run_steps(spark, steps, "eventTime timestamp, word string", _windows, "append")
    assert got == [[], [], [(ts(-5), "included", 1)],
                   [(ts(0), "cat", 1), (ts(0), "dog", 2), (ts(0), "owl", 1)],
                   [(ts(5), "cat", 1), (ts(5), "dog", 3), (ts(5), "owl", 2)]]


def test_sliding_windows_update_timeline(spark):
    raw = [[(7, "dog"), (8, "owl"), (-5.001, "not included")], [(14, "dog"), (9, "cat")],
           [(15, "cat"), (8, "dog"), (13, "owl"), (21, "owl")], [(4, "donkey"), (10, "owl")]]
    steps = [[(ts(t), w) for t, w in step] for step in raw]
    got = run_steps(spark, steps, "eventTime timestamp, word string", _windows, "update")
    assert got == [[(ts(0), "dog", 1), (ts(0), "owl", 1), (ts(5), "dog", 1), (ts(5), "owl", 1)],
                   [(ts(0), "cat", 1), (ts(5), "cat", 1), (ts(5), "dog", 2), (ts(10), "dog", 1)],
                   [(ts(0), "dog", 2), (ts(5), "dog", 3), (ts(5), "owl", 2), (ts(10), "cat", 1),
                    (ts(10), "owl", 1), (ts(15), "cat", 1), (ts(15), "owl", 1), (ts(20), "owl", 1)],
                   [(ts(5), "owl", 3), (ts(10), "owl", 2)]]


@pytest.mark.parametrize("mode", ["append", "update"])
def test_backfill_equals_stream(spark, mode):
    """The one-pass backfill gives what the stream ends with."""
    steps = [[(ts(t), w) for t, w in step] for step in WINDOW_APPEND]
    streamed = run_steps(spark, steps, "eventTime timestamp, word string", _windows, mode)
    final = {}
    for step in streamed:
        for start_, word, n in step:
            final[(start_, word)] = n
    rows = [(i, *r) for i, step in enumerate(steps) for r in step]
    df = spark.createDataFrame(rows, "step bigint, eventTime timestamp, word string")
    back = backfill_counts(df, "step", "eventTime", "10 seconds", ("word",), mode,
                           window=("10 seconds", "5 seconds"))
    assert {(r.window_start, r.word): r["count"] for r in back.collect()} == final


def test_idle_key_emits_its_map_once_more(spark):
    """After the idle timeout a key re-emits its map once, and only once."""
    import time

    from riverbed.operators.state import running_max_map

    rows = [(0, "pc", "a", 3.0, ts(1)), (0, "pc", "a", 5.0, ts(2)), (0, "cam", "b", -1.0, ts(3))]
    df = spark.createDataFrame(rows, "step bigint, deviceType string, device string, signal double, time timestamp")
    replay = Replay(spark, {"input": (df, F.col("step"))})
    result = running_max_map(replay.stream().drop("step"), idle="2 seconds")
    out = f"{scratch_dir(spark, 'idle')}/out"
    q = start(result, foreach_batch=batch_writer(out), checkpoint=f"{out}-checkpoint", mode="update",
              trigger="every:1 second")
    try:
        replay.release_next()
        time.sleep(9)
    finally:
        q.stop()
    emitted = [(r.deviceType, r.mapDeviceSignal) for r in read_emissions(spark, out, result.schema).collect()]
    assert sorted(emitted) == sorted([("pc", {"a": 5.0}), ("pc", {"a": 5.0}), ("cam", {}), ("cam", {})])
