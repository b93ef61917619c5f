"""Missing runs across stretches, and peaks of intervals that span hours, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from riverbed.operators.concurrency import hourly_peak
from riverbed.operators.gaps import missing_runs

DAY = dt.datetime(2024, 3, 1)


def test_missing_runs_cross_stretches(spark):
    rng = random.Random(5)
    held = {k: {rng.randrange(-40, 200) for _ in range(90)} | {900} for k in ("a", "A", None)}
    rows = [(k, n, DAY + dt.timedelta(seconds=n)) for k, ns in held.items() for n in ns for _ in range(1 + n % 2)]
    df = spark.createDataFrame([*rows, ("a", None, DAY)], "k string, n long, t timestamp")
    want = set()
    for k, ns in held.items():
        ns = sorted(ns)
        want |= {(k, a + 1, b - 1, b - a - 1) for a, b in zip(ns, ns[1:]) if b > a + 1}
    for span in (1, 7, 1 << 16):
        found = missing_runs(df, ["k"], "n", "t", span).collect()
        assert len(found) == len(want) and {tuple(r)[:4] for r in found} == want
        assert all((r.time_after - r.time_before).total_seconds() == r.n_missing + 1 for r in found)


def test_peaks_of_long_and_touching_intervals(spark):
    rng = random.Random(6)
    minute = lambda m: DAY + dt.timedelta(minutes=m)
    spans = [(a, a + rng.choice([5, 10, 60, 400])) for a in (5 * rng.randrange(300) for _ in range(60))]
    spans += [(6000, 6060), (6060, 6120), (9001, 9500)]
    df = spark.createDataFrame([(minute(a), minute(b)) for a, b in spans], "a timestamp, b timestamp")
    want = {}
    for m in range(0, 9600):
        n = sum(a <= m < b for a, b in spans)
        if n > want.get(m // 60, (0, 0))[0]:
            want[m // 60] = (n, m)
    found = {r.hour_start: (r.peak, r.peak_time) for r in hourly_peak(df, "a", "b").collect()}
    assert found == {minute(60 * h): (n, minute(m)) for h, (n, m) in want.items()}
