"""Streaming state and micro-batches that stay few however many keys or hours the input has."""

from __future__ import annotations

import datetime as dt
import random

from riverbed.operators.state import daily_budget, overdue_alerts
from riverbed.streaming.replay import Replay, day_batch
from riverbed.streaming.runs import ReplayRun

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _state_rows(kept):
    return lambda query: kept.append(max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators))


def test_alerts_of_many_devices_share_few_state_rows(spark):
    rng = random.Random(5)
    rows = [(f"d{i % 300}", rng.choice([1.0, 20.0, 30.0]), DAY + dt.timedelta(minutes=rng.randrange(3 * 1440))) for i in range(3000)]
    kept = []
    run = ReplayRun(spark, spark.createDataFrame(rows, "device string, signal double, time timestamp"), day_batch("time"),
                    lambda s: overdue_alerts(s, shards=8), name="many-devices")
    got = run.run(finish=_state_rows(kept)).result().collect()

    want, patience, end = set(), dt.timedelta(hours=6), max(r[2] for r in rows)
    for device in {r[0] for r in rows}:
        highest = {}
        for _, signal, t in (r for r in rows if r[0] == device):
            highest[t] = max(signal, highest.get(t, signal))
        start = None
        for t in [*sorted(highest), None]:
            if start and start + patience < (t or end):
                high = [x for x in highest if start <= x <= start + patience]
                want.add((device, start, start + patience, max(high), max(highest[x] for x in high)))
                start = dt.datetime.max.replace(tzinfo=dt.timezone.utc) - patience  # reported once
            if t and highest[t] <= 10:
                start = None
            elif t and start is None:
                start = t
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert want and {(r.device, utc(r.start_time), utc(r.escalated_at), utc(r.last_high_time), r.peak_signal) for r in got} == want
    assert len(got) == len(want) and kept[0] <= 8


def test_budgets_of_many_keys_share_few_state_rows(spark):
    rng = random.Random(6)
    rows = [(i % 300, DAY + dt.timedelta(seconds=rng.randrange(2 * 86400))) for i in range(3000)]
    kept = []
    run = ReplayRun(spark, spark.createDataFrame(rows + rows[:500], "k long, t timestamp"), day_batch("t"),
                    lambda s: daily_budget(s, "k", "t", 4, shards=8), name="many-keys", lean=False)
    got = run.run(finish=_state_rows(kept)).result().collect()
    times = {}
    for k, t in set(rows):
        times.setdefault((k, t.date()), []).append(t)
    want = {(*key, sorted(own)[3], len(own) - 4) for key, own in times.items() if len(own) >= 4}
    assert {(r.k, r.day, r.exhausted_at.astimezone(dt.timezone.utc), r.over_delivered) for r in got} == want
    assert kept[0] <= 8


def _made_up_messages(spark, tmp_path, topic, unit):
    rng, rows = random.Random(7), []
    for i in range(800):
        arrival = rng.randrange(30 * 3600)
        at = (int(DAY.timestamp()) + arrival) // unit - rng.choice([0, 0, 60, 4000, 90000]) // unit
        rows.append((f"{at} {rng.choice('abB')}".encode(), topic, 0, i, DAY + dt.timedelta(seconds=arrival)))
    schema = "value binary, topic string, partition int, offset long, timestamp timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "rows"))
    (tmp_path / "broker_messages.parquet").symlink_to(next((tmp_path / "rows").glob("*.parquet")))


def _count_batches(monkeypatch):
    found, close = [], Replay.close
    monkeypatch.setattr(Replay, "close", lambda self: (found.append(len(self.batches)), close(self)))
    return found
