"""Custom per-key streaming state (``applyInPandasWithState``): running maxima, overdue alerts and budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from riverbed.functions.time import interval_micros


def running_max_map(df: DataFrame, key: str = "deviceType", sub: str = "device",
                    value: str = "signal", out: str = "mapDeviceSignal",
                    idle: str | None = None) -> DataFrame:
    """Per ``key``, keep a map from ``sub`` to its highest ``value`` in state.

    A value enters or raises an entry only if it is strictly greater than
    the entry, a missing entry counting as 0.0, so zero, negative, NaN and
    null values never enter. Every key with input in a micro-batch emits its
    whole map (empty if nothing qualified yet), in update mode. With
    ``idle``, a key that gets no input for that long in processing time
    emits its map once more; its state is kept. The column ``idle`` tells such
    rows from those that input caused.

    Each Arrow batch is cut to one row per key and ``sub`` before the shuffle
    by key, so a busy key sends few rows to its task.
    """
    idle_ms = interval_micros(idle) // 1000 if idle else None

    def highest(batches):
        for pdf in batches:
            pdf[value] = pdf[value].where(pdf[value] > 0)
            yield pdf.groupby([key, sub], dropna=False, as_index=False)[value].max()[[key, sub, value]]

    def fold(k, chunks, state):
        import pandas as pd

        if state.hasTimedOut:
            (entries,) = state.get
            entries = dict(entries or {})
            state.update((entries,))  # updating clears the timer, so this fires once
            yield pd.DataFrame({key: [k[0]], out: [entries], "idle": [True]})
            return
        entries = dict(state.get[0] or {}) if state.exists else {}
        for pdf in chunks:
            v = pd.to_numeric(pdf[value], errors="coerce")
            best = v[v > 0].groupby(pdf.loc[v > 0, sub]).max()
            for name, x in best.items():
                if x > entries.get(name, 0.0):
                    entries[name] = float(x)
        state.update((entries,))
        if idle_ms is not None:
            state.setTimeoutDuration(idle_ms)
        yield pd.DataFrame({key: [k[0]], out: [entries], "idle": [False]})

    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle else GroupStateTimeout.NoTimeout
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(key, sub, F.col(value).cast("double").alias(value))
    return rows.mapInPandas(highest, rows.schema).groupBy(key).applyInPandasWithState(
        fold,
        outputStructType=f"{key} {key_type}, {out} map<string,double>, idle boolean",
        stateStructType=f"{out} map<string,double>",
        outputMode="update",
        timeoutConf=timeout)


def _shard(key: str, shards: int) -> Column:
    """The shard of a key. State kept per shard costs a call of Python for many keys at once, not for each."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard")


def overdue_alerts(df: DataFrame, threshold: float = 10.0, patience: str = "6 hours", delay: str = "0 seconds",
                   shards: int = 128) -> DataFrame:
    """Alerts that have stayed open for ``patience``, each emitted once event time has passed that moment.

    ``df`` is a stream of ``(device, signal, time)``. An alert starts when a
    device's signal rises above ``threshold`` and is cleared by the device's next
    time without such a signal; null and NaN signals are ignored. A timer on
    event time reports it even if the device sends nothing more. Columns:
    ``device``, ``start_time``, ``escalated_at``, ``last_high_time`` and
    ``peak_signal`` up to then.

    The devices are dealt to ``shards``, a number that must stay the same for the
    life of a checkpoint. The state holds a shard's open alerts, and its
    readings since the watermark, one per device and time: readings may arrive
    in any order within ``delay``.
    """
    patience_us = interval_micros(patience)

    def follow(key, chunks, state):
        import pickle

        import numpy as np
        import pandas as pd

        # An open alert is a row too: its last high time and peak so far, with the time it started.
        parts = [pd.DataFrame(pickle.loads(state.get[0]))] if state.exists else []
        if not state.hasTimedOut:
            parts += [pdf[["device", "t", "signal"]].assign(start=pdf["t"], reported=False) for pdf in chunks]
        rows = pd.concat(parts, ignore_index=True)
        passed_ms = state.getCurrentWatermarkMs()
        passed = passed_ms * 1000

        device, names = pd.factorize(rows["device"], use_na_sentinel=False)
        order = np.lexsort((rows["t"], device))
        device, t = device[order], rows["t"].to_numpy()[order]
        one = np.flatnonzero(np.r_[True, (device[1:] != device[:-1]) | (t[1:] != t[:-1])])
        signal = np.maximum.reduceat(rows["signal"].to_numpy()[order], one)
        start = np.minimum.reduceat(rows["start"].to_numpy()[order], one)
        reported = np.logical_or.reduceat(rows["reported"].to_numpy(dtype=bool)[order], one)
        device, t = device[one], t[one]
        later = t > passed  # readings of these times can still arrive
        waiting = [x[later] for x in (device, t, signal, start, reported)]
        device, t, signal, start, reported = (x[~later] for x in (device, t, signal, start, reported))

        # Runs of high and of other times; a high one is an alert, which the device's next time clears.
        high = signal > threshold
        turn = np.ones(len(t), dtype=bool)
        turn[1:] = (device[1:] != device[:-1]) | (high[1:] != high[:-1])
        first = np.flatnonzero(turn)
        last = np.r_[first[1:], len(t)][:len(first)] - 1
        after = np.minimum(last + 1, len(t) - 1)
        cleared = (after > last) & (device[after] == device[last])
        escalated = start[first] + patience_us
        overdue = high[first] & ~reported[first] & (escalated < np.where(cleared, t[after], passed))
        found = []
        if overdue.any():
            until = t <= np.repeat(escalated, last - first + 1)
            seen = first + np.add.reduceat(until.astype("int64"), first) - 1
            peak = np.maximum.reduceat(np.where(until, signal, -np.inf), first)
            found.append(pd.DataFrame({"device": names.take(device[first[overdue]]), "start": start[first[overdue]],
                                       "escalated": escalated[overdue], "last": t[seen[overdue]], "peak": peak[overdue]}))

        still = high[first] & ~cleared
        told = (reported[first] | overdue)[still]
        peaks = np.maximum.reduceat(signal, first)[still] if len(first) else signal
        alerts = [device[last[still]], t[last[still]], peaks, start[first[still]], told]
        kept = [np.concatenate(x) for x in zip(waiting, alerts)]
        if len(kept[0]):
            state.update((pickle.dumps({"device": np.asarray(names.take(kept[0])), **dict(zip(["t", "signal", "start", "reported"], kept[1:]))}),))
            due = np.concatenate([waiting[1], escalated[still][~told]])
            if len(due):
                state.setTimeoutTimestamp(max(int(due.min()) // 1000, passed_ms + 1))
        elif state.exists:
            state.remove()
        yield from found

    usable = df.where(F.col("signal").isNotNull() & ~F.isnan("signal")).withWatermark("time", delay)
    readings = usable.select(_shard("device", shards), "device", "signal", "time", F.unix_micros("time").alias("t"))
    found = readings.groupBy("shard").applyInPandasWithState(
        follow, outputStructType="device string, start long, escalated long, last long, peak double",
        stateStructType="rows binary", outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)
    return found.select("device", F.timestamp_micros("start").alias("start_time"), F.timestamp_micros("escalated").alias("escalated_at"),
                        F.timestamp_micros("last").alias("last_high_time"), F.col("peak").alias("peak_signal"))


def daily_budget(df: DataFrame, key: str, time: str, budget: int, delay: str = "2 minutes", shards: int = 128) -> DataFrame:
    """When each key had used up its daily ``budget`` of distinct events, and how many came later that day.

    Two stateful steps in one query: repeated rows are dropped first, then the
    rest is counted. Emits ``(key, day, exhausted_at, over_delivered)`` whenever
    the numbers of a day over budget change; the greatest ``over_delivered`` of a
    key and day is the newest. Rows without a key are ignored.

    Each task first cuts its rows of a key and day to the earliest ``budget``
    times and a count, so a busy key sends few rows. The state keeps as much for
    the last two days; ``delay`` must be below one day. Keys are dealt to
    ``shards``, a number that must stay the same for the life of a checkpoint.
    """
    day_us = 86_400_000_000

    def cut(rows):
        """The earliest ``budget`` rows of every key and day, the first with the number of all; where each day starts."""
        import numpy as np

        k, t, n = (rows[c].to_numpy() for c in ("k", "t", "n"))
        order = np.lexsort((t, k))
        k, t, n = k[order], t[order], n[order]
        day = t // day_us
        first = np.flatnonzero(np.r_[len(k) > 0, (k[1:] != k[:-1]) | (day[1:] != day[:-1])])
        total = np.add.reduceat(n, first) if len(first) else n
        size = np.diff(np.r_[first, len(k)])
        place = np.arange(len(k)) - np.repeat(first, size)
        n = np.where(place == 0, np.repeat(total, size), 0)
        kept, size = place < budget, np.minimum(size, budget)
        return k[kept], t[kept], n[kept], np.cumsum(size) - size, size

    def earliest(batches):
        import pandas as pd

        for pdf in batches:
            k, t, n, _, _ = cut(pdf)
            yield pd.DataFrame({"shard": k % shards, "k": k, "t": t, "n": n})

    def count(_, chunks, state):
        import pickle

        import numpy as np
        import pandas as pd

        before = pd.DataFrame(pickle.loads(state.get[0])) if state.exists else pd.DataFrame({c: np.array([], "int64") for c in "ktn"})
        k, t, n, first, size = cut(pd.concat([before, *[pdf[["k", "t", "n"]] for pdf in chunks]], ignore_index=True))
        day = t // day_us
        # a day's count grows with every new row, so days without one still have the count they had
        counted = before[before["n"] > 0]
        was = pd.Series(counted["n"].to_numpy(), index=pd.MultiIndex.from_arrays([counted["k"], counted["t"] // day_us]))
        old = was.reindex(pd.MultiIndex.from_arrays([k[first], day[first]]), fill_value=0).to_numpy()
        told = (size == budget) & (n[first] > old)
        recent = day >= day.max(initial=0) - 1
        state.update((pickle.dumps({"k": k[recent], "t": t[recent], "n": n[recent]}),))
        yield pd.DataFrame({"k": k[first[told]], "day": day[first[told]], "at": t[first[told] + budget - 1], "over": n[first[told]] - budget})

    distinct = df.where(F.col(key).isNotNull()).withWatermark(time, delay).dropDuplicates([time, key])
    rows = distinct.select(F.col(key).cast("long").alias("k"), F.unix_micros(time).alias("t"), F.lit(1).cast("long").alias("n"))
    counted = rows.mapInPandas(earliest, "shard long, k long, t long, n long").groupBy("shard").applyInPandasWithState(
        count, outputStructType="k long, day long, at long, over long", stateStructType="rows binary",
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    return counted.select(F.col("k").alias(key), F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                          F.timestamp_micros("at").alias("exhausted_at"), F.col("over").alias("over_delivered"))
