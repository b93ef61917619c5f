"""Ad jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from riverbed.plans import ads
from tests.oracle import duck_rows, spark_rows

CASES = [
    (ads.ad_click_interval_join, ads.AD_CLICK_INTERVAL_JOIN_SQL),
    (ads.impressions_without_click, ads.IMPRESSIONS_WITHOUT_CLICK_SQL),
    (ads.ad_click_last_impression, ads.AD_CLICK_LAST_IMPRESSION_SQL),
    (ads.ad_click_through_hourly, ads.AD_CLICK_THROUGH_HOURLY_SQL),
    (ads.impression_last_in_frame, ads.IMPRESSION_LAST_IN_FRAME_SQL),
    (ads.impression_stream_dedup, ads.IMPRESSION_STREAM_DEDUP_SQL),
    (ads.ad_daily_budget, ads.AD_DAILY_BUDGET_SQL),
    (ads.impression_repeats_per_hour, ads.IMPRESSION_REPEATS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    result = job(spark, data_dir)
    assert spark_rows(result) == duck_rows(data_dir, sql, result.columns)


@pytest.fixture
def made_up_ads(spark, tmp_path, monkeypatch):
    """A folder with four days of made-up impressions and clicks, some repeated or without an ad, and the replays run over it."""
    import datetime as dt

    first = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    shown = [(first + dt.timedelta(minutes=11 * i, microseconds=i), None if i % 50 == 0 else 1 if i % 3 else i % 7) for i in range(520)]
    clicks = [(t + dt.timedelta(minutes=i % 90), ad) for i, (t, ad) in enumerate(shown) if i % 4 == 0]
    for name, column, rows in (("ad_impressions", "impression", shown + shown[::9]), ("ad_clicks", "click", clicks + clicks[::5])):
        table = spark.createDataFrame(rows, f"{column}Time timestamp, {column}AdId bigint").orderBy(f"{column}Time")
        table.coalesce(1).write.parquet(str(tmp_path / name))
        (tmp_path / f"{name}.parquet").symlink_to(next((tmp_path / name).glob("*.parquet")))
    replays = []

    class Watched(ads.ReplayRun):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            replays.append(self)

    monkeypatch.setattr(ads, "ReplayRun", Watched)
    return str(tmp_path), replays


def test_daily_budget_runs_one_micro_batch_a_day(spark, made_up_ads):
    folder, replays = made_up_ads
    got = ads.ad_daily_budget(spark, folder)
    assert spark_rows(got) == duck_rows(folder, ads.AD_DAILY_BUDGET_SQL, got.columns) and got.count()
    done = [x for x in os.listdir(f"{replays[0].checkpoint}/commits") if x.isdigit()]
    assert len(done) == len(replays[0].replay.batches) + 1  # and one that closes the replay


def test_unclicked_impressions_are_written_with_plain_times(spark, made_up_ads):
    import pyarrow.parquet as pq

    folder, replays = made_up_ads
    got = ads.impressions_without_click(spark, folder)
    assert spark_rows(got) == duck_rows(folder, ads.IMPRESSIONS_WITHOUT_CLICK_SQL, got.columns) and got.count()
    columns = [pq.ParquetFile(x.removeprefix("file:")).schema for x in got.inputFiles()]
    assert {x.column(0).physical_type for x in columns} | {x.column(1).physical_type for x in columns} == {"INT64"}


def test_frame_lookup_with_small_frames(spark):
    """Brute force over a made-up table with a hot key, a null key and ties."""
    import datetime as dt

    from riverbed.operators.windows import value_ahead

    base = dt.datetime(2026, 3, 2)
    rows = [(1, base + dt.timedelta(minutes=7 * i)) for i in range(40)]
    rows += [(2, base + dt.timedelta(hours=3))] * 3 + [(None, base), (None, base + dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, "k bigint, t timestamp")
    got = sorted(((r.k, r.t, r.e) for r in value_ahead(df, "k", "t", 4, "e").collect()),
                 key=lambda x: (str(x[0]), x[1], x[2]))
    want = []
    for key in {r[0] for r in rows}:
        ts = sorted((r[1] for r in rows if r[0] == key), reverse=True)
        for i, t in enumerate(ts):
            want.append((key, t, ts[min(i + 4, len(ts) - 1)]))
    assert got == sorted(want, key=lambda x: (str(x[0]), x[1], x[2]))
