"""Jobs over ad impressions and clicks: interval joins, attribution,
click-through rates, frame lookups and stream deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import hour_start
from riverbed.operators.joins import has_match_after, interval_join, latest_before
from riverbed.operators.state import daily_budget
from riverbed.operators.windows import value_ahead
from riverbed.plans.common import load
from riverbed.streaming.query import LIGHT_REPLAY, session_settings
from riverbed.streaming.replay import day_batch
from riverbed.streaming.runs import ReplayRun

HOUR_US = 3_600_000_000



def _impressions(spark, data_dir):
    return load(spark, data_dir, "ad_impressions")


def _clicks(spark, data_dir):
    return load(spark, data_dir, "ad_clicks")


def ad_click_interval_join(spark: SparkSession, data_dir: str,
                           batch_of: Callable[[str], Column] = day_batch) -> DataFrame:
    """Impression and click pairs of one ad with the click within an hour after.

    Both tables are replayed as streams in step (one batch per day of each
    row's own event time), with 2- and 3-minute watermarks that bound the
    join state; matched pairs are appended to a Parquet sink. ``batch_of``
    gives a time's batch: shorter batches hold less state, and cost more of them.
    """
    imp, clk = _impressions(spark, data_dir), _clicks(spark, data_dir)

    def join(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
        return interval_join(impressions, clicks, "impressionAdId", "clickAdId",
                             "impressionTime", "clickTime", "1 hour",
                             left_delay="2 minutes", right_delay="3 minutes")

    run = ReplayRun(spark, {"impressions": (imp, batch_of("impressionTime")),
                            "clicks": (clk, batch_of("clickTime"))}, None, join,
                    mode="append", name="interval-join")
    return run.run().result().select("impressionAdId", "impressionTime", "clickAdId", "clickTime")


AD_CLICK_INTERVAL_JOIN_SQL = """
SELECT impressionAdId, impressionTime, clickAdId, clickTime
FROM ad_impressions JOIN ad_clicks
  ON impressionAdId = clickAdId AND clickTime >= impressionTime
 AND clickTime <= impressionTime + INTERVAL 1 HOUR"""


def impressions_without_click(spark: SparkSession, data_dir: str, restart_every: int = 3,
                              batch_of: Callable[[str], Column] = day_batch) -> DataFrame:
    """Impressions that no click followed within the hour, each as soon as that is certain.

    An outer join of both streams, with watermarks of 2 and 3 minutes: an
    impression leaves the join's state when no click of its hour can arrive any
    more. The newest impressions are still open and absent. The query stops
    and resumes from its checkpoint along the way. ``batch_of`` as in
    :func:`ad_click_interval_join`.
    """
    def unclicked(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
        joined = interval_join(impressions, clicks, "impressionAdId", "clickAdId", "impressionTime", "clickTime", "1 hour",
                               left_delay="2 minutes", right_delay="3 minutes", how="left_outer")
        return joined.where(F.col("clickTime").isNull()).select("impressionAdId", "impressionTime")

    with session_settings(spark, LIGHT_REPLAY):
        run = ReplayRun(spark, {"impressions": (_impressions(spark, data_dir), batch_of("impressionTime")),
                                "clicks": (_clicks(spark, data_dir), batch_of("clickTime"))}, None, unclicked, name="unclicked")
        return run.run(restart_every=restart_every).result()


IMPRESSIONS_WITHOUT_CLICK_SQL = """
SELECT impressionAdId, impressionTime FROM ad_impressions i
WHERE NOT EXISTS (SELECT 1 FROM ad_clicks c WHERE c.clickAdId = i.impressionAdId AND c.clickTime >= i.impressionTime
                  AND c.clickTime <= i.impressionTime + INTERVAL 1 HOUR)
  AND epoch_us(impressionTime) + 3600000000 < least(
      (SELECT max(epoch_us(impressionTime)) // 1000 * 1000 - 120000000 FROM ad_impressions),
      (SELECT max(epoch_us(clickTime)) // 1000 * 1000 - 180000000 FROM ad_clicks))"""


def ad_click_last_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the latest impression of its ad in the hour before it (or null)."""
    out = latest_before(_clicks(spark, data_dir), "clickAdId", "clickTime",
                        _impressions(spark, data_dir), "impressionAdId", "impressionTime",
                        HOUR_US, "impressionTime")
    return out.select("clickAdId", "clickTime", "impressionTime")


AD_CLICK_LAST_IMPRESSION_SQL = """
SELECT c.clickAdId, c.clickTime,
       (SELECT max(i.impressionTime) FROM ad_impressions i
        WHERE i.impressionAdId = c.clickAdId AND i.impressionTime <= c.clickTime
          AND i.impressionTime >= c.clickTime - INTERVAL 1 HOUR) AS impressionTime
FROM ad_clicks c"""


def ad_click_through_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and impression hour: impressions, impressions clicked within the hour after, and CTR."""
    imps = _impressions(spark, data_dir).where(F.col("impressionAdId").isNotNull())
    flagged = has_match_after(imps, "impressionAdId", "impressionTime",
                              _clicks(spark, data_dir), "clickAdId", "clickTime", HOUR_US, "_clicked")
    return (flagged.groupBy("impressionAdId", hour_start("impressionTime").alias("hour_start"))
                   .agg(F.count(F.lit(1)).alias("impressions"),
                        F.count_if("_clicked").alias("clicked_impressions"))
                   .withColumn("ctr", F.col("clicked_impressions") / F.col("impressions")))


AD_CLICK_THROUGH_HOURLY_SQL = """
SELECT impressionAdId, make_timestamp(epoch_us(impressionTime) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked_impressions,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*) AS ctr
FROM (SELECT i.*, EXISTS (SELECT 1 FROM ad_clicks c WHERE c.clickAdId = i.impressionAdId
                          AND c.clickTime >= i.impressionTime
                          AND c.clickTime <= i.impressionTime + INTERVAL 1 HOUR) AS clicked
      FROM ad_impressions i WHERE impressionAdId IS NOT NULL)
GROUP BY 1, 2"""


def impression_last_in_frame(spark: SparkSession, data_dir: str, following: int = 1000) -> DataFrame:
    """Per impression, the time of the row ``following`` places later in its ad, newest first."""
    out = value_ahead(_impressions(spark, data_dir), "impressionAdId", "impressionTime",
                      following, "frame_last")
    return out.select("impressionAdId", "impressionTime", "frame_last")


IMPRESSION_LAST_IN_FRAME_SQL = """
SELECT impressionAdId, impressionTime,
       last_value(impressionTime) OVER (PARTITION BY impressionAdId ORDER BY impressionTime DESC
                                        ROWS BETWEEN CURRENT ROW AND 1000 FOLLOWING) AS frame_last
FROM ad_impressions"""


def impression_stream_dedup(spark: SparkSession, data_dir: str, restart_every: int = 3,
                            batch_of: Callable[[str], Column] = day_batch) -> DataFrame:
    """Impressions read as a stream with repeated records dropped.

    Deduplication state is keyed by (time, ad) and evicted by a 2-minute
    watermark on the time; the query stops and resumes from its checkpoint
    along the way and keeps removing repeats.
    """
    def dedup(stream: DataFrame) -> DataFrame:
        return (stream.withWatermark("impressionTime", "2 minutes")
                      .dropDuplicates(["impressionTime", "impressionAdId"]))

    run = ReplayRun(spark, _impressions(spark, data_dir), batch_of("impressionTime"), dedup,
                    mode="append", name="dedup")
    return run.run(restart_every=restart_every).result().select("impressionTime", "impressionAdId")


IMPRESSION_STREAM_DEDUP_SQL = """
SELECT DISTINCT impressionTime, impressionAdId FROM ad_impressions"""


def ad_daily_budget(spark: SparkSession, data_dir: str, budget: int = 50, restart_every: int = 3) -> DataFrame:
    """When each ad had used up its daily budget of impressions, and how many were shown beyond it.

    One stream drops repeated impressions and counts the rest; it stops and
    resumes from its checkpoint along the way.
    """
    with session_settings(spark, LIGHT_REPLAY):
        run = ReplayRun(spark, _impressions(spark, data_dir), day_batch("impressionTime"),
                        lambda s: daily_budget(s, "impressionAdId", "impressionTime", budget), name="budget")
        told = run.run(restart_every=restart_every).result()
    newest = F.max_by("exhausted_at", "over_delivered").alias("exhausted_at")
    return told.groupBy("impressionAdId", "day").agg(newest, F.max("over_delivered").alias("over_delivered"))


AD_DAILY_BUDGET_SQL = """
WITH i AS (SELECT DISTINCT impressionAdId, impressionTime, CAST(timezone('UTC', impressionTime) AS DATE) AS day
           FROM ad_impressions WHERE impressionAdId IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY impressionAdId, day ORDER BY impressionTime) AS place FROM i)
SELECT impressionAdId, day, max(impressionTime) FILTER (WHERE place = 50) AS exhausted_at, count(*) - 50 AS over_delivered
FROM r GROUP BY 1, 2 HAVING count(*) >= 50"""


def impression_repeats_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per impression hour: rows, distinct rows and repeated copies, to watch the feed's duplicates.

    Two aggregations: copies are counted per distinct (time, ad) first, with
    map-side combining, then summed per hour.
    """
    per_row = (_impressions(spark, data_dir)
               .groupBy("impressionTime", "impressionAdId").agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy(hour_start("impressionTime").alias("hour_start"))
                   .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                   .withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct")))


IMPRESSION_REPEATS_PER_HOUR_SQL = """
SELECT make_timestamp(epoch_us(impressionTime) // 3600000000 * 3600000000) AS hour_start,
       sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeats
FROM (SELECT impressionTime, impressionAdId, count(*) AS n FROM ad_impressions GROUP BY ALL)
GROUP BY 1"""
