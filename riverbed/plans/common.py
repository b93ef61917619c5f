"""Helpers shared by the jobs in :mod:`riverbed.plans`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import table


def utc(spark: SparkSession) -> SparkSession:
    """Jobs define hours and render timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(utc(spark), data_dir, name)


# SQL that parses the payloads of one timed-words topic exactly as the jobs
# do, for DuckDB over the same tables: decode, single-space split that drops
# trailing empty tokens, two tokens, a non-negative 32-bit first token.
def timed_payload_sql(topic: str, seconds_per_unit: int, extra: str = "") -> str:
    return f"""
    SELECT make_timestamp(TRY_CAST(tok[1] AS INTEGER)::BIGINT * {seconds_per_unit} * 1000000) AS eventTime,
           tok[2] AS value{extra}
    FROM (SELECT *, CASE WHEN v = '' THEN ['']
                         WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(v, ' '), ' ') END AS tok
          FROM (SELECT *, decode(value) AS v FROM broker_messages
                WHERE topic = '{topic}' AND value IS NOT NULL) m) t
    WHERE len(tok) = 2 AND regexp_full_match(tok[1], '[+-]?[0-9]+')
      AND TRY_CAST(tok[1] AS INTEGER) >= 0"""


# Single-space tokens of a text column, as the jobs split them.
def tokens_sql(col: str) -> str:
    return (f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END")


# A timestamp as UTC text "yyyy-MM-dd HH:mm:ss" plus "." and the fraction
# without trailing zeros when it is not zero (DuckDB's microsecond() counts
# from the start of the minute, hence the modulo).
def ts_text_sql(col: str) -> str:
    utc = f"timezone('UTC', {col})"
    return (f"(strftime({utc}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({utc}) % 1000000 = 0 THEN '' "
            f"ELSE '.' || rtrim(lpad((microsecond({utc}) % 1000000)::VARCHAR, 6, '0'), '0') END)")
