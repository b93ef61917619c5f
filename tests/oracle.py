"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["broker_messages", "device_readings", "timed_lines", "ad_impressions", "ad_clicks",
          "rate_ticks", "code_lookup", "airport_csv", "region_csv", "headed_messages"]


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(data_dir: str, sql: str):
    """DuckDB result as a pandas DataFrame (for brute-force checks)."""
    return connect(data_dir).execute(sql).df()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.11g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.11g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Row):
        v = v.asDict()  # DuckDB gives structs as dictionaries
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(sdf) -> list[tuple]:
    return _sorted(tuple(norm(x) for x in row) for row in sdf.collect())


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    cur = connect(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, (names, columns)
    return _sorted(tuple(norm(x) for x in row) for row in cur.fetchall())
