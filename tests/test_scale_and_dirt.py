"""Hot keys, long fields and kept white space."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import time

from pyspark.sql import functions as F

from riverbed.operators.joins import has_match_after


def test_one_hot_ad_is_matched_in_linear_time(spark):
    start = F.lit(1_772_400_000_000_000)
    rows = spark.range(40_000).select(F.lit(1).alias("ad"), F.timestamp_micros(start + F.col("id") * 1000).alias("at"))
    refs = spark.range(10).select(F.lit(1).alias("ref"), F.timestamp_micros(start + F.col("id") * 4_000_000).alias("ref_at"))
    began = time.perf_counter()
    hits = has_match_after(rows, "ad", "at", refs, "ref", "ref_at", 1_000_000, "hit").where("hit").count()
    assert hits == 1 + 9 * 1001
    assert time.perf_counter() - began < 20


def test_row_writer_in_another_time_zone(tmp_path):
    code = ("import datetime as dt, sys; from pyspark.sql import Row; from riverbed.sinks.writers import row_file_writer\n"
            "w = row_file_writer(sys.argv[1]); w.open(0, 0)\n"
            "w.process(Row(t=dt.datetime.fromtimestamp(1_772_400_000))); w.close(None)")
    subprocess.run([sys.executable, "-c", code, str(tmp_path)], check=True, env=os.environ | {"TZ": "Asia/Tokyo"})
    written = json.loads((tmp_path / "epoch=0" / "part-00000.jsonl").read_text())
    assert written == {"t": 1_772_400_000 * 10 ** 6} and dt.datetime.fromtimestamp(0)
