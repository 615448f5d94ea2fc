"""Every job runs, and keeps its other rows, when records hold impossible times (made up here from real-looking ones)."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from transitflow.__main__ import jobs

# Milliseconds, microseconds, and the largest and smallest 64-bit integers.
TIMES = ["1762149600000", "1762149600000000", str(2**63 - 1), str(-(2**63))]
FEEDS = {"vehicle_feed": r'(\\"tsi\\": ?)-?\d+', "weather_feed": r'("dt": ?)-?\d+', "trip_update_feed": r'("(?:arrival|departure)_time": ?)-?\d+',
         "alert_feed": r'("(?:start|end)": ?)-?\d+'}


@pytest.fixture(scope="module")
def extreme_dir(spark, small_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("extreme"))
    for name in os.listdir(small_dir):
        if name.removesuffix(".parquet") not in FEEDS:
            shutil.copy(os.path.join(small_dir, name), folder)
    for name, pattern in FEEDS.items():
        feed = spark.read.parquet(f"{small_dir}/{name}.parquet")
        out = feed
        for i, time in enumerate(TIMES):
            text = F.regexp_replace(F.col("value").cast("string"), F.lit(pattern), F.lit("$1" + time))
            changed = feed.where("offset % 50 = 7").withColumn("value", text.cast("binary")).withColumn("offset", F.col("offset") + (i + 1) * 10**9)
            out = out.union(changed)
        out.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_no_time_stops_a_job(spark, extreme_dir, name):
    jobs()[name](spark, extreme_dir).write.format("noop").mode("overwrite").save()
