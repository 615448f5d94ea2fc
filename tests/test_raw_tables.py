"""The raw table of landed records, and the two tables of checked ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import bag
from transitflow import schemas
from transitflow.plans import quality
from transitflow.sources.landed import read_topics
from transitflow.sources.replay import replay_topic
from transitflow.streaming import jobs, live


def test_merging_again_adds_nothing(spark, odd_dir, tmp_path):
    records, path = read_topics(spark, odd_dir), f"{tmp_path}/raw"
    part = records.where("offset < 60")
    assert quality.merge_into_raw(spark, part, path).count() == part.select(*quality.RECORD).distinct().count()
    want = bag(quality.landed_record_dedup(records).collect())
    for _ in range(2):
        assert bag(quality.merge_into_raw(spark, records, path).select(*quality.RECORD, "timestamp", "value").collect()) == want


def test_merge_reads_only_the_days_that_new_records_touch(spark, small_dir, tmp_path):
    path = f"{tmp_path}/raw"
    quality.merge_into_raw(spark, read_topics(spark, small_dir), path)
    new = quality.with_day(quality.landed_record_dedup(read_topics(spark, small_dir))).where("topic = 'mqtt-data' AND day = DATE'2025-11-05'")
    plan = quality.unmerged(new, quality.read_raw(spark, path))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # a plan's text cuts longer filters short
    try:
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in text.splitlines() if "FileScan" in line and "/raw" in line)
    filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "mqtt-data" in filters and "2025-11-05" in filters
    assert plan.count() == 0


def test_stream_into_two_tables_leaves_no_copies_when_a_batch_is_tried_again(spark, odd_dir, tmp_path):
    path, tries = str(tmp_path / "checked"), []

    def fails_once(batch, number):
        quality.write_checked(batch, path, number)
        tries.append(number)
        if tries == [0, 1]:
            raise RuntimeError("lost after writing")

    def run(write):
        records = replay_topic(spark, odd_dir, schemas.VEHICLE_TOPIC, limit=300).drop("batch")
        return records.writeStream.foreachBatch(write).option("checkpointLocation", f"{tmp_path}/checkpoint").start()

    try:
        live.drained(run(fails_once))
    except Exception as lost:
        assert "lost after writing" in str(lost)
    live.drained(run(fails_once))
    assert tries[:3] == [0, 1, 1] and len(tries) > 3
    landed = spark.read.parquet(f"{odd_dir}/vehicle_feed.parquet")
    bad, good = quality.read_checked(spark, path, "quarantine"), quality.read_checked(spark, path, "valid")
    assert bag(bad.select(*quality.RECORD, "reason", "value").collect()) == bag(quality.record_quarantine(landed).collect())
    both = good.select(*quality.RECORD).union(bad.select(*quality.RECORD))
    assert bag(both.collect()) == bag(landed.select(*quality.RECORD).distinct().collect())


class _Writer:
    """Stands for a stream's writer and notes what it is told."""

    def __init__(self):
        self.told = []
        self.writeStream = self

    def __getattr__(self, name):
        def tell(*args, **kwargs):
            self.told.append((name, *args, *kwargs.items()))
            return self

        return tell


def test_console_shows_whole_cells_of_new_rows():
    writer = _Writer()
    jobs.console_stream(writer)
    assert writer.told == [("format", "console"), ("option", "truncate", "false"), ("outputMode", "append"), ("start",)]
