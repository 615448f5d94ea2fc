"""Odd documents, times out of range, late predictions and source options; all input is made up for the tests."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import functions as F

from transitflow.functions import json as J
from transitflow.functions import time as T
from transitflow.plans.alerts import alerts_per_route_daily
from transitflow.sources import kafka


def test_only_one_whole_document_is_json(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],3', "", " ", None, "null", "[1,2]", '"t"', "{bad"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(J.parse_json_text("t")).alias("j")).collect()
    assert [r.j for r in rows] == ['{"a":1}'] * 2 + [None] * 7 + ["null", "[1,2]", '"t"', None]


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(0,), (1762430400000,), (2**63 - 1,), (-(2**63),), (None,)], "s bigint")
    got = rows.select(T.format_epoch("s").alias("f"), T.epoch_instant("s").alias("i"), T.epoch_hour("s").alias("h"), T.epoch_day("s").alias("d")).collect()
    assert got[0].f == "1970-01-01 00:00:00" and all(got[0]) and all(x is None for row in got[1:] for x in row)


def test_alert_with_the_largest_end_touches_every_day(spark):
    landed = spark.createDataFrame([(datetime(2025, 11, 3, 5),), (datetime(2025, 11, 5, 5),)], "timestamp timestamp")
    contents = spark.createDataFrame(
        [([(-(2**62), 2**63 - 1)], [("a", "r1", "")], "h", "d"), ([(2**62, 2**63 - 1)], [("a", "r2", "")], "h", "d")],
        "active_period array<struct<start: bigint, end: bigint>>, informed_entity array<struct<agency_id: string, route_id: string, stop_id: string>>, "
        "header_text string, description_text string")
    got = sorted((r.route_id, r.day.day, r.alerts) for r in alerts_per_route_daily(contents, landed).collect())
    assert got == [("r1", 3, 1), ("r1", 4, 1), ("r1", 5, 1)]


class _Options:
    """Stands for Spark's reader and writer and notes what is set."""

    def __init__(self):
        self.set = {}

    def format(self, name):
        self.set["format"] = name
        return self

    def option(self, name, value):
        self.set[name] = value
        return self

    def load(self):
        return self.set

    save = load


def test_topic_source_and_sink_options():
    spark = SimpleNamespace(readStream=_Options(), read=_Options())
    common = {"format": "kafka", "kafka.bootstrap.servers": "b:9092"}
    assert kafka.topic_stream(spark, "b:9092", ["x", "y"], max_per_trigger=1000, min_partitions=8) == common | {
        "subscribe": "x,y", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000", "minPartitions": "8"}
    assert kafka.topic_batch(spark, "b:9092", "x") == common | {"subscribe": "x", "startingOffsets": "earliest", "endingOffsets": "latest"}
    out = SimpleNamespace(write=_Options(), writeStream=_Options())
    records = SimpleNamespace(select=lambda *columns: out)
    kafka.publish(records, "b:9092")
    assert out.write.set == common
    assert kafka.publish_stream(records, "b:9092", "/c").set == common | {"checkpointLocation": "/c"}
