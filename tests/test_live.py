"""Streams over landed topics: stopped at any record, restarted, limited, and scored with a saved model."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import bag
from transitflow import schemas
from transitflow.plans import feeds, vehicles
from transitflow.sources.landed import read_topic
from transitflow.sources.replay import TopicReader, in_order, positions, replay_topic
from transitflow.streaming import live


@pytest.mark.parametrize("stops, limit", [((1.0,), None), ((0.1, 0.1, 0.7, 1.0, 1.0), 400)])
def test_positions_table_equals_batch_wherever_the_stream_stops(spark, odd_dir, tmp_path, stops, limit):
    found = live.vehicle_positions_stream(spark, odd_dir, str(tmp_path), stops, limit)
    want = feeds.vehicle_positions_job(spark, odd_dir)
    assert found.schema.simpleString() == want.schema.simpleString()
    assert bag(found.collect()) == bag(want.collect())


def test_feed_tables_hold_the_batch_rows(spark, odd_dir, tmp_path):
    rows = {r.table_name: r for r in live.live_feed_tables(spark, odd_dir, str(tmp_path), (0.4, 1.0)).collect()}
    for name, job in {"weather_observations": feeds.weather_observations_job, "trip_stop_times": feeds.trip_stop_times_job,
                      "service_alerts": feeds.service_alerts_job, "combined_feed": feeds.combined_feed_job}.items():
        want = job(spark, odd_dir)
        assert bag(spark.read.parquet(f"{tmp_path}/{name}").select(want.columns).collect()) == bag(want.collect())
        assert rows[name].table_rows == want.count()
    assert rows["combined_feed"].landed_rows == sum(read_topic(spark, odd_dir, t).count() for t in (schemas.WEATHER_TOPIC, schemas.VEHICLE_TOPIC))


def test_replay_appends_each_record_once_in_small_batches(spark, odd_dir, tmp_path):
    feed = read_topic(spark, odd_dir, schemas.TRIP_TOPIC)
    known = positions(feed)
    start = {p: first + 5 for p, (first, _) in known.items()}
    part = {p: (first + last) // 2 for p, (first, last) in known.items()}
    live.replay_trip_updates(spark, odd_dir, str(tmp_path), start, 40, part)
    live.replay_trip_updates(spark, odd_dir, str(tmp_path), start, 40)
    report = live.replay_trip_updates(spark, odd_dir, str(tmp_path), start, 40).collect()

    names = ["partition", "offset", "timestamp", "value"]
    appended = spark.read.parquet(f"{tmp_path}/table")
    want = feed.where("offset >= 5").dropDuplicates(["partition", "offset"]).select(names)
    assert {p: first for p, (first, _) in known.items()} == dict.fromkeys(known, 0)
    assert bag(appended.select(names).collect()) == bag(want.collect())
    batches = appended.groupBy("batch").agg(F.count("*").alias("n")).collect()
    assert len(batches) > 3 and max(b.n for b in batches) <= 40 and {r.largest_batch for r in report} == {max(b.n for b in batches)}
    assert sum(r.records for r in report) == want.count()
    order = appended.groupBy("partition", "batch").agg(F.min("offset").alias("a"), F.max("offset").alias("b")).orderBy("partition", "batch").collect()
    assert all(x.b < y.a for x, y in zip(order, order[1:]) if x.partition == y.partition)


def test_limited_batches_count_records_over_any_gap(tmp_path):
    held = {0: [*range(50), 7, 7, *range(10**12, 10**12 + 50)], 1: [10, 11, 900], 2: []}
    rows = [(p, offset) for p, offsets in held.items() for offset in offsets]
    random.Random(2).shuffle(rows)
    pq.write_table(pa.table({"partition": pa.array([r[0] for r in rows], pa.int32()), "offset": pa.array([r[1] for r in rows], pa.int64())}), tmp_path / "f", row_group_size=20)
    options = {"path": json.dumps([str(tmp_path / "f")]), "start": '{"0": 0, "1": 10, "2": 4}', "end": json.dumps({"0": 10**12 + 50, "1": 901, "2": 4}), "limit": "30"}
    reader = TopicReader(options)
    at, batches = reader.initialOffset(), []
    while (end := reader.latestOffset()) != at:
        batches.append({r for r in rows if at[str(r[0])] <= r[1] < end[str(r[0])]})
        assert len(reader.partitions(at, end)) <= 2
        at = end
    assert max(map(len, batches)) <= 30 and len(batches) < 12
    assert sum(map(len, batches)) == len(set(rows)) == len(set().union(*batches))
    restarted = TopicReader(options)
    restarted.partitions(at, at)
    assert restarted.latestOffset() == at


def test_limited_batches_read_little_more_than_their_records(spark, tmp_path):
    # Made-up records, the last of a year that a stored timestamp of nanoseconds can't hold.
    spark.range(20_000).selectExpr(
        "id AS offset", "CAST(id % 2 AS int) AS partition", "'t' AS topic", "CAST(NULL AS binary) AS key",
        "CAST(concat_ws('', transform(sequence(1, 20), i -> sha2(concat(id, '-', i), 256))) AS binary) AS value",
        "IF(id = 19999, TIMESTAMP'5000-01-01', timestamp_seconds(id)) AS timestamp").coalesce(1).write.parquet(f"{tmp_path}/landed")
    landed = spark.read.parquet(f"{tmp_path}/landed")
    reader = TopicReader({"path": json.dumps(in_order(landed).inputFiles()), "start": '{"1": 1}', "end": '{"1": 20000}', "limit": "100"})
    at, read, rows = reader.initialOffset(), [], []
    for _ in range(3):
        end = reader.latestOffset()
        for part in reader.partitions(at, end):
            read.append(sum(g[4] for g in reader._row_groups() if g[:2] in part.row_groups))
            rows += [row for batch in reader.read(part) for row in batch.to_pylist()]
        at = end
    assert [r["offset"] for r in rows] == [*range(1, 600, 2)] and max(read) < 5_000
    last = [r for part in reader.partitions({"1": 19_999}, {"1": 20_000}) for batch in reader.read(part) for r in batch.to_pylist()]
    assert [r["timestamp"].year for r in last] == [5000]


def test_scoring_reads_each_record_once(spark, small_dir, tmp_path):
    records = replay_topic(spark, small_dir, schemas.VEHICLE_TOPIC)
    query = live.score_vehicles(records, lambda: read_topic(spark, small_dir, schemas.WEATHER_TOPIC), None, f"{tmp_path}/scores", f"{tmp_path}/checkpoint")
    live.drained(query)
    distinct = read_topic(spark, small_dir, schemas.VEHICLE_TOPIC).select("partition", "offset").distinct().count()
    assert sum(p.numInputRows for p in query.recentProgress) == distinct
