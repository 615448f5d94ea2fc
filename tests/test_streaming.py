"""Structured Streaming runs: equal to the batch jobs, and restartable without loss or repeats."""

from __future__ import annotations

import json

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from transitflow.plans import feeds, trips, vehicles, weather
from transitflow.sources.landed import LANDED_SCHEMA, stream_topic
from transitflow.streaming import jobs


def _split_input(spark, src: str, out_dir: str, parts: int = 3) -> None:
    """Copy a landed table into several files so a file stream sees several micro-batches."""
    df = spark.read.parquet(src)
    df.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts))).repartition(parts, "_part").drop("_part").write.parquet(out_dir)


def _stream(spark, path: str, per_trigger: int = 1):
    return spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", str(per_trigger)).parquet(path)


def test_vehicle_positions_stream_equals_batch_and_restarts(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/vehicle_feed.parquet")
    first, second = str(tmp_path / "in" / "a"), str(tmp_path / "in" / "b")
    raw.where("offset % 2 = 0").write.parquet(first)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    src = str(tmp_path / "in" / "*")
    jobs.feed_stream(_stream(spark, src), feeds.vehicle_positions, out, ckpt).awaitTermination()
    n_first = spark.read.parquet(out).count()
    raw.where("offset % 2 = 1").write.parquet(second)
    jobs.feed_stream(_stream(spark, src), feeds.vehicle_positions, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert n_first < got.count()
    assert_same(got.collect(), feeds.vehicle_positions(raw).collect())


def test_vehicle_state_upsert_equals_batch(spark, odd_dir, tmp_path):
    src = str(tmp_path / "in")
    _split_input(spark, f"{odd_dir}/vehicle_feed.parquet", src)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    jobs.vehicle_latest_state_stream(_stream(spark, src), state, ckpt).awaitTermination()
    want = vehicles.vehicle_latest_state(spark.read.parquet(f"{odd_dir}/vehicle_feed.parquet")).collect()
    assert_same(jobs.read_vehicle_state(spark, state).collect(), want)


def test_latest_rows_after_restart_late_and_repeated_rows(spark, tmp_path):
    schema, src, table = "k string, at long, v long", str(tmp_path / "in"), str(tmp_path / "table")
    big = 2**62 + 1

    def run(*rows):
        """Rows that a batch of these appends."""
        before = spark.read.parquet(table).count() if (tmp_path / "table").exists() else 0
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        jobs.latest_stream(stream, ["k"], ["at"], table, str(tmp_path / "checkpoint")).awaitTermination()
        return spark.read.parquet(table).count() - before

    assert run(("a", 1, 1), ("a", 3, big), ("a", 2, None), ("b", None, 7), (None, 5, 5)) == 3
    assert run(("a", 2, 9), ("a", 3, big), ("b", None, 7)) == 0
    assert run(("b", 0, None), ("c", 1, 1)) == 2
    got = jobs.read_latest(spark, table, ["k"], ["at"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 3, big), ("b", 0, None), (None, 5, 5), ("c", 1, 1)], key=str)


def test_trip_state_and_change_feed_equal_batch(spark, odd_dir, tmp_path):
    table = f"{odd_dir}/trip_update_feed.parquet"
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    jobs.trip_latest_predictions_stream(stream_topic(spark, odd_dir, "trip-updates"), state, ckpt).awaitTermination()
    got = jobs.read_trip_state(spark, state)
    assert_same(got.collect(), trips.trip_latest_predictions(spark.read.parquet(table)).collect())
    out, ckpt2 = str(tmp_path / "changes"), str(tmp_path / "ckpt2")
    # Two runs over the same records: the second one finds all of them landed again.
    src = tmp_path / "again"
    for copy in "ab":
        spark.read.parquet(table).coalesce(1).write.parquet(str(src / copy))
        jobs.run_to_table(jobs.trip_prediction_changes_stream(_stream(spark, str(src / "*"))), out, ckpt2).awaitTermination()
    assert_same(spark.read.parquet(out).collect(), trips.trip_prediction_changes(spark.read.parquet(table)).collect())


def test_station_state_equals_batch(spark, odd_dir, tmp_path):
    src = str(tmp_path / "in")
    _split_input(spark, f"{odd_dir}/weather_feed.parquet", src)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    jobs.station_latest_weather_stream(_stream(spark, src), state, ckpt).awaitTermination()
    want = weather.station_latest_weather(weather.observations(spark.read.parquet(f"{odd_dir}/weather_feed.parquet"))).collect()
    assert_same(jobs.read_station_state(spark, state).collect(), want)


def test_message_volume_equals_batch(spark, odd_dir, tmp_path):
    table = f"{odd_dir}/vehicle_feed.parquet"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_to_table(jobs.vehicle_message_volume_stream(stream_topic(spark, odd_dir, "mqtt-data")), out, ckpt).awaitTermination()
    batch = vehicles.vehicle_message_volume(vehicles.clean_positions(spark.read.parquet(table), extras=True))
    assert_same(jobs.window_counts(spark.read.parquet(out)).collect(), batch.collect())


def _vehicle_records(spark, rows: list[tuple[int, int, int]], offset: int):
    """Records made up for the test: (vehicle, event second, broker second)."""
    out = []
    for i, (vehicle, event, broker) in enumerate(rows):
        inner = json.dumps({"VP": {"oper": 1, "veh": vehicle, "tst": f"second {event}", "tsi": event}})
        out.append((offset + i, 0, "mqtt-data", None, bytearray(json.dumps({"topic": "t", "message": inner}).encode()), broker))
    df = spark.createDataFrame(out, "offset bigint, partition int, topic string, key binary, value binary, s bigint")
    return df.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")


def test_fast_clock_closes_no_window(spark, tmp_path):
    """One vehicle is two hours ahead; copies and on-time positions follow in later batches and after a restart."""
    t = 1_762_400_100
    batches = [
        [(7, t, t), (9, t + 7200, t)],
        [(7, t, t), (7, t + 10, t + 10), (8, t + 20, t + 30)],
        [(8, t + 320, t + 330), (7, t + 30, t + 400), (7, t + 40, t + 2000)],
    ]
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(batches):
        _vehicle_records(spark, rows, 10 * i).coalesce(1).write.parquet(str(src / str(i)))
        jobs.run_to_table(jobs.vehicle_message_volume_stream(_stream(spark, str(src / "*"))), out, ckpt).awaitTermination()
    got = jobs.window_counts(spark.read.parquet(out)).select(F.unix_seconds("window_start") - t, "positions", "vehicles").collect()
    assert sorted(map(tuple, got)) == [(0, 4, 2), (300, 1, 1), (7200, 1, 1)]
    batch = vehicles.vehicle_message_volume(vehicles.clean_positions(spark.read.parquet(str(src / "*")), extras=True))
    assert_same(jobs.window_counts(spark.read.parquet(out)).collect(), batch.collect())


@pytest.mark.parametrize("run, job", [
    (jobs.stream_weather_observations, feeds.weather_observations_job),
    (jobs.stream_trip_stop_times, feeds.trip_stop_times_job),
    (jobs.stream_service_alerts, feeds.service_alerts_job),
    (jobs.stream_combined_feed, feeds.combined_feed_job),
])
def test_feed_streams_equal_batch(spark, odd_dir, tmp_path, run, job):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):  # a second run finds nothing new
        run(spark, odd_dir, out, ckpt).awaitTermination()
    assert_same(spark.read.parquet(out).collect(), job(spark, odd_dir).collect())
