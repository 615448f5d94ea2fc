"""Jobs that run a landed topic as a stream: append-only feed tables, replays of limited batches, and live delay predictions.

Each job reads its topics with :func:`transitflow.sources.replay.replay_topic`, so
it can be stopped at any record. A restart goes on where its checkpoint says, and
neither loses nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitflow import schemas
from transitflow.plans import feeds, models, quality
from transitflow.plans.vehicles import POSITION, landed_positions
from transitflow.plans.weather import observations, vehicle_weather_asof
from transitflow.session import scratch_dir, stored
from transitflow.sources.landed import read_topic
from transitflow.sources.replay import positions, replay_partitions, replay_topic

LANDED_PLACE = ["broker_ts", "partition", "offset"]
REPLAYED = "partition int, offset bigint, timestamp timestamp, value binary, batch decimal(38,0)"
# Partitions of a topic that are replayed at the same time.
SIDE_BY_SIDE = 8


def drained(*queries: StreamingQuery) -> None:
    """Waits until streams have taken all records there are, then stops them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def part_way(spark: SparkSession, data_dir: str, topic: str, share: float) -> dict[int, int]:
    """The position of each partition after a share of its offsets."""
    return {p: first + int((last - first) * share) for p, (first, last) in positions(read_topic(spark, data_dir, topic)).items()}


def append_feed(
    spark: SparkSession, data_dir: str, topics: list[str], transform: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
    share: float = 1.0, limit: int | None = None,
) -> None:
    """Appends the rows that ``transform`` makes of landed topics to the table at ``path``, up to a share of each partition.

    Called again with the same checkpoint, it goes on from there. Records that
    landed more than once, or were sent again, give rows each time.
    """
    streams = [replay_topic(spark, data_dir, t, end=part_way(spark, data_dir, t, share), limit=limit, copies=True).drop("batch") for t in topics]
    records = streams[0]
    for other in streams[1:]:
        records = records.union(other)
    writer = transform(records).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    drained(writer.start())


def table(spark: SparkSession, path: str, schema) -> DataFrame:
    """An appended table; empty if nothing was written yet."""
    return spark.read.schema(schema).parquet(path)


def vehicle_positions_stream(spark: SparkSession, data_dir: str, path: str, stops: tuple[float, ...] = (0.5, 1.0), limit: int | None = None) -> DataFrame:
    """The vehicle feed streamed into a table of typed positions, stopping after each of ``stops``, shares of the feed."""
    for share in stops:
        append_feed(spark, data_dir, [schemas.VEHICLE_TOPIC], feeds.vehicle_positions, f"{path}/table", f"{path}/checkpoint", share, limit)
    return table(spark, f"{path}/table", feeds.vehicle_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC)).schema)


FEED_TABLES = {
    "weather_observations": ([schemas.WEATHER_TOPIC], feeds.weather_observations),
    "trip_stop_times": ([schemas.TRIP_TOPIC], feeds.trip_stop_times),
    "service_alerts": ([schemas.ALERT_TOPIC], feeds.service_alerts),
    "combined_feed": ([schemas.WEATHER_TOPIC, schemas.VEHICLE_TOPIC], feeds.combined_feed),
}


def live_feed_tables(spark: SparkSession, data_dir: str, path: str, stops: tuple[float, ...] = (0.5, 1.0), limit: int | None = None) -> DataFrame:
    """The weather, trip, alert and combined feeds streamed into four tables below ``path``: rows landed for each, and rows it holds."""
    out = None
    for name, (topics, transform) in FEED_TABLES.items():
        for share in stops:
            append_feed(spark, data_dir, topics, transform, f"{path}/{name}", f"{path}/checkpoints/{name}", share, limit)
        landed = read_topic(spark, data_dir, topics[0])
        schema = transform(landed).schema
        for topic in topics[1:]:
            landed = landed.unionByName(read_topic(spark, data_dir, topic))
        counts = landed.agg(F.count("*").alias("landed_rows")).select(
            F.lit(name).alias("table_name"), "landed_rows", table(spark, f"{path}/{name}", schema).agg(F.count("*")).scalar().alias("table_rows"))
        out = counts if out is None else out.union(counts)
    return out


def replay_trip_updates(spark: SparkSession, data_dir: str, path: str, start: dict[int, int] | None = None, limit: int = 1000, end: dict[int, int] | None = None) -> DataFrame:
    """The trip-update topic from given offsets on, appended record by record in batches of at most ``limit``: what each partition got.

    The partitions are replayed side by side, each in its own order and into its own
    folder of the table. Called again on the same ``path``, it appends only records that are new.
    """
    # Numbers a batch by its partition and first position, so that no two share a number.
    number = (F.col("partition") * F.lit(Decimal(10**19)) + F.col("batch")).cast("decimal(38,0)")
    streams = {
        f"partition={p}": records.select("partition", "offset", "timestamp", "value", number.alias("batch"))
        for p, records in replay_partitions(spark, data_dir, schemas.TRIP_TOPIC, start, end, limit).items()
    }
    names = list(streams)
    for i in range(0, len(names), SIDE_BY_SIDE):
        drained(*[
            streams[name].coalesce(1).writeStream.format("parquet").option("path", f"{path}/table/{name}").option("checkpointLocation", f"{path}/checkpoint/{name}").start()
            for name in names[i : i + SIDE_BY_SIDE]
        ])
    appended = spark.createDataFrame([], REPLAYED)
    for name in names:
        appended = appended.unionByName(table(spark, f"{path}/table/{name}", REPLAYED))
    largest = appended.groupBy("batch").agg(F.count("*").alias("n")).agg(F.max("n")).scalar()
    return appended.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records")).withColumn("largest_batch", largest)


def check_stream(records: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Parts a stream of landed records into a table of valid ones and one of unusable ones; see :func:`transitflow.plans.quality.write_checked`."""
    return records.writeStream.foreachBatch(lambda batch, number: quality.write_checked(batch, path, number)).option("checkpointLocation", checkpoint).start()


def first_landed(rows: DataFrame) -> DataFrame:
    """One row for each position of a vehicle: that of the record which landed first."""
    rest = [c for c in rows.columns if c not in POSITION]
    return rows.groupBy(*POSITION).agg(F.min_by(F.struct(*rest), F.struct(*LANDED_PLACE)).alias("_k")).select(*POSITION, "_k.*")


def score_vehicles(records: DataFrame, weather: Callable[[], DataFrame], model: PipelineModel | None, path: str, checkpoint: str) -> StreamingQuery:
    """Scores a stream of vehicle records with a fitted delay model, each with the weather known when its batch comes.

    ``weather`` reads the weather records landed so far. A batch writes its own
    folder below ``path``, so one that is tried again leaves no copies.
    :func:`delay_forecasts` reads the result. Without a model the forecast is the current delay.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        # Stored, since the weather and the model each need the rows, and a batch is read anew for each use.
        rows = stored(first_landed(landed_positions(batch, [*models.MODEL_INPUTS, "route_id"]).dropna(subset=POSITION)), "batch-positions")
        known = vehicle_weather_asof(rows, observations(weather())).select(*POSITION, *models.WEATHER_INPUTS)
        ready = models.features(rows.join(known, POSITION, "left"))
        scored = model.transform(ready) if model else ready.withColumn("prediction", F.lit(0.0))
        scored = scored.select(*POSITION, *LANDED_PLACE, "timestamp_int", "route_id", "delay", (F.col("delay") + F.col("prediction")).alias("predicted_delay"))
        scored.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return records.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).start()


FORECASTS = ("operator int, vehicle_id int, timestamp string, broker_ts timestamp, partition int, offset bigint, timestamp_int bigint, route_id string, "
             "delay int, predicted_delay double")


def delay_forecasts(spark: SparkSession, path: str, since: int = models.SPLIT_EPOCH) -> DataFrame:
    """The forecasts of :func:`score_vehicles` for positions from ``since`` on, one for each position, however often it was sent."""
    rows = first_landed(spark.read.schema(FORECASTS).parquet(path)).where(F.col("timestamp_int") >= since)
    return rows.dropna(subset=["delay", "route_id"]).select(*POSITION, "delay", "predicted_delay")


def live_delay_prediction(spark: SparkSession, data_dir: str, path: str, stops: tuple[float, ...] = (0.5, 1.0)) -> DataFrame:
    """Every vehicle's delay five minutes ahead, streamed through the delay model last saved for these tables.

    If none was saved yet, it is fitted first, on the days before the forecasts.
    """
    name = models.delay_model_name(spark, data_dir)
    if models.last_saved(spark, name) is None:
        models.delay_prediction_job(spark, data_dir)
    saved = models.last_saved(spark, name)
    model = PipelineModel.load(saved) if saved else None
    for share in stops:
        records = replay_topic(spark, data_dir, schemas.VEHICLE_TOPIC, end=part_way(spark, data_dir, schemas.VEHICLE_TOPIC, share))
        drained(score_vehicles(records, lambda: read_topic(spark, data_dir, schemas.WEATHER_TOPIC), model, f"{path}/forecasts", f"{path}/checkpoint"))
    return delay_forecasts(spark, f"{path}/forecasts")


# ---------------------------------------------------------------- jobs over a table folder


def vehicle_positions_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle feed as a stream, stopped half-way and resumed."""
    return vehicle_positions_stream(spark, data_dir, scratch_dir(spark, "vehicle-stream"))


def live_feed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four feeds as streams, stopped half-way and resumed, and what their tables hold."""
    return live_feed_tables(spark, data_dir, scratch_dir(spark, "feed-tables"))


def trip_update_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip-update topic replayed in batches of at most 1000 records."""
    return replay_trip_updates(spark, data_dir, scratch_dir(spark, "trip-replay"))


def live_delay_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live forecasts of every vehicle's delay, from the first day after the model's training days on."""
    return live_delay_prediction(spark, data_dir, scratch_dir(spark, "delay-forecasts"))
