"""Structured Streaming runners for the feed jobs.

* :func:`append_stream` runs a stateless transform (any ``plans.feeds`` job)
  into an append-only Parquet table with an offset checkpoint, so a restart
  neither loses nor repeats rows.
* :func:`latest_stream` keeps the newest row of each key: Spark's state store
  knows how new the last one was, and only newer rows are appended to a table, of
  which :func:`read_latest` gives each key's newest.
* :func:`vehicle_message_volume_stream` counts positions and vehicles per
  operator in event-time windows, which broker time closes, dropping copies.
* :func:`trip_prediction_changes_stream` keeps the last emitted prediction per
  (trip, stop) as streaming state and appends only changes.

Sources are file streams over landed tables (:mod:`transitflow.sources.landed`)
or live topics (:mod:`transitflow.sources.kafka`); both give the same columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import StructType, TimestampType

from transitflow import schemas
from transitflow.functions.time import LAST_SECOND, epoch_instant, floor_epoch, lag_seconds, valid_epoch
from transitflow.plans import feeds
from transitflow.plans.trips import stop_elements
from transitflow.plans.vehicles import STATE_COLUMNS, landed_positions
from transitflow.shipping import by_value
from transitflow.sources.landed import stream_topic, stream_topics

def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_stream(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table at ``path`` with offsets recorded in ``checkpoint``."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def console_stream(stream: DataFrame, truncate: bool = False, interval: str | None = None) -> StreamingQuery:
    """Print every micro-batch in full (no cell truncation), for watching a feed while debugging."""
    writer = stream.writeStream.format("console").option("truncate", str(truncate).lower()).outputMode("append")
    return _trigger(writer, False, interval).start()


def feed_stream(
    records: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a stateless feed transform over a topic stream into an append-only table."""
    return append_stream(transform(records), path, checkpoint, available_now)


# ---------------------------------------------------------------- newest row of each key

# A key without news for so long loses its state. Its next row is then appended unseen, which changes no result.
FORGET_LATEST_MS = 7 * 24 * 3600 * 1000
# Such state needs the RocksDB store, and while it may expire, Spark would run batches without records for ever.
LATEST_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _newest(key: list[str], order: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leaves each key's newest row of every Arrow batch, so that a busy key sends few rows to its task."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows.take(pc.sort_indices(rows, [(name, "ascending") for name in order], null_placement="at_start"))
            places = rows.select(key).append_column("_at", pa.array(range(len(rows)), pa.int64()))
            yield from rows.take(places.group_by(key).aggregate([("_at", "max")])["_at_max"]).to_batches()

    return reduce


class KeepLatest(StatefulProcessor):
    """Emits a key's row when it is newer than all before it; the state holds only the order columns."""

    def __init__(self, order: StructType, forget_ms: int):
        self.order, self.forget_ms = order, forget_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", self.order, self.forget_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        # NULL is older than any value.
        place = lambda values: [(value is not None, value) for value in values]
        newest = max(rows, key=lambda row: place(row[name] for name in self.order.names))
        order = tuple(newest[name] for name in self.order.names)
        if not self.last.exists() or place(order) > place(self.last.get()):
            self.last.update(order)
            yield newest

    def close(self) -> None:
        pass


def latest_stream(
    rows: DataFrame, key: list[str], order: list[str], path: str, checkpoint: str, available_now: bool = True, forget_ms: int = FORGET_LATEST_MS
) -> StreamingQuery:
    """Append every row that is its key's newest so far, by the ``order`` columns, to a Parquet table at ``path``.

    The work of a batch follows its rows, not the number of keys. A row that comes
    late or is landed again appends nothing. :func:`read_latest` reads the table.
    """
    spark = rows.sparkSession
    # Python gets times as microseconds, which no time zone changes.
    instants = [field.name for field in rows.schema if isinstance(field.dataType, TimestampType)]
    rows = rows.withColumns({name: F.unix_micros(name) for name in instants})
    reduced = rows.mapInArrow(_newest(key, order), rows.schema)
    processor = KeepLatest(StructType([rows.schema[name] for name in order]), forget_ms)
    newer = reduced.groupBy(*key).transformWithState(processor, rows.schema, "Append", "ProcessingTime")
    newer = newer.withColumns({name: F.timestamp_micros(name) for name in instants})
    # A query keeps the settings that it starts with.
    before = {name: spark.conf.get(name, None) for name in LATEST_SETTINGS}
    try:
        for name, value in LATEST_SETTINGS.items():
            spark.conf.set(name, value)
        return append_stream(newer, path, checkpoint, available_now)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_latest(spark: SparkSession, path: str, key: list[str], order: list[str]) -> DataFrame:
    """Each key's newest row of a table that :func:`latest_stream` writes."""
    rows = spark.read.parquet(path)
    rest = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_newest")).select(*key, "_newest.*")


VEHICLE_KEY, VEHICLE_ORDER = ["operator", "vehicle_id"], ["timestamp_int", "timestamp", "broker_ts", "partition", "offset"]
TRIP_STOP_KEY, TRIP_STOP_ORDER = ["trip_id", "stop_id"], ["broker_ts", "partition", "offset", "stop_index"]
# Of an observation that was landed more than once, the first record counts.
STATION_KEY, STATION_ORDER = ["station_id"], ["observed_at", "before_us", "before_partition", "before_offset"]


def vehicle_latest_state_stream(records: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest position per vehicle of a vehicle topic stream (event time decides)."""
    rows = landed_positions(records, STATE_COLUMNS).where(
        F.col("operator").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("timestamp_int").isNotNull()
    )
    rows = rows.select(*VEHICLE_KEY, *STATE_COLUMNS, "broker_ts", "partition", "offset")
    return latest_stream(rows, VEHICLE_KEY, VEHICLE_ORDER, state_dir, checkpoint, available_now)


def read_vehicle_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest position per vehicle, in the 12 output columns."""
    return read_latest(spark, state_dir, VEHICLE_KEY, VEHICLE_ORDER).select(*VEHICLE_KEY, *STATE_COLUMNS)


def trip_latest_predictions_stream(records: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest prediction per (trip, stop) of a trip-update stream."""
    rows = stop_elements(records).select(
        "trip_id", "stop_id", "broker_ts", "partition", "offset", "stop_index",
        F.when(F.col("route_id") != "", F.col("route_id")).alias("route_id"),
        F.when(F.col("start_date") != "", F.col("start_date")).alias("start_date"),
        F.when(F.col("arrival_time") != 0, F.col("arrival_time")).alias("arrival_time"),
        F.when(F.col("departure_time") != 0, F.col("departure_time")).alias("departure_time"),
    )
    return latest_stream(rows, TRIP_STOP_KEY, TRIP_STOP_ORDER, state_dir, checkpoint, available_now)


def read_trip_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest prediction per (trip, stop), in its output columns."""
    state = read_latest(spark, state_dir, TRIP_STOP_KEY, TRIP_STOP_ORDER)
    return state.select(*TRIP_STOP_KEY, "route_id", "start_date", "arrival_time", "departure_time", F.col("broker_ts").alias("updated_at"))


def station_latest_weather_stream(records: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest observation per weather station; first sighting of an observation kept."""
    from transitflow.functions import json as J
    from transitflow.plans.feeds import weather_columns

    landed = records.select(F.col("timestamp").alias("broker_ts"), "partition", "offset", "value")
    staged = J.parsed_columns(landed, ["broker_ts", "partition", "offset"], [J.parse_json_bytes(F.col("value")).alias("_doc")])
    doc = F.col("_doc")
    rows = J.parsed_columns(
        staged,
        ["broker_ts", "partition", "offset"],
        [J.is_object(doc).alias("_obj"), J.typed(doc, "$.id", "int").alias("station_id"), J.typed(doc, "$.dt", "bigint").alias("_dt"),
         *weather_columns(doc)],
    ).where(F.col("_obj") & F.col("station_id").isNotNull() & F.col("_dt").isNotNull())
    rows = rows.select("station_id", epoch_instant("_dt").alias("observed_at"), "city_name", "temperature", "weather_main",
                       "wind_speed", F.col("broker_ts").alias("updated_at"), (-F.unix_micros("broker_ts")).alias("before_us"),
                       (-F.col("partition")).alias("before_partition"), (-F.col("offset")).alias("before_offset"))
    return latest_stream(rows, STATION_KEY, STATION_ORDER, state_dir, checkpoint, available_now)


def read_station_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest observation per station, in its output columns."""
    state = read_latest(spark, state_dir, STATION_KEY, STATION_ORDER)
    return state.select("station_id", "observed_at", "city_name", "temperature", "weather_main", "wind_speed", "updated_at")


# ---------------------------------------------------------------- event-time windows


VOLUME_SCHEMA = "start bigint, end bigint, operator int, positions bigint, vehicles bigint"


def _count_window(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a batch to the counts of one window and operator, and emits the new counts."""
    if state.hasTimedOut:
        state.remove()
        return
    operator, start, end, closes = key
    positions, vehicles = state.get if state.exists else (0, [])
    seen = set(vehicles)
    for batch in batches:
        positions += len(batch)
        seen.update(batch["vehicle_id"].tolist())
    state.update((positions, sorted(seen)))
    state.setTimeoutTimestamp(max(int(closes), state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"start": [start], "end": [end], "operator": [operator], "positions": [positions], "vehicles": [len(seen)]})


def vehicle_message_volume_stream(
    records: DataFrame, window_seconds: int = 300, lateness_seconds: int = 1800, disorder: str = "1 hour"
) -> DataFrame:
    """Streaming positions and active vehicles per operator in tumbling event-time windows.

    Each micro-batch appends the new counts of the windows that it adds to, so the
    last windows come out too; :func:`window_counts` reads the final ones. Broker
    time alone moves the watermark, so a vehicle whose clock is fast closes no
    window. Records that reach the broker more than ``lateness_seconds`` after
    their event time are dropped, as are copies of a position. Records may come up
    to ``disorder`` out of broker order; older ones count as landed again.
    """
    rows = landed_positions(records, ["timestamp_int"]).dropna(subset=["operator", "vehicle_id", "timestamp", "timestamp_int"])
    rows = rows.where(lag_seconds("broker_ts", "timestamp_int") <= lateness_seconds)
    rows = rows.withWatermark("broker_ts", disorder).dropDuplicatesWithinWatermark(["operator", "vehicle_id", "timestamp"])
    start = floor_epoch(valid_epoch("timestamp_int"), window_seconds)
    end = start + window_seconds
    # Positions at impossible times share a window without bounds, which never closes.
    closes = F.coalesce(end + lateness_seconds, F.lit(LAST_SECOND)) * 1000
    windows = rows.select("operator", start.alias("start"), end.alias("end"), closes.alias("closes"), "vehicle_id", "broker_ts")
    counts = windows.groupBy("operator", "start", "end", "closes").applyInPandasWithState(
        _count_window, VOLUME_SCHEMA, "positions bigint, vehicles array<int>", "append", GroupStateTimeout.EventTimeTimeout)
    return counts.select(epoch_instant("start").alias("window_start"), epoch_instant("end").alias("window_end"), "operator", "positions", "vehicles")


def window_counts(appended: DataFrame) -> DataFrame:
    """The final counts of each window and operator; counts only grow, so the greatest are the last."""
    return appended.groupBy("window_start", "window_end", "operator").agg(F.max("positions").alias("positions"), F.max("vehicles").alias("vehicles"))


# ---------------------------------------------------------------- stateful change feed

CHANGE_SCHEMA = "trip_id string, stop_id string, seq int, arrival_time bigint, departure_time bigint, seen_at timestamp"
CHANGE_STATE = "arrival_time bigint, departure_time bigint, seq int, place array<bigint>"
# A trip stop without news for a week of broker time is over, and its state is dropped.
FORGET_AFTER_MS = 7 * 24 * 3600 * 1000


def _emit_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    arr, dep, seq, last = state.get if state.exists else (None, None, 0, [])
    last = tuple(last)
    rows = pd.concat(list(batches)).sort_values(["broker_us", "partition", "offset", "stop_index"], kind="stable")
    out = []
    for r in rows.itertuples(index=False):
        place = (int(r.broker_us), int(r.partition), int(r.offset), int(r.stop_index))
        if place <= last:
            continue  # landed again
        last = place
        a = None if pd.isna(r.arrival_time) else int(r.arrival_time)
        d = None if pd.isna(r.departure_time) else int(r.departure_time)
        if seq == 0 or (a, d) != (arr, dep):
            seq += 1
            out.append((*key, seq, a, d, r.broker_ts))
            arr, dep = a, d
    state.update((arr, dep, seq, list(last)))
    state.setTimeoutTimestamp(max(last[0] // 1000, state.getCurrentWatermarkMs()) + FORGET_AFTER_MS)
    if out:
        frame = pd.DataFrame(out, columns=["trip_id", "stop_id", "seq", "arrival_time", "departure_time", "seen_at"])
        yield frame.astype({"arrival_time": "Int64", "departure_time": "Int64", "seq": "int32"})


def trip_prediction_changes_stream(records: DataFrame) -> DataFrame:
    """Streaming change feed per (trip, stop): appends the first prediction and every changed one.

    The last (arrival, departure) of each trip stop, its place in the topic and the
    count of changes live in Spark's state store. Predictions are taken in broker
    order (time, partition, offset, list position); one that is not after the last
    taken was landed again and is ignored, and so is one more than a day older than
    the newest.
    """
    rows = stop_elements(records).withWatermark("broker_ts", "1 day").select(
        "trip_id", "stop_id", "broker_ts", F.unix_micros("broker_ts").alias("broker_us"), "partition", "offset", "stop_index", "arrival_time", "departure_time"
    )
    return rows.groupBy("trip_id", "stop_id").applyInPandasWithState(
        _emit_changes, CHANGE_SCHEMA, CHANGE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def run_to_table(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a streaming result (windows, change feed) to a Parquet table until the input is drained."""
    return append_stream(stream, path, checkpoint, available_now=True)


def stream_vehicle_positions(spark: SparkSession, data_dir: str, path: str, checkpoint: str) -> StreamingQuery:
    """The landed vehicle topic, read as a stream from its first record, flattened into an append-only table."""
    return feed_stream(stream_topic(spark, data_dir, schemas.VEHICLE_TOPIC), feeds.vehicle_positions, path, checkpoint)


def stream_weather_observations(spark: SparkSession, data_dir: str, path: str, checkpoint: str) -> StreamingQuery:
    """The landed weather topic as a stream of observations into an append-only table."""
    return feed_stream(stream_topic(spark, data_dir, schemas.WEATHER_TOPIC), feeds.weather_observations, path, checkpoint)


def stream_trip_stop_times(spark: SparkSession, data_dir: str, path: str, checkpoint: str) -> StreamingQuery:
    """The landed trip-update topic as a stream of arrival and departure times into an append-only table."""
    return feed_stream(stream_topic(spark, data_dir, schemas.TRIP_TOPIC), feeds.trip_stop_times, path, checkpoint)


def stream_service_alerts(spark: SparkSession, data_dir: str, path: str, checkpoint: str) -> StreamingQuery:
    """The landed alert topic as a stream of alert rows into an append-only table."""
    return feed_stream(stream_topic(spark, data_dir, schemas.ALERT_TOPIC), feeds.service_alerts, path, checkpoint)


def stream_combined_feed(spark: SparkSession, data_dir: str, path: str, checkpoint: str) -> StreamingQuery:
    """The landed vehicle and weather topics as one stream of sparse rows into an append-only table."""
    topics = stream_topics(spark, data_dir, [schemas.WEATHER_TOPIC, schemas.VEHICLE_TOPIC])
    return feed_stream(topics, feeds.combined_feed, path, checkpoint)


by_value(__name__)
