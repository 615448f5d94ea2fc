"""Flatten landed topic records into typed tables.

These are the stateless feed jobs: each record of a topic gives zero or more
rows, read strictly by JSON kind (see :mod:`transitflow.functions.json`). They
shuffle nothing, so on a stream every micro-batch is one narrow stage per
topic partition, and on a table one narrow stage per file split.

Transforms take and return DataFrames and run unchanged on batch and streaming
input; ``*_job`` functions read the landed tables from a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions import json as J
from transitflow.functions.time import format_epoch
from transitflow.operators.unnest import cross_unnest, union_sparse, unnest
from transitflow.sources.landed import read_topic, read_topics

# ---------------------------------------------------------------- vehicle positions


def vehicle_message(value: Column) -> Column:
    """The ``VP`` object of an enveloped vehicle message, as a variant (single-expression form).

    ``value`` holds ``{"topic": ..., "message": "<JSON text>"}``; the message text
    is parsed a second time. NULL when any level is missing or malformed.
    """
    return message_vp(J.parse_json_bytes(value))


def message_vp(envelope: Column) -> Column:
    """The ``VP`` object inside a parsed envelope's ``message`` text."""
    return J.sub(J.parse_json_text(J.typed(envelope, "$.message", "string")), "$.VP")


def staged_vp(records: DataFrame, keep: list[str], envelope_topic: bool = False) -> DataFrame:
    """``keep`` columns plus ``_vp`` (and ``envelope_topic``), each JSON level parsed once per record."""
    env = J.parsed_columns(records, keep, [J.parse_json_bytes(F.col("value")).alias("_env")])
    cols = [message_vp(F.col("_env")).alias("_vp")]
    if envelope_topic:
        cols.append(J.typed(F.col("_env"), "$.topic", "string").alias("envelope_topic"))
    return J.parsed_columns(env, keep, cols)


def vehicle_columns(vp: Column, columns: list[str] = schemas.VEHICLE_COLUMNS) -> list[Column]:
    """The named position columns (by default the 21 of the table) read from a ``VP`` variant."""
    fields = [*schemas.VEHICLE_FIELDS, schemas.VEHICLE_STOP]
    return [J.typed(vp, f"$.{field}", dtype).alias(name) for field, name, dtype in fields if name in columns]


def vehicle_positions(
    records: DataFrame, keep: list[str] | None = None, envelope_topic: bool = False, columns: list[str] = schemas.VEHICLE_COLUMNS
) -> DataFrame:
    """One row of 21 typed columns per vehicle record; unusable records give an all-NULL row.

    ``keep`` names input columns carried through (for example broker timestamp,
    partition and offset); ``envelope_topic`` adds the MQTT topic of the envelope. Only the
    fields of ``columns`` are read from the messages.
    """
    keep = keep or []
    staged = staged_vp(records, keep, envelope_topic)
    return J.parsed_columns(staged, keep, ([F.col("envelope_topic")] if envelope_topic else []) + vehicle_columns(F.col("_vp"), columns))


def vehicle_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed vehicle record flattened into typed positions, copies included."""
    return vehicle_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC))


# ---------------------------------------------------------------- weather observations


def weather_columns(doc: Column) -> list[Column]:
    """The 15 typed observation columns read from a weather document variant."""
    return [J.typed(doc, path, dtype).alias(name) for path, name, dtype in schemas.WEATHER_FIELDS]


def weather_observations(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row of 15 typed columns per weather record; unusable records give an all-NULL row."""
    keep = keep or []
    staged = J.parsed_columns(records, keep, [J.parse_json_bytes(F.col("value")).alias("_doc")])
    return J.parsed_columns(staged, keep, weather_columns(F.col("_doc")))


def weather_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed weather document flattened into typed observations, repeats included."""
    return weather_observations(read_topic(spark, data_dir, schemas.WEATHER_TOPIC))


# ---------------------------------------------------------------- trip updates


def trip_update_fields(doc: Column) -> list[Column]:
    """Typed trip fields of a parsed trip-update document plus its stop list as ``array<struct>``.

    ``stop_time_updates`` is NULL when absent or not an array; each element
    becomes ``struct<stop_id string, arrival_time bigint, departure_time bigint>``.
    """
    stops = F.transform(
        J.as_array(doc, "$.stop_time_updates"),
        lambda e: F.struct(
            J.typed(e, "$.stop_id", "string").alias("stop_id"),
            J.typed(e, "$.arrival_time", "bigint").alias("arrival_time"),
            J.typed(e, "$.departure_time", "bigint").alias("departure_time"),
        ),
    )
    return [
        J.typed(doc, "$.trip_id", "string").alias("trip_id"),
        J.typed(doc, "$.route_id", "string").alias("route_id"),
        J.typed(doc, "$.start_time", "string").alias("start_time"),
        J.typed(doc, "$.start_date", "string").alias("start_date"),
        stops.alias("stop_time_updates"),
    ]


def parse_trip_updates(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per trip-update record with typed trip fields and its stop list."""
    keep = keep or []
    staged = J.parsed_columns(records, keep, [J.parse_json_bytes(F.col("value")).alias("_doc")])
    return J.parsed_columns(staged, keep, trip_update_fields(F.col("_doc")))


def trip_stop_elements(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per stop update of each record, with its 0-based position in the list."""
    keep = keep or []
    parsed = parse_trip_updates(records, keep)
    base = [*keep, "trip_id", "route_id", "start_time", "start_date"]
    return unnest(parsed, "stop_time_updates", base, position="stop_index").select(
        *base, "stop_index", "stop_id", "arrival_time", "departure_time"
    )


def trip_stop_times(records: DataFrame) -> DataFrame:
    """When each trip reaches and leaves each stop: seven text columns, NULL shown as ``N/A``.

    Records with no stop updates, or that are not JSON, give no row. Times are
    epoch seconds formatted as UTC ``yyyy-MM-dd HH:mm:ss``.
    """
    rows = trip_stop_elements(records)
    na = F.lit(schemas.MISSING)
    return rows.select(
        F.coalesce("trip_id", na).alias("Trip ID"),
        F.coalesce("route_id", na).alias("Route ID"),
        F.coalesce("start_time", na).alias("Start Time"),
        F.coalesce("start_date", na).alias("Start Date"),
        F.coalesce("stop_id", na).alias("Stop ID"),
        F.coalesce(format_epoch("arrival_time"), na).alias("Arrival Time"),
        F.coalesce(format_epoch("departure_time"), na).alias("Departure Time"),
    )


def trip_stop_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure times per trip and stop from every landed trip update."""
    return trip_stop_times(read_topic(spark, data_dir, schemas.TRIP_TOPIC))


# ---------------------------------------------------------------- service alerts


def alert_fields(doc: Column) -> list[Column]:
    """Typed fields of a parsed alert: period and entity lists as arrays of structs, and the two texts."""
    periods = F.transform(
        J.as_array(doc, "$.active_period"),
        lambda e: F.struct(J.typed(e, "$.start", "bigint").alias("start"), J.typed(e, "$.end", "bigint").alias("end")),
    )
    entities = F.transform(
        J.as_array(doc, "$.informed_entity"),
        lambda e: F.struct(
            J.typed(e, "$.agency_id", "string").alias("agency_id"),
            J.typed(e, "$.route_id", "string").alias("route_id"),
            J.typed(e, "$.stop_id", "string").alias("stop_id"),
        ),
    )
    return [
        periods.alias("active_period"),
        entities.alias("informed_entity"),
        J.typed(doc, "$.header_text", "string").alias("header_text"),
        J.typed(doc, "$.description_text", "string").alias("description_text"),
        J.is_object(doc).alias("is_object"),
    ]


def parse_alerts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per alert record with typed lists and texts; ``is_object`` tells JSON objects apart."""
    keep = keep or []
    staged = J.parsed_columns(records, keep, [J.parse_json_bytes(F.col("value")).alias("_doc")])
    return J.parsed_columns(staged, keep, alert_fields(F.col("_doc")))


def alert_rows(parsed: DataFrame) -> DataFrame:
    """Flat alert rows: one per (period, entity) pair of each parsed alert, labels for NULL texts."""
    pairs = cross_unnest(parsed, "active_period", "informed_entity", ["header_text", "description_text"])
    na = F.lit(schemas.MISSING)
    return pairs.select(
        format_epoch("active_period.start").alias("active_start"),
        format_epoch("active_period.end").alias("active_end"),
        F.coalesce("informed_entity.agency_id", na).alias("agency_id"),
        F.coalesce("informed_entity.route_id", na).alias("route_id"),
        F.coalesce("informed_entity.stop_id", na).alias("stop_id"),
        F.coalesce("header_text", F.lit(schemas.NO_HEADER)).alias("header_text"),
        F.coalesce("description_text", F.lit(schemas.NO_DESCRIPTION)).alias("description_text"),
    )


def service_alerts(records: DataFrame) -> DataFrame:
    """What each alert affects in each of its active periods: m periods x n entities rows per record."""
    return alert_rows(parse_alerts(records))


def service_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat period-by-entity rows of every landed service alert."""
    return service_alerts(read_topic(spark, data_dir, schemas.ALERT_TOPIC))


# ---------------------------------------------------------------- combined feed


def combined_feed(records: DataFrame) -> DataFrame:
    """Weather and vehicle rows of one two-topic stream as one sparse 33-column table.

    Records are routed by their ``topic`` column before any parsing: a single
    projection parses each record with its own topic's reader, so a live stream
    is read once per micro-batch (no self-union of the source). Other topics
    give no row. ``timestamp`` is text: the weather epoch as digits, or the
    vehicle's ISO text.
    """
    is_weather = F.col("topic") == F.lit(schemas.WEATHER_TOPIC)
    is_vehicle = F.col("topic") == F.lit(schemas.VEHICLE_TOPIC)
    routed = records.where(is_weather | is_vehicle).select(is_weather.alias("_w"), "value")
    parsed = J.parsed_columns(routed, ["_w"], [J.parse_json_bytes(F.col("value")).alias("_doc")])
    staged = J.parsed_columns(parsed, ["_w", "_doc"], [F.when(~F.col("_w"), message_vp(F.col("_doc"))).alias("_vp")])
    w_cols = {name: J.typed(F.col("_doc"), path, dtype) for path, name, dtype in schemas.WEATHER_FIELDS}
    v_cols = {name: J.typed(F.col("_vp"), f"$.{field}", dtype) for field, name, dtype in schemas.VEHICLE_FIELDS}
    w_cols["timestamp"] = w_cols["timestamp"].cast("string")
    out = []
    for name in schemas.COMBINED_COLUMNS:
        w, v = w_cols.get(name), v_cols.get(name)
        if w is not None and v is not None:
            out.append(F.when(F.col("_w"), w).otherwise(v).alias(name))
        elif w is not None:
            out.append(F.when(F.col("_w"), w).alias(name))
        else:
            out.append(F.when(~F.col("_w"), v).alias(name))
    return staged.select(*out)


def merge_weather_and_vehicles(weather_rows: DataFrame, vehicle_rows: DataFrame) -> DataFrame:
    """The sparse 33-column table from already flattened weather and vehicle rows (separate streams).

    Use :func:`combined_feed` when both topics arrive in one stream; this form
    takes the outputs of :func:`weather_observations` and :func:`vehicle_positions`.
    """
    weather_text = weather_rows.withColumn("timestamp", F.col("timestamp").cast("string"))
    return union_sparse([weather_text, vehicle_rows]).select(*schemas.COMBINED_COLUMNS)


def combined_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and vehicle topics read as one subscription and merged into the sparse table."""
    return combined_feed(read_topics(spark, data_dir, [schemas.WEATHER_TOPIC, schemas.VEHICLE_TOPIC]))
