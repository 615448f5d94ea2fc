"""Turn raw captures into topic records, and straight into typed tables.

The producers of a live deployment poll HTTP feeds and bridge MQTT messages
one at a time. Here the same work runs as Spark jobs over capture tables
(``mqtt_captures``, ``gtfs_snapshots``, ``weather_responses``): filter the
usable fetches, decode, reshape, and serialise ``(topic, value)`` records that
:func:`transitflow.sources.kafka.publish` can write to a topic. The
``*_positions`` / ``*_observations`` / ``snapshot_*`` jobs go from captures to
typed rows directly, with the same results as publishing and then flattening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions import json as J
from transitflow.functions.text import topic_matches, utf8_text
from transitflow.functions.time import epoch_instant, instant_hour
from transitflow.plans.feeds import alert_rows, vehicle_columns, weather_columns
from transitflow.sources.gtfs import decode_snapshots
from transitflow.sources.landed import read_table

TRIP_FEED = "trip-updates"
ALERT_FEED = "service-alerts"


def _feed_name(url: Column) -> Column:
    """Last path segment of a fetch url (query string and trailing slash ignored)."""
    path = F.regexp_replace(F.split(url, r"\?", 2).getItem(0), "/+$", "")
    return F.element_at(F.split(path, "/"), -1)


def _gtfs_candidates(snapshots: DataFrame, feed: str | None) -> DataFrame:
    """Fetches worth decoding: status below 400, non-empty body, and the url of ``feed`` when given."""
    cond = (F.col("status") < 400) & F.col("body").isNotNull() & (F.length("body") > 0)
    if feed:
        cond = cond & F.col("url").endswith("/" + feed)
    return snapshots.where(cond)


def decoded_entities(snapshots: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per entity of every fully decoded usable snapshot, with its 0-based index."""
    decoded = decode_snapshots(_gtfs_candidates(snapshots, feed)).where("ok")
    return decoded.select(
        "fetch_id", "url", "feed_timestamp", F.posexplode("entities").alias("entity_index", "e")
    )


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def trip_update_struct(e: Column) -> Column:
    """The trip-updates record of a decoded entity: absent strings as "", absent times as 0."""
    stops = F.transform(
        F.coalesce(e["stop_time_updates"], F.array()),
        lambda s: F.struct(
            _blank(s["stop_id"]).alias("stop_id"),
            _zero(s["arrival_time"]).alias("arrival_time"),
            _zero(s["departure_time"]).alias("departure_time"),
        ),
    )
    trip = e["trip"]
    return F.struct(
        _blank(trip["trip_id"]).alias("trip_id"),
        _blank(trip["route_id"]).alias("route_id"),
        _blank(trip["start_time"]).alias("start_time"),
        _blank(trip["start_date"]).alias("start_date"),
        stops.alias("stop_time_updates"),
    )


def alert_struct(e: Column) -> Column:
    """The service-alerts record of a decoded entity: absent strings, texts as "", times as 0."""
    periods = F.transform(
        F.coalesce(e["active_period"], F.array()),
        lambda p: F.struct(_zero(p["start"]).alias("start"), _zero(p["end"]).alias("end")),
    )
    entities = F.transform(
        F.coalesce(e["informed_entity"], F.array()),
        lambda x: F.struct(
            _blank(x["agency_id"]).alias("agency_id"),
            _blank(x["route_id"]).alias("route_id"),
            _blank(x["stop_id"]).alias("stop_id"),
        ),
    )
    return F.struct(
        periods.alias("active_period"),
        entities.alias("informed_entity"),
        _blank(e["header_text"]).alias("header_text"),
        _blank(e["description_text"]).alias("description_text"),
    )


def trip_update_records(snapshots: DataFrame) -> DataFrame:
    """``(topic, value)`` trip-updates messages: one per trip-update entity of each usable fetch."""
    ents = decoded_entities(snapshots, TRIP_FEED).where(F.col("e.has_trip_update"))
    return ents.select(F.lit(schemas.TRIP_TOPIC).alias("topic"), J.to_json_text(trip_update_struct(F.col("e"))).alias("value"))


def service_alert_records(snapshots: DataFrame) -> DataFrame:
    """``(topic, value)`` service-alerts messages: one per alert entity of each usable fetch."""
    ents = decoded_entities(snapshots, ALERT_FEED).where(F.col("e.has_alert"))
    return ents.select(F.lit(schemas.ALERT_TOPIC).alias("topic"), J.to_json_text(alert_struct(F.col("e"))).alias("value"))


def snapshot_service_alerts(snapshots: DataFrame) -> DataFrame:
    """Flat alert period-by-entity rows straight from alert snapshots (no JSON round trip)."""
    ents = decoded_entities(snapshots, ALERT_FEED).where(F.col("e.has_alert"))
    return alert_rows(ents.select(alert_struct(F.col("e")).alias("a")).select("a.*"))


def gtfs_feed_entities(snapshots: DataFrame) -> DataFrame:
    """Every entity of every usable snapshot, with its feed, header time, id and kind."""
    ents = decoded_entities(snapshots)
    e = F.col("e")
    kind = (
        F.when(e["has_trip_update"], "trip_update")
        .when(e["has_alert"], "alert")
        .when(e["has_vehicle"], "vehicle")
        .otherwise("other")
    )
    return ents.select(
        "fetch_id",
        F.col("entity_index").cast("int").alias("entity_index"),
        _feed_name(F.col("url")).alias("feed"),
        epoch_instant("feed_timestamp").alias("feed_timestamp"),
        _blank(e["id"]).alias("entity_id"),
        kind.alias("kind"),
    )


# ---------------------------------------------------------------- MQTT captures


def _kept_captures(captures: DataFrame) -> DataFrame:
    matching = captures.where(topic_matches(F.col("topic")))
    return J.parsed_columns(matching, matching.columns, [utf8_text(F.col("payload")).alias("_text")]).where(F.col("_text").isNotNull())


def vehicle_envelopes(captures: DataFrame) -> DataFrame:
    """``(topic, value)`` mqtt-data envelopes of captures on the subscription with UTF-8 payloads."""
    kept = _kept_captures(captures)
    envelope = F.struct(F.col("topic").alias("topic"), F.col("_text").alias("message"))
    return kept.select(F.lit(schemas.VEHICLE_TOPIC).alias("topic"), J.to_json_text(envelope).alias("value"))


def capture_vehicle_positions(captures: DataFrame) -> DataFrame:
    """Typed positions straight from captures: the payload text is the inner message."""
    kept = _kept_captures(captures)
    staged = kept.select(J.sub(J.parse_json_text(F.col("_text")), "$.VP").alias("_vp"))
    return J.parsed_columns(staged, [], vehicle_columns(F.col("_vp")))


# ---------------------------------------------------------------- weather responses


def truthy_json(doc: Column) -> Column:
    """True when a parsed JSON value is truthy: not null, false, 0, "", [] or {}."""
    text = F.to_json(doc)
    k = J.kind(doc)
    numeric = (k == F.lit("BIGINT")) | (k == F.lit("DOUBLE")) | k.startswith("DECIMAL")
    zero = numeric & (F.try_variant_get(doc, "$", "double") == F.lit(0.0))
    falsy = text.isin("null", "false", '""', "[]", "{}") | zero
    return doc.isNotNull() & ~falsy


def _kept_responses(responses: DataFrame) -> DataFrame:
    ok = responses.where(F.col("status") == 200)
    staged = J.parsed_columns(ok, ok.columns, [J.parse_json_bytes(F.col("body")).alias("_doc")])
    return J.parsed_columns(staged, staged.columns, [truthy_json(F.col("_doc")).alias("_truthy")]).where("_truthy")


def weather_records(responses: DataFrame) -> DataFrame:
    """``(topic, value)`` weather-data messages: usable response bodies, content unchanged."""
    kept = _kept_responses(responses)
    return kept.select(F.lit(schemas.WEATHER_TOPIC).alias("topic"), F.col("body").cast("string").alias("value"))


def response_weather_observations(responses: DataFrame) -> DataFrame:
    """Typed weather observations straight from usable responses."""
    return J.parsed_columns(_kept_responses(responses), [], weather_columns(F.col("_doc")))


# ---------------------------------------------------------------- fetch health


def fetch_health_hourly(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Per source and UTC hour: fetches, usable fetches, and 4xx / 5xx failures."""
    decodable = (F.col("status") < 400) & F.col("body").isNotNull() & (F.length("body") > 0)
    gtfs = snapshots.select("fetch_id", "fetched_at", "url", "status", F.when(decodable, F.col("body")).alias("body"))
    decoded = decode_snapshots(gtfs)
    feed = _feed_name(F.col("url"))
    gtfs_rows = decoded.select(
        feed.alias("source"),
        "fetched_at",
        "status",
        (F.col("ok") & feed.isin(TRIP_FEED, ALERT_FEED) & (F.col("status") < 400)).alias("usable"),
    )
    weather_docs = J.parsed_columns(
        responses.select("fetched_at", "status", "body"), ["fetched_at", "status"], [J.parse_json_bytes(F.col("body")).alias("_doc")]
    )
    weather_rows = weather_docs.select(
        F.lit("weather").alias("source"),
        "fetched_at",
        "status",
        ((F.col("status") == 200) & truthy_json(F.col("_doc"))).alias("usable"),
    )
    rows = gtfs_rows.unionByName(weather_rows)
    return rows.groupBy("source", instant_hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.coalesce("usable", F.lit(False))).alias("usable"),
        F.count_if(F.col("status").between(400, 499)).alias("status_4xx"),
        F.count_if(F.col("status").between(500, 599)).alias("status_5xx"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def trip_update_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip-updates messages from the fetched trip-update snapshots."""
    return trip_update_records(read_table(spark, data_dir, schemas.GTFS_SNAPSHOTS))


def service_alert_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """service-alerts messages from the fetched alert snapshots."""
    return service_alert_records(read_table(spark, data_dir, schemas.GTFS_SNAPSHOTS))


def snapshot_service_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat alert rows straight from the fetched alert snapshots."""
    return snapshot_service_alerts(read_table(spark, data_dir, schemas.GTFS_SNAPSHOTS))


def gtfs_feed_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity inventory of every usable GTFS-Realtime snapshot."""
    return gtfs_feed_entities(read_table(spark, data_dir, schemas.GTFS_SNAPSHOTS))


def vehicle_envelopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """mqtt-data envelopes from the MQTT capture log."""
    return vehicle_envelopes(read_table(spark, data_dir, schemas.MQTT_CAPTURES))


def capture_vehicle_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positions straight from the MQTT capture log."""
    return capture_vehicle_positions(read_table(spark, data_dir, schemas.MQTT_CAPTURES))


def weather_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """weather-data messages from the captured weather API responses."""
    return weather_records(read_table(spark, data_dir, schemas.WEATHER_RESPONSES))


def response_weather_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather observations straight from the captured weather API responses."""
    return response_weather_observations(read_table(spark, data_dir, schemas.WEATHER_RESPONSES))


def fetch_health_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fetch health of the GTFS-Realtime and weather sources."""
    return fetch_health_hourly(
        read_table(spark, data_dir, schemas.GTFS_SNAPSHOTS), read_table(spark, data_dir, schemas.WEATHER_RESPONSES)
    )
