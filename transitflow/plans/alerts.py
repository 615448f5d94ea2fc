"""Service-alert analyses: distinct alert contents, what they affect, when and where.

Alerts carry no id and every poll republishes them, so the jobs first reduce
the feed to distinct contents (:func:`unique_alerts`) and work on those. A
content is identified by a SHA-256 of its canonical JSON, which keeps joins
and distinct counts on a short key instead of nested arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions.text import normalise_header
from transitflow.functions.time import epoch_instant
from transitflow.plans.feeds import parse_alerts
from transitflow.plans.vehicles import clean_positions
from transitflow.session import stored
from transitflow.sources.landed import read_topic

CONTENT = ["header_text", "description_text", "active_period", "informed_entity"]
# Default instant for the routes-in-force report: 2025-11-06 12:00:00 UTC.
DEFAULT_AT = 1762430400


def content_id(cols: list[str] = CONTENT) -> Column:
    """Identity of an alert content: SHA-256 of its canonical JSON (NULLs written out)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def unique_alerts(records: DataFrame) -> DataFrame:
    """Distinct alert contents with first and last sighting and the number of distinct records."""
    distinct = records.dropDuplicates(["partition", "offset"])
    staged = distinct.select(F.col("timestamp").alias("broker_ts"), "partition", "offset", "value")
    parsed = parse_alerts(staged, keep=["broker_ts"]).where("is_object")
    return parsed.groupBy(*CONTENT).agg(
        F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"), F.count(F.lit(1)).alias("copies")
    )


def _in_force(p: Column, t: Column) -> Column:
    return p["start"].isNotNull() & (p["start"] <= t) & (p["end"].isNull() | (p["end"] == 0) | (t < p["end"]))


def route_alerts_active_at(contents: DataFrame, at: int = DEFAULT_AT) -> DataFrame:
    """Routes with alerts in force at epoch second ``at``: distinct contents and earliest in-force start."""
    t = F.lit(at).cast("bigint")
    live = contents.withColumn("_cid", content_id()).withColumn(
        "_periods", F.filter("active_period", lambda p: _in_force(p, t))
    ).where(F.size("_periods") > 0)
    routes = live.select(
        "_cid",
        F.array_min(F.transform("_periods", lambda p: p["start"])).alias("_start"),
        F.explode("informed_entity").alias("_e"),
    ).where(F.col("_e.route_id").isNotNull() & (F.col("_e.route_id") != ""))
    return routes.groupBy(F.col("_e.route_id").alias("route_id")).agg(
        F.count_distinct("_cid").alias("alerts"), epoch_instant(F.min("_start")).alias("earliest_start")
    )


def alerts_per_route_daily(contents: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct contents touching each route on each UTC day of the feed's span."""
    seconds = F.unix_seconds("timestamp")
    lo_day = landed.agg(F.floor(F.min(seconds) / 86400).cast("int")).scalar()
    hi_day = landed.agg(F.floor(F.max(seconds) / 86400).cast("int")).scalar()
    periods = contents.withColumn("_cid", content_id()).select(
        "_cid", "informed_entity", F.explode("active_period").alias("_p")
    ).where(F.col("_p.start").isNotNull())
    periods = periods.withColumn("_lo", lo_day).withColumn("_hi", hi_day)
    open_end = F.col("_p.end").isNull() | (F.col("_p.end") == 0)
    # Day d = [86400 d, 86400 (d + 1)) is touched when start < its end and (open or end > its start).
    first = F.greatest(F.col("_lo"), F.floor(F.col("_p.start") / 86400))
    last_closed = F.ceil(F.col("_p.end") / 86400) - 1
    last = F.when(open_end, F.col("_hi")).otherwise(F.least(F.col("_hi"), last_closed))
    days = periods.where(first <= last).select(
        "_cid", "informed_entity", F.explode(F.sequence(first, last)).alias("_day")
    )
    routes = days.select("_cid", "_day", F.explode("informed_entity").alias("_e")).where(
        F.col("_e.route_id").isNotNull() & (F.col("_e.route_id") != "")
    )
    return routes.groupBy(F.col("_e.route_id").alias("route_id"), F.date_from_unix_date(F.col("_day").cast("int")).alias("day")).agg(
        F.count_distinct("_cid").alias("alerts")
    )


def alert_revisions(contents: DataFrame) -> DataFrame:
    """Alerts whose description was revised while header, periods and entities stayed the same."""
    group = ["header_text", "active_period", "informed_entity"]
    keyed = contents.withColumn("_g", content_id(group))
    sizes = keyed.groupBy("_g").agg(F.count(F.lit(1)).alias("revisions")).where(F.col("revisions") >= 2)
    members = keyed.join(sizes, "_g")
    w = Window.partitionBy("_g").orderBy(F.col("first_seen").asc(), F.col("description_text").asc_nulls_first())
    return members.select(
        *group,
        "description_text",
        F.row_number().over(w).cast("int").alias("revision"),
        F.col("revisions").cast("int").alias("revisions"),
        "first_seen",
    )


def _entities(contents: DataFrame) -> DataFrame:
    return contents.withColumn("_cid", content_id()).select("_cid", "active_period", F.explode("informed_entity").alias("_e"))


def _alerts_at(rows: DataFrame, entities: DataFrame, key: str, time: str) -> DataFrame:
    """``rows`` joined with the alerts that name their ``key`` and are in force at their ``time`` (epoch seconds).

    The days on which a key has rows are matched with its alerts first. So rows
    meet only the alerts of their own day, however long the history.
    """
    day = F.floor(F.col(time) / 86400)
    rows = rows.withColumn("_day", day)
    named = entities.where(F.col(key).isNotNull() & (F.col(key) != "")).select("_cid", key, F.explode("active_period").alias("_p")).distinct()
    touches = (F.col("_p.start") < (F.col("_day") + 1) * 86400) & (
        F.col("_p.end").isNull() | (F.col("_p.end") == 0) | (F.col("_p.end") > F.col("_day") * 86400))
    daily = rows.select(key, "_day").distinct().join(named, key).where(touches)
    return rows.join(daily, [key, "_day"]).where(_in_force(F.col("_p"), F.col(time)))


def alerts_affecting_trips(predictions: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct alert contents in force at each predicted trip stop, matched by stop or else by route."""
    preds = predictions.select("trip_id", "stop_id", "route_id", F.coalesce("arrival_time", "departure_time").alias("_time"))
    preds = stored(preds.where(F.col("_time").isNotNull()), "predicted-stops")
    ents = _entities(contents).select("_cid", "active_period", "_e.stop_id", "_e.route_id")
    by_stop = _alerts_at(preds.drop("route_id"), ents, "stop_id", "_time")
    by_route = _alerts_at(preds, ents.where("stop_id IS NULL OR stop_id = ''").drop("stop_id"), "route_id", "_time")
    hits = by_stop.select("trip_id", "stop_id", "_cid").union(by_route.select("trip_id", "stop_id", "_cid"))
    return hits.groupBy("trip_id", "stop_id").agg(F.count_distinct("_cid").alias("alerts"))


def alerts_affecting_vehicles(positions: DataFrame, contents: DataFrame) -> DataFrame:
    """Per route and vehicle: positions reported while a route alert was in force, and how many alerts."""
    pos = positions.where(F.col("route_id").isNotNull() & F.col("timestamp_int").isNotNull()).select(
        "route_id", "operator", "vehicle_id", "timestamp", "timestamp_int"
    )
    routes = _entities(contents).select("_cid", "active_period", "_e.route_id")
    hits = _alerts_at(stored(pos, "route-positions"), routes, "route_id", "timestamp_int")
    return hits.groupBy("route_id", "operator", "vehicle_id").agg(
        F.count_distinct("timestamp").alias("positions"), F.count_distinct("_cid").alias("alerts")
    )


def alert_header_counts(contents: DataFrame) -> DataFrame:
    """Distinct contents and their copies per normalised header text."""
    rows = contents.where(F.col("header_text").isNotNull()).select(normalise_header("header_text").alias("header"), "copies")
    return rows.where(F.col("header") != "").groupBy("header").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("copies").alias("copies")
    )


# ---------------------------------------------------------------- jobs over a table folder


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, schemas.ALERT_TOPIC)


def _contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_alerts(_feed(spark, data_dir))


def unique_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alert contents."""
    return _contents(spark, data_dir)


def route_alerts_active_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with alerts in force at the default instant."""
    return route_alerts_active_at(_contents(spark, data_dir))


def alerts_per_route_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts touching each route per day."""
    return alerts_per_route_daily(_contents(spark, data_dir), _feed(spark, data_dir))


def alert_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with revised descriptions."""
    return alert_revisions(_contents(spark, data_dir))


def alerts_affecting_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in force at predicted trip stops."""
    from transitflow.plans.trips import latest_predictions

    return alerts_affecting_trips(latest_predictions(spark, data_dir), _contents(spark, data_dir))


def alerts_affecting_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions reported under route alerts."""
    positions = clean_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC), ["route_id", "timestamp_int"])
    return alerts_affecting_vehicles(positions, _contents(spark, data_dir))


def alert_header_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per normalised header."""
    return alert_header_counts(_contents(spark, data_dir))
