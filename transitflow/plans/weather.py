"""Weather analyses: deduplicated observations, station state, summaries and weather context for vehicles.

Stations are polled more often than they observe, so the same document lands
many times. Everything starts from one row per (station, observation time).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions import json as J
from transitflow.functions.geo import haversine_m
from transitflow.functions.time import epoch_instant, instant_day, instant_hour
from transitflow.operators.sequence import with_neighbours
from transitflow.plans.feeds import weather_columns
from transitflow.plans.vehicles import clean_positions, on_time
from transitflow.session import stored
from transitflow.sources.landed import read_topic

STATION = ["station_id"]
_OBS_COLUMNS = [
    "city_name", "temperature", "feels_like_temperature", "pressure", "humidity", "visibility",
    "wind_speed", "wind_direction", "cloud_coverage", "weather_main",
]


def _conditions(doc):
    return F.transform(
        J.as_array(doc, "$.weather"),
        lambda e: F.struct(
            J.typed(e, "$.id", "int").alias("condition_id"),
            J.typed(e, "$.main", "string").alias("main"),
            J.typed(e, "$.description", "string").alias("description"),
            J.typed(e, "$.icon", "string").alias("icon"),
        ),
    )


def observations(records: DataFrame) -> DataFrame:
    """One row per (station, observation time) from the earliest-landed copy, with internal extras.

    Keeps documents that are JSON objects with integer ``id`` and ``dt``. Adds
    ``first_seen`` (broker time of the kept record), ``copies`` (distinct records
    with the key), the kept record's coordinates and its full condition list. A ``dt``
    outside the years 1 to 9999 (milliseconds, say) gives a NULL observation time.
    A text that landed many times is parsed once.
    """
    distinct = records.dropDuplicates(["partition", "offset"])
    landed = distinct.groupBy("value").agg(
        F.min(F.struct(F.col("timestamp").alias("broker_ts"), "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("_records"))
    staged = J.parsed_columns(landed, ["_first", "_records"], [J.parse_json_bytes(F.col("value")).alias("_doc")])
    doc = F.col("_doc")
    typed = J.parsed_columns(
        staged,
        ["_first", "_records"],
        [
            J.is_object(doc).alias("_obj"),
            J.typed(doc, "$.id", "int").alias("station_id"),
            J.typed(doc, "$.dt", "bigint").alias("_dt"),
            *weather_columns(doc),
            _conditions(doc).alias("conditions"),
        ],
    ).where(F.col("_obj") & F.col("station_id").isNotNull() & F.col("_dt").isNotNull())
    carried = [*_OBS_COLUMNS, "latitude", "longitude", "conditions", "_first.broker_ts"]
    kept = typed.groupBy("station_id", "_dt").agg(
        F.min_by(F.struct(*carried), "_first").alias("_k"),
        F.sum("_records").alias("copies"),
    )
    return kept.select(
        "station_id",
        epoch_instant("_dt").alias("observed_at"),
        *[F.col(f"_k.{c}").alias(c) for c in _OBS_COLUMNS],
        F.col("_k.broker_ts").alias("first_seen"),
        "copies",
        F.col("_k.latitude").alias("latitude"),
        F.col("_k.longitude").alias("longitude"),
        F.col("_k.conditions").alias("conditions"),
    )


def weather_observation_dedup(records: DataFrame) -> DataFrame:
    """One observation per station and time, with first sighting and copy count."""
    obs = observations(records)
    cols = ["station_id", "observed_at", "city_name", "temperature", "feels_like_temperature", "pressure", "humidity",
            "visibility", "wind_speed", "wind_direction", "cloud_coverage", "weather_main", "first_seen", "copies"]
    return obs.select(*cols)


def weather_conditions_unnested(obs: DataFrame) -> DataFrame:
    """Every reported condition of each observation, with its 0-based position."""
    return obs.select("station_id", "observed_at", F.posexplode("conditions").alias("position", "_c")).select(
        "station_id", "observed_at", F.col("position").cast("int").alias("position"), "_c.*"
    )


def station_latest_weather(obs: DataFrame) -> DataFrame:
    """Latest observation per station by observation time; stale documents never replace newer ones."""
    latest = obs.groupBy("station_id").agg(
        F.max_by(F.struct("observed_at", "city_name", "temperature", "weather_main", "wind_speed", "first_seen"), "observed_at").alias("_l")
    )
    return latest.select(
        "station_id",
        *[F.col(f"_l.{c}").alias(c) for c in ["observed_at", "city_name", "temperature", "weather_main", "wind_speed"]],
        F.col("_l.first_seen").alias("updated_at"),
    )


def weather_hourly_station(obs: DataFrame) -> DataFrame:
    """Observations and temperature / wind statistics per station and UTC hour."""
    return obs.groupBy("station_id", instant_hour("observed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("wind_speed").alias("mean_wind_speed"),
    )


def weather_daily_summary(obs: DataFrame) -> DataFrame:
    """Daily temperature range, humidity and most frequent condition per station."""
    daily = obs.withColumn("day", instant_day("observed_at"))
    base = daily.groupBy("station_id", "day").agg(
        F.max_by("city_name", "observed_at").alias("city_name"),
        F.count(F.lit(1)).alias("observations"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.avg("humidity").alias("mean_humidity"),
    )
    freq = daily.where(F.col("weather_main").isNotNull()).groupBy("station_id", "day", "weather_main").agg(F.count(F.lit(1)).alias("_n"))
    mode = freq.groupBy("station_id", "day").agg(
        F.min_by("weather_main", F.struct((-F.col("_n")).alias("n"), F.col("weather_main").alias("m"))).alias("main_condition")
    )
    return base.join(mode, ["station_id", "day"], "left").select(
        "station_id", "day", "city_name", "observations", "min_temperature", "max_temperature",
        "mean_temperature", "mean_humidity", "main_condition",
    )


def weather_condition_changes(obs: DataFrame) -> DataFrame:
    """Each change of a station's primary condition, in observation order (NULL is a value of its own)."""
    rows = obs.dropna(subset=["observed_at"]).select("station_id", "observed_at", "weather_main", F.unix_seconds("observed_at").alias("_sec"))
    rows = with_neighbours(rows, STATION, ["observed_at"], "_sec", ["weather_main"], prev="_p", bucket_seconds=86400)
    changed = rows.where(F.col("_p").isNotNull() & ~F.col("weather_main").eqNullSafe(F.col("_p.weather_main")))
    return changed.select("station_id", "observed_at", F.col("_p.weather_main").alias("from_main"), F.col("weather_main").alias("to_main"))


# Cells per side of the map blocks in which stations are sought, one kind of block after the other.
BLOCKS = (16, 4, 1)


def _near_stations(cells: DataFrame, sites: DataFrame, first: Column, last: Column, cell_degrees: float) -> DataFrame:
    """For each time slot and map cell, the stations that can be the nearest reporting one to some place in it.

    A block of cells looks only among the stations near the larger block around it, so
    the work follows the cells and the stations near them, not every pair of the two.
    The choice is exact: a station is left out only if another one, which reports to
    the whole slot, is nearer to every place. Of several at one place the smallest id
    is chosen, so another counts only if it reports while all smaller ones are silent.
    """
    throughout = lambda until, since: F.coalesce((until >= last) | (until >= since - 1) | (since <= first), F.lit(False))
    smaller = Window.partitionBy("_slot", "site.latitude", "site.longitude").orderBy("site.station_id").rowsBetween(Window.unboundedPreceding, -1)
    sites = sites.withColumn("_until", F.max("site.until").over(smaller)).withColumn("_since", F.min("site.since").over(smaller))
    longer = (F.col("site.until") > F.coalesce("_until", first - 1)) | (F.col("site.since") < F.coalesce("_since", last + 1))
    sites = sites.where(longer & ~throughout(F.col("_until"), F.col("_since"))).select("_slot", "site")

    block = lambda size: [F.floor(F.col(c) / size).alias(f"{c}_{size}") for c in ("_lat", "_lon")]
    near, outer = sites, []
    for i, size in enumerate(BLOCKS):
        own = [f"_lat_{size}", f"_lon_{size}"]
        degrees = size * cell_degrees
        blocks = cells.select("_slot", *block(size), *(block(BLOCKS[i - 1]) if i else [])).distinct()
        middle = [(F.col(c) + 0.5) * degrees for c in own]
        # No place in a block is farther from its middle than half its diagonal, in metres.
        reach = 0.5 * math.sqrt(2) * degrees * 111_200
        whole_slot = throughout(F.col("site.until"), F.col("site.since"))
        near = blocks.join(near, ["_slot", *outer]).withColumn("_d", haversine_m(*middle, F.col("site.latitude"), F.col("site.longitude")))
        near = near.withColumn("_limit", F.min(F.when(whole_slot, F.col("_d"))).over(Window.partitionBy("_slot", *own)) + 2 * reach)
        near = near.where(F.col("_limit").isNull() | (F.col("_d") <= F.col("_limit"))).select("_slot", *own, "site")
        outer = own
    return near.groupBy("_slot", F.col(outer[0]).alias("_lat"), F.col(outer[1]).alias("_lon")).agg(F.collect_list("site").alias("_near"))


def vehicle_weather_asof(positions: DataFrame, obs: DataFrame, horizon: int = 3600, slot_seconds: int = 600, cell_degrees: float = 0.01) -> DataFrame:
    """Each position with the latest observation of the nearest station reporting in the previous hour.

    Stations are sought once for each map cell and time slot. Within a slot, the times
    at which a station counts as reporting are told by two of its observations, however
    many there are. Each position picks the nearest among its cell's few stations, and
    then that station's latest observation, so there is one row per position throughout.
    """
    slot_seconds = min(slot_seconds, horizon)
    cell = lambda degrees: F.floor(degrees / F.lit(cell_degrees)).cast("bigint")
    pos = positions.dropna(subset=["timestamp_int", "latitude", "longitude"]).select(
        "operator", "vehicle_id", "timestamp", "timestamp_int", "latitude", "longitude", "delay",
        F.floor(F.col("timestamp_int") / slot_seconds).cast("bigint").alias("_slot"),
        cell(F.col("latitude")).alias("_lat"), cell(F.col("longitude")).alias("_lon"),
    )
    pos = stored(pos, "located-positions")

    seconds, at = F.unix_seconds("observed_at"), F.col("o.at")
    first, last = F.col("_slot") * slot_seconds, (F.col("_slot") + 1) * slot_seconds - 1
    slots = F.sequence(F.floor(seconds / slot_seconds).cast("bigint"), F.floor((seconds + horizon) / slot_seconds).cast("bigint"))
    seen = obs.dropna(subset=["latitude", "longitude"]).select(
        F.explode(slots).alias("_slot"),
        F.struct(seconds.alias("at"), "station_id", "latitude", "longitude", "observed_at", "temperature", "weather_main", "wind_speed").alias("o"))
    # A station reports in a slot up to ``until``, by its last observation before the slot, and from ``since`` on, by its first within.
    sites = seen.groupBy("_slot", "o.station_id", "o.latitude", "o.longitude").agg(
        (F.max(F.when(at <= first, at)) + horizon).alias("until"), F.min(F.when(at > first, at)).alias("since"))
    sites = sites.select("_slot", F.struct("station_id", "latitude", "longitude", "until", "since").alias("site"))
    near = _near_stations(pos.select("_slot", "_lat", "_lon").distinct(), sites, first, last, cell_degrees)

    time = F.col("timestamp_int")
    distance = lambda x: haversine_m(F.col("latitude"), F.col("longitude"), x["latitude"], x["longitude"])
    reporting = F.filter("_near", lambda x: (x["until"] >= time) | (x["since"] <= time))
    station = F.array_min(F.transform(reporting, lambda x: F.struct(distance(x).alias("d"), x["station_id"].alias("id"))))
    found = pos.join(near, ["_slot", "_lat", "_lon"], "left").withColumn("_station", station["id"]).drop("_near")

    # Of the observations before a slot, only a station's last one can be the latest.
    latest = seen.groupBy("_slot", F.col("o.station_id").alias("_station")).agg(
        F.max(F.when(at <= first, F.col("o"))).alias("_before"), F.collect_list(F.when(at > first, F.col("o"))).alias("_within"))
    found = found.join(latest, ["_slot", "_station"], "left")
    within = F.array_max(F.filter("_within", lambda x: x["at"] <= time))
    return found.withColumn("_o", F.coalesce(within, "_before")).select(
        "operator", "vehicle_id", "timestamp", "timestamp_int", "_o.station_id", "_o.observed_at", "_o.temperature", "_o.weather_main", "_o.wind_speed", "delay")


def delay_by_weather(asof: DataFrame) -> DataFrame:
    """Delay and on-time performance per attached weather condition (NULL is its own group)."""
    with_delay = F.count("delay")
    return asof.groupBy("weather_main").agg(
        F.count(F.lit(1)).alias("positions"),
        with_delay.alias("with_delay"),
        F.avg("delay").alias("mean_delay"),
        (F.count_if(on_time(F.col("delay"))) / F.when(with_delay > 0, with_delay)).alias("on_time_share"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(read_topic(spark, data_dir, schemas.WEATHER_TOPIC))


def weather_observation_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per station and time."""
    return weather_observation_dedup(read_topic(spark, data_dir, schemas.WEATHER_TOPIC))


def weather_conditions_unnested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conditions of each deduplicated observation."""
    return weather_conditions_unnested(_obs(spark, data_dir))


def station_latest_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation per station."""
    return station_latest_weather(_obs(spark, data_dir))


def weather_hourly_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather statistics per station."""
    return weather_hourly_station(_obs(spark, data_dir))


def weather_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather summary per station."""
    return weather_daily_summary(_obs(spark, data_dir))


def weather_condition_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the primary condition per station."""
    return weather_condition_changes(_obs(spark, data_dir))


def _asof(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = clean_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC), ["timestamp_int", "latitude", "longitude", "delay"])
    return vehicle_weather_asof(positions, _obs(spark, data_dir))


def vehicle_weather_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather context attached to every clean position."""
    return _asof(spark, data_dir).drop("delay")


def delay_by_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and on-time share per weather condition."""
    return delay_by_weather(_asof(spark, data_dir))
