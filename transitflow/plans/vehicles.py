"""Vehicle position analyses: clean positions, state, sessions, journeys, KPIs and sketches.

Scale notes. Per-vehicle sequences (sessions, journeys, door runs, jumps) go
through :mod:`transitflow.operators.sequence`, which windows within
(vehicle, hour) and stitches hours with a per-bucket table, because one
vehicle may send a third of all records. Per-key aggregates use Spark's
partial (map-side) aggregation, so a hot key costs one row per input
partition in the shuffle. Nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions.geo import haversine_m
from transitflow.functions.text import topic_level, topic_tail
from transitflow.functions import json as J
from transitflow.functions.time import epoch_hour, epoch_instant, floor_epoch, instant_day, lag_seconds, valid_epoch
from transitflow.operators.sequence import DEFAULT_BUCKET_SECONDS, forward_fill, with_neighbours
from transitflow.operators.stats import group_order_statistic, lower_median_rank, misra_gries
from transitflow.plans.feeds import vehicle_positions
from transitflow.session import checkpoint_dir, stored
from transitflow.sources.landed import read_topic

VEHICLE = ["operator", "vehicle_id"]
# Names one position of a vehicle.
POSITION = [*VEHICLE, "timestamp"]
JOURNEY = ["operator", "vehicle_id", "route_id", "direction", "operating_day", "start_time"]
# Order of a vehicle's rows: event seconds, then the event time text.
ROW_ORDER = ["timestamp_int", "timestamp"]
# What the latest state of a vehicle tells.
STATE_COLUMNS = ["timestamp", "timestamp_int", "latitude", "longitude", "speed", "heading", "delay", "route_id", "direction", "occupancy"]


def landed_positions(records: DataFrame, columns: list[str] = schemas.VEHICLE_COLUMNS, envelope_topic: bool = False) -> DataFrame:
    """The vehicle, event time and ``columns`` of each landed row, with its record's broker time, partition and offset."""
    staged = records.select(F.col("timestamp").alias("broker_ts"), "partition", "offset", "value")
    return vehicle_positions(staged, keep=["broker_ts", "partition", "offset"], envelope_topic=envelope_topic, columns=[*POSITION, *columns])


def clean_positions(records: DataFrame, columns: list[str] = schemas.VEHICLE_COLUMNS, extras: bool = False) -> DataFrame:
    """One position per (operator, vehicle_id, timestamp text), from its earliest-landed record.

    Re-landed copies, producer retries and redeliveries collapse. The kept row is
    the one whose record has the earliest broker time, then lowest partition,
    then lowest offset. Besides the vehicle and event time, only ``columns`` are read
    and shuffled. ``extras`` keeps ``broker_ts`` and ``envelope_topic``.
    """
    rows = landed_positions(records, columns, envelope_topic=extras).where(
        F.col("operator").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    order = ["broker_ts", "partition", "offset"]
    names = [c for c in rows.columns if c not in (*order, "envelope_topic")] + (["broker_ts", "envelope_topic"] if extras else [])
    carried = [c for c in names if c not in POSITION]
    if not carried:
        return rows.select(*names).distinct()
    kept = rows.groupBy(*POSITION).agg(F.min_by(F.struct(*carried), F.struct(*order)).alias("_k"))
    return kept.select(*[F.col(c) if c in POSITION else F.col(f"_k.{c}").alias(c) for c in names])


def vehicle_position_dedup(records: DataFrame) -> DataFrame:
    """Clean positions with the 21 position columns."""
    return clean_positions(records)


def vehicle_latest_state(records: DataFrame) -> DataFrame:
    """Latest known position and status per vehicle, by event time (late records never win).

    Ties on event seconds go to the greater time text, then to the record landed
    last. A max-by aggregation: partial per input partition, one row per vehicle.
    """
    cols = STATE_COLUMNS
    rows = landed_positions(records, cols).where(
        F.col("operator").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("timestamp_int").isNotNull()
    )
    order = F.struct("timestamp_int", "timestamp", "broker_ts", "partition", "offset")
    latest = rows.groupBy(*VEHICLE).agg(F.max_by(F.struct(*cols), order).alias("_s"))
    return latest.select(*VEHICLE, *[F.col(f"_s.{c}").alias(c) for c in cols])


def vehicle_sessions(positions: DataFrame, gap_seconds: int = 600, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Activity sessions per vehicle, split where more than ``gap_seconds`` pass without a position."""
    rows = positions.where(F.col("timestamp_int").isNotNull()).select(*VEHICLE, *ROW_ORDER)
    rows = with_neighbours(rows, VEHICLE, ROW_ORDER, "timestamp_int", ["timestamp_int"], prev="_p", bucket_seconds=bucket_seconds, keep_key=True)
    starts = rows.withColumn(
        "_start",
        F.when(F.col("_p").isNull() | (F.col("timestamp_int") - F.col("_p.timestamp_int") > gap_seconds), F.col("timestamp_int")),
    )
    filled = forward_fill(starts, VEHICLE, ROW_ORDER, "timestamp_int", "_start", "_session", bucket_seconds=bucket_seconds)
    return filled.groupBy(*VEHICLE, "_session").agg(
        epoch_instant(F.min("timestamp_int")).alias("session_start"),
        epoch_instant(F.max("timestamp_int")).alias("session_end"),
        F.count(F.lit(1)).alias("positions"),
    ).drop("_session")


def occupancy_by_route_hour(positions: DataFrame) -> DataFrame:
    """Mean and peak occupancy per route and UTC hour."""
    rows = positions.where(F.col("route_id").isNotNull() & F.col("timestamp_int").isNotNull() & F.col("occupancy").isNotNull())
    return rows.groupBy("route_id", epoch_hour("timestamp_int").alias("hour")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.avg("occupancy").alias("mean_occupancy"),
        F.max("occupancy").alias("max_occupancy"),
    )


def position_heatmap(positions: DataFrame) -> DataFrame:
    """Positions, distinct vehicles and mean speed per 0.01-degree cell and UTC hour."""
    rows = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp_int").isNotNull())
    return rows.groupBy(
        F.floor(F.col("latitude") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * 100).cast("int").alias("cell_lon"),
        epoch_hour("timestamp_int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct(*VEHICLE).alias("vehicles"),
        F.avg("speed").alias("mean_speed"),
    )


def bus_bunching(positions: DataFrame, max_seconds: int = 30, max_metres: float = 150.0) -> DataFrame:
    """Pairs of vehicles on one route and direction seen within ``max_seconds`` and ``max_metres``.

    A banded self-join on (route, direction, time bucket of ``max_seconds``,
    latitude band about ``max_metres`` tall). A vehicle has one row in each band,
    with its distinct seconds and places there and how often each was reported. So
    a vehicle that sends without pause meets itself once per band, not once per
    pair of its positions. Each row meets those of its own and the next bucket and
    of the neighbouring bands, so every pair of vehicles is compared once.
    """
    cell = max_metres / 111_000.0 * 1.05
    place = ["timestamp_int", "latitude", "longitude"]
    road = ["route_id", "direction"]
    rows = positions.dropna(subset=[*road, *place]).select(
        *road, *VEHICLE, *place,
        F.floor(F.col("timestamp_int") / max_seconds).cast("bigint").alias("_tb"), F.floor(F.col("latitude") / F.lit(cell)).cast("bigint").alias("_lb"),
    )
    band = [*road, "_tb", "_lb"]
    seen = rows.groupBy(*band, *VEHICLE, *place).agg(F.count(F.lit(1)).alias("n"))
    seen = seen.groupBy(*band, F.struct(*VEHICLE).alias("v")).agg(F.collect_list(F.struct(*place, "n")).alias("places"))
    near = F.array(*[F.struct(F.lit(dt).alias("dt"), F.lit(dl).alias("dl")) for dt in (0, 1) for dl in (-1, 0, 1)])
    a = seen.select("*", F.explode(near).alias("_n")).select(
        *road, (F.col("_tb") + F.col("_n.dt")).alias("_tb"), (F.col("_lb") + F.col("_n.dl")).alias("_lb"),
        F.col("_n.dt").alias("dt"), F.col("v").alias("va"), F.col("places").alias("pa"),
    )
    b = seen.select(*band, F.col("v").alias("vb"), F.col("places").alias("pb"))
    # Vehicles of one time bucket meet twice (a with b, b with a); keep one orientation.
    met = a.join(b, band).where((F.col("va") < F.col("vb")) | ((F.col("dt") == 1) & (F.col("va") != F.col("vb"))))
    pairs = met.select(*road, "va", "vb", F.explode("pa").alias("a"), "pb").select(*road, "va", "vb", "a", F.explode("pb").alias("b"))
    pairs = pairs.where(F.abs(F.col("a.timestamp_int") - F.col("b.timestamp_int")) <= max_seconds)
    pairs = pairs.where(haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= max_metres)
    found = pairs.groupBy(*road, F.least("va", "vb").alias("va"), F.greatest("va", "vb").alias("vb")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).alias("matches"),
        epoch_instant(F.min(F.least("a.timestamp_int", "b.timestamp_int"))).alias("first_match"),
        epoch_instant(F.max(F.least("a.timestamp_int", "b.timestamp_int"))).alias("last_match"),
    )
    return found.select(
        *road, F.col("va.operator").alias("operator_a"), F.col("va.vehicle_id").alias("vehicle_a"),
        F.col("vb.operator").alias("operator_b"), F.col("vb.vehicle_id").alias("vehicle_b"), "matches", "first_match", "last_match",
    )


def _identified(records: DataFrame, columns: list[str] = VEHICLE) -> DataFrame:
    return landed_positions(records, columns).where(F.col("operator").isNotNull() & F.col("vehicle_id").isNotNull())


def distinct_vehicles_hourly_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active vehicles per UTC hour (HyperLogLog++, mergeable across tasks)."""
    rows = _identified(records, ["timestamp_int"]).where(F.col("timestamp_int").isNotNull())
    return rows.groupBy(epoch_hour("timestamp_int").alias("hour")).agg(
        F.approx_count_distinct(F.struct(*VEHICLE), rsd).alias("vehicles")
    )


def top_talker_vehicles(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` vehicles by landed rows (copies count), with their share of all identified rows."""
    counts = _identified(records).groupBy(*VEHICLE).agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    leaders = counts.orderBy(F.desc("records"), "operator", "vehicle_id").limit(top)
    # The leaders are at most ``top`` rows, so one window over them is bounded.
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("records"), "operator", "vehicle_id")).cast("int"))
    return ranked.select("rank", *VEHICLE, "records", (F.col("records") / total).alias("share"))


def heavy_hitter_vehicles_approx(records: DataFrame, support: float = 0.01, counters: int = 400) -> DataFrame:
    """Vehicles sending at least ``support`` of all identified rows, from Misra-Gries summaries.

    Each task keeps ``counters`` counters (bounded memory); summed summaries
    undercount by at most N / (counters + 1). Reporting estimates at or above
    ``support`` minus that bound finds every true heavy hitter; half the bound
    is added back to centre the estimate.
    """
    # Both the counts and their total are read from the stored summaries, so the feed is read once.
    summaries = stored(misra_gries(_identified(records), VEHICLE, counters), "vehicle-summaries")
    eps = 1.0 / (counters + 1)
    total = summaries.where("_total").agg(F.sum("_count")).scalar()
    est = summaries.where(~F.col("_total")).groupBy(*VEHICLE).agg(F.sum("_count").alias("_c"))
    kept = est.where(F.col("_c") >= F.lit(support - eps) * total)
    return kept.select(*VEHICLE, F.round(F.col("_c") + F.lit(eps / 2) * total).cast("bigint").alias("records"))


def transport_mode(topic: Column) -> Column:
    """The transport mode that a vehicle message's MQTT topic names; NULL for other topics."""
    prefix = schemas.VEHICLE_TOPIC_PREFIX + "/"
    return F.when(topic.startswith(prefix), F.split_part(F.substr(topic, F.lit(len(prefix) + 1)), F.lit("/"), F.lit(1)))


def mode_share_hourly(positions_with_topic: DataFrame) -> DataFrame:
    """Positions and active vehicles per transport mode (from the MQTT topic) and UTC hour."""
    rows = positions_with_topic.where(F.col("timestamp_int").isNotNull())
    return rows.groupBy(transport_mode(F.col("envelope_topic")).alias("mode"), epoch_hour("timestamp_int").alias("hour")).agg(
        F.count(F.lit(1)).alias("positions"), F.count_distinct(*VEHICLE).alias("vehicles")
    )


def delay_jumps(positions: DataFrame, threshold: int = 120) -> DataFrame:
    """Consecutive positions of a journey whose reported delay changes by more than ``threshold`` seconds."""
    rows = positions.where(F.col("timestamp_int").isNotNull() & F.col("delay").isNotNull()).select(*JOURNEY, *ROW_ORDER, "delay")
    rows = with_neighbours(rows, JOURNEY, ROW_ORDER, "timestamp_int", ["timestamp", "delay"], prev="_p")
    flagged = rows.where(F.col("_p").isNotNull() & (F.abs(F.col("delay") - F.col("_p.delay")) > threshold))
    return flagged.select(
        *JOURNEY,
        F.col("_p.timestamp").alias("from_timestamp"),
        F.col("timestamp").alias("to_timestamp"),
        F.col("_p.delay").alias("delay_before"),
        F.col("delay").alias("delay_after"),
    )


def _event_micros(text: Column) -> Column:
    """Microseconds of an ISO-8601 UTC instant with milliseconds, e.g. 2025-11-03T01:00:40.553Z; NULL otherwise."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    return F.when(well_formed, F.unix_micros(parsed))


def vehicle_clock_skew(records: DataFrame) -> DataFrame:
    """Per vehicle: records, lower-median, least and greatest broker-minus-event lag in seconds.

    The median is exact, by radix selection over microsecond lags, so a vehicle
    holding a large share of the records is never gathered into one task.
    """
    rows = landed_positions(records.dropDuplicates(["partition", "offset"]), VEHICLE).where(
        F.col("operator").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    lags = rows.select(*VEHICLE, (F.unix_micros("broker_ts") - _event_micros(F.col("timestamp"))).alias("lag_us")).where(
        F.col("lag_us").isNotNull()
    )
    # Selection reads the lags several times; write them once to the checkpoint
    # folder instead of re-parsing every record per pass.
    checkpoint_dir(records.sparkSession)
    lags = lags.checkpoint(eager=True)
    stats = lags.groupBy(*VEHICLE).agg(
        F.count(F.lit(1)).alias("records"), F.min("lag_us").alias("_min"), F.max("lag_us").alias("_max")
    )
    ranked = lags.join(stats.select(*VEHICLE, lower_median_rank(F.col("records")).alias("_rank")), VEHICLE)
    median = group_order_statistic(ranked, VEHICLE, "lag_us", "_rank", "_median", widths=(10_000, 1))
    return stats.join(median, VEHICLE).select(
        *VEHICLE,
        "records",
        (F.col("_median") / F.lit(1e6)).alias("median_lag"),
        (F.col("_min") / F.lit(1e6)).alias("min_lag"),
        (F.col("_max") / F.lit(1e6)).alias("max_lag"),
    )


def fleet_summary(positions: DataFrame) -> DataFrame:
    """Per operator and route: distinct vehicles, positions, first and last seen."""
    rows = positions.where(F.col("route_id").isNotNull() & F.col("timestamp_int").isNotNull())
    return rows.groupBy("operator", "route_id").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count(F.lit(1)).alias("positions"),
        epoch_instant(F.min("timestamp_int")).alias("first_seen"),
        epoch_instant(F.max("timestamp_int")).alias("last_seen"),
    )


def on_time(delay: Column) -> Column:
    """At most 3 minutes late and at most 1 minute early (negative delay means late)."""
    return delay.between(-180, 60)


def route_performance(positions: DataFrame) -> DataFrame:
    """Per route: positions, mean speed, mean delay and on-time share."""
    rows = positions.where(F.col("route_id").isNotNull())
    with_delay = F.count("delay")
    return rows.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.avg("speed").alias("mean_speed"),
        F.avg("delay").alias("mean_delay"),
        (F.count_if(on_time(F.col("delay"))) / F.when(with_delay > 0, with_delay)).alias("on_time_share"),
    )


def route_delay_quantiles_approx(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay median, p90 and p99 per route (mergeable quantile sketches; rank error about 1/accuracy)."""
    rows = positions.where(F.col("route_id").isNotNull() & F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("route_id", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def vehicle_message_volume(clean: DataFrame, window_seconds: int = 300, lateness_seconds: int = 1800) -> DataFrame:
    """Positions and vehicles per operator in tumbling event-time windows; records later than the allowance dropped.

    Positions at a time outside the years 1 to 9999 (milliseconds, say) share a window with NULL bounds.
    """
    rows = clean.where(lag_seconds("broker_ts", "timestamp_int") <= lateness_seconds)
    start = floor_epoch(valid_epoch("timestamp_int"), window_seconds)
    return rows.groupBy(start.alias("_ws"), "operator").agg(
        F.count(F.lit(1)).alias("positions"), F.count_distinct("vehicle_id").alias("vehicles")
    ).select(
        epoch_instant("_ws").alias("window_start"),
        epoch_instant(F.col("_ws") + window_seconds).alias("window_end"),
        "operator",
        "positions",
        "vehicles",
    )


def message_lateness(records: DataFrame) -> DataFrame:
    """Records per broker day and lateness bucket, with the greatest lag in each."""
    rows = landed_positions(records.dropDuplicates(["partition", "offset"]), ["timestamp_int"]).where(F.col("timestamp_int").isNotNull())
    lag = lag_seconds("broker_ts", "timestamp_int")
    bucket = (
        F.when(F.col("_lag") < -5, "ahead")
        .when(F.col("_lag") < 5, "on_time")
        .when(F.col("_lag") < 60, "delayed")
        .when(F.col("_lag") < 3600, "late")
        .otherwise("very_late")
    )
    staged = rows.select(instant_day("broker_ts").alias("day"), lag.alias("_lag"))
    return staged.groupBy("day", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.max("_lag").alias("max_lag_seconds")
    )


def journey_summary(positions: DataFrame) -> DataFrame:
    """Per journey: time span, positions, path length, mean speed and worst delay."""
    rows = positions.where(
        F.col("timestamp_int").isNotNull() & F.col("operating_day").isNotNull() & F.col("start_time").isNotNull()
        & F.col("route_id").isNotNull() & F.col("direction").isNotNull()
    )
    base = rows.groupBy(*JOURNEY).agg(
        epoch_instant(F.min("timestamp_int")).alias("first_seen"),
        epoch_instant(F.max("timestamp_int")).alias("last_seen"),
        F.count(F.lit(1)).alias("positions"),
        F.avg("speed").alias("mean_speed"),
        F.min("delay").alias("worst_delay"),
    )
    located = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        *JOURNEY, *ROW_ORDER, "latitude", "longitude"
    )
    steps = with_neighbours(located, JOURNEY, ROW_ORDER, "timestamp_int", ["latitude", "longitude"], prev="_p")
    steps = steps.where(F.col("_p").isNotNull()).select(
        *JOURNEY, haversine_m(F.col("_p.latitude"), F.col("_p.longitude"), F.col("latitude"), F.col("longitude")).alias("_d")
    )
    paths = steps.groupBy(*JOURNEY).agg(F.sum("_d").alias("path_m"))
    out = base.join(paths, JOURNEY, "left")
    return out.select(*JOURNEY, "first_seen", "last_seen", "positions", F.coalesce("path_m", F.lit(0.0)).alias("path_m"), "mean_speed", "worst_delay")


def speed_anomalies(positions: DataFrame, max_speed: float = 60.0) -> DataFrame:
    """Consecutive positions of one vehicle that imply more than ``max_speed`` m/s."""
    rows = positions.where(
        F.col("timestamp_int").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(*VEHICLE, *ROW_ORDER, "latitude", "longitude")
    rows = with_neighbours(rows, VEHICLE, ROW_ORDER, "timestamp_int", ["timestamp", "timestamp_int", "latitude", "longitude"], prev="_p")
    pairs = rows.where(F.col("_p").isNotNull()).select(
        *VEHICLE,
        F.col("_p.timestamp").alias("from_timestamp"),
        F.col("timestamp").alias("to_timestamp"),
        haversine_m(F.col("_p.latitude"), F.col("_p.longitude"), F.col("latitude"), F.col("longitude")).alias("distance_m"),
        (F.col("timestamp_int") - F.col("_p.timestamp_int")).alias("seconds"),
    )
    flagged = pairs.where((F.col("seconds") >= 1) & (F.col("distance_m") / F.col("seconds") > max_speed))
    return flagged.withColumn("implied_speed", F.col("distance_m") / F.col("seconds"))


def door_dwell_times(positions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of door-open positions per vehicle, with when they closed and how long they lasted."""
    rows = positions.where(F.col("timestamp_int").isNotNull() & F.col("drst_status").isNotNull()).select(
        *VEHICLE, *ROW_ORDER, "drst_status", "route_id"
    )
    rows = with_neighbours(
        rows, VEHICLE, ROW_ORDER, "timestamp_int", ["timestamp", "timestamp_int", "drst_status"], prev="_p", nxt="_n",
        bucket_seconds=bucket_seconds, keep_key=True,
    )
    opened = F.col("drst_status") == 1
    starts = rows.withColumn(
        "_start",
        F.when(opened & (F.col("_p").isNull() | (F.col("_p.drst_status") != 1)), F.struct(*[F.col(c) for c in ROW_ORDER])),
    )
    filled = forward_fill(starts, VEHICLE, ROW_ORDER, "timestamp_int", "_start", "_run", bucket_seconds=bucket_seconds)
    runs = filled.where(opened).groupBy(*VEHICLE, "_run").agg(
        F.min_by("route_id", F.struct(*ROW_ORDER)).alias("route_id"),
        F.max_by("_n", F.struct(*ROW_ORDER)).alias("_close"),
        F.count(F.lit(1)).alias("open_rows"),
    )
    return runs.select(
        *VEHICLE,
        F.col("_run.timestamp").alias("opened_at"),
        "route_id",
        F.col("_close.timestamp").alias("closed_at"),
        (F.col("_close.timestamp_int") - F.col("_run.timestamp_int")).alias("dwell_seconds"),
        "open_rows",
    )


def vehicle_topic_fields(records: DataFrame) -> DataFrame:
    """The named levels of each distinct vehicle record's MQTT topic (mode, codes, route, headsign, ...)."""
    distinct = records.dropDuplicates(["partition", "offset"])
    rows = J.parsed_columns(distinct, ["partition", "offset"], [J.typed(J.parse_json_bytes(F.col("value")), "$.topic", "string").alias("_t")])
    prefix = schemas.VEHICLE_TOPIC_PREFIX + "/"
    rows = rows.where(F.col("_t").startswith(prefix))
    names = ["mode", "operator_code", "vehicle_code", "route_id", "direction", "headsign", "start_time", "next_stop", "geohash_level"]
    return rows.select(
        "partition",
        "offset",
        *[topic_level(F.col("_t"), i + 1).alias(n) for i, n in enumerate(names)],
        topic_tail(F.col("_t"), 10).alias("geohash"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, schemas.VEHICLE_TOPIC)


def _clean(spark: SparkSession, data_dir: str, *columns: str, extras: bool = False) -> DataFrame:
    return clean_positions(_feed(spark, data_dir), list(columns), extras=extras)


def vehicle_position_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean positions: one per vehicle and event time."""
    return vehicle_position_dedup(_feed(spark, data_dir))


def vehicle_latest_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every vehicle."""
    return vehicle_latest_state(_feed(spark, data_dir))


def vehicle_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle activity sessions split by ten minutes of silence."""
    return vehicle_sessions(_clean(spark, data_dir, "timestamp_int"))


def occupancy_by_route_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy per route and hour."""
    return occupancy_by_route_hour(_clean(spark, data_dir, "route_id", "timestamp_int", "occupancy"))


def position_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position heat map per 0.01-degree cell and hour."""
    return position_heatmap(_clean(spark, data_dir, "latitude", "longitude", "timestamp_int", "speed"))


def bus_bunching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle pairs running bunched on one route and direction."""
    return bus_bunching(_clean(spark, data_dir, "route_id", "direction", "timestamp_int", "latitude", "longitude"))


def distinct_vehicles_hourly_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active vehicles per hour."""
    return distinct_vehicles_hourly_approx(_feed(spark, data_dir))


def top_talker_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles sending the most records."""
    return top_talker_vehicles(_feed(spark, data_dir))


def heavy_hitter_vehicles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles sending at least one percent of records, in one bounded-memory pass."""
    return heavy_hitter_vehicles_approx(_feed(spark, data_dir))


def mode_share_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and vehicles per transport mode and hour."""
    return mode_share_hourly(_clean(spark, data_dir, "timestamp_int", extras=True))


def delay_jumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden delay changes within journeys."""
    return delay_jumps(_clean(spark, data_dir, *JOURNEY, "timestamp_int", "delay"))


def vehicle_clock_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle transmission lag statistics."""
    return vehicle_clock_skew(_feed(spark, data_dir))


def fleet_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet description per operator and route."""
    return fleet_summary(_clean(spark, data_dir, "route_id", "timestamp_int"))


def route_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance KPIs per route."""
    return route_performance(_clean(spark, data_dir, "route_id", "speed", "delay"))


def route_delay_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quantiles per route."""
    return route_delay_quantiles_approx(_clean(spark, data_dir, "route_id", "delay"))


def vehicle_message_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute event-time message volume per operator."""
    return vehicle_message_volume(_clean(spark, data_dir, "timestamp_int", extras=True))


def message_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late vehicle messages reach the broker, per day and bucket."""
    return message_lateness(_feed(spark, data_dir))


def journey_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every vehicle journey."""
    return journey_summary(_clean(spark, data_dir, *JOURNEY, "timestamp_int", "speed", "delay", "latitude", "longitude"))


def speed_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible jumps between consecutive positions."""
    return speed_anomalies(_clean(spark, data_dir, "timestamp_int", "latitude", "longitude"))


def door_dwell_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door-open runs and their durations."""
    return door_dwell_times(_clean(spark, data_dir, "timestamp_int", "drst_status", "route_id"))


def vehicle_topic_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MQTT topic levels of every distinct vehicle record."""
    return vehicle_topic_fields(_feed(spark, data_dir))

