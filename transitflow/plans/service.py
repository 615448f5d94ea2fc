"""Service reports: daily KPIs, stands at stops, announced trips that ran, and connections between trains and buses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions.time import epoch_day
from transitflow.operators.sequence import forward_fill, with_neighbours
from transitflow.plans.feeds import parse_trip_updates
from transitflow.plans.trips import latest_predictions
from transitflow.plans.vehicles import JOURNEY, ROW_ORDER, VEHICLE, clean_positions, on_time, transport_mode, vehicle_topic_fields
from transitflow.sources.landed import read_topic


def daily_kpis(positions: DataFrame) -> DataFrame:
    """Per UTC day: positions, vehicles, journeys, mean speed and delay, and on-time share of the network, each mode and each route.

    ``positions`` are clean positions with their ``envelope_topic``. They are first
    added up for each journey and mode, so only these sums are counted at three levels.
    A position without a mode or route counts in the other levels.
    """
    rows = positions.where("timestamp_int IS NOT NULL")
    sums = rows.groupBy(epoch_day("timestamp_int").alias("day"), transport_mode(F.col("envelope_topic")).alias("mode"), *JOURNEY).agg(
        F.count("*").alias("n"), F.sum("speed").alias("speed"), F.count("speed").alias("speeds"),
        F.sum("delay").alias("delay"), F.count("delay").alias("delays"), F.count_if(on_time(F.col("delay"))).alias("on_time"))
    levels = {"network": F.lit("all"), "mode": F.col("mode"), "route": F.col("route_id")}
    level = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in levels.items()]))
    return sums.select("*", level.alias("at")).where("at.name IS NOT NULL").groupBy("day", "at.level", "at.name").agg(
        F.sum("n").alias("positions"),
        F.count_distinct(*VEHICLE).alias("vehicles"),
        F.count_distinct(*JOURNEY).alias("journeys"),  # rows with a NULL belong to no journey
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("mean_speed"),
        F.try_divide(F.sum("delay"), F.sum("delays")).alias("mean_delay"),
        F.try_divide(F.sum("on_time"), F.sum("delays")).alias("on_time_share"),
    )


def stop_dwell(positions: DataFrame) -> DataFrame:
    """How long vehicles stand at each stop, per route.

    A stand is a run of two or more consecutive positions of a journey that name
    the same stop; it lasts from the first to the last of them.
    """
    rows = positions.where("route_id IS NOT NULL AND timestamp_int IS NOT NULL").select(*JOURNEY, *ROW_ORDER, "stop_id")
    rows = with_neighbours(rows, JOURNEY, ROW_ORDER, "timestamp_int", ["stop_id"], prev="_p", keep_key=True)
    starts = rows.withColumn("_start", F.when(~F.col("stop_id").eqNullSafe(F.col("_p.stop_id")), F.struct(*ROW_ORDER)))
    runs = forward_fill(starts, JOURNEY, ROW_ORDER, "timestamp_int", "_start", "_run").where("stop_id IS NOT NULL")
    stands = runs.groupBy(*JOURNEY, "_run", "stop_id").agg(
        F.count("*").alias("n"), (F.max("timestamp_int") - F.min("timestamp_int")).alias("seconds")).where("n > 1")
    return stands.groupBy("route_id", F.col("stop_id").cast("string").alias("stop_id")).agg(
        F.count("*").alias("stands"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))


def trip_delivery_daily(updates: DataFrame, positions: DataFrame) -> DataFrame:
    """Announced trips per route and day, and how many of them ran, were cancelled or were never seen.

    A trip is what its latest update says. It ran if a position has its route, day
    and start time; else it is cancelled if no update of it ever listed a stop.
    """
    names = ["trip_id", "route_id", "start_date", "start_time"]
    staged = updates.select(F.col("timestamp").alias("broker_ts"), "partition", "offset", "value")
    parsed = parse_trip_updates(staged, keep=["broker_ts", "partition", "offset"]).where("stop_time_updates IS NOT NULL")
    for name in names:
        parsed = parsed.where(F.col(name) != "")
    trips = parsed.groupBy("trip_id").agg(
        F.max_by(F.struct(*names[1:]), F.struct("broker_ts", "partition", "offset")).alias("t"),
        F.max(F.size("stop_time_updates") > 0).alias("listed"))
    date = F.when(F.col("t.start_date").rlike(r"^[0-9]{8}\z"), F.try_to_timestamp("t.start_date", F.lit("yyyyMMdd")).cast("date"))
    trips = trips.select("t.route_id", date.alias("day"), F.substring("t.start_time", 1, 5).alias("start_time"), "listed").where("day IS NOT NULL")
    seen = positions.select("route_id", F.col("operating_day").alias("_day"), "start_time", F.lit(True).alias("seen")).distinct()
    both = trips.withColumn("_day", F.col("day").cast("string")).join(seen, ["route_id", "_day", "start_time"], "left")
    ran = F.col("seen").isNotNull()
    return both.groupBy("route_id", "day").agg(
        F.count("*").alias("announced"), F.count_if(ran).alias("run"),
        F.count_if(~ran & ~F.col("listed")).alias("cancelled"), F.count_if(~ran & F.col("listed")).alias("unseen"))


def train_bus_connections(predictions: DataFrame, topics: DataFrame, min_transfer: int = 60, max_wait: int = 1800) -> DataFrame:
    """Per stop and route: arrivals, those that no departure of the other mode follows in time, and the mean wait of the others.

    Only trains and buses count, at stops that both serve. A route's mode is the
    most frequent one in its vehicles' ``topics``. Departures of a mode are gathered by stop and
    half hour, so an arrival meets one row, not every departure.
    """
    counts = topics.where("mode IS NOT NULL").groupBy("route_id", "mode").agg(F.count("*").alias("n"))
    modes = counts.groupBy("route_id").agg(F.min_by("mode", F.struct(-F.col("n"), "mode")).alias("mode")).where("mode IN ('train', 'bus')")
    rows = predictions.join(modes, "route_id").select("stop_id", "route_id", "mode", "arrival_time", "departure_time")
    shared = rows.groupBy("stop_id").agg(F.count_distinct("mode").alias("modes")).where("modes = 2").select("stop_id")
    bucket = lambda time: F.floor(time / max_wait).cast("bigint")
    time, arrival = F.col("departure_time"), F.col("arrival_time")
    other = F.when(F.col("mode") == "bus", "train").otherwise("bus")
    departures = rows.where(time.isNotNull()).select(
        "stop_id", other.alias("mode"), time, F.explode(F.sequence(bucket(F.try_subtract(time, F.lit(max_wait))), bucket(F.try_subtract(time, F.lit(min_transfer))))).alias("_b"),
    ).groupBy("stop_id", "mode", "_b").agg(F.collect_set("departure_time").alias("_departures"))
    arrivals = rows.where(arrival.isNotNull()).join(shared, "stop_id", "left_semi").withColumn("_b", bucket(arrival))
    met = arrivals.join(departures, ["stop_id", "mode", "_b"], "left")
    first = F.array_min(F.filter("_departures", lambda d: d.between(F.try_add(arrival, F.lit(min_transfer)), F.try_add(arrival, F.lit(max_wait)))))
    return met.withColumn("wait", first - arrival).groupBy("stop_id", "route_id", "mode").agg(
        F.count("*").alias("arrivals"), F.count_if(F.col("wait").isNull()).alias("unconnected"), F.avg("wait").alias("mean_wait"))


# ---------------------------------------------------------------- jobs over a table folder


def daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI table of the network, its modes and its routes."""
    return daily_kpis(clean_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC), [*JOURNEY, "timestamp_int", "speed", "delay"], extras=True))


def stop_dwell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stands of vehicles at stops."""
    return stop_dwell(clean_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC), [*JOURNEY, "timestamp_int", "stop_id"]))


def trip_delivery_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced trips compared with trips seen running."""
    seen = clean_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC), ["route_id", "operating_day", "start_time"])
    return trip_delivery_daily(read_topic(spark, data_dir, schemas.TRIP_TOPIC), seen)


def train_bus_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well trains and buses connect at the stops that both serve."""
    return train_bus_connections(latest_predictions(spark, data_dir), vehicle_topic_fields(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC)))
