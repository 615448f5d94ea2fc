"""Trip-update analyses: latest predictions, change feeds, cancellations and the stop network.

Every poll republishes each active trip, so the raw feed is highly repetitive.
The jobs reduce it with keyed max-by aggregations (partial per input
partition) before anything joins or orders it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions.time import epoch_hour
from transitflow.operators.sequence import running_count, with_neighbours
from transitflow.plans.feeds import parse_trip_updates, trip_stop_elements
from transitflow.sources.landed import read_topic

TRIP_STOP = ["trip_id", "stop_id"]


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def _null_if_blank(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def _null_if_zero(c: str) -> Column:
    return F.when(F.col(c) != F.lit(0), F.col(c))


def stop_elements(records: DataFrame, distinct: bool = False) -> DataFrame:
    """Stop updates with their record's broker time, partition, offset and list position.

    Only elements naming a trip and a stop (non-empty text) are kept.
    ``distinct`` first collapses re-landed copies of a record.
    """
    if distinct:
        records = records.dropDuplicates(["partition", "offset"])
    staged = records.select(F.col("timestamp").alias("broker_ts"), "partition", "offset", "value")
    rows = trip_stop_elements(staged, keep=["broker_ts", "partition", "offset"])
    return rows.where(_nonempty("trip_id") & _nonempty("stop_id"))


def trip_latest_predictions(records: DataFrame) -> DataFrame:
    """Latest predicted arrival and departure per (trip, stop): last record wins, stops dropped later keep theirs."""
    rows = stop_elements(records)
    order = F.struct("broker_ts", "partition", "offset", "stop_index")
    pick = F.struct(
        _null_if_blank("route_id").alias("route_id"),
        _null_if_blank("start_date").alias("start_date"),
        _null_if_zero("arrival_time").alias("arrival_time"),
        _null_if_zero("departure_time").alias("departure_time"),
        F.col("broker_ts").alias("updated_at"),
    )
    latest = rows.groupBy(*TRIP_STOP).agg(F.max_by(pick, order).alias("_l"))
    return latest.select(*TRIP_STOP, "_l.*")


def trip_prediction_changes(records: DataFrame) -> DataFrame:
    """Change feed per (trip, stop): the first prediction and every one that differs from the previous."""
    rows = stop_elements(records, distinct=True).select(
        *TRIP_STOP, "broker_ts", "partition", "offset", "stop_index", "arrival_time", "departure_time",
        F.unix_seconds("broker_ts").alias("_sec"),
    )
    order = ["broker_ts", "partition", "offset", "stop_index"]
    rows = with_neighbours(rows, TRIP_STOP, order, "_sec", ["arrival_time", "departure_time"], prev="_p", keep_key=True)
    changed = F.col("_p").isNull() | ~(
        F.col("arrival_time").eqNullSafe(F.col("_p.arrival_time")) & F.col("departure_time").eqNullSafe(F.col("_p.departure_time"))
    )
    rows = rows.withColumn("_change", changed)
    counted = running_count(rows, TRIP_STOP, order, "_sec", "_change", "_seq")
    return counted.where("_change").select(
        *TRIP_STOP,
        F.col("_seq").cast("int").alias("seq"),
        "arrival_time",
        "departure_time",
        F.col("broker_ts").alias("seen_at"),
    )


def trip_prediction_revisions(records: DataFrame) -> DataFrame:
    """How the predicted arrival at each (trip, stop) evolved: count, distinct values, first, last, drift."""
    rows = stop_elements(records, distinct=True).where(F.col("arrival_time").isNotNull() & (F.col("arrival_time") != 0))
    first_order = F.struct("broker_ts", "partition", "offset", (-F.col("stop_index")).alias("i"))
    last_order = F.struct("broker_ts", "partition", "offset", "stop_index")
    agg = rows.groupBy(*TRIP_STOP).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("arrival_time").alias("distinct_values"),
        F.min_by("arrival_time", first_order).alias("first_arrival"),
        F.max_by("arrival_time", last_order).alias("last_arrival"),
    )
    return agg.withColumn("drift_seconds", F.try_subtract("last_arrival", "first_arrival"))


def cancelled_trips(records: DataFrame) -> DataFrame:
    """Trips whose latest update lists no stops, with how many distinct updates the trip had."""
    staged = records.select(F.col("timestamp").alias("broker_ts"), "partition", "offset", "value")
    parsed = parse_trip_updates(staged, keep=["broker_ts", "partition", "offset"]).where(
        _nonempty("trip_id") & F.col("stop_time_updates").isNotNull()
    )
    latest = parsed.groupBy("trip_id").agg(
        F.max_by(
            F.struct("route_id", "start_date", "start_time", F.size("stop_time_updates").alias("n"), "broker_ts"),
            F.struct("broker_ts", "partition", "offset"),
        ).alias("_l"),
        F.count_distinct("partition", "offset").alias("updates"),
    )
    return latest.where(F.col("_l.n") == 0).select(
        "trip_id",
        F.col("_l.route_id").alias("route_id"),
        F.col("_l.start_date").alias("start_date"),
        F.col("_l.start_time").alias("start_time"),
        F.col("_l.broker_ts").alias("seen_at"),
        "updates",
    )


def stop_headways(predictions: DataFrame) -> DataFrame:
    """Gaps between consecutive predicted arrivals of one route at one stop."""
    rows = predictions.where(F.col("route_id").isNotNull() & F.col("arrival_time").isNotNull()).select(
        "stop_id", "route_id", "trip_id", "arrival_time"
    )
    rows = with_neighbours(rows, ["stop_id", "route_id"], ["arrival_time", "trip_id"], "arrival_time", ["trip_id", "arrival_time"], prev="_p")
    return rows.where(F.col("_p").isNotNull()).select(
        "stop_id",
        "route_id",
        "trip_id",
        F.col("_p.trip_id").alias("prev_trip_id"),
        "arrival_time",
        (F.col("arrival_time") - F.col("_p.arrival_time")).alias("headway_seconds"),
    )


def stop_arrivals_hourly(predictions: DataFrame) -> DataFrame:
    """Predicted arrivals and distinct routes per stop and UTC hour."""
    rows = predictions.where(F.col("arrival_time").isNotNull())
    return rows.groupBy("stop_id", epoch_hour("arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("route_id").alias("routes")
    )


def stop_links(predictions: DataFrame) -> DataFrame:
    """Consecutive stops of each trip, ordered by predicted time, with the travel time between them.

    A trip's latest predictions hold one row per stop it serves, so a window
    per trip is bounded by the length of a route.
    """
    rows = predictions.withColumn("_time", F.coalesce("arrival_time", "departure_time")).where(F.col("_time").isNotNull())
    w = Window.partitionBy("trip_id").orderBy("_time", "stop_id")
    nxt = rows.withColumn("_next", F.lead(F.struct("stop_id", "_time")).over(w))
    links = nxt.where(F.col("_next").isNotNull()).select(
        "trip_id",
        "route_id",
        F.col("stop_id").alias("from_stop"),
        F.col("_next.stop_id").alias("to_stop"),
        F.try_subtract("_next._time", F.coalesce("departure_time", "arrival_time")).alias("travel"),
    )
    return links.where(F.col("from_stop") != F.col("to_stop"))


def stop_sequence_edges(predictions: DataFrame) -> DataFrame:
    """The directed stop-to-stop network: trips, routes and travel times per edge."""
    return stop_links(predictions).groupBy("from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("route_id").alias("routes"),
        F.min("travel").alias("min_travel"),
        F.avg("travel").alias("mean_travel"),
    )


def transfer_gaps(predictions: DataFrame, min_transfer: int = 60, max_wait: int = 1800, missed_before: int = 120) -> DataFrame:
    """For each arrival at a stop, the first departure of every other route there within the transfer window.

    The departures of one route at one stop are gathered by time bucket (an hour
    of one timetable at most). An arrival meets one such row for each other route,
    not every departure, so the join is about as large as its result.
    """
    rows = predictions.where(F.col("route_id").isNotNull())
    bucket = lambda time: F.floor(time / max_wait).cast("bigint")
    arrivals = rows.where(F.col("arrival_time").isNotNull()).select(
        "stop_id", "trip_id", "route_id", "arrival_time", bucket(F.col("arrival_time")).alias("_b"))
    time = F.col("departure_time")
    departures = rows.where(time.isNotNull()).select(
        "stop_id", F.col("route_id").alias("to_route_id"), F.struct("departure_time", "trip_id").alias("_d"),
        F.explode(F.sequence(bucket(F.try_subtract(time, F.lit(max_wait))), bucket(F.try_add(time, F.lit(missed_before))))).alias("_b"),
    ).groupBy("stop_id", "to_route_id", "_b").agg(F.collect_list("_d").alias("_departures"))
    arrival = F.col("arrival_time")
    # NULL beyond 64 bits, and no departure is compared with that.
    after = lambda seconds: F.try_add(arrival, F.lit(seconds))
    catchable = lambda d: d["departure_time"].between(after(min_transfer), after(max_wait))
    missed = lambda d: (d["departure_time"] >= after(-missed_before)) & (d["departure_time"] < after(min_transfer))
    met = arrivals.join(departures, ["stop_id", "_b"]).where(F.col("to_route_id") != F.col("route_id"))
    met = met.withColumn("_next", F.array_min(F.filter("_departures", catchable))).where(F.col("_next").isNotNull())
    return met.select(
        "stop_id",
        "trip_id",
        "route_id",
        "to_route_id",
        "arrival_time",
        F.col("_next.trip_id").alias("next_trip_id"),
        (F.col("_next.departure_time") - arrival).alias("wait_seconds"),
        F.exists("_departures", missed).alias("just_missed"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, schemas.TRIP_TOPIC)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_latest_predictions over the landed trip-update table."""
    return trip_latest_predictions(_feed(spark, data_dir))


def trip_latest_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prediction per trip and stop."""
    return latest_predictions(spark, data_dir)


def trip_prediction_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of trip stop predictions."""
    return trip_prediction_changes(_feed(spark, data_dir))


def trip_prediction_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolution of predicted arrivals per trip stop."""
    return trip_prediction_revisions(_feed(spark, data_dir))


def cancelled_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose latest update lists no stops."""
    return cancelled_trips(_feed(spark, data_dir))


def stop_headways_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headways per stop and route."""
    return stop_headways(latest_predictions(spark, data_dir))


def stop_arrivals_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and routes per stop and hour."""
    return stop_arrivals_hourly(latest_predictions(spark, data_dir))


def stop_sequence_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed stop network with trip counts and travel times."""
    return stop_sequence_edges(latest_predictions(spark, data_dir))


def transfer_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits for connections between routes at each stop."""
    return transfer_gaps(latest_predictions(spark, data_dir))

