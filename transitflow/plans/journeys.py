"""Journeys by timetable: the earliest arrival at every stop, for each useful number of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.plans.trips import latest_predictions
from transitflow.session import stored

# 2025-11-03 06:00 UTC, a Monday morning.
START = 1762149600
ARRIVAL_SCHEMA = "stop_id string, changes int, arrival_time bigint"


def main_departure_stop(predictions: DataFrame) -> str | None:
    """The stop with the most departures, ties to the smallest id."""
    counts = predictions.where("departure_time IS NOT NULL").groupBy("stop_id").agg(F.count("*").alias("n"))
    row = counts.orderBy(F.desc("n"), "stop_id").first()
    return row and row["stop_id"]


def earliest_arrivals(predictions: DataFrame, source_stop: str | None = None, start: int = START, transfer: int = 60) -> DataFrame:
    """(stop_id, changes, arrival_time): for each stop, every number of changes that brings one there earlier than fewer do.

    A search in rounds, one for each ride. A round starts at the stops that the last
    one reached earlier than before: the first departure from there at which a trip can be
    boarded decides which of its later stops it reaches. Only the earliest arrival at a
    stop counts, and only if it improves. So rounds end with the last useful change,
    and a round's rows are at most the timetable's.
    """
    spark = predictions.sparkSession
    trips = stored(predictions.select("trip_id", "stop_id", "arrival_time", "departure_time"), "timetable")
    source_stop = source_stop if source_stop is not None else main_departure_stop(trips)
    if source_stop is None:
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    # The first ride needs no transfer time.
    reached = spark.createDataFrame([(source_stop, 0, start, start)], ARRIVAL_SCHEMA + ", ready bigint")
    known, best, changes = reached.drop("ready"), reached.select("stop_id", F.col("arrival_time").alias("best")), 0
    while True:
        boarded = trips.join(reached.select("stop_id", "ready"), "stop_id").where("departure_time >= ready").groupBy("trip_id").agg(F.min("departure_time").alias("boarded"))
        arrivals = trips.join(boarded, "trip_id").where("arrival_time >= boarded").groupBy("stop_id").agg(F.min("arrival_time").alias("arrival_time"))
        better = arrivals.join(best, "stop_id", "left").where("best IS NULL OR arrival_time < best")
        reached = stored(better.select("stop_id", F.lit(changes).alias("changes"), "arrival_time", F.try_add("arrival_time", F.lit(transfer)).alias("ready")), "reached")
        if reached.isEmpty():
            return known
        known = known.union(reached.drop("ready"))
        best = known.groupBy("stop_id").agg(F.min("arrival_time").alias("best"))
        changes += 1


def earliest_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrivals from the busiest stop on Monday morning."""
    return earliest_arrivals(latest_predictions(spark, data_dir))
