"""Delays over days, weeks and months: summaries that add up, and days on which a route's level shifts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions.time import epoch_day
from transitflow.plans.vehicles import VEHICLE, clean_positions
from transitflow.session import stored
from transitflow.shipping import by_value
from transitflow.sources.landed import read_topic

# Sizes of the sketches. Their errors, 0.7 percent for vehicles and 0.4 percent of the ranks for delays, are one standard deviation.
VEHICLE_SKETCH, DELAY_SKETCH = 14, 800
# What a cut costs, in squared seconds.
PENALTY = 3600.0


def daily_summaries(positions: DataFrame) -> DataFrame:
    """One row for each route and UTC day: positions, and sketches of its vehicles and delays that can be merged."""
    rows = positions.where("route_id IS NOT NULL").withColumn("day", epoch_day("timestamp_int")).where("day IS NOT NULL")
    vehicle = F.shiftleft(F.col("operator").cast("long"), 32) + F.col("vehicle_id")
    return rows.groupBy("route_id", "day").agg(
        F.count("*").alias("positions"), F.hll_sketch_agg(vehicle, VEHICLE_SKETCH).alias("vehicles"),
        F.kll_sketch_agg_bigint(F.col("delay").cast("long"), DELAY_SKETCH).alias("delays"), F.count("delay").alias("n_delays"))


def period_rollups(daily: DataFrame) -> DataFrame:
    """Days, weeks (from Monday on) and months of each route, from its :func:`daily_summaries` alone.

    ``vehicles`` is an estimate, as are the ranks of ``p50`` and ``p90``, which are delays that occurred.
    """
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    periods = F.array(period("day", F.col("day")), period("week", F.date_sub("day", F.weekday("day"))), period("month", F.trunc("day", "month")))
    merged = daily.withColumn("p", F.explode(periods)).groupBy("route_id", "p.period", "p.period_start").agg(
        F.sum("positions").alias("positions"), F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"),
        F.kll_merge_agg_bigint(F.when(F.col("n_delays") > 0, F.col("delays"))).alias("delays"), F.sum("n_delays").alias("n"))
    quantile = lambda rank: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(rank))).cast("int")
    return merged.select("route_id", "period", "period_start", "positions", "vehicles", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def best_cuts(series: list[float], penalty: float) -> list[int]:
    """Where to cut a series so that the squared distances to each run's mean, and ``penalty`` for each cut, add up to the least.

    Among equal sums, the one with fewer cuts wins, then the one with the earlier cuts.
    """
    values = np.array(series) - np.mean(series)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    near = 1e-9 * max(1.0, squares[-1])
    # The best way to cut each beginning of the series: its cost, and its cuts.
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    costs = np.array([-penalty])
    for end in range(1, len(values) + 1):
        start = np.arange(end)
        total = costs + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        ties = np.flatnonzero(total <= total.min() + near)
        cuts = min((best[i][1] + [int(i)] * bool(i > 0) for i in ties), key=lambda cuts: (len(cuts), cuts))
        best.append((float(total.min()), cuts))
        costs = np.append(costs, total.min())
    return best[-1][1]


def _shifts(penalty: float):
    def route(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        delays, days = table.column("delay").to_pylist(), table.column("day").to_pylist()
        cuts = best_cuts(delays, penalty)
        levels = [float(np.mean(delays[a:b])) for a, b in zip([0, *cuts], [*cuts, len(delays)])]
        return pa.table({"route_id": pa.array(table.column("route_id").to_pylist()[: len(cuts)], pa.string()), "day": pa.array([days[i] for i in cuts], pa.date32()),
                         "level_before": pa.array(levels[:-1], pa.float64()), "level_after": pa.array(levels[1:], pa.float64())})

    return route


def route_delay_shifts(positions: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The days on which a route's daily mean delay moves to a new level, and the levels before and after.

    Spark adds up the days first, so a route is one short series, however many positions it has.
    """
    rows = positions.dropna(subset=["route_id", "delay"]).withColumn("day", epoch_day("timestamp_int")).where("day IS NOT NULL")
    daily = rows.groupBy("route_id", "day").agg(F.avg("delay").alias("delay"))
    return daily.groupBy("route_id").applyInArrow(_shifts(penalty), "route_id string, day date, level_before double, level_after double")


# ---------------------------------------------------------------- jobs over a table folder


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_positions(read_topic(spark, data_dir, schemas.VEHICLE_TOPIC), [*VEHICLE, "route_id", "timestamp_int", "delay"])


def period_rollups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active vehicles and delays of each route by day, week and month, from stored daily summaries."""
    return period_rollups(stored(daily_summaries(_clean(spark, data_dir)), "daily-summaries"))


def route_delay_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a route's usual delay shifts."""
    return route_delay_shifts(_clean(spark, data_dir))


by_value(__name__)
