"""The DuckDB statements of query results agree with the Spark jobs."""

from __future__ import annotations

import duckdb
import pytest
from helpers import assert_same

from transitflow.plans import quality, trips, vehicles, weather
from transitflow.plans import feeds
from transitflow.sql.statements import ORACLE_SQL

JOBS = {
    "station_latest_weather": weather.station_latest_weather_job,
    "weather_daily_summary": weather.weather_daily_summary_job,
    "weather_conditions_unnested": weather.weather_conditions_unnested_job,
    "trip_latest_predictions": trips.trip_latest_predictions_job,
    "stop_arrivals_hourly": trips.stop_arrivals_hourly_job,
    "cancelled_trips": trips.cancelled_trips_job,
    "trip_stop_times": feeds.trip_stop_times_job,
    "service_alerts": feeds.service_alerts_job,
    "vehicle_positions": feeds.vehicle_positions_job,
    "weather_observations": feeds.weather_observations_job,
    "landed_record_dedup": quality.landed_record_dedup_job,
    "vehicle_position_dedup": vehicles.vehicle_position_dedup_job,
    "vehicle_latest_state": vehicles.vehicle_latest_state_job,
    "fleet_summary": vehicles.fleet_summary_job,
    "route_performance": vehicles.route_performance_job,
    "occupancy_by_route_hour": vehicles.occupancy_by_route_hour_job,
    "position_heatmap": vehicles.position_heatmap_job,
    "top_talker_vehicles": vehicles.top_talker_vehicles_job,
    "message_lateness": vehicles.message_lateness_job,
    "weather_observation_dedup": weather.weather_observation_dedup_job,
    "weather_hourly_station": weather.weather_hourly_station_job,
}
TABLES = ["vehicle_feed", "weather_feed", "trip_update_feed", "alert_feed"]


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_statement_matches_job(spark, duck, odd_dir, name):
    want = duck.execute(ORACLE_SQL[name]).fetchall()
    got = JOBS[name](spark, odd_dir).collect()
    assert_same(got, want)
