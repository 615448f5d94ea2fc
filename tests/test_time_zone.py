"""Results do not depend on the session time zone (the caller owns the session)."""

from __future__ import annotations

from helpers import bag

from transitflow.plans import alerts, feeds, vehicles, weather


def test_results_ignore_session_time_zone(spark, odd_dir):
    jobs = [feeds.trip_stop_times_job, vehicles.occupancy_by_route_hour_job, vehicles.message_lateness_job,
            weather.weather_daily_summary_job, alerts.alerts_per_route_daily_job, vehicles.vehicle_clock_skew_job]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [bag(job(spark, odd_dir).collect()) for job in jobs]
        assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
