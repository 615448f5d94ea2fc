"""Feed flattening: literal edge cases and whole-table comparisons with the plain-Python versions."""

from __future__ import annotations

import json

import brute
from helpers import assert_same

from transitflow.plans import feeds

VEHICLE_TOPIC = "/hfp/v2/journey/ongoing/vp/bus/0012/00401"
# Made-up vehicle message for the test.
VP = {"VP": {"desi": "55", "dir": "1", "oper": 12, "veh": 401, "tst": "2024-01-01T08:00:00.000Z", "tsi": 1704096000,
             "spd": 8.5, "hdg": 90, "lat": 60.25, "long": 24.75, "acc": 0.25, "dl": -45, "odo": 1200.0, "drst": 0,
             "oday": "2024-01-01", "jrn": 7, "line": 3, "start": "09:45", "loc": "GPS", "stop": 1000001, "route": "R55", "occu": 0}}


def _records(spark, values, topic="t"):
    rows = [(i, 0, topic, None, None if v is None else (v.encode() if isinstance(v, str) else v), None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset bigint, partition int, topic string, key binary, value binary, timestamp timestamp")


def _envelope(inner) -> str:
    return json.dumps({"topic": VEHICLE_TOPIC, "message": inner if isinstance(inner, str) else json.dumps(inner)})


def test_vehicle_literal_and_edge_cases(spark):
    bad_veh = json.loads(json.dumps(VP))
    bad_veh["VP"]["veh"] = "x"
    frac = json.loads(json.dumps(VP))
    frac["VP"]["hdg"] = 90.5
    num_text = json.loads(json.dumps(VP))
    num_text["VP"]["desi"] = 55
    values = [_envelope(VP), "{bad", "{}", None, _envelope({"vp": VP["VP"]}), _envelope(bad_veh), _envelope(frac), _envelope(num_text), "", "null"]
    out = feeds.vehicle_positions(_records(spark, values)).collect()
    assert len(out) == len(values)
    first = out[0].asDict()
    assert first["destination"] == "55" and first["vehicle_id"] == 401 and first["delay"] == -45 and first["odometer"] == 1200.0
    assert "stop" not in first
    for row in out[1:5] + out[8:]:
        assert all(v is None for v in row)
    assert out[5]["vehicle_id"] is None and out[5]["operator"] == 12
    assert out[6]["heading"] is None and out[6]["speed"] == 8.5
    assert out[7]["destination"] is None and out[7]["route_id"] == "R55"


def test_weather_first_condition_only(spark):
    # Made-up weather document for the test.
    doc = {"coord": {"lon": 24.75, "lat": 60.25}, "weather": [{"id": 600, "main": "Snow", "description": "light snow"},
           {"id": 701, "main": "Mist", "description": "mist"}], "main": {"temp": -4.5, "feels_like": -9.0, "pressure": 1008,
           "humidity": 91}, "visibility": 4000, "wind": {"speed": 5.5, "deg": 200}, "clouds": {"all": 100}, "dt": 1704096000,
           "sys": {"country": "FI"}, "name": "Helsinki"}
    empty = dict(doc, weather=[])
    rows = feeds.weather_observations(_records(spark, [json.dumps(doc), json.dumps(empty), "{bad"])).collect()
    assert rows[0]["weather_main"] == "Snow" and rows[0]["temperature"] == -4.5 and rows[0]["timestamp"] == 1704096000
    assert rows[1]["weather_main"] is None and rows[1]["weather_description"] is None and rows[1]["city_name"] == "Helsinki"
    assert all(v is None for v in rows[2])


def test_trip_stop_times_defaults(spark):
    # Made-up trip update for the test.
    doc = {"trip_id": "T1", "start_time": "10:00:00", "start_date": "20240101", "stop_time_updates": [
        {"stop_id": "S1", "arrival_time": 1704096000, "departure_time": 1704096030},
        {"stop_id": "", "arrival_time": 0, "departure_time": 1704096300},
        {"stop_id": None, "arrival_time": 1704096600}]}
    empty = dict(doc, stop_time_updates=[])
    rows = feeds.trip_stop_times(_records(spark, [json.dumps(doc), json.dumps(empty), "{bad"])).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == sorted([
        ("T1", "N/A", "10:00:00", "20240101", "S1", "2024-01-01 08:00:00", "2024-01-01 08:00:30"),
        ("T1", "N/A", "10:00:00", "20240101", "", "1970-01-01 00:00:00", "2024-01-01 08:05:00"),
        ("T1", "N/A", "10:00:00", "20240101", "N/A", "2024-01-01 08:10:00", "N/A"),
    ])


def test_service_alert_pairs(spark):
    # Made-up alert for the test.
    doc = {"active_period": [{"start": 1704096000, "end": 1704099600}, {"start": 1704182400}],
           "informed_entity": [{"agency_id": "A1", "route_id": "R55"}, {"route_id": "", "stop_id": "S1"}],
           "header_text": "Pysäkki siirretty"}
    rows = feeds.service_alerts(_records(spark, [json.dumps(doc), json.dumps(dict(doc, active_period=[]))])).collect()
    assert len(rows) == 4
    assert {r["description_text"] for r in rows} == {"No Description"}
    assert {(r["agency_id"], r["route_id"], r["stop_id"]) for r in rows} == {("A1", "R55", "N/A"), ("N/A", "", "S1")}
    assert sorted({r["active_end"] for r in rows}, key=str) == sorted({"2024-01-01 09:00:00", None}, key=str)


def test_combined_feed_routes_by_topic(spark):
    weather = json.dumps({"dt": 1704096000, "name": "Helsinki", "coord": {"lon": 1.5, "lat": 2.5}})
    recs = _records(spark, [weather], topic="weather-data").unionByName(
        _records(spark, [_envelope(VP)], topic="mqtt-data")).unionByName(_records(spark, [weather], topic="other"))
    rows = feeds.combined_feed(recs).collect()
    assert len(rows) == 2
    stamps = sorted(r["timestamp"] for r in rows)
    assert stamps == ["1704096000", "2024-01-01T08:00:00.000Z"]
    assert len(rows[0]) == 33


def test_vehicle_positions_match_plain_python(spark, odd_dir):
    assert_same(feeds.vehicle_positions_job(spark, odd_dir).collect(), brute.vehicle_positions(odd_dir))


def test_weather_observations_match_plain_python(spark, odd_dir):
    assert_same(feeds.weather_observations_job(spark, odd_dir).collect(), brute.weather_observations(odd_dir))


def test_service_alerts_match_plain_python(spark, odd_dir):
    assert_same(feeds.service_alerts_job(spark, odd_dir).collect(), brute.service_alerts(odd_dir))


def test_combined_feed_is_sum_of_both(spark, odd_dir):
    n = feeds.combined_feed_job(spark, odd_dir).count()
    assert n == len(brute.vehicle_positions(odd_dir)) + len(brute.weather_observations(odd_dir))


def test_feed_transforms_do_not_shuffle_and_parse_once(spark, small_dir):
    cases = [(feeds.vehicle_positions, "vehicle_feed"), (feeds.weather_observations, "weather_feed"),
             (feeds.trip_stop_times, "trip_update_feed"), (feeds.service_alerts, "alert_feed")]
    for transform, table in cases:
        raw = spark.read.parquet(f"{small_dir}/{table}.parquet")
        plan = transform(raw)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    vehicles = spark.read.parquet(f"{small_dir}/vehicle_feed.parquet")
    filtered = feeds.vehicle_positions(vehicles).where("operator IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL")
    # One parse of the envelope and one of the message text: filters must not copy them.
    assert filtered._jdf.queryExecution().executedPlan().toString().count("parseJson") == 2


def test_sparse_merge_equals_single_stream_routing(spark, odd_dir):
    w = feeds.weather_observations_job(spark, odd_dir)
    v = feeds.vehicle_positions_job(spark, odd_dir)
    merged = feeds.merge_weather_and_vehicles(w, v)
    assert merged.columns == feeds.schemas.COMBINED_COLUMNS
    assert_same(merged.collect(), feeds.combined_feed_job(spark, odd_dir).collect())


def test_epoch_text_in_another_zone(spark):
    from pyspark.sql import functions as F

    from transitflow.functions.time import format_epoch

    row = spark.range(1).select(format_epoch(F.lit(1704096000)).alias("utc"), format_epoch(F.lit(1704096000), tz="Europe/Helsinki").alias("hel")).first()
    assert (row["utc"], row["hel"]) == ("2024-01-01 08:00:00", "2024-01-01 10:00:00")
