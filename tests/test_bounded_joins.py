"""Joins that must not grow with history or with one busy vehicle, and column pruning. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from transitflow.plans import alerts, vehicles, weather

POSITION = "operator int, vehicle_id int, timestamp string, timestamp_int bigint, latitude double, longitude double, delay int, route_id string, direction string"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_fleet_summary_reads_only_its_columns(spark, odd_dir):
    plan = _plan(vehicles.fleet_summary_job(spark, odd_dir))
    assert "$.route" in plan
    assert not [field for field in ("$.lat", "$.spd", "$.desi", "$.occu") if field in plan]


def test_stuck_vehicle_counts_every_pair_with_others(spark):
    rows = [(1, 1, f"{i}", 1000 + i % 3, 60.0, 25.0, 0, "r", "1") for i in range(300)]
    rows += [(1, 2, "x", 1001, 60.0001, 25.0, 0, "r", "1"), (1, 3, "far", 1001, 60.01, 25.0, 0, "r", "1"), (2, 1, "late", 1033, 60.0, 25.0, 0, "r", "1")]
    got = vehicles.bus_bunching(spark.createDataFrame(rows, POSITION)).select("operator_a", "vehicle_a", "operator_b", "vehicle_b", "matches").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 2, 300)]


def test_nearest_station_among_many(spark):
    rng = random.Random(3)
    spots = [(s, 60 + rng.random(), 24 + 2 * rng.random()) for s in range(40)]
    spots += [(90, 60.5, 25.1), (91, 60.5, 24.9)]  # equally far from (60.5, 25.0)
    obs = [(s, rng.randrange(0, 9000), lat, lon, float(i), "Rain", 1.0) for i, (s, lat, lon) in enumerate(spots * 4)]
    obs = list({(o[0], o[1]): o for o in obs}.values())
    pos = [(1, i, "t", rng.randrange(0, 12000), 60 + rng.random(), 24 + 2 * rng.random(), 0, "r", "1") for i in range(300)]
    pos.append((2, 1, "tie", 5000, 60.5, 25.0, 0, "r", "1"))
    obs += [(90, 4990, 60.5, 25.1, 1.0, "Snow", 1.0), (91, 4980, 60.5, 24.9, 2.0, "Snow", 1.0)]

    def metres(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    want = {}
    for p in pos:
        seen = [o for o in obs if p[3] - 3600 <= o[1] <= p[3]]
        best = min(((round(metres(p[4], p[5], o[2], o[3]), 12), o[0]) for o in seen), default=(0, None))[1]
        want[p[:2]] = (best, max((o[1] for o in seen if o[0] == best), default=None))
    observed = spark.createDataFrame(obs, "station_id int, s bigint, latitude double, longitude double, temperature double, weather_main string, wind_speed double")
    got = weather.vehicle_weather_asof(spark.createDataFrame(pos, POSITION), observed.withColumn("observed_at", F.timestamp_seconds("s")))
    rows = got.select("operator", "vehicle_id", "station_id", F.unix_seconds("observed_at").alias("s")).collect()
    assert len(rows) == len(pos)
    tie = next(r for r in rows if r.operator == 2)
    assert tie.station_id in (90, 91) or want[(2, 1)][0] not in (90, 91)
    assert {(r.operator, r.vehicle_id): (r.station_id, r.s) for r in rows if r.operator == 1} == {k: v for k, v in want.items() if k[0] == 1}


def test_a_map_cell_keeps_few_of_many_stations(spark):
    spots = [(i * 40 + j, 60 + i / 40, 24 + j / 20) for i in range(40) for j in range(40)]
    sites = spark.createDataFrame([(0, (*spot, 3600, None)) for spot in spots], "_slot bigint, site struct<station_id: int, latitude: double, longitude: double, until: bigint, since: bigint>")
    cells = [(0, 6000 + 7 * i, 2400 + 13 * i) for i in range(14)]
    near = weather._near_stations(spark.createDataFrame(cells, "_slot bigint, _lat bigint, _lon bigint"), sites, F.lit(0), F.lit(599), 0.01).collect()
    assert len(near) == len(cells) and max(len(r._near) for r in near) < 20
    for r in near:
        place = math.radians((r._lat + 0.5) / 100), math.radians((r._lon + 0.5) / 100)
        nearest = min(spots, key=lambda s: (math.radians(s[1]) - place[0]) ** 2 + (math.cos(place[0]) * (math.radians(s[2]) - place[1])) ** 2)
        assert nearest[0] in {s.station_id for s in r._near}


def test_of_many_stations_at_one_place_few_are_compared(spark):
    rng = random.Random(5)
    reports = [(i, rng.choice([None, rng.randrange(0, 500)]), rng.randrange(100, 600)) for i in range(400)]
    schema = "_slot bigint, site struct<station_id: int, latitude: double, longitude: double, until: bigint, since: bigint>"
    sites = spark.createDataFrame([(0, (i, 60.005, 25.005, until, since)) for i, until, since in reports], schema)
    cells = spark.createDataFrame([(0, 6000, 2500)], "_slot bigint, _lat bigint, _lon bigint")
    near = weather._near_stations(cells, sites, F.lit(0), F.lit(599), 0.01).first()._near
    assert len(near) < 20
    chosen = lambda rows, t: min((i for i, until, since in rows if (until is not None and until >= t) or since <= t), default=None)
    kept = [(s.station_id, s.until, s.since) for s in near]
    assert [chosen(kept, t) for t in range(600)] == [chosen(reports, t) for t in range(600)]


def test_a_weather_text_that_lands_often_counts_every_record(spark):
    text = lambda temp: f'{{"id": 1, "dt": 100, "main": {{"temp": {temp}}}}}'.encode()
    landed = [(0, 5, 50, text(1.0)), (0, 6, 40, text(2.0)), (0, 7, 60, text(2.0)), (0, 7, 60, text(2.0)), (1, 7, 70, text(1.0)), (1, 8, 10, None), (1, 9, 10, b"{")]
    records = spark.createDataFrame(landed, "partition int, offset bigint, s bigint, value binary").withColumn("timestamp", F.timestamp_seconds("s"))
    got = weather.observations(records).select("station_id", "temperature", "copies", F.unix_seconds("first_seen")).collect()
    assert [tuple(r) for r in got] == [(1, 2.0, 4, 40)]


def test_delay_by_weather_while_the_near_station_is_silent(spark):
    near, far = (1, 60.0, 25.0), (2, 60.3, 25.0)
    obs = [(*near[:1], 0, *near[1:], 1.0, "Snow", 1.0), (*near[:1], 4100, *near[1:], 1.0, "Fog", 1.0), (*far[:1], 3000, *far[1:], 1.0, "Rain", 1.0)]
    observed = spark.createDataFrame(obs, "station_id int, s bigint, latitude double, longitude double, temperature double, weather_main string, wind_speed double")
    pos = [(1, i, "t", at, 60.001, 25.001, i, "r", "1") for i, at in enumerate([3600, 3601, 4099, 4100, 7701, 20_000])]
    asof = weather.vehicle_weather_asof(spark.createDataFrame(pos, POSITION), observed.withColumn("observed_at", F.timestamp_seconds("s")))
    got = {r.weather_main: (r.positions, r.mean_delay) for r in weather.delay_by_weather(asof).collect()}
    assert got == {"Snow": (1, 0.0), "Rain": (2, 1.5), "Fog": (1, 3.0), None: (2, 4.5)}


def test_old_open_and_later_alerts(spark):
    day = 86400
    periods = {"old": (0, day), "open": (day, 0), "no end": (day, None), "later": (11 * day, 0), "today": (10 * day + 50, 10 * day + 60), "no start": (None, 0)}
    contents = spark.createDataFrame(
        [(name, name, [period], [(None, "r", None)] * 2, None, None, 1) for name, period in periods.items()],
        "header_text string, description_text string, active_period array<struct<start: bigint, end: bigint>>, "
        "informed_entity array<struct<agency_id: string, route_id: string, stop_id: string>>, first_seen timestamp, last_seen timestamp, copies bigint")
    pos = [(1, 1, str(s), 10 * day + s, 60.0, 25.0, 0, "r", "1") for s in (10, 55, 60)] + [(1, 2, "x", 50, 60.0, 25.0, 0, "r", "1"), (1, 3, "x", 50, 60.0, 25.0, 0, "q", "1")]
    got = alerts.alerts_affecting_vehicles(spark.createDataFrame(pos, POSITION), contents).collect()
    assert sorted(map(tuple, got)) == [("r", 1, 1, 3, 3), ("r", 1, 2, 1, 1)]
