"""Service reports against plain-Python versions, over the odd tables and over rows made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import brute
from helpers import assert_same

from transitflow.plans import service

JOURNEY = ["operator", "vehicle_id", "route_id", "direction", "operating_day", "start_time"]


def test_daily_kpis(spark, odd_dir):
    groups = defaultdict(list)
    for r in brute.clean_positions(odd_dir):
        if r["timestamp_int"] is None:
            continue
        day = datetime.fromtimestamp(r["timestamp_int"], timezone.utc).date()
        topic = r["envelope_topic"] or ""
        mode = topic.removeprefix("/hfp/v2/journey/ongoing/vp/").split("/")[0] if topic.startswith("/hfp/v2/journey/ongoing/vp/") else None
        for level, name in (("network", "all"), ("mode", mode), ("route", r["route_id"])):
            if name is not None:
                groups[day, level, name].append(r)
    mean = lambda values: sum(values) / len(values) if values else None
    want = []
    for key, rows in groups.items():
        journeys = {tuple(r[c] for c in JOURNEY) for r in rows}
        delays = [r["delay"] for r in rows if r["delay"] is not None]
        want.append((*key, len(rows), len({(r["operator"], r["vehicle_id"]) for r in rows}), sum(None not in j for j in journeys),
                     mean([r["speed"] for r in rows if r["speed"] is not None]), mean(delays), mean([-180 <= d <= 60 for d in delays])))
    # Sums of doubles depend on the order of the rows in their last bits, so means are compared to six places.
    places = lambda rows: [tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows]
    assert_same(places(service.daily_kpis_job(spark, odd_dir).collect()), places(want))


def test_stop_dwell(spark):
    stops = [(0, 5), (3590, 5), (3610, 5), (3620, None), (3630, 5), (3640, 6), (3650, 6), (3650, 6), (3700, 5)]
    rows = [(1, 2, "r", None, "d", "s", t, f"{i:02}", stop) for i, (t, stop) in enumerate(stops)] + [(1, 3, "r", None, "d", "s", 3, "x", 5), (1, 3, "r", None, "d", "s", 13, "y", 5)]
    positions = spark.createDataFrame(rows, "operator int, vehicle_id int, route_id string, direction string, operating_day string, start_time string, "
                                            "timestamp_int bigint, timestamp string, stop_id bigint")
    assert_same(service.stop_dwell(positions).collect(), [("r", "5", 2, 1810.0, 3610), ("r", "6", 1, 10.0, 10)])


def test_trip_delivery(spark, odd_dir):
    trips, listed = {}, Counter()
    for r in brute.load(odd_dir, "trip_update_feed"):
        doc = brute.parse(r["value"])
        if not isinstance(doc, dict) or not isinstance(doc.get("stop_time_updates"), list):
            continue
        names = [doc.get(c) for c in ("trip_id", "route_id", "start_date", "start_time")]
        if all(isinstance(x, str) and x for x in names):
            trips[names[0]] = max(trips.get(names[0], ()), ((brute.micros(r["timestamp"]), r["partition"], r["offset"]), names[1:]))
            listed[names[0]] += len(doc["stop_time_updates"])
    seen = {(r["route_id"], r["operating_day"], r["start_time"]) for r in brute.clean_positions(odd_dir)}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for trip, (_, (route, day, start)) in trips.items():
        day = date.fromisoformat(f"{day[:4]}-{day[4:6]}-{day[6:]}")
        kind = 1 if (route, day.isoformat(), start[:5]) in seen else 3 if listed[trip] else 2
        want[route, day][0] += 1
        want[route, day][kind] += 1
    assert_same(service.trip_delivery_daily_job(spark, odd_dir).collect(), [(*k, *v) for k, v in want.items()])


def test_train_bus_connections(spark):
    topics = spark.createDataFrame([("t", "train"), ("b", "bus"), ("b", "bus"), ("b", "train"), ("m", "metro"), ("b", None)], "route_id string, mode string")
    rows = [("s", "t", 10_000, 10_030), ("s", "b", 9_000, 10_060), ("s", "b", None, 11_800), ("s", "t", 10_001, None), ("s", "t", 12_000, None),
            ("s", "m", 10_000, 10_100), ("only trains", "t", 5, 6)]
    predictions = spark.createDataFrame(rows, "stop_id string, route_id string, arrival_time bigint, departure_time bigint")
    assert_same(service.train_bus_connections(predictions, topics).collect(),
                [("s", "t", "train", 3, 1, (60 + 1799) / 2), ("s", "b", "bus", 1, 0, 1030.0)])
