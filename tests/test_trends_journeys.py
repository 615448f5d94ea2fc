"""Delay trends and timetable journeys against plain Python; series and timetables are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from transitflow.plans import journeys, trends

SCHEMA = "operator int, vehicle_id int, route_id string, timestamp_int long, delay int"
MONDAY = 1762128000  # 2025-11-03


def _cost(series, cuts, penalty):
    bounds = [0, *cuts, len(series)]
    runs = [series[a:b] for a, b in zip(bounds, bounds[1:])]
    return sum(sum((x - sum(run) / len(run)) ** 2 for x in run) for run in runs) + penalty * len(cuts)


def test_cuts_are_the_best_of_all():
    rng = random.Random(9)
    for _ in range(150):
        series = [rng.choice([0, 60, 60, 120]) + rng.choice([0, 0, 7]) for _ in range(rng.randint(1, 8))]
        every = [list(cuts) for n in range(len(series)) for cuts in combinations(range(1, len(series)), n)]
        want = min(every, key=lambda cuts: (round(_cost(series, cuts, 2000), 6), len(cuts), cuts))
        assert trends.best_cuts(series, 2000) == want == trends.best_cuts([x - 1e6 for x in series], 2000)


def test_shifts_are_found_and_flat_routes_have_none(spark):
    rows = []
    for day in range(20):
        level = -300 if day >= 12 else -60
        rows += [(1, v, "moved", MONDAY + 86400 * day + v, level + v % 3 - 1) for v in range(3 + 50 * (day == 5))]
        rows += [(1, v, "flat", MONDAY + 86400 * day + v, 30) for v in range(2)]
    rows += [(1, 1, None, MONDAY, 5), (1, 1, "flat", None, 5000), (1, 1, "flat", MONDAY, None), (1, 1, "flat", 2**63 - 1, 9000)]
    found = trends.route_delay_shifts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.route_id, r.day) for r in found] == [("moved", date(2025, 11, 15))]
    assert found[0].level_before == pytest.approx(-60, abs=0.1) and found[0].level_after == pytest.approx(-300, abs=0.1)


def test_rollups_stay_within_the_error_without_the_positions(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2]), rng.randint(1, 3000), rng.choice("ABB"), MONDAY - 86400 * 5 + rng.randint(0, 86400 * 30), rng.choice([None, int(rng.gauss(-60, 90))])) for _ in range(40_000)]
    rows += [(1, 7, "no delay", MONDAY, None), (1, 7, None, MONDAY, 1), (1, 7, "A", None, 1)]
    held = defaultdict(list)
    for operator, vehicle, route, time, delay in rows:
        if route and time:
            day = date(1970, 1, 1) + timedelta(time // 86400)
            for key in (("day", day), ("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))):
                held[route, *key].append((operator, vehicle, delay))
    found = {(r.route_id, r.period, r.period_start): r for r in trends.period_rollups(trends.daily_summaries(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == held.keys()
    for key, own in held.items():
        r, vehicles, delays = found[key], len({v[:2] for v in own}), [d for *_, d in own if d is not None]
        assert r.positions == len(own) and abs(r.vehicles - vehicles) <= max(1, 0.05 * vehicles)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            if not delays:
                assert value is None
                continue
            assert value in delays
            assert sum(d < value for d in delays) <= (q + 0.01) * len(delays) and sum(d <= value for d in delays) >= (q - 0.01) * len(delays)


def _arrivals(rows, source, start):
    """Earliest arrival by number of rides, by trying every ride from every stop reached."""
    trips = defaultdict(list)
    for trip, stop, arrival, departure in rows:
        trips[trip].append((stop, arrival, departure))
    at, out = {source: start}, [(source, 0, start)]
    for ride in range(len(rows)):
        new = dict(at)
        for stops in trips.values():
            for stop, _, departure in stops:
                if departure is None or stop not in at or departure < at[stop] + (60 if ride else 0):
                    continue
                for other, arrival, _ in stops:
                    if other != stop and arrival is not None and arrival >= departure:
                        new[other] = min(new.get(other, arrival), arrival)
        out += [(stop, ride, time) for stop, time in new.items() if time < at.get(stop, float("inf"))]
        if new == at:
            return sorted(out)
        at = new


def test_earliest_arrivals_equal_trying_every_ride(spark):
    schema = "trip_id string, stop_id string, arrival_time long, departure_time long"
    for seed in range(3):
        rng, rows = random.Random(seed), []
        for trip in range(40):
            time = rng.randint(0, 3000)
            for stop in rng.sample(range(25), rng.randint(2, 6)):
                arrival, time = time, time + rng.randint(0, 50)
                rows.append((f"t{trip}", f"s{stop}", rng.choice([arrival] * 9 + [None]), rng.choice([time] * 9 + [None])))
                time += rng.randint(0, 300)
        found = journeys.earliest_arrivals(spark.createDataFrame(rows, schema), "s1", 100)
        want = _arrivals(rows, "s1", 100)
        assert sorted(map(tuple, found.collect())) == want and max(r[1] for r in want) > 0
    assert journeys.earliest_arrivals(spark.createDataFrame([], schema)).count() == 0
