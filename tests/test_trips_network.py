"""Trip-update analyses and the stop network, compared with plain-Python versions."""

from __future__ import annotations

import brute
from helpers import assert_same

from transitflow.plans import network, trips


def _preds(odd_dir):
    return brute.trip_latest_predictions(odd_dir)


def test_latest_predictions(spark, odd_dir):
    assert_same(trips.trip_latest_predictions_job(spark, odd_dir).collect(), _preds(odd_dir))


def test_prediction_changes(spark, odd_dir):
    assert_same(trips.trip_prediction_changes_job(spark, odd_dir).collect(), brute.trip_prediction_changes(odd_dir))


def test_prediction_revisions(spark, odd_dir):
    groups = {}
    for e in brute.trip_elements(odd_dir, distinct=True):
        if e["arrival"] in (None, 0):
            continue
        groups.setdefault((e["trip_id"], e["stop_id"]), []).append(e)
    want = []
    for k, g in groups.items():
        first = min(g, key=lambda e: (*e["order"], -e["idx"]))
        last = max(g, key=lambda e: (*e["order"], e["idx"]))
        want.append((*k, len(g), len({e["arrival"] for e in g}), first["arrival"], last["arrival"], last["arrival"] - first["arrival"]))
    assert_same(trips.trip_prediction_revisions_job(spark, odd_dir).collect(), want)


def test_stop_edges(spark, odd_dir):
    assert_same(trips.stop_sequence_edges_job(spark, odd_dir).collect(), brute.stop_sequence_edges(_preds(odd_dir)))


def test_headways(spark, odd_dir):
    rows = [p for p in _preds(odd_dir) if p[2] is not None and p[4] is not None]
    groups = {}
    for trip, stop, route, _, arr, _, _ in rows:
        groups.setdefault((stop, route), []).append((arr, trip))
    want = []
    for (stop, route), g in groups.items():
        g.sort()
        for a, b in zip(g, g[1:]):
            want.append((stop, route, b[1], a[1], b[0], b[0] - a[0]))
    assert_same(trips.stop_headways_job(spark, odd_dir).collect(), want)


def test_transfer_gaps(spark, odd_dir):
    rows = [p for p in _preds(odd_dir) if p[2] is not None]
    want = []
    for trip, stop, route, _, arr, _, _ in rows:
        if arr is None:
            continue
        by_route = {}
        for t2, s2, r2, _, _, dep, _ in rows:
            if s2 == stop and r2 != route and dep is not None:
                by_route.setdefault(r2, []).append((dep, t2))
        for r2, deps in by_route.items():
            ok = sorted(d for d in deps if arr + 60 <= d[0] <= arr + 1800)
            if ok:
                missed = any(arr - 120 <= d[0] < arr + 60 for d in deps)
                want.append((stop, trip, route, r2, arr, ok[0][1], ok[0][0] - arr, missed))
    assert_same(trips.transfer_gaps_job(spark, odd_dir).collect(), want)


def test_cancelled_trips(spark, odd_dir):
    latest, records = {}, {}
    for r in brute.load(odd_dir, "trip_update_feed"):
        doc = brute.parse(r["value"])
        if doc is brute._BAD or not isinstance(doc, dict):
            continue
        trip = brute.typed(doc.get("trip_id"), "string")
        if not trip or not isinstance(doc.get("stop_time_updates"), list):
            continue
        order = (brute.micros(r["timestamp"]), r["partition"], r["offset"])
        records.setdefault(trip, set()).add((r["partition"], r["offset"]))
        if trip not in latest or order > latest[trip][0]:
            latest[trip] = (order, doc)
    want = []
    for trip, (order, doc) in latest.items():
        if not doc["stop_time_updates"]:
            want.append((trip, brute.typed(doc.get("route_id"), "string"), brute.typed(doc.get("start_date"), "string"),
                         brute.typed(doc.get("start_time"), "string"), order[0], len(records[trip])))
    assert_same(trips.cancelled_trips_job(spark, odd_dir).collect(), want)


def test_components_pagerank_shortest(spark, odd_dir):
    edges = brute.stop_sequence_edges(_preds(odd_dir))
    assert_same(network.stop_graph_components_job(spark, odd_dir).collect(), brute.components(edges))
    ranks = {r["stop_id"]: r["rank"] for r in network.stop_pagerank_job(spark, odd_dir).collect()}
    want = brute.pagerank(edges)
    assert set(ranks) == set(want)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(ranks[k] - v) < 1e-9
    out_deg = {}
    for f, *_ in edges:
        out_deg[f] = out_deg.get(f, 0) + 1
    source = sorted(out_deg.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    got = {r["stop_id"]: (r["seconds"], r["hops"]) for r in network.stop_shortest_travel_job(spark, odd_dir).collect()}
    assert got == brute.shortest(edges, source)
