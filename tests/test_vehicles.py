"""Vehicle analyses compared with plain-Python versions over the odd tables."""

from __future__ import annotations

from collections import Counter

import brute
from helpers import assert_same, norm, secs_to_micros

from transitflow.plans import vehicles as V


def test_clean_positions(spark, odd_dir):
    want = [tuple(r[c] for c in brute.VEHICLE_COLUMNS) for r in brute.clean_positions(odd_dir)]
    assert_same(V.vehicle_position_dedup_job(spark, odd_dir).collect(), want)


def test_latest_state(spark, odd_dir):
    assert_same(V.vehicle_latest_state_job(spark, odd_dir).collect(), brute.vehicle_latest_state(odd_dir))


def test_sessions(spark, odd_dir):
    want = [(o, v, secs_to_micros(a), secs_to_micros(b), n) for o, v, a, b, n in brute.vehicle_sessions(odd_dir)]
    assert_same(V.vehicle_sessions_job(spark, odd_dir).collect(), want)


def test_sessions_and_door_runs_across_small_buckets(spark, odd_dir):
    """One-minute buckets force the cross-bucket stitching path; results must not change."""
    from transitflow.sources.landed import read_topic

    clean = V.clean_positions(read_topic(spark, odd_dir, "mqtt-data"))
    want = [(o, v, secs_to_micros(a), secs_to_micros(b), n) for o, v, a, b, n in brute.vehicle_sessions(odd_dir)]
    assert_same(V.vehicle_sessions(clean, bucket_seconds=60).collect(), want)
    assert_same(V.door_dwell_times(clean, bucket_seconds=60).collect(), brute.door_dwell_times(odd_dir))


def test_speed_anomalies(spark, odd_dir):
    assert_same(V.speed_anomalies_job(spark, odd_dir).collect(), brute.speed_anomalies(odd_dir))


def test_delay_jumps(spark, odd_dir):
    assert_same(V.delay_jumps_job(spark, odd_dir).collect(), brute.delay_jumps(odd_dir))


def test_journey_summary(spark, odd_dir):
    want = [(*k, secs_to_micros(a), secs_to_micros(b), n, p, s, d) for *k, a, b, n, p, s, d in brute.journey_summary(odd_dir)]
    got = V.journey_summary_job(spark, odd_dir).collect()
    assert len(got) == len(want)
    gw = {tuple(norm(x) for x in r[:6]): r for r in got}
    for w in want:
        g = gw[tuple(norm(x) for x in w[:6])]
        assert norm(g[6]) == w[6] and norm(g[7]) == w[7] and g[8] == w[8]
        assert abs(g[9] - w[9]) < 1e-6 * max(1.0, w[9])
        assert (g[10] is None and w[10] is None) or abs(g[10] - w[10]) < 1e-9
        assert g[11] == w[11]


def test_door_dwell_times(spark, odd_dir):
    assert_same(V.door_dwell_times_job(spark, odd_dir).collect(), brute.door_dwell_times(odd_dir))


def test_bus_bunching(spark, odd_dir):
    want = [(*k[:6], n, secs_to_micros(a), secs_to_micros(b)) for *k, n, a, b in brute.bus_bunching(odd_dir)]
    assert_same(V.bus_bunching_job(spark, odd_dir).collect(), want)


def test_clock_skew_exact_median(spark, odd_dir):
    assert_same(V.vehicle_clock_skew_job(spark, odd_dir).collect(), brute.vehicle_clock_skew(odd_dir))


def test_top_talkers_and_heavy_hitters(spark, odd_dir):
    rows = [r for r in brute.landed_positions(odd_dir) if r["operator"] is not None and r["vehicle_id"] is not None]
    counts = Counter((r["operator"], r["vehicle_id"]) for r in rows)
    n = len(rows)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, *k, c, c / n) for i, (k, c) in enumerate(ranked)]
    assert_same(V.top_talker_vehicles_job(spark, odd_dir).collect(), want)
    hh = {(r["operator"], r["vehicle_id"]): r["records"] for r in V.heavy_hitter_vehicles_approx_job(spark, odd_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in hh
        if c < 0.005 * n:
            assert k not in hh
        if k in hh:
            assert abs(hh[k] - c) <= 0.005 * n


def test_distinct_vehicles_approx(spark, odd_dir):
    rows = [r for r in brute.landed_positions(odd_dir) if r["operator"] is not None and r["vehicle_id"] is not None and r["timestamp_int"] is not None]
    exact = {}
    for r in rows:
        exact.setdefault(r["timestamp_int"] // 3600 * 3600, set()).add((r["operator"], r["vehicle_id"]))
    got = {norm(r["hour"]): r["vehicles"] for r in V.distinct_vehicles_hourly_approx_job(spark, odd_dir).collect()}
    assert set(got) == {h * 1_000_000 for h in exact}
    for h, vs in exact.items():
        assert abs(got[h * 1_000_000] - len(vs)) <= max(1, 0.05 * len(vs))


def test_delay_quantiles_rank_error(spark, odd_dir):
    rows = [r for r in brute.clean_positions(odd_dir) if r["route_id"] is not None and r["delay"] is not None]
    by_route = {}
    for r in rows:
        by_route.setdefault(r["route_id"], []).append(r["delay"])
    for out in V.route_delay_quantiles_approx_job(spark, odd_dir).collect():
        vals = by_route[out["route_id"]]
        n = len(vals)
        assert out["n"] == n
        for q, v in ((0.5, out["p50"]), (0.9, out["p90"]), (0.99, out["p99"])):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_topic_fields(spark, odd_dir):
    rows = V.vehicle_topic_fields_job(spark, odd_dir).collect()
    assert rows, "expected some vehicle topics"
    for r in rows:
        assert r["mode"] in {"bus", "tram", "train", "metro", "ferry"} or r["mode"] is None
