"""Alert, weather and record-quality jobs compared with plain-Python versions."""

from __future__ import annotations

import math
import unicodedata
from datetime import date

import brute
from helpers import assert_same

from transitflow.plans import alerts, quality, weather


def test_unique_alerts(spark, odd_dir):
    want = [(h, d, list(p) if p is not None else None, list(e) if e is not None else None, a, b, n)
            for (h, d, p, e), (a, b, n) in brute.unique_alerts(odd_dir).items()]
    assert_same(alerts.unique_alerts_job(spark, odd_dir).collect(), want)


def _in_force(p, t):
    s, e = p
    return s is not None and s <= t and (e is None or e == 0 or t < e)


def test_route_alerts_active_at(spark, odd_dir):
    t = alerts.DEFAULT_AT
    acc = {}
    for (h, d, ps, es) in brute.unique_alerts(odd_dir):
        live = [p for p in (ps or ()) if _in_force(p, t)]
        if not live:
            continue
        for e in es or ():
            if e[1]:
                a = acc.setdefault(e[1], [set(), math.inf])
                a[0].add((h, d, ps, es))
                a[1] = min(a[1], min(p[0] for p in live))
    want = [(r, len(a[0]), a[1] * 1_000_000) for r, a in acc.items()]
    assert_same(alerts.route_alerts_active_at_job(spark, odd_dir).collect(), want)


def test_alerts_per_route_daily(spark, odd_dir):
    stamps = [brute.micros(r["timestamp"]) // 1_000_000 for r in brute.load(odd_dir, "alert_feed")]
    lo, hi = min(stamps) // 86400, max(stamps) // 86400
    acc = {}
    for content in brute.unique_alerts(odd_dir):
        _, _, ps, es = content
        for day in range(lo, hi + 1):
            ds, de = day * 86400, (day + 1) * 86400
            if any(p[0] is not None and p[0] < de and (p[1] in (None, 0) or p[1] > ds) for p in (ps or ())):
                for e in es or ():
                    if e[1]:
                        acc.setdefault((e[1], day), set()).add(content)
    want = [(r, date.fromordinal(date(1970, 1, 1).toordinal() + d), len(v)) for (r, d), v in acc.items()]
    assert_same(alerts.alerts_per_route_daily_job(spark, odd_dir).collect(), want)


def test_alert_header_counts(spark, odd_dir):
    acc = {}
    for (h, _, _, _), (_, _, n) in brute.unique_alerts(odd_dir).items():
        if h is None:
            continue
        key = " ".join(unicodedata.normalize("NFC", h).lower().split())
        if key:
            a = acc.setdefault(key, [0, 0])
            a[0] += 1
            a[1] += n
    want = [(k, a, c) for k, (a, c) in acc.items()]
    assert_same(alerts.alert_header_counts_job(spark, odd_dir).collect(), want)


def test_alert_revisions(spark, odd_dir):
    groups = {}
    for (h, d, p, e), (first, _, _) in brute.unique_alerts(odd_dir).items():
        groups.setdefault((h, p, e), []).append((first, d))
    want = []
    for (h, p, e), members in groups.items():
        if len(members) < 2:
            continue
        members.sort(key=lambda m: (m[0], (0, "") if m[1] is None else (1, m[1])))
        for i, (first, d) in enumerate(members):
            want.append((h, list(p) if p else p, list(e) if e else e, d, i + 1, len(members), first))
    assert_same(alerts.alert_revisions_job(spark, odd_dir).collect(), want)


def test_weather_dedup(spark, odd_dir):
    want = []
    for (sid, dt), (row, first, copies) in brute.weather_dedup(odd_dir).items():
        lon, lat, main, desc, temp, feels, pres, hum, vis, ws, wd, cc, _, country, name = row
        want.append((sid, dt * 1_000_000, name, temp, feels, pres, hum, vis, ws, wd, cc, main, first, copies))
    assert_same(weather.weather_observation_dedup_job(spark, odd_dir).collect(), want)


def test_weather_condition_changes(spark, odd_dir):
    rows = sorted((k[0], k[1], v[0][2]) for k, v in brute.weather_dedup(odd_dir).items())
    want = []
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0] and a[2] != b[2]:
            want.append((b[0], b[1] * 1_000_000, a[2], b[2]))
    assert_same(weather.weather_condition_changes_job(spark, odd_dir).collect(), want)


def test_vehicle_weather_asof(spark, odd_dir):
    obs = [(sid, dt, row[1], row[0], row[4], row[2], row[9]) for (sid, dt), (row, _, _) in brute.weather_dedup(odd_dir).items()
           if row[0] is not None and row[1] is not None]
    want = []
    for p in brute.clean_positions(odd_dir):
        if p["timestamp_int"] is None or p["latitude"] is None or p["longitude"] is None:
            continue
        t = p["timestamp_int"]
        cands = [o for o in obs if t - 3600 <= o[1] <= t]
        if not cands:
            want.append((p["operator"], p["vehicle_id"], p["timestamp"], t, None, None, None, None, None))
            continue
        best = min(cands, key=lambda o: (brute.haversine(p["latitude"], p["longitude"], o[2], o[3]), o[0]))
        latest = max((o for o in cands if o[0] == best[0]), key=lambda o: o[1])
        want.append((p["operator"], p["vehicle_id"], p["timestamp"], t, latest[0], latest[1] * 1_000_000, latest[4], latest[5], latest[6]))
    assert_same(weather.vehicle_weather_asof_job(spark, odd_dir).collect(), want)


def test_record_quarantine(spark, odd_dir):
    got = [tuple(r)[:4] for r in quality.record_quarantine_job(spark, odd_dir).collect()]
    assert_same(got, brute.record_quarantine(odd_dir))


def test_feed_quality_report(spark, odd_dir):
    bad = {(t, p, o) for t, p, o, _ in brute.record_quarantine(odd_dir)}
    want = []
    for name in ("vehicle_feed", "weather_feed", "trip_update_feed", "alert_feed"):
        rows = brute.load(odd_dir, name)
        topic = rows[0]["topic"]
        recs = {(r["partition"], r["offset"]) for r in rows}
        q = len({k for k in bad if k[0] == topic})
        want.append((topic, len(rows), len(recs), len({r["value"] for r in rows if r["value"] is not None}), len(recs) - q, q))
    assert_same(quality.feed_quality_report_job(spark, odd_dir).collect(), want)


def test_archive_round_trip(spark, odd_dir, tmp_path):
    path = str(tmp_path / "archive")
    landed = quality.read_topics(spark, odd_dir)
    report = quality.topic_archive_daily(spark, landed, path).collect()
    quality.write_daily_archive(landed, path)
    again = quality.archive_report(spark, path).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, again))
    back = spark.read.schema(quality.ARCHIVE_SCHEMA).parquet(path).select("topic", "partition", "offset", "timestamp", "value")
    assert_same(back.collect(), quality.landed_record_dedup(landed).collect())

