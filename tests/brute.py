"""Plain-Python versions of the job definitions, row by row, used as test oracles.

They read the same Parquet tables with pyarrow and follow each job's rules
literally (strict JSON kinds, explicit loops and sorts), with no Spark
involved. Slow by design; only for small test tables.
"""

from __future__ import annotations

import bisect
import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

VEHICLE_FIELDS = [
    ("desi", "destination", "string"), ("dir", "direction", "string"), ("oper", "operator", "int"),
    ("veh", "vehicle_id", "int"), ("tst", "timestamp", "string"), ("tsi", "timestamp_int", "bigint"),
    ("spd", "speed", "double"), ("hdg", "heading", "int"), ("lat", "latitude", "double"),
    ("long", "longitude", "double"), ("acc", "acceleration", "double"), ("dl", "delay", "int"),
    ("odo", "odometer", "double"), ("drst", "drst_status", "int"), ("oday", "operating_day", "string"),
    ("jrn", "journey_number", "int"), ("line", "line_number", "int"), ("start", "start_time", "string"),
    ("loc", "location_source", "string"), ("route", "route_id", "string"), ("occu", "occupancy", "int"),
]
VEHICLE_COLUMNS = [c for _, c, _ in VEHICLE_FIELDS]


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def micros(ts) -> int:
    return round(ts.timestamp() * 1_000_000) if ts.tzinfo else round(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def parse(value: bytes | None):
    """JSON value of UTF-8 bytes, or a sentinel when NULL, not UTF-8 or not JSON."""
    if value is None:
        return _BAD
    try:
        return json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return _BAD


_BAD = object()


def typed(x, dtype: str):
    if dtype == "string":
        return x if isinstance(x, str) else None
    if dtype in ("int", "bigint"):
        if isinstance(x, int) and not isinstance(x, bool):
            lim = 2**31 if dtype == "int" else 2**63
            return x if -lim <= x < lim else None
        return None
    if dtype == "double":
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return float(x)
        return None
    raise ValueError(dtype)


def get(obj, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or len(obj) <= p:
                return None
            obj = obj[p]
        else:
            if not isinstance(obj, dict) or p not in obj:
                return None
            obj = obj[p]
    return obj


def vp_of(value: bytes | None):
    env = parse(value)
    if env is _BAD or not isinstance(env, dict):
        return None
    msg = env.get("message")
    if not isinstance(msg, str):
        return None
    try:
        inner = json.loads(msg)
    except ValueError:
        return None
    return get(inner, "VP")


def vehicle_row(vp) -> tuple:
    return tuple(typed(get(vp, f), t) for f, _, t in VEHICLE_FIELDS)


def vehicle_positions(data_dir: str) -> list[tuple]:
    return [vehicle_row(vp_of(r["value"])) for r in load(data_dir, "vehicle_feed")]


WEATHER_FIELDS = [
    (("coord", "lon"), "double"), (("coord", "lat"), "double"), (("weather", 0, "main"), "string"),
    (("weather", 0, "description"), "string"), (("main", "temp"), "double"), (("main", "feels_like"), "double"),
    (("main", "pressure"), "int"), (("main", "humidity"), "int"), (("visibility",), "int"),
    (("wind", "speed"), "double"), (("wind", "deg"), "int"), (("clouds", "all"), "int"), (("dt",), "bigint"),
    (("sys", "country"), "string"), (("name",), "string"),
]


def weather_row(doc) -> tuple:
    if doc is _BAD:
        doc = None
    return tuple(typed(get(doc, *path), t) for path, t in WEATHER_FIELDS)


def weather_observations(data_dir: str) -> list[tuple]:
    return [weather_row(parse(r["value"])) for r in load(data_dir, "weather_feed")]


def fmt(sec):
    if sec is None:
        return None
    return datetime.fromtimestamp(sec, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def service_alerts(data_dir: str) -> list[tuple]:
    out = []
    for r in load(data_dir, "alert_feed"):
        doc = parse(r["value"])
        if doc is _BAD or not isinstance(doc, dict):
            continue
        periods = doc.get("active_period")
        ents = doc.get("informed_entity")
        if not isinstance(periods, list) or not isinstance(ents, list):
            continue
        h = typed(doc.get("header_text"), "string")
        d = typed(doc.get("description_text"), "string")
        for p in periods:
            for e in ents:
                out.append((
                    fmt(typed(get(p, "start"), "bigint")), fmt(typed(get(p, "end"), "bigint")),
                    typed(get(e, "agency_id"), "string") if typed(get(e, "agency_id"), "string") is not None else "N/A",
                    typed(get(e, "route_id"), "string") if typed(get(e, "route_id"), "string") is not None else "N/A",
                    typed(get(e, "stop_id"), "string") if typed(get(e, "stop_id"), "string") is not None else "N/A",
                    h if h is not None else "No Header",
                    d if d is not None else "No Description",
                ))
    return out


def landed_positions(data_dir: str) -> list[dict]:
    rows = []
    for r in load(data_dir, "vehicle_feed"):
        vp = vp_of(r["value"])
        env = parse(r["value"])
        row = dict(zip(VEHICLE_COLUMNS, vehicle_row(vp)))
        row.update(broker=micros(r["timestamp"]), partition=r["partition"], offset=r["offset"],
                   envelope_topic=typed(get(env, "topic"), "string") if env is not _BAD else None)
        rows.append(row)
    return rows


def clean_positions(data_dir: str) -> list[dict]:
    best = {}
    for row in landed_positions(data_dir):
        if row["operator"] is None or row["vehicle_id"] is None or row["timestamp"] is None:
            continue
        key = (row["operator"], row["vehicle_id"], row["timestamp"])
        order = (row["broker"], row["partition"], row["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return [row for _, row in best.values()]


def vehicle_latest_state(data_dir: str) -> list[tuple]:
    best = {}
    for row in landed_positions(data_dir):
        if row["operator"] is None or row["vehicle_id"] is None or row["timestamp_int"] is None:
            continue
        key = (row["operator"], row["vehicle_id"])
        order = (row["timestamp_int"], (0, "") if row["timestamp"] is None else (1, row["timestamp"]), row["broker"], row["partition"], row["offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    cols = ["timestamp", "timestamp_int", "latitude", "longitude", "speed", "heading", "delay", "route_id", "direction", "occupancy"]
    return [(*k, *[r[c] for c in cols]) for k, (_, r) in best.items()]


def _by_vehicle(rows, keys=("operator", "vehicle_id")):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r["timestamp_int"], r["timestamp"]))
    return groups


def vehicle_sessions(data_dir: str) -> list[tuple]:
    rows = [r for r in clean_positions(data_dir) if r["timestamp_int"] is not None]
    out = []
    for key, g in _by_vehicle(rows).items():
        start = None
        for i, r in enumerate(g):
            if i == 0 or r["timestamp_int"] - g[i - 1]["timestamp_int"] > 600:
                if start is not None:
                    out.append((*key, start[0], start[1], start[2]))
                start = [r["timestamp_int"], r["timestamp_int"], 0]
            start[1] = r["timestamp_int"]
            start[2] += 1
        if start is not None:
            out.append((*key, start[0], start[1], start[2]))
    return out


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, a)))


def speed_anomalies(data_dir: str) -> list[tuple]:
    rows = [r for r in clean_positions(data_dir) if r["timestamp_int"] is not None and r["latitude"] is not None and r["longitude"] is not None]
    out = []
    for key, g in _by_vehicle(rows).items():
        for a, b in zip(g, g[1:]):
            d = haversine(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
            s = b["timestamp_int"] - a["timestamp_int"]
            if s >= 1 and d / s > 60:
                out.append((*key, a["timestamp"], b["timestamp"], d, s, d / s))
    return out


JOURNEY = ("operator", "vehicle_id", "route_id", "direction", "operating_day", "start_time")


def _nk(v):
    return (0, "") if v is None else (1, v)


def delay_jumps(data_dir: str) -> list[tuple]:
    rows = [r for r in clean_positions(data_dir) if r["timestamp_int"] is not None and r["delay"] is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in JOURNEY)].append(r)
    out = []
    for key, g in groups.items():
        g.sort(key=lambda r: (r["timestamp_int"], r["timestamp"]))
        for a, b in zip(g, g[1:]):
            if abs(b["delay"] - a["delay"]) > 120:
                out.append((*key, a["timestamp"], b["timestamp"], a["delay"], b["delay"]))
    return out


def journey_summary(data_dir: str) -> list[tuple]:
    rows = [r for r in clean_positions(data_dir) if all(r[k] is not None for k in ("timestamp_int", "operating_day", "start_time", "route_id", "direction"))]
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in JOURNEY)].append(r)
    out = []
    for key, g in groups.items():
        g.sort(key=lambda r: (r["timestamp_int"], r["timestamp"]))
        located = [r for r in g if r["latitude"] is not None and r["longitude"] is not None]
        path = sum(haversine(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) for a, b in zip(located, located[1:]))
        speeds = [r["speed"] for r in g if r["speed"] is not None]
        delays = [r["delay"] for r in g if r["delay"] is not None]
        out.append((*key, g[0]["timestamp_int"], g[-1]["timestamp_int"], len(g), path,
                    sum(speeds) / len(speeds) if speeds else None, min(delays) if delays else None))
    return out


def door_dwell_times(data_dir: str) -> list[tuple]:
    rows = [r for r in clean_positions(data_dir) if r["timestamp_int"] is not None and r["drst_status"] is not None]
    out = []
    for key, g in _by_vehicle(rows).items():
        i = 0
        while i < len(g):
            if g[i]["drst_status"] == 1 and (i == 0 or g[i - 1]["drst_status"] != 1):
                j = i
                while j + 1 < len(g) and g[j + 1]["drst_status"] == 1:
                    j += 1
                nxt = g[j + 1] if j + 1 < len(g) else None
                out.append((*key, g[i]["timestamp"], g[i]["route_id"], nxt["timestamp"] if nxt else None,
                            nxt["timestamp_int"] - g[i]["timestamp_int"] if nxt else None, j - i + 1))
                i = j + 1
            else:
                i += 1
    return out


def bunching_pairs(rows: list[dict]) -> list[tuple]:
    rows = [r for r in rows if all(r[k] is not None for k in ("route_id", "direction", "timestamp_int", "latitude", "longitude"))]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["route_id"], r["direction"])].append(r)
    acc = {}
    for (route, direction), g in groups.items():
        g.sort(key=lambda r: r["timestamp_int"])
        times = [r["timestamp_int"] for r in g]
        for i, a in enumerate(g):
            lo = bisect.bisect_left(times, a["timestamp_int"] - 30)
            for j in range(lo, len(g)):
                b = g[j]
                if b["timestamp_int"] > a["timestamp_int"] + 30:
                    break
                if j <= i:
                    continue
                va, vb = (a["operator"], a["vehicle_id"]), (b["operator"], b["vehicle_id"])
                if va == vb:
                    continue
                if haversine(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) > 150:
                    continue
                lo_v, hi_v = min(va, vb), max(va, vb)
                key = (route, direction, *lo_v, *hi_v)
                t = min(a["timestamp_int"], b["timestamp_int"])
                m = acc.setdefault(key, [0, t, t])
                m[0] += 1
                m[1] = min(m[1], t)
                m[2] = max(m[2], t)
    return [(*k, *v) for k, v in acc.items()]


def bus_bunching(data_dir: str) -> list[tuple]:
    return bunching_pairs(clean_positions(data_dir))


def trip_elements(data_dir: str, distinct: bool) -> list[dict]:
    rows = load(data_dir, "trip_update_feed")
    if distinct:
        seen = {}
        for r in rows:
            seen[(r["partition"], r["offset"])] = r
        rows = list(seen.values())
    out = []
    for r in rows:
        doc = parse(r["value"])
        if doc is _BAD or not isinstance(doc, dict):
            continue
        stops = doc.get("stop_time_updates")
        if not isinstance(stops, list):
            continue
        trip = typed(doc.get("trip_id"), "string")
        for i, e in enumerate(stops):
            stop = typed(get(e, "stop_id"), "string")
            if not trip or not stop:
                continue
            out.append(dict(
                trip_id=trip, stop_id=stop, route_id=typed(doc.get("route_id"), "string"),
                start_date=typed(doc.get("start_date"), "string"), idx=i,
                arrival=typed(get(e, "arrival_time"), "bigint"), departure=typed(get(e, "departure_time"), "bigint"),
                order=(micros(r["timestamp"]), r["partition"], r["offset"]), broker=micros(r["timestamp"]),
            ))
    return out


def trip_latest_predictions(data_dir: str) -> list[tuple]:
    best = {}
    for e in trip_elements(data_dir, distinct=False):
        key = (e["trip_id"], e["stop_id"])
        order = (*e["order"], e["idx"])
        if key not in best or order > best[key][0]:
            best[key] = (order, e)
    out = []
    for key, (_, e) in best.items():
        out.append((*key, e["route_id"] or None, e["start_date"] or None, e["arrival"] or None, e["departure"] or None, e["broker"]))
    return out


def trip_prediction_changes(data_dir: str) -> list[tuple]:
    groups = defaultdict(list)
    for e in trip_elements(data_dir, distinct=True):
        groups[(e["trip_id"], e["stop_id"])].append(e)
    out = []
    for key, g in groups.items():
        g.sort(key=lambda e: (*e["order"], e["idx"]))
        seq = 0
        prev = None
        for e in g:
            cur = (e["arrival"], e["departure"])
            if prev is None or cur != prev:
                seq += 1
                out.append((*key, seq, e["arrival"], e["departure"], e["broker"]))
            prev = cur
    return out


def stop_sequence_edges(preds: list[tuple]) -> list[tuple]:
    by_trip = defaultdict(list)
    for trip, stop, route, _, arr, dep, _ in preds:
        t = arr if arr is not None else dep
        if t is None:
            continue
        by_trip[trip].append((t, stop, route, arr, dep))
    edges = defaultdict(list)
    for trip, g in by_trip.items():
        g.sort(key=lambda x: (x[0], x[1]))
        for a, b in zip(g, g[1:]):
            if a[1] == b[1]:
                continue
            base = a[4] if a[4] is not None else a[3]
            edges[(a[1], b[1])].append((b[0] - base, a[2]))
    return [(f, t, len(v), len({r for _, r in v if r is not None}), min(x for x, _ in v), sum(x for x, _ in v) / len(v)) for (f, t), v in edges.items()]


def components(edges: list[tuple]) -> list[tuple]:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, t, *_ in edges:
        parent.setdefault(f, f)
        parent.setdefault(t, t)
        a, b = find(f), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return [(v, min(g), len(g)) for g in groups.values() for v in g]


def pagerank(edges: list[tuple], d: float = 0.85, rounds: int = 500) -> dict:
    verts = sorted({e[0] for e in edges} | {e[1] for e in edges})
    out = defaultdict(set)
    for f, t, *_ in edges:
        out[f].add(t)
    n = len(verts)
    r = {v: 1.0 / n for v in verts}
    for _ in range(rounds):
        dangling = sum(r[v] for v in verts if not out[v])
        nr = {v: (1 - d) / n + d * dangling / n for v in verts}
        for u in verts:
            for v in out[u]:
                nr[v] += d * r[u] / len(out[u])
        r = nr
    return r


def shortest(edges: list[tuple], source: str) -> dict:
    import heapq

    adj = defaultdict(list)
    for f, t, _, _, mn, _ in edges:
        adj[f].append((t, max(mn, 0)))
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d0, u = heapq.heappop(heap)
        if d0 > dist.get(u, math.inf):
            continue
        for v, w in adj[u]:
            if d0 + w < dist.get(v, math.inf):
                dist[v] = d0 + w
                heapq.heappush(heap, (d0 + w, v))
    hops = {source: 0}
    frontier = [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v, _ in adj[u]:
                if v not in hops:
                    hops[v] = hops[u] + 1
                    nxt.append(v)
        frontier = nxt
    return {v: (dist[v], hops[v]) for v in dist}


def weather_dedup(data_dir: str) -> dict:
    rows = {}
    for r in load(data_dir, "weather_feed"):
        rows[(r["partition"], r["offset"])] = r
    best = {}
    copies = Counter()
    for r in rows.values():
        doc = parse(r["value"])
        if doc is _BAD or not isinstance(doc, dict):
            continue
        sid, dt = typed(doc.get("id"), "int"), typed(doc.get("dt"), "bigint")
        if sid is None or dt is None:
            continue
        key = (sid, dt)
        copies[key] += 1
        order = (micros(r["timestamp"]), r["partition"], r["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, doc)
    return {k: (weather_row(doc), order[0], copies[k]) for k, (order, doc) in best.items()}


def unique_alerts(data_dir: str) -> dict:
    rows = {}
    for r in load(data_dir, "alert_feed"):
        rows[(r["partition"], r["offset"])] = r
    acc = {}
    for r in rows.values():
        doc = parse(r["value"])
        if doc is _BAD or not isinstance(doc, dict):
            continue
        ps = doc.get("active_period")
        es = doc.get("informed_entity")
        periods = tuple((typed(get(p, "start"), "bigint"), typed(get(p, "end"), "bigint")) for p in ps) if isinstance(ps, list) else None
        ents = tuple(tuple(typed(get(e, k), "string") for k in ("agency_id", "route_id", "stop_id")) for e in es) if isinstance(es, list) else None
        key = (typed(doc.get("header_text"), "string"), typed(doc.get("description_text"), "string"), periods, ents)
        t = micros(r["timestamp"])
        a = acc.setdefault(key, [t, t, 0])
        a[0], a[1], a[2] = min(a[0], t), max(a[1], t), a[2] + 1
    return acc


def record_reason(topic: str, value: bytes | None):
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool)

    if topic == "mqtt-data":
        msg = doc.get("message")
        if not isinstance(msg, str):
            return "bad_envelope"
        try:
            inner = json.loads(msg)
        except ValueError:
            return "bad_envelope"
        if not isinstance(inner, dict):
            return "bad_envelope"
        vp = inner.get("VP")
        if not isinstance(vp, dict):
            return "no_vp"
        if not all(is_int(vp.get(k)) for k in ("oper", "veh", "tsi")):
            return "missing_key"
    elif topic == "weather-data":
        if not (is_int(doc.get("dt")) and is_int(doc.get("id"))):
            return "missing_key"
    elif topic == "trip-updates":
        t = doc.get("trip_id")
        if not (isinstance(t, str) and t) or not isinstance(doc.get("stop_time_updates"), list):
            return "missing_key"
    elif topic == "service-alerts":
        if not isinstance(doc.get("active_period"), list) or not isinstance(doc.get("informed_entity"), list):
            return "missing_key"
    return None


def record_quarantine(data_dir: str) -> list[tuple]:
    out = {}
    for name in ("vehicle_feed", "weather_feed", "trip_update_feed", "alert_feed"):
        for r in load(data_dir, name):
            key = (r["topic"], r["partition"], r["offset"])
            reason = record_reason(r["topic"], r["value"])
            if reason:
                out[key] = (*key, reason)
    return list(out.values())


def vehicle_clock_skew(data_dir: str) -> list[tuple]:
    import re

    pat = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    rows = {}
    for r in load(data_dir, "vehicle_feed"):
        rows[(r["partition"], r["offset"])] = r
    lags = defaultdict(list)
    for r in rows.values():
        row = dict(zip(VEHICLE_COLUMNS, vehicle_row(vp_of(r["value"]))))
        if row["operator"] is None or row["vehicle_id"] is None or row["timestamp"] is None:
            continue
        if not pat.match(row["timestamp"]):
            continue
        try:
            ev = datetime.strptime(row["timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        lags[(row["operator"], row["vehicle_id"])].append((micros(r["timestamp"]) - micros(ev)) / 1e6)
    out = []
    for k, v in lags.items():
        v.sort()
        out.append((*k, len(v), v[math.ceil(len(v) / 2) - 1], v[0], v[-1]))
    return out
