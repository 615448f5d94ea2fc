"""Operators on small made-up rows, with odd cases, against brute-force answers."""

from __future__ import annotations

import math
import random

import brute
from helpers import assert_same

from transitflow.operators.asof import nearest_within
from transitflow.operators.sequence import forward_fill, running_count, with_neighbours
from transitflow.operators.stats import group_order_statistic, misra_gries
from transitflow.plans.vehicles import bus_bunching


def _rows(seed=3, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = rng.choice(["a", "b", None, "hot", "hot", "hot"])
        t = rng.randrange(0, 5000)
        out.append((key, t, i, rng.choice([0, 1, 1])))
    return out


def test_neighbours_fill_and_count_match_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t bigint, i bigint, flag int")
    out = with_neighbours(df, ["k"], ["t", "i"], "t", ["i"], prev="p", nxt="n", bucket_seconds=97)
    out = running_count(out.withColumn("f", out.flag == 1), ["k"], ["t", "i"], "t", "f", "c", bucket_seconds=53)
    out = forward_fill(out.withColumn("m", (out.flag == 1).cast("boolean")).selectExpr("*", "CASE WHEN m THEN i END AS mk"),
                       ["k"], ["t", "i"], "t", "mk", "last_mk", bucket_seconds=211)
    got = {r["i"]: (r["p"]["i"] if r["p"] else None, r["n"]["i"] if r["n"] else None, r["c"]) for r in out.collect()}
    by_key = {}
    for k, t, i, f in rows:
        by_key.setdefault(k, []).append((t, i, f))
    for k, g in by_key.items():
        g.sort()
        c = 0
        for j, (t, i, f) in enumerate(g):
            c += f
            prev = g[j - 1][1] if j > 0 else None
            nxt = g[j + 1][1] if j + 1 < len(g) else None
            assert got[i] == (prev, nxt, c)


def test_forward_fill_requires_growing_markers(spark):
    df = spark.createDataFrame([("x", 10, 1, None), ("x", 20, 2, 20), ("x", 5000, 3, None), ("x", 9000, 4, 9000), ("x", 9100, 5, None)],
                               "k string, t bigint, i bigint, m bigint")
    got = {r["i"]: r["f"] for r in forward_fill(df, ["k"], ["t"], "t", "m", "f", bucket_seconds=100).collect()}
    assert got == {1: None, 2: 20, 3: 20, 4: 9000, 5: 9000}


def test_nearest_within_ties_to_earlier(spark):
    refs = spark.createDataFrame(
        [("j", 100, "a", 1), ("j", 160, "b", 2), ("j", 220, "c", 3), ("j", 400, "d", 4), ("j", 160, "a0", 5), ("k", 130, "z", 6)],
        "j string, t bigint, txt string, v int",
    )
    probes = spark.createDataFrame([("j", 130, 1), ("j", 190, 2), ("j", 300, 3), ("j", 160, 4), ("k", 500, 5), ("j", 10, 6)],
                                   "j string, pt bigint, id int")
    out = nearest_within(probes, refs, ["j"], "pt", "t", ["txt"], ["v", "txt"], 60, out="m", bucket_seconds=50)
    got = {r["id"]: (r["m"]["v"] if r["m"] else None) for r in out.collect()}
    # 130: 100 and 160 are both 30 away -> earlier (100). 190: 160 and 220 both 30 away -> 160, "a0" first.
    assert got == {1: 1, 2: 5, 3: None, 4: 5, 5: None, 6: None}


def test_order_statistic_matches_sorting(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["hot"] * 5 + ["a", "b"]), rng.randrange(-5_000_000, 50_000_000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    counts = df.groupBy("k").count().withColumnRenamed("count", "n")
    ranked = df.join(counts, "k").selectExpr("k", "v", "CAST(ceil(n / 2) AS BIGINT) AS r")
    got = {r["k"]: r["med"] for r in group_order_statistic(ranked, ["k"], "v", "r", "med").collect()}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k)
        assert got[k] == vals[math.ceil(len(vals) / 2) - 1]


def test_misra_gries_bounds(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, 3]) if rng.random() < 0.5 else rng.randrange(10, 5000),) for _ in range(20000)]
    df = spark.createDataFrame(rows, "k int").repartition(4)
    out = misra_gries(df, ["k"], 50).collect()
    total = sum(r["_count"] for r in out if r["_total"])
    assert total == len(rows)
    est = {}
    for r in out:
        if not r["_total"]:
            est[r["k"]] = est.get(r["k"], 0) + r["_count"]
    true = {}
    for (k,) in rows:
        true[k] = true.get(k, 0) + 1
    for k, c in true.items():
        assert c - len(rows) / 51 <= est.get(k, 0) <= c


def test_bus_bunching_on_made_up_positions(spark):
    # Made-up positions: two vehicles close together, one far away, one alone on another direction.
    base = 1762400000
    rows = []
    for i in range(30):
        t = base + 7 * i
        rows.append((1, 10, f"t{i}a", t, 60.0 + i * 1e-4, 24.9, "R1", "1"))
        rows.append((1, 11, f"t{i}b", t + (i % 40), 60.0 + i * 1e-4 + 5e-4, 24.9, "R1", "1"))
        rows.append((2, 12, f"t{i}c", t, 60.3, 24.9, "R1", "1"))
        rows.append((2, 13, f"t{i}d", t, 60.0 + i * 1e-4, 24.9, "R1", "2"))
    df = spark.createDataFrame(rows, "operator int, vehicle_id int, timestamp string, timestamp_int bigint, latitude double, "
                                     "longitude double, route_id string, direction string")
    got = bus_bunching(df).collect()
    pos = [dict(zip(["operator", "vehicle_id", "timestamp", "timestamp_int", "latitude", "longitude", "route_id", "direction"], r)) for r in rows]

    want = [(*k, n, a * 1_000_000, b * 1_000_000) for *k, n, a, b in brute.bunching_pairs(pos)]
    assert_same(got, want)
    assert want, "expected bunched pairs"


def test_haversine_of_a_point_to_itself_is_zero():
    assert abs(brute.haversine(60.0, 24.0, 60.0, 24.0)) < 1e-9
