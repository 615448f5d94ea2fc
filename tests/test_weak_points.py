"""Weak stops and links against removing each one in turn, on random networks made for the test."""

from __future__ import annotations

import random

from transitflow.plans.weak_points import network_weak_points

SCHEMA = "from_stop string, to_stop string, trips int"


def _parts(nodes, links):
    left, out = set(nodes), []
    while left:
        part, new = set(), {left.pop()}
        while new:
            part |= new
            new = {b for a, b in links if a in new} | {a for a, b in links if b in new}
            new = (new & left) - part
            left -= new
        out.append(len(part))
    return sorted(out)


def _brute(edges):
    links = {tuple(sorted(e)) for e in edges if e[0] != e[1]}
    nodes = {n for link in links for n in link}
    out = []

    def lost(kind, a, b, gone, kept_nodes, kept_links):
        before, after = _parts(nodes, links), _parts(kept_nodes, kept_links)
        if len(after) > len(before):
            group = next(g for g in _groups(nodes, links) if a in g)
            parts = _parts(group & kept_nodes, [x for x in kept_links if x[0] in group])
            out.append((kind, a, b, len(parts), sum(parts) - max(parts)))

    for n in nodes:
        lost("stop", n, None, n, nodes - {n}, [x for x in links if n not in x])
    for link in links:
        lost("link", *link, link, nodes, links - {link})
    return sorted(out, key=str)


def _groups(nodes, links):
    left, out = set(nodes), []
    while left:
        group = {left.pop()}
        while new := {n for link in links if set(link) & group for n in link} - group:
            group |= new
        left -= group
        out.append(group)
    return out


def test_equals_removing_each_stop_and_link(spark):
    rng = random.Random(8)
    # Many small networks side by side, so that one run tests them all.
    edges = []
    for net in range(45):
        n = rng.randint(2, 9)
        edges += [(f"{net}-{rng.randrange(n)}", f"{net}-{rng.randrange(n)}") for _ in range(rng.randint(1, n + 4))]
    line = [f"line-{i:02}" for i in range(23)]
    edges += list(zip(line, line[1:])) + [("line-03", "line-09"), ("line-05", "line-06"), ("line-06", "line-05")]
    found = network_weak_points(spark.createDataFrame([(*e, 1) for e in edges], SCHEMA))
    want = _brute(edges)
    assert sorted(map(tuple, found.collect()), key=str) == want and {r[0] for r in want} == {"stop", "link"}


def test_empty_network(spark):
    assert network_weak_points(spark.createDataFrame([], SCHEMA)).count() == 0
