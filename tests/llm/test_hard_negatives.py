"""Hard negatives against plain inner products of all pairs; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from transitflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, extra string"


def _brute(rows, positives=5, negatives=3, low=50, high=95):
    rows = {i: (label, vector) for i, label, vector, _ in rows}
    out = []
    for a, (label, vector) in rows.items():
        if a % 5:
            continue
        score = {b: sum(x * y for x, y in zip(vector, other)) for b, (_, other) in rows.items()}
        order = sorted(rows, key=lambda b: (-score[b], b))
        for p in [b for b in order if b != a and rows[b][0] == label][:positives]:
            fits = [b for b in order if rows[b][0] != label and low * score[p] <= 100 * score[b] <= high * score[p]]
            out += [(a, p, rank, b, score[p], score[b]) for rank, b in enumerate(fits[:negatives], 1)]
    return sorted(out)


def _rows(n, width, largest, seed):
    rng = np.random.default_rng(seed)
    return [(i, int(rng.choice([0, 0, 0, 1, 2])), rng.integers(-largest, largest + 1, width).tolist(), "x") for i in range(n)]


@pytest.mark.parametrize("n, width, largest", [(300, 16, 3), (200, 11, 300), (40, 64, hn.LARGEST - 1)])
def test_equals_plain_inner_products(spark, monkeypatch, n, width, largest):
    monkeypatch.setattr(hn, "ANCHORS", 16)
    monkeypatch.setattr(hn, "CANDIDATES", 50)
    rows = _rows(n, width, largest, n)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0")
    want = _brute(rows)
    assert want and sorted(map(tuple, found.collect())) == want


def test_lookups_give_exact_scores():
    rng = np.random.default_rng(1)
    anchors, others = rng.integers(-500, 500, (7, 24)), rng.integers(-500, 500, (30, 24))
    assert (hn.inner_products(hn.subset_sums(anchors), hn.bit_planes(others)) == others @ anchors.T).all()


def test_odd_rows(spark):
    rows = [(0, 1, [4, 4], "a"), (0, 1, [4, 4], "b"), (0, 2, [9, 9], "c"), (1, 1, [5, 5], "d"), (2, 2, [4], "e"), (3, 2, [4, 0, 0], "f"), (4, None, [4, 4], "g"),
            (None, 2, [4, 4], "h"), (6, 2, None, "i"), (7, 2, [4, None], "j"), (8, 2, [hn.LARGEST, 0], "k"), (9, 3, [], "l"), (10, 7, [1, 1], "m")]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0", low=40)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 40, 16), (0, 1, 2, 3, 40, 16)]


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").count() == 0
