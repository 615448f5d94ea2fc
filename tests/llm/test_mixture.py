"""Mixing sources, checked against the rules it keeps; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from transitflow.llm import mixture


def _rounds(sizes, weights):
    """Targets by repeated sharing: cap what is above, share the excess among the rest, again and again."""
    got, capped = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(3 * sizes[i] for i in capped)
        free = [i for i in range(len(sizes)) if i not in capped]
        for i in free:
            got[i] = left * weights[i] / sum(weights[j] for j in free)
        above = {i for i in free if got[i] > 3 * sizes[i]}
        if not above:
            return got
        capped |= above
        for i in above:
            got[i] = 3.0 * sizes[i]


def test_targets():
    rng = random.Random(10)
    for _ in range(200):
        sizes = [rng.choice([0, rng.randint(1, 50), rng.randint(1, 5000)]) for _ in range(rng.randint(1, 12))]
        weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
        assert mixture.targets(sizes, weights) == pytest.approx(_rounds(sizes, weights))


def test_draws_meet_the_quotas_and_permutations_are_whole():
    drawn = list(mixture.draws([1000, 3, 0, 500], 7))
    assert np.sum(drawn, axis=0).tolist() == [1000, 3, 0, 500] and max(map(sum, drawn)) - min(map(sum, drawn)) <= 1
    for size in (1, 2, 5, 64, 1000):
        places = mixture.permuted(np.arange(size), np.full(size, size), np.full(size, 3))
        assert sorted(places) == list(range(size))
    assert places.tolist() != sorted(places)


def _docs(seed):
    rng = random.Random(seed)
    sources = ["b", "a", None, "é", "B"]
    rows = [(i, " ".join(f"w{k}" for k in range(rng.choice([1, 20, 300, 2500]))), sources[min(4, int(rng.expovariate(0.7)))], 0) for i in range(300)]
    return rows + [(900, None, "a", 0), (901, "", "only empty", 0), (902, " \n", None, 0)]


def test_words_taken(spark):
    rows = _docs(11)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = {r.doc_id: tuple(r)[1:] for r in mixture.words_taken(docs).collect()}
    assert got == {r.doc_id: tuple(r)[1:] for r in mixture.words_taken(docs.repartition(5)).collect()}
    assert len(got) == len(rows)
    totals, names = defaultdict(int), ["B", "a", "b", "only empty", "é", None]
    for i, text, source, _ in rows:
        totals[source] += len((text or "").split())
    wanted = dict(zip(names, _rounds([totals[n] for n in names], [5, 2, 1, 5, 2, 1])))
    taken = defaultdict(int)
    for i, text, source, _ in rows:
        size, source_size, target, n = got[i]
        assert (size, source_size) == (len((text or "").split()), totals[source]) and target == pytest.approx(wanted[source])
        assert 0 <= n <= 3 * size
        taken[source] += n
    assert all(abs(taken[s] - wanted[s]) <= 130 for s in names)


def test_mixed_documents_hold_the_words_taken(spark):
    rows = _docs(12)
    docs = spark.createDataFrame([(i, t, s, len(t or ""), "x") for i, t, s, _ in rows], "doc_id long, text string, source string, n_chars long, block string")
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    want = {r.doc_id: r.taken for r in mixture.words_taken(docs).collect() if r.taken}
    got, texts = defaultdict(int), {r[0]: r[1] for r in rows}
    for r in mixed.collect():
        got[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text) and set(r.text.split()) <= set(texts[r.doc_id].split())
    assert got == want


def test_rows_without_their_own_doc_id_are_mixed(spark):
    sizes = [700, 3, 250, 40, 900, 1, 300, 60]
    rows = [([None, 7][i % 2], " ".join(f"{i}.{k}" for k in range(n)), "ab"[i // 2 % 2]) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    want = defaultdict(int)
    for r in mixture.words_taken(docs).collect():
        want[r.doc_id, r.size] += r.taken
    got = defaultdict(int)
    for r in mixture.mixed_documents(docs.repartition(3)).collect():
        words = r.text.split()
        i = int(words[0].split(".")[0])
        assert (r.doc_id, r.source) == (rows[i][0], rows[i][2]) and set(words) <= set(rows[i][1].split())
        got[r.doc_id, sizes[i]] += len(words)
    assert got == {k: n for k, n in want.items() if n} and len(got) > 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture.words_taken(docs).count() == 0 and mixture.mixed_documents(docs).count() == 0
