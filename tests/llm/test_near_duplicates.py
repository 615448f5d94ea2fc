"""Near duplicates against all-pairs comparison; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from transitflow.llm import near_duplicates as nd


def _sets(texts, words):
    out = {}
    for i, text in texts:
        split = nd_words(text)
        width = min(words, len(split))
        out[i] = {tuple(split[k : k + width]) for k in range(len(split) - width + 1)} if split else set()
    return out


def nd_words(text):
    return (text or "").encode().lower().split()


def _brute(texts, words, percent):
    """doc_id -> (set size, smallest reachable doc_id), by comparing every pair."""
    sets = _sets(texts, words)
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def _corpus(seed):
    """Random texts, exact copies, a chain of ever more edited copies, and a passage that many texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1].upper()]
    chain = [word() for _ in range(100)]
    for _ in range(60):
        chain[rng.randrange(100)] = word()
        texts.append("  ".join(chain))
    texts += [" ".join(word() for _ in range(40)) + " " + passage for _ in range(30)]
    texts += [None, "", " \n\t ", "one", "One", "one two", "x " * 300, "x " * 900, " ", "É a b c", "é a b c"]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def _found(spark, texts, words, percent):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, words, percent).collect()}


def test_equals_all_pairs_comparison(spark):
    texts = _corpus(1)
    assert _found(spark, texts, 4, 85) == _brute(texts, 4, 85)


def test_large_blocks_are_cut_into_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 500)
    texts = _corpus(2)
    assert _found(spark, texts, 5, 80) == _brute(texts, 5, 80)


def test_tree_finds_every_point_that_reaches_the_bound():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 6, (700, 16)).astype(np.int32)
    tree = nd.CountTree(points)
    for i in range(0, 700, 50):
        found, bound = tree.search(points[i], 30)
        want = np.minimum(points, points[i]).sum(axis=1)
        assert sorted(found) == list(np.flatnonzero(want >= 30))
        assert list(bound) == list(want[found])


def test_one_document_of_each_group_stays(spark):
    same = " ".join(f"w{i}" for i in range(40))
    rows = [(5, same, "a", 1), (2, same + " more", "b", 2), (9, "other text of its own", None, 3), (9, "other text of its own", None, 3),
            (None, same, "c", 4), (11, None, "d", None), (12, None, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, n long")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.n) for r in kept.collect() if r.n) == [(0, 4), (2, 2), (9, 3)]
    assert kept.where("text IS NULL").count() == 2


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
