"""Cut passages against a search over all windows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from transitflow.llm import packs
from transitflow.llm import repeated_passages as rp


def _brute(docs, size):
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0, d[1] or "")):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def _corpus(seed):
    """Random texts, copies, edited copies, and passages of many lengths at many places."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 5)))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 25, 33, 60)]
    docs = []
    for _ in range(120):
        words = [word() for _ in range(rng.randint(0, 90))]
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append(rng.choice([" ", "\n", "  "]).join(words))
    docs += docs[:10] + ["x " * 70, "x " * 19, "x " * 300, None, "", " \n ", "one", "nb sp " * 40]
    ids = rng.sample(range(1000), len(docs))
    return list(zip(ids, docs)) + [(None, docs[3]), (None, docs[3]), (ids[0], docs[5]), (ids[0], docs[0])]


@pytest.mark.parametrize("size, pack_bytes", [(20, 2000), (20, 1 << 22), (5, 500), (1, 3000)])
def test_equals_search_over_all_windows(spark, monkeypatch, size, pack_bytes):
    monkeypatch.setattr(packs, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(rp, "BUCKET_BYTES", 5000)
    docs = _corpus(size)
    found = rp.without_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), size)
    assert sorted(map(tuple, found.collect()), key=str) == _brute(docs, size)


def test_covers_hold_every_difference():
    for period, cover in rp.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string, pack int")).count() == 0
