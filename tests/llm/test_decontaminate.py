"""Decontamination against a direct reading of its rule; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from transitflow.llm import decontaminate as dc


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute(docs, items, size):
    """doc_id -> (words, hit words, item ids), trying every item window at every position."""
    out = {}
    for i, text in docs:
        words, hit, ids = _words(text), set(), set()
        for item, passage in items:
            own = _words(passage)
            width = min(size, len(own))
            for k in range(len(own) - width + 1) if own else ():
                for at in range(len(words) - width + 1):
                    if words[at : at + width] == own[k : k + width]:
                        hit |= set(range(at, at + width))
                        ids |= {str(item)} - {"None"}
        out[i] = (len(words), len(hit), sorted(ids))
    return out


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["the", "of", "Éa", "in", "x1", "zu", "an"]) + rng.choice(["", "a", "b", "é"]) for _ in range(n))
    items = [(k, text(rng.randint(4, 30))) for k in range(20)] + [(20, "lone phrase"), (21, None), (22, ""), (None, text(20)), (23, "...")]
    docs = [(k, text(rng.randint(0, 80))) for k in range(30)]
    docs += [(100 + k, f"{text(rng.randint(0, 200))}, {(p or '').upper()}; {text(9)}") for k, (_, p) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "Lone\n--phrase"), (203, items[3][1] + " " + items[3][1]), (204, "!?")]
    return docs, items


@pytest.mark.parametrize("limit", [1_000_000, 60])
def test_equals_direct_reading(spark, cases, monkeypatch, limit):
    monkeypatch.setattr(dc, "BROADCAST_WINDOWS", limit)
    docs, items = cases
    found = dc.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 6)
    got = {r.doc_id: (r.n_words, r.hit, sorted(r["items"])) for r in found.select("doc.doc_id", "found.n_words", dc.n_hit().alias("hit"), "found.items").collect()}
    assert got == _brute(docs, items, 6)


def test_removal_of_documents_and_of_spans(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(1, f"Intro, {passage}. End", "x"), (2, " ".join(f"w{i}" for i in range(300)) + " " + passage, "x"), (3, "clean", None), (4, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(map(tuple, dc.decontaminate(docs, items).collect())) == rows[1:]
    cut = {r.doc_id: r.text for r in dc.decontaminate(docs, items, remove="spans").collect()}
    assert cut[1] == "Intro, . End" and cut[2] == rows[1][1][: -len(passage)] and cut[3] == "clean" and cut[4] is None


def test_job_and_empty_benchmark(spark, tmp_path):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [tuple(r) for r in dc.contamination_job(spark, str(tmp_path)).collect()] == [(1, 2, 0, 0, hashlib.sha256(b"").hexdigest(), False)]
