"""Quality classifier on documents made up for the tests."""

from __future__ import annotations

import random
import zlib

from transitflow.llm import quality_classifier as qc


def _docs(n):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(1, 9)))
    good = lambda: " ".join(word() + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(3, 300)))
    bad = [lambda: good().upper() + "!!", lambda: good().replace(" ", "### "), lambda: " ".join([word()] * rng.randint(20, 99))]
    return [(i, good() if i % 3 else rng.choice(bad)(), i, int(i % 3 > 0)) for i in range(n)]


def test_held_out_accuracy_and_scores(spark, tmp_path):
    rows = _docs(600)
    odd = [(1000, None, 0, 1), (1001, "", 0, None), (1002, "x" * 200000, 0, 0), (1003, "é", 0, 1)]
    spark.createDataFrame(rows + odd, "doc_id long, text string, quality long, label int").drop("label").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[3]) for r in rows + odd], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in qc.quality_scores_job(spark, str(tmp_path)).collect()}
    assert len(got) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    held = [r for r in rows if got[r[0]].held_out]
    assert sum(got[r[0]].predicted == r[3] for r in held) / len(held) > 0.97


def test_labels_of_held_out_documents_change_nothing(spark):
    rows = _docs(300)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    held = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    labels = lambda flip: spark.createDataFrame([(r[0], 1 - r[3] if flip and held(r[0]) else r[3]) for r in rows], "doc_id long, quality int")
    kept = [sorted(r.doc_id for r in qc.drop_low_quality(docs, labels(flip)).collect()) for flip in (False, True)]
    assert kept[0] == kept[1] and 150 < len(kept[0]) < 250


def test_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for marks, want in [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, None)], 0.0)]:
        model = qc.fit(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
        assert [r.s for r in docs.select(model.score("text").alias("s")).collect()] == [want, want]
