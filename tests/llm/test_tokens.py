"""Token counts and token files against the tokenizers library; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitflow.llm import token_counts, token_files

ODD = [None, "", " ", "\n", "  two  spaces  ", "tail ", " head", "don't we'll I'M they'd 's", "a<|endoftext|>b <|endoftext|><|ENDOFTEXT|> <|startoftext|>x",
       "…!? “quote”… «x»!", "x\x1cy\x1f!\x85z\xa0w v　u", "ΑΣ Σ ΌΣΟΣ. İstanbul ǅ", "é é ́ ½ ² ٣ 12,345.67", "日本語のテキスト 한국어", "😀😀 👩‍👩‍👧",
       "word." * 50, "a" * 3000, "!?" * 500 + "a", "tab\tand\r\nline\n\n\nbreaks\n", "Œuvre naïve, ça!; ß:", "-- 'tis '90s rock'n'roll", "​ zero​width ﻿"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    alphabet = "abcdeéßñ THE.,!?'0 1\n\t<|>…İΣ́"
    return ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(1500)]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(texts):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    for text in filter(None, texts):
        assert counter.text(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_count_job(spark, tmp_path, monkeypatch):
    rows = list(enumerate([None, "", "one two", "a " * 600]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in token_counts.token_counts_job(spark, str(tmp_path)).collect())
    assert got[:3] == [(0, 0, 0, False), (1, 0, 0, False), (2, 7, 2, False)] and got[3][3]


def test_files_give_back_what_the_library_encodes(spark, tmp_path, texts, monkeypatch):
    monkeypatch.setattr(token_files, "PACK_BYTES", 2000)
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    rows = [(i * 7 % 10007, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(7)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", _file("word_bpe_49k.json"), end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()}
    start = 0
    for doc, text, _ in sorted(rows):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == want, repr(text)
        assert (got[doc].start, got[doc].n_tokens) == (start, len(want))
        start += len(want)
    one = token_files.read_token_files(spark, f"{tmp_path}/tokens", [rows[9][0]]).collect()
    assert one == [got[rows[9][0]]]


def test_digests_with_repeated_ids_and_of_an_empty_table(spark):
    docs = spark.createDataFrame([(3, "b"), (3, "a"), (1, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in token_files.token_digests(docs).collect())
    end = zlib.crc32(np.array([2], "<u4").tobytes())
    assert got[0] == (1, 0, 1, end) and [g[:3] for g in got[1:]] == [(3, 1, 2), (3, 3, 2)]
    assert token_files.token_digests(docs.limit(0)).count() == 0
