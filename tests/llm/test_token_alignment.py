"""Token alignment against whole-text encodings by the tokenizers' own libraries; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from transitflow.llm import token_alignment as ta
from transitflow.llm.token_counts import byte_letters


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _brute(docs, files):
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    aligned = []
    for doc, text in docs:
        groups = []
        if text:
            a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
            a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
            names = [b_model.id_to_piece(i) for i in b]
            b_bytes = [bytes([int(n[3:5], 16)]) if b_model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_at = b_at = 0
                group = ([], [])
                while a or b:
                    if a_at <= b_at:
                        group[0].append(a.pop(0))
                        a_at += len(a_bytes.pop(0))
                    else:
                        group[1].append(b.pop(0))
                        b_at += len(b_bytes.pop(0))
                    if a_at == b_at:
                        groups.append(group)
                        group = ([], [])
        aligned.append((doc, groups))
    holders = defaultdict(set)
    for row, (_, groups) in enumerate(aligned):
        for left, right in groups:
            for a in left:
                for b in right:
                    holders[a, b].add(row)
    highest = defaultdict(int)
    for (a, _), rows in holders.items():
        highest[a] = max(highest[a], len(rows))
    out = []
    for doc, groups in aligned:
        counts = [(a, len(holders[a, b])) for left, right in groups for a in left for b in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out.append((doc, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(counts),
                    sum(n == highest[a] for a, n in counts), sum(n for _, n in counts), text))
    return sorted(out, key=str)


def _corpus(seed):
    rng = random.Random(seed)
    parts = ["the", "tokenization", " ", "  ", "\n", " \n ", "don't", "é", "école,", "naïve", "日本語", "Привет мир", "🙂", "🙂🙃 ", "12345", "==", "x" * 40, "\t", "a b", " ", "(foo);", "the ", " a"]
    docs = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(80)]
    docs += [" ".join(rng.choices(["same", "words", "again", "é", "tokens."], k=400)), "y" * 3000, None, "", " ", "x", "a ▁ b", "<s> </s> <|endoftext|> <0x41>", "a\x1c b\x00c", "ﬁ ½ ́ x"]
    return list(enumerate(docs)) + [(None, "no id"), (3, "id again"), (3, "id again")]


@pytest.mark.parametrize("range_bytes, pack_bytes", [(64 << 10, 4 << 20), (100, 2000), (17, 300)])
def test_equals_whole_text_encodings(spark, monkeypatch, files, range_bytes, pack_bytes):
    monkeypatch.setattr(ta, "PACK_BYTES", pack_bytes)
    docs = _corpus(range_bytes)
    found = ta.token_alignment(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), *files, range_bytes=range_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == _brute(docs, files)


def test_ranges_join_in_any_order(files):
    with open(files[0], encoding="utf-8") as byte_level, open(files[1], "rb") as pieces:
        aligner = ta.Aligner(byte_level.read(), pieces.read())
    text = "Tokenization of unbelievable words, überaus naïve and 12345678 more 🙂 of it".encode()
    parts = [aligner.fragment(*part) for part in ta.ranges(text, 7)]
    whole = ta.Fragment(None, b"", b"|").joined(aligner.fragment(text, 0, len(text) + 1))
    assert len(parts) > 8 and any(part.head is None for part in parts) and any(part.tail != b"|" for part in parts)
    rng = random.Random(1)
    for _ in range(20):
        left = list(parts)
        while len(left) > 1:
            at = rng.randrange(len(left) - 1)
            left[at : at + 2] = [left[at].joined(left[at + 1])]
        assert left == [whole]


def test_empty_table(spark, files):
    assert ta.token_alignment(spark.createDataFrame([], "doc_id long, text string, pack int"), *files).count() == 0
