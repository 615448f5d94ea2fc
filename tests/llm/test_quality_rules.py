"""Quality rules against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from transitflow.llm.quality_rules import COMMON_WORDS, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _figures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n)


def test_figures(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a a a", "a a a a", "a b c a b c", "x\r\nx\r\n\n \nx", "É é ü\x1fz 😀😀", "the end\n" * 40]
    texts += ["".join(rng.choice(["a", "b", "cd", "É", "#*", " ", " ", "\n", "\t"]) for _ in range(rng.randint(1, 900))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, t) for i, t in enumerate(texts)], "doc_id long, text string, lang string, common string")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules(docs).collect()}
    assert got == {i: _figures(t) for i, t in enumerate(texts)}


def test_odd_letters_and_odd_words_fail(spark):
    rng = random.Random(9)

    def text(lang):
        return " ".join(rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else "".join(rng.choices("abcdefghij", k=6)) for _ in range(400))

    rows = [(i, text("en"), "en") for i in range(20)] + [(20 + i, text("de"), "de") for i in range(20)]
    rows += [(50, text("en").upper(), "en"), (51, re.sub(r"\w{6}", "it", text("en")), "en"), (52, text("en"), "xx"), (53, " ".join("abcdefgh") * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert [i for i, k in kept.items() if not k] in ([50, 51, 53], [50, 53, 51], [51, 50, 53])
    assert quality_rules(docs.limit(0)).count() == 0


def test_long_texts_without_common_words_fail(spark):
    rng = random.Random(10)

    def text(share, *langs):
        return " ".join(rng.choice(COMMON_WORDS[rng.choice(langs)]) if rng.random() < share else "".join(rng.choices("abcdefghij", k=6)) for _ in range(400))

    rows = [(i, text(0.3, lang), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 10)]
    rows += [(50, text(0, "en"), "en"), (51, text(0.01, "en"), None), (52, text(0.3, "en", "fr"), "en"), (53, text(0, "en"), "fi"), (54, text(0, "en")[:420], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules(docs).collect() if not r.kept} == {50, 51}
