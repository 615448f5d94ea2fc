"""Quality rules: simple counts, and how far a text's letters and common words lie from its language's.

All rules are built-in column functions. The first pass counts, for every
document, the rules' figures and two histograms: kinds of characters, and the
common words of some languages, with all other words as one more kind. Each
language's reference is the sum of the histograms of all its documents that pass
the simple rules. The second pass compares each document with the references, and
with the even mix of any two, by Jensen-Shannon distance; texts too short for a
histogram to mean anything are not judged by it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.tables import WORD, read_table
from transitflow.session import stored

# The languages' most common words, most frequent first.
COMMON_WORDS = {
    "en": "the of and to that is".split(),
    "de": "der die und den von das".split(),
    "fr": "de la le et les des".split(),
    "es": "que el los las por con".split(),
}
# Kinds of characters that are counted; the bytes that characters beyond ASCII add, and all others, make two more.
KINDS = {"capital": "[A-Z]", "digit": "[0-9]", "mark": r"[!-/:-@\[-`{-~]"}
# Fewest letters, and fewest words, of a text that its histograms may reject.
LEAST_CHARACTERS, LEAST_WORDS = 400, 100
# Largest distance (0 to 1) to the nearest language or mix of two.
FARTHEST_CHARACTERS, FARTHEST_WORDS = 0.3, 0.2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three that occurs more than once in the array."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda all_, x, i: F.coalesce(F.get(all_, i)["h"] == x["h"], F.lit(False))
        twice = let(ordered, lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end"))
        return F.aggregate(places, start, add, lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) < 3, 0).otherwise(counted)


def rule_counts(text: Column | str) -> list[Column]:
    """The rules' figures of a text, and its histograms ``characters`` and ``common``."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    listed = [word for words in COMMON_WORDS.values() for word in words]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(words: Column) -> Column:
        common = F.filter(F.transform(words, F.lower), lambda word: word.isin(listed))
        histogram = let(common, lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, word)) for word in listed], F.size(words) - F.size(c)))
        return F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated"), histogram.alias("common"))

    kinds = [F.regexp_count(text, F.lit(kind)) for kind in KINDS.values()]
    letters = F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))
    figures = let(F.regexp_extract_all(text, F.lit(WORD), 0), of_words)
    return [
        figures.alias("figures"),
        letters.alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.array(*kinds, F.octet_length(text) - F.char_length(text), letters - sum(kinds[1:], kinds[0])).alias("characters"),
    ]


def _distance(histogram: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram from reference shares."""
    total = F.aggregate(histogram, F.lit(0), lambda a, x: a + x)
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def part(count: Column, share: Column) -> Column:
        return let(F.struct(count.alias("p"), share.alias("q"), ((count + share) / 2).alias("m")), lambda x: term(x["p"], x["m"]) + term(x["q"], x["m"]))

    shares = let(total, lambda n: F.transform(histogram, lambda x: F.try_divide(x, n)))
    both = F.zip_with(shares, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda a, x: a + x) / 2))


def quality_rules(docs: DataFrame) -> DataFrame:
    """The rules' figures and verdict for every row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows.
    ``kept``: not so, and no histogram lies too far from every language. A NULL or
    empty text has no words and fails. A language without documents has no reference;
    without any reference the histograms reject nothing. Texts in a language whose
    common words are not listed are not judged by words.
    """
    counts = docs.select("doc_id", "lang", *rule_counts("text")).select("*", F.col("figures.n").alias("n_words"), F.col("figures.repeated").alias("n_repeat_words"), "figures.common").drop("figures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words").cast("long") > 50 * F.col("n_words").cast("long"))
    counts = stored(counts.withColumn("base_failed", failed), "rule-counts")

    sizes = {"characters": len(KINDS) + 2, "common": sum(map(len, COMMON_WORDS.values())) + 1}
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, size in sizes.items() for i in range(size)]
    references = counts.where(~F.col("base_failed") & F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(*sums).collect()

    def near(name: str, least: int, farthest: float) -> Column:
        """Whether the histogram is too small to judge, or close to a language."""
        close = F.aggregate(name, F.lit(0), lambda a, x: a + x) < least
        sums = [[row[f"{name}{i}"] for i in range(sizes[name])] for row in references]
        shares = [[x / sum(histogram) for x in histogram] for histogram in sums if sum(histogram)]
        for one, other in combinations_with_replacement(shares, 2):
            close = close | (_distance(F.col(name), [(x + y) / 2 for x, y in zip(one, other)]) <= farthest)
        return close if references else F.lit(True)

    unlisted = F.coalesce(~F.col("lang").isin(list(COMMON_WORDS)), F.lit(False))
    kept = ~F.col("base_failed") & near("characters", LEAST_CHARACTERS, FARTHEST_CHARACTERS) & (unlisted | near("common", LEAST_WORDS, FARTHEST_WORDS))
    longs = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return counts.select("doc_id", *longs, "base_failed", kept.alias("kept"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, folder, "documents"))
