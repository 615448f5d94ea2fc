"""Quality scores from a regularised quadratic discriminant over document statistics.

Each text becomes a few numbers (word length, shares of kinds of characters,
repetition), transformed so that each class is roughly normal and smoothed so
that a few words alone don't make a text look unusual. Spark gathers the
means and covariances of both classes over all labelled documents. A class's
covariance is shrunk towards that of both, and its Cholesky factor is kept, so
that a score is two matrix products: the difference of the log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from transitflow.llm.tables import read_table, utf8
from transitflow.shipping import by_value

STATISTICS = ["word length", "symbols", "capitals", "digits", "shouting", "repeats", "variety"]
# Share of the pooled covariance in each class's own, and the least standard deviation of a statistic.
SHRINKAGE, LEAST_SPREAD = 0.3, 0.05
KEEP_SCORE = 0.7
# Each text is taken to hold so many more words, of so many ordinary letters each.
_MORE_WORDS, _MORE_LETTERS = 10, 5
_KINDS = [list(b"#*$%&|<>=+~^_@{}[]\\"), list(range(65, 91)), list(range(48, 58)), list(b"!?")]


def statistics(text: bytes) -> list[float]:
    """The text's transformed statistics, in the order of STATISTICS; the same finite values for any text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, letters = len(words) + _MORE_WORDS, sum(map(len, words)) + _MORE_WORDS * _MORE_LETTERS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=128)
    shares = [float(counts[kind].sum() / letters) ** 0.5 for kind in _KINDS]
    repeats = sum(map(eq, words, words[1:])) / size
    variety = np.log(len(set(words)) + _MORE_WORDS) / np.log(size)
    return [float(np.log(letters / size)), *shares, repeats**0.5, float(variety)]


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(text.as_py()) for text in texts], pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of the classes 0 and 1; none if a class had no rows."""

    share: float
    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics, both labels being equally likely beforehand."""
        if not self.classes:
            return np.full(len(rows), self.share)
        low, high = (-0.5 * ((((rows - mean) @ factor.T) ** 2).sum(axis=1) + size) for mean, factor, size in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))

    def score(self, text: Column | str) -> Column:
        """The score of a text column, 0 to 1."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            rows = np.array([statistics(text.as_py()) for text in texts]).reshape(-1, len(STATISTICS))
            return pa.array(self.scores(rows), pa.float64())

        return scored(utf8(text))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    Only one row for each class comes to the driver. If a class has no rows, every
    score is the share of label 1, or one half without any labels.
    """
    marked = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    x = docs.select("doc_id", _statistics(utf8("text")).alias("x")).join(marked, "doc_id")
    size = len(STATISTICS)
    pairs = list(combinations_with_replacement(range(size), 2))
    sums = x.groupBy("quality").agg(F.count("*"), *[F.avg(F.col("x")[i]) for i in range(size)], *[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in pairs])
    found = {row[0]: row[1:] for row in sums.collect()}
    total = sum(row[0] for row in found.values())
    if len(found) < 2:
        return QualityModel(found[1][0] / total if 1 in found else 0.5 if not found else 0.0, [])
    covariances = {}
    for label, row in found.items():
        matrix = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[1 + size :]):
            matrix[i, j] = matrix[j, i] = value
        covariances[label] = matrix
    pooled = (covariances[0] + covariances[1]) / 2
    classes = []
    for label in (0, 1):
        shrunk = (1 - SHRINKAGE) * covariances[label] + SHRINKAGE * pooled + LEAST_SPREAD**2 * np.eye(size)
        factor = np.linalg.cholesky(shrunk)
        classes.append((np.array(found[label][1 : 1 + size]), np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return QualityModel(found[1][0] / total, classes)


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of training: one in four, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below KEEP_SCORE, by a model learnt from ``labels``."""
    model = fit(docs, labels.where(~is_held_out("doc_id")))
    return docs.where(model.score("text") >= KEEP_SCORE)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether training could have seen it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~is_held_out("doc_id")))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


by_value(__name__)
