"""From raw documents to token files: filter by quality, deduplicate, decontaminate, mix sources, encode.

``run(spark, folder)`` takes the folder's ``documents``, ``labels`` and
``benchmark`` tables. Each stage takes (spark, docs, folder); its result is
written to the shared checkpoint folder and read back as the next stage's docs,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.llm.decontaminate import decontaminate
from transitflow.llm.mixture import mixed_documents
from transitflow.llm.near_duplicates import drop_near_duplicates
from transitflow.llm.quality_classifier import drop_low_quality
from transitflow.llm.tables import read_table
from transitflow.llm.token_files import token_digests
from transitflow.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the folder's labels, accepts."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word n-grams."""
    return drop_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5 percent are benchmark passages."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and a digest of each document in them."""
    return token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_documents),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; gives the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").replace("/", ""))
    return docs
