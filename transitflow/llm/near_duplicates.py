"""Near-duplicate documents: an exact Jaccard join on word n-grams, and the groups that its links form.

1. Every text becomes its set of hashed n-grams. Texts with equal sets form one
   class, which its smallest id stands for, so thousands of copies cost one row.
2. Minimum hashes of the set, taken three at a time, name the blocks in which a
   class looks for partners. Two sets at the threshold of 0.85 miss each other
   in all 20 blocks with a probability of 5e-9. Blocks of equal members are one.
3. In a block, n-grams are hashed into groups and each set becomes a point of
   group counts in an R-tree. The summed minima of two points' coordinates bound
   the sets' overlap, so most pairs are never looked at; the rest are verified
   on the sets themselves. A block gives a spanning forest of its links, not all
   pairs: at most one link for each member.
4. The links' connected groups are found with joins.

A block with very many texts is cut into parts, and each two parts meet in a
task of their own, so that no task holds more than a bounded number of n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.tables import read_table, utf8
from transitflow.operators.graph import component_labels
from transitflow.session import stored
from transitflow.shipping import by_value

BANDS, ROWS = 20, 3
# N-grams that one task compares at a time (8 bytes each, and about as much again for the counts).
BLOCK_SHINGLES = 3_000_000
FANOUT = 16
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams (A-Z lower-cased); a shorter text is one n-gram."""
    split = text.lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    width = min(words, len(split))
    total = np.full(len(split) - width + 1, width, np.uint64)
    for place in range(width):
        total += hashes[place : len(split) - width + 1 + place] * _PLACES[place % 64]
        total ^= total >> np.uint64(29)
    return np.unique(total * _PLACES[0])


def block_keys(grams: np.ndarray) -> np.ndarray:
    """The set's blocks: one hash for each three of its minimum hashes."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        np.minimum(least, (grams[None, start : start + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    least = least.reshape(BANDS, ROWS) * _PLACES[:ROWS]
    return (least.sum(axis=1) ^ np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _profile(words: int):
    def batches(source):
        for batch in source:
            ids, sizes, sets, keys = batch.column(0), [], [], []
            for text in batch.column(1):
                grams = shingles(text.as_py(), words)
                sizes.append(len(grams))
                sets.append(xxhash.xxh3_128_digest(grams.tobytes()))
                keys.append(block_keys(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "blocks"])

    return batches


class CountTree:
    """R-tree over points of group counts; a node keeps the largest coordinates of the points below it."""

    def __init__(self, points: np.ndarray):
        self.levels = [points]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))

    def search(self, point: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The points whose summed coordinate minima with ``point`` reach ``least``, and these sums."""
        found = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            bound = np.minimum(self.levels[depth][found], point).sum(axis=1)
            found, bound = found[bound >= least], bound[bound >= least]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1])]
        return found, bound


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``: pairs with 100 * intersection >= percent * union.

    Two sets that links connect are connected by the returned pairs too.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    groups = 1 << int(np.clip(np.log2(max(sizes.mean(), 1)) + 1, 4, 12))
    points = np.stack([np.bincount((sets[i] % np.uint64(groups)).astype(np.int64), minlength=groups) for i in order]).astype(np.int32)
    tree, root, links = CountTree(points), list(range(len(sets))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for at, i in enumerate(order):
        found, bound = tree.search(points[at], percent * sizes[i] / 100)
        later = (found > at) & (bound * (100 + percent) >= percent * (sizes[i] + sizes[order[found]]))
        for other in found[later][np.argsort(-bound[later], kind="stable")]:
            j = order[other]
            if top(i) != top(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    root[top(j)] = top(i)
                    links.append((int(i), int(j)))
    return links


def _links(words: int, percent: int):
    def group(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_pylist()
        pairs = linked_pairs([shingles(text.as_py(), words) for text in table.column("text")], percent)
        return pa.table({"u": pa.array([ids[i] for i, _ in pairs], pa.int64()), "v": pa.array([ids[j] for _, j in pairs], pa.int64())})

    return group


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    n-grams is at least ``percent`` / 100; component_id is the smallest doc_id that
    links reach. A NULL, empty or blank text has no n-grams and links with nothing.
    Rows that repeat a doc_id count as one document, linked by that id; rows whose
    doc_id is NULL link with nothing and get a NULL component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    profile = stored(texts.mapInArrow(_profile(words), "doc_id long, n_shingles long, set_id binary, blocks array<long>"), "profiles")
    named = profile.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        named.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "blocks")).alias("first"))
        .select("set_id", F.col("first.doc_id").alias("rep"), "first.n_shingles", "first.blocks"), "classes")

    members = classes.select("rep", "n_shingles", F.explode("blocks").alias("block"))
    blocks = members.groupBy("block").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("who"), F.sum("n_shingles").alias("grams")).where("n > 1")
    blocks = stored(blocks.groupBy("n", "who", "grams").agg(F.min("block").alias("block"))
                    .select("block", F.ceil(F.col("grams") / BLOCK_SHINGLES).alias("parts")), "blocks")
    own = F.pmod(F.xxhash64("rep"), F.col("parts"))
    cells = (members.join(blocks, "block").select("rep", "block", own.alias("a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("b"))
             .select("rep", "block", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    first = texts.withColumnRenamed("doc_id", "rep")
    links = cells.join(first, "rep").groupBy("block", "a", "b").applyInArrow(_links(words, percent), "u long, v long")

    # Rows of one class, and rows of one id with several texts, are tied through their ids.
    same = named.join(classes.select("set_id", "rep"), "set_id").select("doc_id", "rep")
    labels = component_labels(links.union(same.where("doc_id != rep")))
    return profile.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id, once.

    Rows without a doc_id are kept, since nothing says what they repeat.
    """
    first = near_duplicates(docs, words, percent).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.union(docs.where("doc_id IS NULL"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 4-word n-grams."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


by_value(__name__)
