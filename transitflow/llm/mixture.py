"""Mixes sources to target weights, in blocks of words.

Each source's documents are laid end to end, in a fixed order, and cut into
blocks of equal length. Every output shard draws its number of blocks from each
source at random, in proportion to what the source still has to give, so that
the totals meet the targets. A source's draws run through a pseudorandom
permutation of its block numbers, pass after pass: no block is taken again
before all others of its source were. The blocks are then joined by number.
Seeds are fixed, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from transitflow.llm.tables import read_table, utf8, word_count
from transitflow.session import stored
from transitflow.shipping import by_value

BLOCK_WORDS = 128
SHARDS = 256
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
# Each source is laid out in so many parts at once; more suit sources of billions of documents.
PARTS = 1024
# Slots that one row of the plan stands for at most, and that one task makes.
ROW_SLOTS, TASK_SLOTS = 10_000, 100_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Words to take of each source: the total size shared by weight, but at most ``most`` times a source's size.

    What a source cannot give is shared among the others, again by weight.
    """
    out, total, left = [0.0] * len(sizes), float(sum(sizes)), float(sum(weights))
    # The sources that reach their limit first are those with the least size for their weight.
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        out[i] = float(min(most * sizes[i], total * weights[i] / left))
        total, left = total - out[i], left - weights[i]
    return out


def draws(quotas: list[int], shards: int, seed: int = 0) -> Iterator[np.ndarray]:
    """For each shard, the number of blocks of each source; the sums over all shards are the quotas."""
    rng, left = np.random.default_rng(seed), np.array(quotas, np.int64)
    for shard in range(shards):
        size, drawn = -(-int(left.sum()) // (shards - shard)), np.zeros_like(left)
        while (missing := size - int(drawn.sum())) > 0:
            free = left - drawn
            drawn = np.minimum(drawn + rng.multinomial(missing, free / free.sum()), left)
        left -= drawn
        yield drawn


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to size - 1 puts each index: a Feistel network, repeated until in range."""
    out, seed = index.astype(np.uint64), seed.astype(np.uint64)
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in size], np.uint64)
    mask, rest = (np.uint64(1) << half) - np.uint64(1), np.arange(len(index))
    while len(rest):
        left, right = out[rest] >> half[rest], out[rest] & mask[rest]
        for turn in range(4):
            mixed = (right + seed[rest] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[rest])
        out[rest] = (left << half[rest]) | right
        rest = rest[out[rest] >= size[rest].astype(np.uint64)]
    return out.astype(np.int64)


@F.arrow_udf(LongType())
def _permuted(index: pa.Array, size: pa.Array, seed: pa.Array) -> pa.Array:
    return pa.array(permuted(*(x.to_numpy(zero_copy_only=False) for x in (index, size, seed))), pa.int64())


class Mixture:
    """How ``docs`` (row, doc_id, text, source) are mixed; ``row`` tells rows apart, since a doc_id may be NULL or repeated.

    ``pieces`` has a row for each part of a document that lies in one block:
    row, doc_id, size, src (the source's number), start (the document's place in its
    source), block, first and n (the part's words). ``slots`` has the mix itself:
    shard, position, src, block and pass. ``sources`` has a row (src, source_size,
    target) for each source; their number, not that of documents, bounds what the
    driver holds. Sources are numbered by code point, NULL last, and the weights repeat.
    Join ``slots`` by shuffle (hint "merge"): Spark takes them for as few as the draws they
    are made from, and would broadcast them.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, parts: int = PARTS):
        spark = docs.sparkSession
        self.sized = sized = stored(docs.select("row", "doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("digest")), "sizes")
        found = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        names = sorted((s for s in found if s is not None)) + [None] * (None in found)
        sizes = [found[name] for name in names]
        wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))])
        self.sources = spark.createDataFrame(list(zip(range(len(names)), names, sizes, wanted)), "src int, source string, source_size long, target double")

        blocks = [-(-size // BLOCK_WORDS) for size in sizes]
        quotas = [round(target / size * n) if size else 0 for target, size, n in zip(wanted, sizes, blocks)]
        rows, drawn = [], [0] * len(names)
        for shard, counts in enumerate(draws(quotas, shards) if sum(quotas) else ()):
            at = 0
            for src, n in enumerate(counts.tolist()):
                if n:
                    rows.append((shard, int(counts.sum()), at, src, blocks[src], drawn[src], n))
                at, drawn[src] = at + n, drawn[src] + n
        plan = spark.createDataFrame(rows, "shard int, shard_size long, at long, src int, blocks long, drawn long, n long")
        # Dealt to a number of tasks that grows with the mix, and only then made single slots.
        plan = plan.withColumn("first", F.explode(F.expr(f"sequence(0L, n - 1, {ROW_SLOTS}L)"))).repartition(-(-sum(quotas) // TASK_SLOTS) or 1)
        slots = plan.select("*", F.explode(F.expr(f"sequence(first, least(n, first + {ROW_SLOTS}) - 1)")).alias("i")).withColumn("k", F.col("drawn") + F.col("i"))
        turn = F.expr("k div blocks")
        self.slots = slots.select(
            "shard", _permuted(F.col("at") + F.col("i"), "shard_size", F.col("shard").cast("long")).alias("position"),
            "src", turn.alias("pass"), _permuted(F.col("k") % F.col("blocks"), "blocks", F.col("src") + (turn + 1) * 1_000_003).alias("block"))
        self.pieces = self._pieces(parts, sized.join(self.sources.select("src", "source"), sized.source.eqNullSafe(self.sources.source)).drop("source"))

    @staticmethod
    def _pieces(n_parts: int, sized: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(n_parts))
        placed = sized.where("size > 0").withColumn("part", part)
        before = Window.partitionBy("src", "part").orderBy("doc_id", "size", "digest", "row").rowsBetween(Window.unboundedPreceding, 0)
        parts = placed.groupBy("src", "part").agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select("src", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
        placed = placed.withColumn("end", F.sum("size").over(before)).join(parts, ["src", "part"])
        start = F.col("base") + F.col("end") - F.col("size")
        placed = placed.select("row", "doc_id", "size", "src", start.alias("start"), (start + F.col("size")).alias("end"))
        placed = placed.select("*", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")).alias("block"))
        first = F.greatest("start", F.col("block") * BLOCK_WORDS)
        return placed.select("row", "doc_id", "size", "src", "start", "block", (first - F.col("start")).alias("first"),
                             (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - first).alias("n"))


def words_taken(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    ``taken`` counts the document's words in the mix, repeats included. A NULL or
    empty text has size 0 and gives nothing.
    """
    mix = Mixture(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "source"))
    times = mix.slots.groupBy("src", "block").agg(F.count("*").alias("times"))
    taken = mix.pieces.join(times.hint("merge"), ["src", "block"], "left").groupBy("src", "start", "doc_id", "size").agg(
        F.sum(F.col("n") * F.coalesce("times", F.lit(0))).alias("taken"))
    whole = taken.join(F.broadcast(mix.sources), "src").select("doc_id", "size", "source_size", "target", "taken")
    empty = mix.sized.where("size = 0").join(mix.sources, mix.sized.source.eqNullSafe(mix.sources.source))
    return whole.union(empty.select("doc_id", "size", "source_size", "target", F.lit(0).cast("long")))


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    """The texts' given runs of words, with the white space inside each run."""
    out = []
    for text, runs in zip(texts, pieces):
        text = text.as_py()
        places = [m.span() for m in _WORD.finditer(text)]
        out.append(b" ".join(text[places[r["first"]][0] : places[r["first"] + r["n"] - 1][1]] for r in runs.as_py()).decode())
    return pa.array(out, pa.string())


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row of ``docs``' columns for each pass in which words of a document are taken.

    Where a pass takes all of a document its text stays as it is, else the text is
    the taken runs of words, and n_chars, if there is such a column, its length.
    Documents without words are left out. Each row gives what the mix takes of it,
    also where its doc_id is NULL or another row's too.
    """
    # Stored, so that the rows have the same numbers each time they are read.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")), "mixed-rows")
    mix = Mixture(rows.select("row", "doc.doc_id", "doc.text", "doc.source"))
    taken = mix.slots.hint("merge").join(mix.pieces, ["src", "block"]).groupBy("row", "size", "pass").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("first", "n"))).alias("runs"))
    passes = taken.groupBy("row").agg(F.collect_list(F.struct(F.col("pass"), (F.col("n") == F.col("size")).alias("whole"), "runs")).alias("passes"))
    row = rows.join(passes, "row")
    row = row.select("doc", F.explode("passes").alias("taken"))
    text = F.when(F.col("taken.whole"), F.col("doc.text")).otherwise(
        _cut(utf8("doc.text"), F.when(F.col("taken.whole"), F.array().cast("array<struct<first: bigint, n: bigint>>")).otherwise(F.col("taken.runs"))))
    row = row.select("doc", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return row.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def words_taken_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return words_taken(read_table(spark, folder, "documents"))


by_value(__name__)
