"""Hard negatives: for an anchor vector and each of its nearest rows of the same label, near rows of other labels.

Vectors are integers, and scores exact inner products, without a multiplication
(the "Four Russians" way): a block of candidates is kept as bit planes, eight
dimensions to a byte. For a block of anchors, the sums of every subset of each
eight dimensions are tabulated once. A candidate's byte then looks up its
eight-dimension sum for all anchors, and the planes' sums are shifted and added.

Every block of anchors meets every block of candidates in a group of its own, so
Spark spreads the pairs and no task holds more than one block of each. Pairs of
one label are scored first, for the positives; all others second, for the negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.tables import read_table
from transitflow.session import stored
from transitflow.shipping import by_value

# Vectors in a block.
ANCHORS, CANDIDATES = 1024, 4096
# Candidates whose scores are held at a time, for all anchors of a block.
STRIP = 1024
# Scaled components stay below this, so that no score leaves 64 bits.
LARGEST = 1 << 24
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For each eight dimensions, the sums of the dimensions that a byte's bits name: (groups, 256, vectors)."""
    groups = vectors.T.reshape(-1, 8, len(vectors))
    sums = np.zeros((len(groups), 256, len(vectors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The vectors' bits in two's complement, lowest first, eight dimensions to a byte: (bits, groups, vectors)."""
    bits = max(int(np.abs(vectors).max(initial=0)).bit_length(), 1) + 1
    return np.stack([np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T for bit in range(bits)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of every candidate (row) with every anchor (column)."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for bit, plane in enumerate(planes):
        part = sum(table[byte] for table, byte in zip(sums, plane))
        scores += part << bit if bit < len(planes) - 1 else -(part << bit)
    return scores


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest allowed scores, ties by smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > n:
        # Ties at the last place are all kept for the sort by id.
        least = np.partition(scores[places], len(places) - n)[len(places) - n]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))][:n]


def _blocks(width: int, planes: bool):
    """One row for each batch of vectors, with the vectors themselves or their bit planes."""

    def batches(source):
        for batch in source:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            vectors = np.zeros((batch.num_rows, width), np.int32)
            vectors[np.arange(width) < lengths[:, None]] = batch.column("vector").flatten().to_numpy()
            content = bit_planes(vectors) if planes else vectors
            yield pa.RecordBatch.from_pylist([{name: batch.column(name).to_pylist() for name in batch.schema.names if name != "vector"} | {"content": content.tobytes()}])

    return batches


def _search(width: int, n: int, low: int | None = None, high: int | None = None):
    """What one block of candidates holds for one block of anchors.

    Without bounds, the ``n`` best other rows of an anchor's label. With bounds, the ``n``
    best rows of other labels for each of its positives, with
    low * positive score <= 100 * score <= high * positive score.
    """

    def cell(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        for left in anchors.to_pylist():
            vectors = np.frombuffer(left["content"], np.int32).reshape(-1, width)
            for right in candidates.to_pylist():
                ids, labels = np.array(right["vec_id"]), np.array(right["label"])
                planes = np.frombuffer(right["content"], np.uint8).reshape(-1, width // 8, len(ids))
                for label in set(left["label"]):
                    own = np.flatnonzero(np.array(left["label"]) == label)
                    sums, places = subset_sums(vectors[own]), np.flatnonzero((labels == label) == (low is None))
                    for start in range(0, len(places), STRIP):
                        strip = places[start : start + STRIP]
                        others = ids[strip]
                        for i, scores in zip(own, np.ascontiguousarray(inner_products(sums, planes[:, :, strip]).T)):
                            anchor = left["vec_id"][i]
                            if low is None:
                                found += [(anchor, None, None, others[k], scores[k]) for k in best(scores, others, others != anchor, n)]
                                continue
                            for positive in left["positives"][i]:
                                fits = (100 * scores >= low * positive["score"]) & (100 * scores <= high * positive["score"])
                                found += [(anchor, positive["id"], positive["score"], others[k], scores[k]) for k in best(scores, others, fits, n)]
        columns = list(zip(*found)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], [name.split()[0] for name in _FOUND.split(", ")])

    return cell


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, vector).

    ``vector`` holds integers. An anchor's positives are the ``positives`` other rows
    of its label with the highest inner products; for each, the ``negatives`` best rows
    of other labels count whose score is ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller vec_id. ``is_anchor`` is a condition on vec_id and label.

    A row takes no part if its vec_id, label, vector or any component is NULL, or a
    component reaches 2**24 in magnitude. Shorter vectors are filled up with zeros. Of
    rows that share a vec_id, the one with the least label, then vector, counts.
    """
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).where(usable).dropna()
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors")
    count, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(8, -(-(longest or 0) // 8) * 8)
    cells = -(-count // CANDIDATES) or 1
    candidates = stored(rows.repartition(cells).mapInArrow(_blocks(width, True), "vec_id array<long>, label array<long>, content binary")
                        .withColumn("cell", F.spark_partition_id()), "candidates")

    def meet(anchors: DataFrame, n: int, *bounds: int) -> DataFrame:
        """Every block of anchors with every block of candidates, each two in a group of their own."""
        blocks = -(-anchors.count() // ANCHORS) or 1
        schema = "vec_id array<long>, label array<long>, " + "positives array<array<struct<id: bigint, score: bigint>>>, " * bool(bounds) + "content binary"
        packed = stored(anchors.repartition(blocks).mapInArrow(_blocks(width, False), schema).withColumn("block", F.spark_partition_id()), "anchors")
        left = packed.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))).groupBy("block", "cell")
        right = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("block", "cell")
        return left.cogroup(right).applyInArrow(_search(width, n, *bounds), _FOUND)

    def first(found: DataFrame, key: list[str], n: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    anchors = rows.where(is_anchor)
    near = first(meet(anchors, positives), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    found = first(meet(stored(anchors.join(near, "vec_id"), "positives"), negatives, low, high), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with components in steps of 1/256 and every seventh row's label moved on by one."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.where(finite).select("vec_id", label.alias("label"), F.transform("x", lambda x: F.floor(x * 256)).alias("vector")),
                          F.col("vec_id") % 50 == 0)


by_value(__name__)
