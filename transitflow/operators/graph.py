"""Connected groups of an edge table, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.session import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (two columns of one type): label = the smallest node of its group.

    Edges are undirected; an edge from a node to itself only names the node.
    Alternates the large-star and small-star steps, which hang each node's
    neighbours on the least of them and so end, after a number of rounds near
    the logarithm of the graph's size, with every node tied to its group's
    minimum. No neighbour list is ever gathered: a round is minima per node
    (summed up before the shuffle) and joins between stored tables, whose
    shuffles Spark splits at nodes with very many edges.
    """
    u, v = edges.columns
    pairs = edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    pairs = stored(pairs, "pairs")
    links = stored(_downward(pairs.where("u != v")), "links")
    state = _state(links)
    while True:
        links = _small_star(_large_star(links))
        before, state = state, _state(links)
        if state == before:
            break
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("_root"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("_root", "node").alias("label"))


def _downward(pairs: DataFrame) -> DataFrame:
    """Each distinct pair once, from the larger node to the smaller."""
    return pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the least of the node and its neighbours."""
    both = links.union(links.select("v", "u"))
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
    tied = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return stored(_downward(tied), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the least of them."""
    least = stored(links.groupBy("u").agg(F.min("v").alias("m")), "least")
    tied = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return stored(_downward(tied.union(least.select("u", F.col("m").alias("v")))), "links")
