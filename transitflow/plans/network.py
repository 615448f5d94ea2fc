"""Graph analyses of the stop network built from trip predictions.

Each algorithm iterates DataFrame joins and aggregations over the edge table
(vertex state joined to edges, messages aggregated per vertex), checking
convergence with one scalar per round. Every round's vertex state is
checkpointed to the session's checkpoint folder, which cuts the lineage so a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators.graph import component_labels
from transitflow.plans.trips import latest_predictions, stop_sequence_edges
from transitflow.session import checkpoint_dir, stored


def _persist(df: DataFrame) -> DataFrame:
    """Materialise state in the reliable checkpoint folder (cuts lineage)."""
    return df.checkpoint(eager=True)


def _round_state(df: DataFrame) -> DataFrame:
    """A round's vertex state, checkpointed so the next round's plan starts from a file scan.

    Caching instead would keep every round's plan alive, and Spark's cache
    lookup compares each new plan with all cached ones, which grows
    quadratically over hundreds of rounds.
    """
    return _persist(df)


def network_vertices(edges: DataFrame) -> DataFrame:
    """Every stop named as either end of an edge."""
    return edges.select(F.col("from_stop").alias("stop_id")).union(edges.select(F.col("to_stop").alias("stop_id"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected groups of stops, links taken as undirected: component = smallest stop id in it."""
    labels = stored(component_labels(edges.select("from_stop", "to_stop")), "stop-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("stop_id"), F.col("label").alias("component"), "component_size")


def busiest_stop(edges: DataFrame) -> str | None:
    """The stop with the most outgoing edges, ties to the smallest stop id."""
    row = edges.groupBy("from_stop").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "from_stop").limit(1).collect()
    return row[0]["from_stop"] if row else None


def shortest_travel(spark: SparkSession, edges: DataFrame, source: str | None = None) -> DataFrame:
    """Least scheduled seconds and fewest hops from ``source`` to every reachable stop.

    Frontier-based Bellman-Ford: each round relaxes only the out-edges of stops
    whose seconds or hops improved in the previous round, until nothing
    improves. Weights are ``max(min_travel, 0)``; hops ignore weights.
    """
    checkpoint_dir(spark)
    source = source if source is not None else busiest_stop(edges)
    w = _persist(edges.select(F.col("from_stop").alias("stop_id"), F.col("to_stop").alias("_to"), F.greatest("min_travel", F.lit(0)).alias("_w")))
    if source is None:
        return spark.createDataFrame([], "stop_id string, seconds bigint, hops int")
    state = _persist(spark.createDataFrame([(source, 0, 0)], "stop_id string, seconds bigint, hops int"))
    frontier = state
    while True:
        cand = frontier.join(w, "stop_id").groupBy(F.col("_to").alias("stop_id")).agg(
            F.min(F.try_add("seconds", "_w")).alias("_s"), F.min(F.col("hops") + 1).alias("_h")
        )
        merged = state.join(cand, "stop_id", "full_outer").select(
            "stop_id",
            F.least("seconds", "_s").cast("bigint").alias("seconds"),
            F.least("hops", "_h").cast("int").alias("hops"),
            (
                F.col("seconds").isNull()
                | (F.col("_s").isNotNull() & (F.col("_s") < F.col("seconds")))
                | (F.col("_h").isNotNull() & (F.col("_h") < F.col("hops")))
            ).alias("_improved"),
        )
        merged = _round_state(merged)
        frontier = merged.where("_improved").drop("_improved")
        state = merged.drop("_improved")
        if frontier.limit(1).count() == 0:
            break
    return state


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of every stop over distinct directed edges; dangling mass spread evenly.

    Power iteration until the L1 change of the rank vector drops below ``tol``.
    One job per round computes the new ranks, their change and the next
    dangling mass together.
    """
    checkpoint_dir(spark)
    e = _persist(edges.select(F.col("from_stop").alias("stop_id"), F.col("to_stop").alias("_to")).distinct())
    outdeg = e.groupBy("stop_id").agg(F.count(F.lit(1)).alias("_deg"))
    verts = network_vertices(edges).join(outdeg, "stop_id", "left").select("stop_id", F.coalesce("_deg", F.lit(0)).alias("_deg"))
    verts = _persist(verts)
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "stop_id string, rank double")
    ranks = _persist(verts.select("stop_id", "_deg", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("_deg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        msgs = ranks.where(F.col("_deg") > 0).join(e, "stop_id").groupBy(F.col("_to").alias("stop_id")).agg(
            F.sum(F.col("rank") / F.col("_deg")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(msgs, "stop_id", "left").select(
            "stop_id", "_deg", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"), F.col("rank").alias("_old")
        )
        nxt = _round_state(nxt)
        stats = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"), F.sum(F.when(F.col("_deg") == 0, F.col("rank"))).alias("dangling")
        ).first()
        ranks = nxt.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("stop_id", "rank")


# ---------------------------------------------------------------- jobs over a table folder


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_sequence_edges(latest_predictions(spark, data_dir))


def stop_graph_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected stop network."""
    return connected_components(spark, _edges(spark, data_dir))


def stop_shortest_travel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest travel from the busiest stop to every reachable stop."""
    return shortest_travel(spark, _persist_edges(spark, data_dir))


def stop_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of stops in the directed network."""
    return pagerank(spark, _persist_edges(spark, data_dir))


def _persist_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return _persist(_edges(spark, data_dir))
