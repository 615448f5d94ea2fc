"""Stops and links whose loss would split the stop network.

A tree is spanned over each connected group, level by level. What a stop's subtree
adds up to is found by pointer doubling: each round takes in descendants twice as
far away, so rounds grow with the logarithm of the tree's depth. Numbers in
preorder make a subtree an interval, so the least and greatest number that other
links reach from it tell whether they leave it. Tree links that some cycle
holds together form a block; a stop between two blocks is weak, and so is a link that is
a block of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.operators.graph import component_labels
from transitflow.plans.trips import latest_predictions, stop_sequence_edges
from transitflow.session import stored

# Levels of the tree that are added before the result is stored.
LEVELS_AT_ONCE = 4


def spanning_tree(both: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, parent, root): a tree over each group of ``labels``, from its label on; ``both`` has each link (u, v) both ways."""
    tree = stored(labels.where("node = label").select("node", F.lit(None).cast("string").alias("parent"), F.col("label").alias("root"), F.lit(0).alias("level")), "tree")
    level = 0
    while True:
        for _ in range(LEVELS_AT_ONCE):
            last = tree.where(F.col("level") == level)
            found = last.join(both, last.node == both.u).groupBy(F.col("v").alias("node"), "root").agg(F.min("u").alias("parent"))
            new = found.join(tree.select("node"), "node", "left_anti").select("node", "parent", "root", F.lit(level + 1).alias("level"))
            tree, level = tree.union(new), level + 1
        tree = stored(tree.coalesce(tree.sparkSession.sparkContext.defaultParallelism), "tree")
        if tree.where(F.col("level") == level).isEmpty():
            return tree


def _depth(tree: DataFrame) -> int:
    return tree.agg(F.max("level")).first()[0] or 0


def over_subtrees(tree: DataFrame, values: DataFrame, how: dict) -> DataFrame:
    """(node, ...): each column of ``values`` (node, ...) aggregated over the node's subtree by ``how``, such as ``{"n": F.sum}``."""
    state = stored(tree.select("node", F.col("parent").alias("up")).join(values, "node"), "subtrees")
    for _ in range(_depth(tree).bit_length()):
        # ``up`` is 2**k levels above, and the columns cover the descendants less than 2**k levels below.
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*[f(c).alias(f"_{c}") for c, f in how.items()])
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        joined = state.join(below, "node", "left").join(above, "up", "left")
        both = {c: f(F.array(c, f"_{c}")) for c, f in ((c, _OF_TWO[f]) for c, f in how.items())}
        state = stored(joined.select("node", F.col("_up").alias("up"), *[v.alias(c) for c, v in both.items()]), "subtrees")
    return state.drop("up")


_OF_TWO = {F.min: F.array_min, F.max: F.array_max, F.sum: lambda pair: F.coalesce(pair[0], F.lit(0)) + F.coalesce(pair[1], F.lit(0))}


def preorder(tree: DataFrame) -> DataFrame:
    """(node, parent, root, size, first): the size of the node's subtree, whose numbers are ``first`` to ``first + size - 1`` in its tree."""
    sizes = over_subtrees(tree, tree.select("node", F.lit(1).cast("long").alias("size")), {"size": F.sum})
    sized = tree.join(sizes, "node")
    elder = Window.partitionBy("parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    step = F.when(F.col("parent").isNull(), F.lit(0)).otherwise(1 + F.coalesce(F.sum("size").over(elder), F.lit(0)))
    # Steps from parent to child add up to the number, over a path twice as long in each round.
    state = stored(sized.select("node", F.col("parent").alias("up"), step.cast("long").alias("first")), "preorder")
    for _ in range(_depth(tree).bit_length()):
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("first").alias("_first"))
        state = stored(state.join(above, "up", "left").select("node", F.col("_up").alias("up"), (F.col("first") + F.coalesce("_first", F.lit(0))).alias("first")), "preorder")
    return sized.join(state.select("node", "first"), "node").select("node", "parent", "root", "size", "first", "level")


def network_weak_points(edges: DataFrame) -> DataFrame:
    """(kind, stop_id, other_stop, parts, cut_off) for each stop or link whose loss splits its connected group.

    ``edges`` (from_stop, to_stop) are taken as undirected, each link once. ``parts``
    counts the parts left, and ``cut_off`` the stops outside the largest of them.
    """
    u, v = F.least("from_stop", "to_stop").alias("u"), F.greatest("from_stop", "to_stop").alias("v")
    links = stored(edges.select(u, v).where("u != v").distinct(), "stop-links")
    both = links.union(links.select("v", "u"))
    tree = stored(preorder(spanning_tree(both, component_labels(links))), "numbered-tree")

    own = tree.select("node", "parent", "size", "first")
    ends = links.join(own.select(*[F.col(c).alias(f"u_{c}") for c in own.columns]), F.col("u") == F.col("u_node")).join(
        own.select(*[F.col(c).alias(f"v_{c}") for c in own.columns]), F.col("v") == F.col("v_node"))
    others = stored(ends.where("NOT (u_parent <=> v OR v_parent <=> u)"), "other-links")
    reached = others.select(F.col("u").alias("node"), F.col("v_first").alias("to")).union(others.select("v", "u_first"))
    reach = own.join(reached.groupBy("node").agg(F.min("to").alias("low"), F.max("to").alias("high")), "node", "left").select(
        "node", F.least("low", "first").alias("low"), F.greatest("high", "first").alias("high"))
    tree = stored(tree.join(over_subtrees(tree, reach, {"low": F.min, "high": F.max}), "node"), "reaching-tree")

    # A stop stands for the link to its parent. Links are in one block if a cycle has both.
    inside = lambda a, b: F.col(f"{a}_first").between(F.col(f"{b}_first"), F.col(f"{b}_first") + F.col(f"{b}_size") - 1)
    across = others.where(~inside("u", "v") & ~inside("v", "u")).select("u", "v")
    parents = tree.where("parent IS NOT NULL").select(F.col("node").alias("parent"), F.col("first").alias("p_first"), F.col("size").alias("p_size"))
    along = tree.join(parents, "parent").where("low < p_first OR high >= p_first + p_size").select(F.col("node").alias("u"), F.col("parent").alias("v"))
    blocks = component_labels(across.union(along)).select("node", F.col("label").alias("block"))
    tree = stored(tree.join(blocks, "node", "left").withColumn("block", F.coalesce("block", "node")), "blocks")

    total = tree.where("parent IS NULL").select("root", F.col("size").alias("total"))
    placed = tree.join(total, "root")
    below = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"), F.col("block").alias("b")).agg(F.sum("size").alias("part"))
    below = below.join(placed.select("node", "parent", "block", "total"), "node").where("parent IS NULL OR b != block")
    stops = below.groupBy("node", "total").agg(F.count("*").alias("n"), F.sum("part").alias("cut"), F.max("part").alias("largest"), F.max("parent").alias("parent"))
    rest = F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.col("total") - 1 - F.col("cut"))
    stops = stops.select(F.lit("stop").alias("kind"), F.col("node").alias("stop_id"), F.lit(None).cast("string").alias("other_stop"),
                         (F.col("n") + F.col("parent").isNotNull().cast("long")).alias("parts"), (F.col("total") - 1 - F.greatest("largest", rest)).alias("cut_off"))
    bridges = placed.where("parent IS NOT NULL AND low >= first AND high < first + size").select(
        F.lit("link").alias("kind"), F.least("node", "parent").alias("stop_id"), F.greatest("node", "parent").alias("other_stop"),
        F.lit(2).cast("long").alias("parts"), F.least("size", F.col("total") - F.col("size")).alias("cut_off"))
    return stops.where("parts > 1").union(bridges)


def network_weak_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak stops and links of the network that trips' predicted stops form."""
    return network_weak_points(stop_sequence_edges(latest_predictions(spark, data_dir)))
