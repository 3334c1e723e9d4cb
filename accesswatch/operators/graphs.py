"""Iterative graph algorithms built from joins and aggregations, using scratch tables to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize

# Iterations within one query reuse the edge shuffles; periodic checkpoints keep the query plan small.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, label each node linked to another with its component's minimum node as ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Long chains shrink geometrically, and the number of edges never grows.
    """
    oriented_edges = (
        edges.filter(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("high"), least("node", "other").alias("low")
        )
        .distinct()
    )
    oriented_edges = materialize(oriented_edges, "edges")
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)), "edges")
    members = oriented_edges.select(col("high").alias("node"), col("low").alias("root"))
    return members.unionByName(
        members.select(col("root").alias("node"), "root").distinct()
    )


def _min_neighbours(oriented_edges: DataFrame, node_col: str) -> DataFrame:
    return oriented_edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = null_safe_join(
        oriented_edges, _min_neighbours(oriented_edges, "low"), ["low"], "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = null_safe_join(
        oriented_edges, _min_neighbours(oriented_edges, "high"), ["high"]
    )
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = oriented_edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("has_lower")
    )
    return degrees.filter("has_lower = 1 AND edges > 1").isEmpty()


def propagate_scores(
    edges: DataFrame, node_col: str, via_col: str, iterations: int, restart_prob: float
) -> DataFrame:
    """Propagate scores over a bipartite graph with one edge ``(node_col, via_col, weight, seed)`` per linked pair.

    ``seed`` is the node's initial score. In each iteration, every ``via_col`` vertex takes the weighted mean of its
    nodes' scores; each node then blends its seed, weighted by ``restart_prob``, with the weighted mean of its
    neighbours. Returns ``(node_col, seed, value)``. Both means use partial aggregation before the shuffle, and
    adaptive query execution splits the skewed join partitions of high-degree nodes.
    """
    edges = materialize(edges, "edges")
    weighted_mean = F.sum(col("weight") * col("value")) / F.sum("weight")
    updated_score = restart_prob * col("seed") + (1 - restart_prob) * weighted_mean
    scores = edges.select(node_col, "seed", col("seed").alias("value")).distinct()
    scored_edges = edges.withColumn("value", col("seed"))
    for iteration in range(1, iterations + 1):
        via_scores = scored_edges.groupBy(via_col).agg(weighted_mean.alias("value"))
        scores = (
            null_safe_join(edges, via_scores, [via_col])
            .groupBy(node_col, "seed")
            .agg(updated_score.alias("value"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores, "values")
        scored_edges = null_safe_join(edges, scores.drop("seed"), [node_col])
    return scores
