"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.scratch import materialize

# Iterations between checkpoints, which truncate the lineage to keep query plans small.
_CHECKPOINT_INTERVAL = 10


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``(source, target, weight)`` edges.

    Ranks start uniform and sum to 1. In each iteration a node distributes the ``damping`` fraction
    of its rank along its outgoing edges by weight, and the rest uniformly to all nodes. A dangling
    node distributes all of its rank uniformly.

    The base rank common to all nodes is stored once, under a null node. Each iteration is then one
    join and one aggregation, with no global total to collect and broadcast in between.
    """
    transitions = materialize(_compute_transition_weights(materialize(edges), damping))
    nodes = transitions.filter(F.col("source").isNotNull() & F.col("target").isNull())
    ranks = nodes.agg(
        F.first("target").alias("node"),
        F.try_divide(F.lit(1.0), F.count("*")).alias("rank"),
    )
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            ranks, F.col("source").eqNullSafe(F.col("node"))
        )
        new_rank = F.sum(F.col("rank") * F.col("share")).alias("rank")
        ranks = contributions.groupBy(F.col("target").alias("node")).agg(new_rank)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = materialize(ranks)
    base_rank = ranks.filter(F.col("node").isNull()).agg(F.sum("rank")).scalar()
    node_ranks = nodes.select(F.col("source").alias("node")).join(ranks, "node", "left")
    return node_ranks.withColumn("rank", F.coalesce("rank", F.lit(0.0)) + base_rank)


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of rank that each ``source`` sends to each ``target`` per iteration."""
    endpoints = edges.select("source", "weight").union(
        edges.select("target", F.lit(None))
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    node_count = nodes.agg(F.count("*")).scalar()
    edge_shares = edges.join(nodes, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    node_shares = edge_shares.union(
        nodes.select("source", F.lit(None), teleport_prob / node_count)
    )
    # Every node has the base rank, so a target receives it through all of its incoming links.
    base_shares = node_shares.groupBy("target").agg(F.sum("share").alias("share"))
    return node_shares.unionByName(base_shares, allowMissingColumns=True)
