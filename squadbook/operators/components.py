"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Every
node merges into the neighbour, or itself, with the lowest hash. The graph shrinks by a constant
fraction per iteration regardless of topology, so a chain of a billion nodes takes about thirty
progressively cheaper iterations, where label propagation would take a billion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.operators.joins import broadcast_if_small, with_group_aggregates
from squadbook.scratch import materialize

# With a fixed seed, a hub that has merged into its lowest-hash neighbour absorbs all its other
# neighbours in the next iteration. Periodic reseeding keeps long chains contracting evenly.
_STEPS_PER_SEED = 4


def with_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Add a ``component`` label shared by rows transitively connected by members and groups.

    Member pairs are never generated. The nodes are the groups, and each member only adds edges
    from its minimum group to its other groups. The result is materialized.
    """
    memberships = materialize(memberships)
    with_min_group = with_group_aggregates(
        memberships, [member], [F.min(group).alias("a")], spread_by=[group]
    )
    labels = _find_connected_components(
        with_min_group.select("a", F.col(group).alias("b"))
    )
    labelled = memberships.join(
        broadcast_if_small(labels.toDF(group, "component")), group, "left"
    )
    return materialize(labelled.withColumn("component", F.coalesce("component", group)))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` on an edge ``(a, b)`` with a representative of its ``component``."""
    contractions: list[DataFrame] = []
    labels = edges.limit(0).toDF("node", "component")
    while not (edges := materialize(edges.filter("a != b").distinct())).isEmpty():
        endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
        target = _lowest_neighbour(seed=len(contractions) // _STEPS_PER_SEED).alias(
            "target"
        )
        contractions.append(endpoints.groupBy("node").agg(target))
        # Attach each endpoint's target with a salted join to avoid skew from high-degree nodes.
        edges = (
            with_group_aggregates(endpoints, ["node"], [target], spread_by=["a", "b"])
            .groupBy("a", "b")
            .agg(F.min("target").alias("low"), F.max("target").alias("high"))
            .select(F.col("low").alias("a"), F.col("high").alias("b"))
        )
    for contraction in reversed(contractions):
        joined = contraction.join(labels.toDF("target", "component"), "target", "left")
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return materialize(labels)


def _lowest_neighbour(seed: int) -> Column:
    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    a, b = F.col("a"), F.col("b")
    min_endpoint = F.when(hash_node(a) < hash_node(b), a).otherwise(b)
    return F.min_by(min_endpoint, hash_node(min_endpoint))
