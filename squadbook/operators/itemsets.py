"""Frequent itemset mining over small baskets.

Itemsets grow one item per level by prefix projection: each basket is reduced to the suffix
(``rest``) that can still extend a frequent ``prefix``, and identical projections merge into one
weighted row. This is the FP-growth search expressed as plain aggregations that combine map-side
and spill to disk, so no task has to hold a popular item's FP-tree in memory.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.operators.joins import broadcast_if_small
from squadbook.scratch import materialize


def weighted_baskets(df: DataFrame, items_col: str) -> DataFrame:
    """Deduplicate sorted arrays of distinct items into ``items`` rows with a ``weight`` count."""
    baskets = df.groupBy(F.col(items_col).alias("items")).agg(
        F.count("*").alias("weight")
    )
    return materialize(baskets)


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    exploded = baskets.select(F.explode("items").alias("item"), "weight")
    return exploded.groupBy("item").agg(F.sum("weight").alias("baskets"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``(low, high)`` item pair.

    Avoids a self-join: pairs are aggregated map-side as baskets are scanned, and only the
    partial counts are shuffled.
    """
    return (
        baskets.select("*", F.posexplode("items").alias("position", "high"))
        .withColumn("low", F.explode(F.slice("items", 1, F.col("position"))))
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("baskets"))
    )


def frequent_sets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Find all sets of two or more ``items`` in at least ``min_baskets``, with exact counts."""
    root_projections = baskets.select(
        F.array().alias("prefix"), F.col("items").alias("rest"), "weight"
    )
    projections = _extend_prefixes(root_projections)
    itemsets = []
    while True:
        frequent = materialize(
            projections.withColumn("item", F.explode("rest"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        itemsets.append(
            frequent.select(
                F.concat("prefix", F.array("item")).alias("items"), "baskets"
            )
        )
        extended = _extend_prefixes(
            _prune_infrequent_items(projections, frequent)
        ).groupBy("prefix", "rest")
        projections = materialize(extended.agg(F.sum("weight").alias("weight")))
        if projections.isEmpty():
            return reduce(DataFrame.unionByName, itemsets)


def _prune_infrequent_items(projections: DataFrame, frequent: DataFrame) -> DataFrame:
    """Drop suffix items that do not form a frequent itemset with their prefix."""
    extensions = frequent.groupBy("prefix").agg(
        F.collect_list("item").alias("extensions")
    )
    extendable_prefixes = extensions.filter(F.size("extensions") > 1)
    return projections.join(
        broadcast_if_small(extendable_prefixes), "prefix"
    ).withColumn("rest", F.array_intersect("rest", "extensions"))


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix item, keeping the items after it as the new suffix."""
    exploded = projections.select("*", F.posexplode("rest").alias("position", "item"))
    return exploded.filter(F.col("position") + 1 < F.size("rest")).select(
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
