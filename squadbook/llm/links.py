"""Connected components of linked documents, computed by hooking and pointer jumping.

Based on Liu and Tarjan, "Simple concurrent labeling algorithms for connected components"
(SOSA 2019). Star graphs, which are typical of duplicates, converge in two or three iterations;
a chain needs a number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.operators.joins import lookup
from squadbook.scratch import materialize, tidy


@tidy
def lowest_linked(links: DataFrame) -> DataFrame:
    """Reduce edges ``(node, lower)`` to one per node, pointing to the minimum of its component.

    The minimum node of a component has no row of its own.
    """
    links = materialize(links.select("node", "lower", F.lit(True).alias("moved")))
    while not links.filter("moved").isEmpty():
        links = materialize(_step(links.drop("moved")))
    return links.drop("moved")


def _step(links: DataFrame) -> DataFrame:
    """Point each node at its grandparent and reassign its other edges to its parent."""
    parents_df = links.groupBy("node").agg(F.min("lower").alias("parent"))
    joined_df = lookup(links, parents_df, ["node"], spread_by=["lower"])
    joined_df = lookup(
        joined_df, parents_df.toDF("lower", "above"), ["lower"], ["node"], how="left"
    )
    src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "lower")
    has_changed = (F.col("lower") != F.col("parent")) | F.col("above").isNotNull()
    return (
        joined_df.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower"))
        .agg(F.max(has_changed).alias("moved"))
    )
