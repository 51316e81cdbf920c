"""Player recommendations from an item-to-item neighbourhood model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.operators.itemsets import item_counts, pair_counts
from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.partitions import repartition_to_fit
from squadbook.operators.ranking import top_per_group
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables


def recommend_players(
    tables: Tables, last_training_gameweek: int, top: int = 10, neighbours: int = 10
) -> DataFrame:
    """Recommend the ``top`` players each manager has not yet owned, ranked by ``affinity``.

    A player's affinity is the share of all managers who have owned them, plus a boost from each
    of the manager's own players that has them among its ``neighbours``. Only a small candidate
    set needs scoring: players without a boost rank by popularity alone, so only the ``top`` most
    popular of them can be recommended.
    """
    picks = tables["picks"].filter(F.col("gw") <= last_training_gameweek)
    owned_items = F.sort_array(F.collect_set("el_id")).alias("items")
    histories = materialize(
        repartition_to_fit(picks, "ent_id").groupBy("ent_id").agg(owned_items)
    )
    baskets = histories.withColumn("weight", F.lit(1))
    manager_count = histories.agg(F.count("*")).scalar()
    popularity = materialize(
        item_counts(baskets).withColumn("share", F.col("baskets") / manager_count)
    )
    boosts = materialize(_fit_neighbour_boosts(baskets, popularity, neighbours))

    ranked_items = F.sort_array(F.collect_list(F.struct(-F.col("share"), "item")))[
        "item"
    ]
    most_popular = F.slice(
        popularity.agg(ranked_items).scalar(), 1, F.size("items") + top
    )
    no_boost = F.lit(0.0).alias("boost")
    popular_items = F.transform(
        "popular", lambda item: F.struct(item.alias("item"), no_boost)
    )
    neighbour_lists = boosts.groupBy("owned").agg(
        F.collect_list(F.struct("item", "boost")).alias("near")
    )
    estimated_rows = (
        histories.agg(F.sum(F.size("items") * neighbours + top)).first()[0] or 0
    )
    # Prepend a null sentinel for the popularity candidates. Generating both candidate types in one
    # DataFrame lets them be aggregated and ranked in the same task, without another shuffle.
    source_items = F.concat(F.array(F.lit(None)), "items")
    candidates = F.when(F.col("owned").isNull(), popular_items).otherwise(F.col("near"))
    scored = (
        repartition_to_fit(histories, "ent_id", load=estimated_rows)
        .withColumn("popular", F.array_except(most_popular, "items"))
        .withColumn("owned", F.explode(source_items))
        .join(broadcast_if_small(neighbour_lists), "owned", "left")
        .select("ent_id", "items", F.inline(candidates))
        .filter(~F.array_contains("items", F.col("item")))
        .withColumn(
            "boost", F.col("boost") / F.sqrt(F.greatest(F.size("items"), F.lit(1)))
        )
        .groupBy("ent_id", "item")
        .agg(F.sum("boost").alias("boost"))
        .join(broadcast_if_small(popularity), "item")
        .withColumn("affinity", F.col("share") + F.col("boost"))
    )
    recommendations = top_per_group(
        scored, ["ent_id"], [F.desc("affinity"), "item"], top
    )
    return recommendations.select(
        "ent_id", "place", F.col("item").alias("el_id"), "affinity"
    )


def _fit_neighbour_boosts(
    baskets: DataFrame, popularity: DataFrame, neighbours: int
) -> DataFrame:
    """Estimate how far a player's owners exceed the overall ownership rate of each neighbour.

    Neighbours are ranked by z-score: co-occurrence above the count expected by chance, in standard
    deviations. Boosts with lower z-scores are shrunk more, to suppress noise.
    """
    pairs = pair_counts(baskets).toDF("low", "high", "together")
    directed_pairs = F.array(
        F.struct(F.col("low").alias("owned"), F.col("high").alias("item")),
        F.struct(F.col("high").alias("owned"), F.col("low").alias("item")),
    )
    owner_counts = popularity.select(
        F.col("item").alias("owned"), F.col("baskets").alias("owners")
    )
    excess = F.col("together") - F.col("owners") * F.col("share")
    stddev = F.sqrt("together")
    scored_pairs = (
        pairs.select("together", F.inline(directed_pairs))
        .join(broadcast_if_small(owner_counts), "owned")
        .join(broadcast_if_small(popularity), "item")
        .filter(excess > 0)
        .withColumn("boost", excess * excess / (excess + stddev) / F.col("owners"))
    )
    nearest = top_per_group(
        scored_pairs, ["owned"], [(excess / stddev).desc(), "item"], neighbours
    )
    return nearest.select("owned", "item", "boost")
