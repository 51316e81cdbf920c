"""Frequent player combinations across squads."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import coalesce_zero
from squadbook.functions.text import format_id_list
from squadbook.operators.itemsets import (
    frequent_sets,
    item_counts,
    pair_counts,
    weighted_baskets,
)
from squadbook.operators.joins import broadcast_if_small, lookup
from squadbook.plans.picks import squads
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables


def common_squads(tables: Tables, one_in: int = 1000) -> DataFrame:
    """Find squads shared by at least two, and at least ``1 / one_in``, of a gameweek's managers.

    Squads are counted by a 64-bit hash that is computed and aggregated map-side, so a sketch would
    save little. Player lists are built only for the common squads, each from one manager's picks.
    """
    picks = tables["picks"]
    digests = picks.groupBy("gw", "ent_id").agg(
        F.bit_xor(F.xxhash64("el_id")).alias("digest")
    )
    aggregates = [F.count("*").alias("managers"), F.min("ent_id").alias("ent_id")]
    squad_counts = materialize(
        digests.groupBy("gw", "digest").agg(*aggregates).drop("digest")
    )
    gw_totals = materialize(
        squad_counts.groupBy("gw").agg(F.sum("managers").alias("field"))
    )
    duplicates = lookup(
        squad_counts.filter(F.col("managers") >= 2),
        gw_totals,
        ["gw"],
        spread_by=["ent_id"],
    )
    frequent_squads = materialize(
        duplicates.filter(F.col("managers") * one_in >= F.col("field"))
    )
    return (
        picks.join(broadcast_if_small(frequent_squads), ["gw", "ent_id"])
        .groupBy("gw", "ent_id", "managers")
        .agg(format_id_list(F.collect_list("el_id")).alias("squad"))
        .select("gw", "squad", "managers")
    )


def player_pairs(tables: Tables) -> DataFrame:
    """Compute the squad co-occurrence count and ``lift`` for each pair of players."""
    baskets = weighted_baskets(squads(tables), "players")
    player_counts = item_counts(baskets)
    total_squads = baskets.agg(F.sum("weight").cast("double")).scalar()
    marginal_product = F.col("squads_a").cast("double") * F.col("squads_b")
    return (
        pair_counts(baskets)
        .toDF("el_a", "el_b", "together")
        .join(player_counts.toDF("el_a", "squads_a"), "el_a")
        .join(player_counts.toDF("el_b", "squads_b"), "el_b")
        .withColumn("lift", F.col("together") * total_squads / marginal_product)
        .select("el_a", "el_b", "together", "squads_a", "squads_b", "lift")
    )


def frequent_player_sets(
    tables: Tables, min_support: Fraction = Fraction(1, 200), min_squads: int = 20
) -> DataFrame:
    """Find all sets of two or more players that meet both ``min_support`` and ``min_squads``."""
    baskets = weighted_baskets(squads(tables), "players")
    (total_squads,) = baskets.agg(coalesce_zero(F.sum("weight"))).first()
    min_count = max(min_squads, math.ceil(total_squads * min_support))
    return frequent_sets(baskets, min_count).select(
        format_id_list("items").alias("player_set"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("squads"),
        (F.col("baskets") / total_squads).alias("support"),
    )
