"""Graph and similarity analysis of managers and players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.operators.components import with_components
from squadbook.operators.joins import with_group_aggregates
from squadbook.operators.pagerank import pagerank
from squadbook.operators.partitions import repartition_to_fit
from squadbook.operators.similarity import CLASS_BITS, find_similar_sets
from squadbook.plans.leagues import memberships
from squadbook.plans.picks import squads
from squadbook.plans.transfers import BOUGHT, SOLD, transfer_lists
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables


def similar_managers(tables: Tables, threshold: float = 0.8) -> DataFrame:
    """Match each manager to another with near-duplicate picks over the season, if one exists."""
    # Players are owned for many consecutive weeks, so use the gameweek as the token class: a pair
    # within a class is then two distinct players. There are far too few players for the remaining
    # hash bits to collide.
    token = F.shiftleft(F.xxhash64("el_id"), CLASS_BITS).bitwiseXOR(F.col("gw"))
    season_tokens = F.sort_array(F.collect_list(token)).alias("tokens")
    picks = repartition_to_fit(tables["picks"], "ent_id")
    token_sets = picks.groupBy(F.col("ent_id").alias("id")).agg(season_tokens)
    return find_similar_sets(token_sets, threshold).withColumnRenamed("id", "ent_id")


def league_networks(tables: Tables) -> DataFrame:
    """Assign each league member to a connected component of managers linked by shared leagues."""
    components = with_components(
        memberships(tables), member="ent_id", group="league_id"
    )
    league_counts = components.groupBy("component").agg(
        F.count_distinct("league_id").alias("leagues")
    )
    networks = with_group_aggregates(
        components.select("component", "ent_id").distinct(),
        keys=["component"],
        aggregates=[
            F.min("ent_id").alias("network_id"),
            F.count("*").alias("managers"),
        ],
        spread_by=["ent_id"],
        refine=lambda summaries: summaries.join(league_counts, "component"),
    )
    return networks.drop("component")


def copied_squad_rings(tables: Tables, min_squad_size: int = 8) -> DataFrame:
    """Find connected components of accounts linked by an identical squad in any gameweek."""
    eligible_squads = squads(tables).filter(F.size("players") >= min_squad_size)
    duplicate_squads = with_group_aggregates(
        materialize(eligible_squads),
        keys=["gw", "players"],
        aggregates=[
            F.min("ent_id").alias("first_holder"),
            F.count("*").alias("holders"),
        ],
        spread_by=["ent_id"],
        refine=lambda summaries: summaries.filter(F.col("holders") > 1),
    )
    # Squads with the same first_holder are connected through that manager, so can share a group.
    edges = duplicate_squads.groupBy("ent_id", "first_holder").agg(
        F.count("*").alias("gameweeks")
    )
    members = (
        with_components(edges, member="ent_id", group="first_holder")
        .groupBy("component", "ent_id")
        .agg(F.sum("gameweeks").alias("shared_gameweeks"))
    )
    ring_aggregates = [
        F.min("ent_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
    ]
    rings = with_group_aggregates(
        members, ["component"], ring_aggregates, spread_by=["ent_id"]
    )
    return rings.select("ent_id", "ring_id", "ring_size", "shared_gameweeks")


def transfer_pull(tables: Tables, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the transfer graph, with edges from sold players to bought players.

    Each sale has weight 1, split evenly among the players the manager bought that gameweek.
    """
    edges = (
        transfer_lists(tables)
        .withColumn("source", F.explode(SOLD))
        .withColumn("target", F.explode(BOUGHT))
        .groupBy("source", "target")
        .agg(F.sum(1 / F.size(BOUGHT)).alias("weight"))
    )
    return pagerank(edges, iterations).toDF("el_id", "pull")
