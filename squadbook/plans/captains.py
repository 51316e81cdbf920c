"""Captaincy and chip usage reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import (
    gross_points,
    is_active,
    is_captain,
    coalesce_zero,
)
from squadbook.operators.joins import broadcast_if_small
from squadbook.plans.picks import filter_members, player_info, with_attributes
from squadbook.sources import feeds
from squadbook.sources.folder import Tables


def captain_summary(tables: Tables, gameweek: int) -> DataFrame:
    """Return each manager's captain, active chip and negated transfer cost for ``gameweek``."""
    responses = tables["entry_feed"].filter(F.col("gw") == gameweek)
    documents = feeds.parse_responses(responses, "entry_feed")
    squads = feeds.get_latest_squads(documents, "active_chip", "cost").drop("gw")
    captains = player_info(tables).filter((F.col("gw") == gameweek) & is_captain())
    return captains.join(squads, "ent_id").select(
        "name",
        F.col("web_name").alias("captain"),
        "active_chip",
        (-F.col("cost")).alias("transfer_cost"),
    )


def chip_returns(tables: Tables) -> DataFrame:
    """Aggregate the scores and penalties of members' ingested squads by gameweek and chip.

    Squads without a chip are grouped in a separate row, which serves as the baseline.
    """
    scored_weeks = broadcast_if_small(
        tables["player_attributes"].select("gw").distinct()
    )
    responses = tables["entry_feed"].join(scored_weeks, "gw", "left_semi")
    squads = feeds.get_latest_squads(feeds.parse_responses(responses, "entry_feed"))
    picks = feeds.explode_squad_picks(squads, keep_empty=True)
    squad_scores = (
        with_attributes(picks, tables, "event_points", how="left")
        .withColumnRenamed("event_points", "points")
        .groupBy("gw", "ent_id", "active_chip", "cost")
        .agg(coalesce_zero(gross_points()).alias("gross"))
    )
    return (
        filter_members(squad_scores, tables)
        .groupBy("gw", "active_chip")
        .agg(
            F.count("*").alias("squads"),
            F.avg("gross").alias("mean_gross"),
            F.max("gross").alias("best_gross"),
            F.avg("cost").alias("mean_cost"),
        )
    )


def captain_regret(tables: Tables) -> DataFrame:
    """Compute the points each manager lost by not captaining their top-scoring active player.

    Only squads with exactly one captain are included.
    """
    captain_choices = (
        tables["picks"]
        .filter(is_active())
        .groupBy("ent_id", "gw")
        .agg(
            F.count_if(is_captain()).alias("captains"),
            F.max("points").alias("best"),
            F.max("mult").alias("armband"),
            F.max(F.when(is_captain(), F.col("points"))).cast("bigint").alias("chosen"),
        )
        .filter(F.col("captains") == 1)
        .withColumn("loss", (F.col("best") - F.col("chosen")) * (F.col("armband") - 1))
    )
    worst_week = F.max_by("gw", F.struct("loss", -F.col("gw")))
    return captain_choices.groupBy("ent_id").agg(
        F.count("*").alias("gameweeks"),
        F.count_if(F.col("loss") == 0).alias("perfect_calls"),
        F.sum(F.col("armband") * F.col("chosen")).alias("captain_points"),
        F.sum("loss").alias("points_lost"),
        F.when(F.sum("loss") > 0, worst_week).alias("worst_gw"),
    )
