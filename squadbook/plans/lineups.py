"""Lineup selection and player contribution reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadbook.functions.scoring import (
    gross_points,
    is_active,
    is_captain,
    coalesce_zero,
    sum_where,
)
from squadbook.operators.partitions import repartition_to_fit
from squadbook.operators.ranking import top_per_group
from squadbook.plans.picks import with_players
from squadbook.sources.folder import Tables


def bench_regret(tables: Tables) -> DataFrame:
    """Compute the points each manager lost relative to their optimal lineup in the same formation.

    Multipliers are not applied; ``captain_regret`` evaluates the choice of captain.
    """
    picks = repartition_to_fit(tables["picks"].filter(F.col("mult") >= 0), "ent_id")
    desc_window = Window.partitionBy("ent_id", "gw", "element_type").orderBy(
        F.desc("points")
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_optimal_pick = F.row_number().over(desc_window) <= F.count_if(is_active()).over(
        full_window
    )
    weekly_points = (
        with_players(picks, tables, "element_type")
        .filter(F.col("element_type").isNotNull())
        .withColumn("deserving", is_optimal_pick)
        .groupBy("ent_id", "gw")
        .agg(
            coalesce_zero(sum_where(is_active(), F.col("points"))).alias("fielded"),
            coalesce_zero(sum_where(F.col("deserving"), F.col("points"))).alias("best"),
        )
    )
    return weekly_points.groupBy("ent_id").agg(
        F.count("*").alias("gameweeks"),
        F.count_if(F.col("best") == F.col("fielded")).alias("perfect_gameweeks"),
        F.sum("fielded").alias("fielded_points"),
        F.sum("best").alias("best_points"),
        F.sum(F.col("best") - F.col("fielded")).alias("points_lost"),
    )


def top_contributors(tables: Tables, top: int = 3) -> DataFrame:
    """Return the players who have earned each manager the most points this season."""
    player_totals = (
        tables["picks"]
        .filter(is_active())
        .repartition("ent_id")
        .groupBy("ent_id", "el_id")
        .agg(
            gross_points().alias("points_earned"),
            F.count("*").alias("starts"),
            F.count_if(is_captain()).alias("captaincies"),
        )
    )
    top_players = top_per_group(
        player_totals, ["ent_id"], [F.desc("points_earned"), "el_id"], top
    )
    return with_players(top_players, tables, "web_name", how="left").select(
        "ent_id", "place", "el_id", "web_name", "points_earned", "starts", "captaincies"
    )
