"""Reports on how the fixture schedule affects picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import (
    gross_points,
    is_active,
    is_captain,
    coalesce_zero,
)
from squadbook.operators.joins import broadcast_if_small
from squadbook.plans.picks import with_players
from squadbook.sources.folder import Tables


def team_schedule(tables: Tables) -> DataFrame:
    """Aggregate match counts, home matches and difficulty ratings per ``gw`` and ``team``.

    Duplicate fixture rows and unscheduled matches are dropped.
    """
    team_structs = [
        F.struct(
            F.col(side).alias("team"),
            F.lit(side == "team_h").alias("at_home"),
            F.col(f"{side}_difficulty").alias("difficulty"),
        )
        for side in ("team_h", "team_a")
    ]
    return (
        tables["fixtures"]
        .distinct()
        .select(F.col("event").alias("gw"), F.inline(F.array(*team_structs)))
        .dropna(subset=["gw", "team"])
        .groupBy("gw", "team")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("at_home").alias("home_matches"),
            F.sum("difficulty").alias("total_difficulty"),
            F.count("difficulty").alias("rated_matches"),
        )
    )


def points_by_difficulty(tables: Tables) -> DataFrame:
    """Compute active pick counts and mean points by venue and difficulty.

    Points are not available per match, so a team's double gameweeks are excluded.
    """
    weekly_player_stats = (
        tables["picks"]
        .filter(is_active())
        .groupBy("gw", "el_id")
        .agg(
            F.count("*").alias("picks"),
            F.count_if(is_captain()).alias("captains"),
            gross_points().alias("gross"),
        )
    )
    single_matches = team_schedule(tables).filter(F.col("matches") == 1)
    return (
        with_players(weekly_player_stats, tables, "team")
        .join(broadcast_if_small(single_matches), ["gw", "team"])
        .groupBy(
            F.when(F.col("home_matches") == 1, "home").otherwise("away").alias("venue"),
            F.col("total_difficulty").cast("int").alias("difficulty"),
        )
        .agg(
            F.sum("picks").alias("pick_count"),
            F.sum("captains").alias("captain_count"),
            (F.sum("gross") / F.sum("picks")).alias("mean_points"),
        )
    )


def fixture_outlook(tables: Tables, gameweek: int, horizon: int = 5) -> DataFrame:
    """Summarize the fixtures of each ``gameweek`` squad in each of the next ``horizon`` weeks."""
    picks = tables["picks"].filter(F.col("gw") == gameweek)
    upcoming_weeks = F.lit(list(range(gameweek + 1, gameweek + horizon + 1)))
    return (
        with_players(picks, tables, "team")
        .withColumn("gw", F.explode(upcoming_weeks))
        .join(broadcast_if_small(team_schedule(tables)), ["gw", "team"], "left")
        .groupBy("ent_id", "gw")
        .agg(
            coalesce_zero(F.sum("matches")).alias("matches"),
            F.count_if(F.col("matches").isNull()).alias("blank_players"),
            F.count_if(F.col("matches") >= 2).alias("double_players"),
            F.try_divide(F.sum("total_difficulty"), F.sum("rated_matches")).alias(
                "mean_difficulty"
            ),
        )
    )
