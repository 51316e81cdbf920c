"""Transform flattened feed documents into the rows written by the weekly loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import coalesce_zero, price_from_tenths
from squadbook.functions.text import parse_finite_number
from squadbook.operators.joins import broadcast_if_small
from squadbook.plans.picks import filter_members, with_attributes
from squadbook.sources import feeds
from squadbook.sources.folder import Tables


def unpivot_fixtures(tables: Tables) -> DataFrame:
    """Unpivot each fixture into one row per ``team``, with ``gw`` and opponent (``against``)."""
    team_structs = [
        F.struct(F.col(team_col).alias("team"), F.col(opponent_col).alias("against"))
        for team_col, opponent_col in (("team_h", "team_a"), ("team_a", "team_h"))
    ]
    return tables["fixtures"].select(
        F.col("event").alias("gw"), F.inline(F.array(*team_structs))
    )


def attribute_rows(player_lists: DataFrame, tables: Tables) -> DataFrame:
    """Return points, metrics, price and opponent for feed players who are stored and have a match.

    Points are per gameweek, so a double gameweek yields one row, with the lower opponent id.
    Missing or non-numeric metrics default to 0. A price that overflows its column also becomes 0,
    and ``now_cost`` is populated only for those rows.
    """
    opponents = (
        unpivot_fixtures(tables)
        .dropna()
        .groupBy("gw", "team")
        .agg(F.min("against").alias("against"))
    )
    return (
        feeds.explode_player_lists(player_lists)
        .drop("team")
        .join(broadcast_if_small(tables["players"].select("id", "team")), "id")
        .join(broadcast_if_small(opponents), ["gw", "team"])
        .select(
            "gw",
            "id",
            coalesce_zero("event_points").alias("event_points"),
            coalesce_zero(parse_finite_number(F.col("ict_index"))).alias("ict"),
            coalesce_zero(parse_finite_number(F.col("form"))).alias("form"),
            coalesce_zero(price_from_tenths(F.col("now_cost")))
            .cast("decimal(6,1)")
            .alias("value"),
            coalesce_zero(parse_finite_number(F.col("ep_next"))).alias("xpts"),
            "against",
            F.when(
                price_from_tenths(F.col("now_cost")).isNull(), F.col("now_cost")
            ).alias("now_cost"),
        )
    )


def get_latest_member_squads(
    documents: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    """Return the latest valid squad for each stored manager and gameweek."""
    return filter_members(feeds.get_latest_squads(documents, *columns), tables)


def pick_rows(squads: DataFrame, tables: Tables) -> DataFrame:
    """Explode squads into picks with player points, dropping picks without player attributes."""
    picks_with_points = with_attributes(
        feeds.explode_squad_picks(squads), tables, "event_points"
    )
    return picks_with_points.withColumnRenamed("event_points", "points")


def cost_rows(squads: DataFrame) -> DataFrame:
    """Return each squad's transfer penalty, which may be 0 or null."""
    return squads.select("gw", F.col("ent_id").alias("id"), "cost")
