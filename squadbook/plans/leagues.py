"""Standings and records, computed for all private leagues at once.

Memberships can be heavily skewed toward one league, so these reports never sort or self-join the
members of a large league. Its ranks and head-to-head records come from counts per distinct score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadbook.concurrency import run_concurrently
from squadbook.functions.scoring import is_active, is_captain, multiplied_points
from squadbook.operators.joins import lookup, with_group_aggregates
from squadbook.operators.partitions import split_hot
from squadbook.operators.ranking import top_per_group, with_ranks
from squadbook.plans.picks import scores, season_totals, union_with_penalties
from squadbook.plans.progress import rank_by_gameweek, running_totals
from squadbook.scratch import materialize
from squadbook.sources import feeds
from squadbook.sources.folder import Tables


def memberships(tables: Tables) -> DataFrame:
    """Return the distinct ``(league_id, ent_id)`` pairs across all pages of the league feed."""
    listings = feeds.league_listings(
        feeds.parse_responses(tables["league_feed"], "league_feed")
    )
    return listings.select("league_id", "ent_id").distinct()


def standings_by_league(tables: Tables) -> DataFrame:
    """Return each league's season standings, excluding members without a total."""
    members = _join_league_memberships(season_totals(tables), tables)
    ranked = with_ranks(members, "total", ["ent_id"], within=["league_id"])
    return ranked.select("league_id", "ent_id", "total", "place", "next", "leader")


def standings_since_joining(tables: Tables) -> DataFrame:
    """Return each league's standings, counting scores from the gameweek each member joined.

    The earliest sign-up is used if there are several, and a null ``joined_gw`` defaults to 1.
    Members with no score since joining are excluded.
    """
    first_week = F.min(F.coalesce("joined_gw", F.lit(1))).alias("joined_gw")
    members = tables["league_members"].groupBy("league_id", "ent_id").agg(first_week)
    totals = (
        lookup(
            members, materialize(scores(tables)), ["ent_id"], spread_by=["league_id"]
        )
        .filter(F.col("gw") >= F.col("joined_gw"))
        .groupBy("league_id", "ent_id", "joined_gw")
        .agg(F.count("*").alias("gameweeks"), F.sum("score").alias("total"))
    )
    ranked = with_ranks(totals, "total", ["ent_id"], within=["league_id"])
    return ranked.select(*totals.columns, "place", "leader")


def explain_leader_gap(tables: Tables) -> DataFrame:
    """Break down each member's gap to their league's leader by picks, captaincy and penalties.

    ``missed_points`` come from picks that only the leader fielded, and ``gained_points`` from
    picks that only the member fielded. Ties for the lead are broken by lowest ``ent_id``.
    """
    seasons = _aggregate_seasons(tables).select("ent_id", F.struct("*").alias("own"))
    members = materialize(_join_league_memberships(seasons, tables, bulky=True))
    member, leader = F.col("own"), F.col("best")
    pairs = _with_leader(members).filter(F.col("ent_id") != leader["ent_id"])

    # Zipping the two pick maps by hash takes linear time; a lookup per pick would be quadratic.
    zipped_picks = F.map_zip_with(
        member["picks"],
        leader["picks"],
        lambda _, a, b: F.struct(a.alias("own"), b.alias("best")),
    )
    pairs = pairs.withColumn("fielded", F.map_values(zipped_picks))
    shared_count = F.size(member["picks"]) + F.size(leader["picks"]) - F.size("fielded")

    def sum_exclusive_points(side: str, other_side: str) -> Column:
        exclusive = F.filter("fielded", lambda points: points[other_side].isNull())
        return F.aggregate(
            exclusive, F.lit(0).cast("bigint"), lambda acc, x: acc + x[side]
        )

    return pairs.select(
        "league_id",
        "ent_id",
        leader["ent_id"].alias("leader_id"),
        (leader["total"] - member["total"]).alias("gap"),
        shared_count.cast("bigint").alias("shared_picks"),
        sum_exclusive_points("best", "own").alias("missed_points"),
        sum_exclusive_points("own", "best").alias("gained_points"),
        (leader["bonus"] - member["bonus"]).alias("captain_gap"),
        (member["cost"] - leader["cost"]).alias("penalty_gap"),
    )


def league_rank_history(tables: Tables) -> DataFrame:
    """Return each member's running total, rank and rank change per league and gameweek."""
    totals = _join_league_memberships(running_totals(tables), tables)
    return rank_by_gameweek(totals, within=["league_id"])


def strongest_leagues(tables: Tables, counted_members: int = 5) -> DataFrame:
    """Rank leagues by the summed season totals of their top ``counted_members`` members.

    Using a fixed number avoids favoring large leagues or penalizing those with inactive members.
    Leagues with fewer season totals than that are excluded.
    """
    members = _join_league_memberships(season_totals(tables), tables)
    leagues = (
        top_per_group(
            members, ["league_id"], [F.desc("total"), "ent_id"], counted_members
        )
        .groupBy("league_id")
        .agg(
            F.count("*").alias("counted"),
            F.min_by("ent_id", "place").alias("best_manager"),
            F.sum("total").alias("points"),
        )
        .filter(F.col("counted") == counted_members)
    )
    ranked = with_ranks(leagues, "points", ["league_id"])
    return ranked.select("league_id", "best_manager", "points", "place", "leader")


def league_gameweek_winners(tables: Tables) -> DataFrame:
    """Return the top scorers per league and gameweek.

    ``margin`` is 0 for a tie and null if there is only one entrant.
    """
    margin = F.when(F.col("tied") > 0, 0).otherwise(F.col("cushion")).alias("margin")
    winners = _weekly_ranks(tables).filter(F.col("place") == 1)
    return winners.select("league_id", "gw", "ent_id", "score", "entrants", margin)


def all_play_all(tables: Tables) -> DataFrame:
    """Compute each member's win-draw-loss record against all league members in every gameweek."""
    return (
        _weekly_ranks(tables)
        .groupBy("league_id", "ent_id")
        .agg(
            F.count("*").alias("gameweeks"),
            F.sum(F.col("entrants") - F.col("place") - F.col("tied")).alias("wins"),
            F.sum("tied").alias("draws"),
            F.sum(F.col("place") - 1).alias("losses"),
        )
    )


def pick_counts_by_league(tables: Tables, gameweek: int, top: int = 10) -> DataFrame:
    """Return each league's most fielded players and the share of its lineups that include them."""
    lineup = F.sort_array(F.collect_list(F.struct("el_id", "mult")))
    lineups = (
        tables["picks"]
        .filter((F.col("gw") == gameweek) & is_active())
        .groupBy("ent_id")
        .agg(lineup.alias("lineup"))
    )
    counts = (
        _join_league_memberships(lineups, tables)
        .select("league_id", F.posexplode("lineup").alias("slot", "pick"))
        .select("league_id", "slot", "pick.*")
        .groupBy("league_id", "el_id")
        .agg(
            F.count("*").alias("pick_count"),
            F.count_if(is_captain()).alias("captain_count"),
            F.count_if(F.col("slot") == 0).alias("first_slots"),
        )
    )
    # Every lineup has exactly one first slot, so summing them gives the league's lineup count.
    lineup_count = F.sum("first_slots").over(Window.partitionBy("league_id"))
    shares = counts.withColumn("share", F.col("pick_count") / lineup_count)
    top_players = top_per_group(
        shares, ["league_id"], [F.desc("pick_count"), "el_id"], top
    )
    return top_players.select(
        "league_id", "place", "el_id", "pick_count", "captain_count", "share"
    )


def _join_league_memberships(
    rows: DataFrame, tables: Tables, bulky: bool = False
) -> DataFrame:
    """Join each manager's rows to their league memberships, which may be skewed by manager.

    With ``bulky``, ``rows`` is not materialized first, because that would lose its partitioning.
    """
    members, rows = run_concurrently(
        rows.sparkSession,
        lambda: materialize(memberships(tables)),
        lambda: rows if bulky else materialize(rows),
    )
    return lookup(members, rows, ["ent_id"], spread_by=["league_id"], bulky=bulky)


def _with_leader(members: DataFrame) -> DataFrame:
    """Add the leader's season as ``best``, shuffling each member's ``own`` season only once."""
    leader = F.min_by("own", F.struct(-F.col("own.total"), "ent_id"))
    small, large = split_hot(
        members.filter(F.col("league_id").isNotNull()), "league_id"
    )
    return small.withColumn(
        "best", leader.over(Window.partitionBy("league_id"))
    ).unionByName(
        with_group_aggregates(
            large, ["league_id"], [leader.alias("best")], spread_by=["ent_id"]
        )
    )


def _aggregate_seasons(tables: Tables) -> DataFrame:
    """Aggregate each manager's total, penalties, multiplier bonus and points per active pick."""
    # A season has roughly 10,000 possible picks, so 64-bit hash collisions are negligible.
    pick_entry = F.struct(F.xxhash64("gw", "el_id").alias("key"), "points")
    return (
        union_with_penalties(tables["picks"].filter(is_active()), tables)
        .groupBy("ent_id")
        .agg(
            (F.sum(multiplied_points()) - F.sum("cost")).alias("total"),
            F.sum("cost").alias("cost"),
            F.sum(multiplied_points() - F.col("points")).alias("bonus"),
            F.map_from_entries(F.collect_set(F.when(is_active(), pick_entry))).alias(
                "picks"
            ),
        )
        .filter(F.col("total").isNotNull())
    )


def _weekly_ranks(tables: Tables) -> DataFrame:
    weekly = _join_league_memberships(scores(tables).drop("cost"), tables, bulky=True)
    return with_ranks(
        weekly, "score", ["ent_id"], within=["league_id", "gw"], mostly_small=True
    )
