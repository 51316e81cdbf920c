"""Reconcile the landed feeds with the store to find rows a load would duplicate, drop or change."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import coalesce_zero
from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.keys import repeated_keys
from squadbook.operators.versions import version_history
from squadbook.plans.loading import (
    unpivot_fixtures,
    get_latest_member_squads,
    pick_rows,
)
from squadbook.plans.picks import with_attributes, with_players
from squadbook.scratch import materialize
from squadbook.sources import feeds
from squadbook.sources.folder import Tables


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find keys in the raw inputs that would be inserted more than once without deduplication.

    ``check_name`` is the target table and determines what ``key_1`` and ``key_2`` hold: manager
    and 0 for ``managers``, fetch and player for ``picks``, gameweek and manager for
    ``transfer_history``, and gameweek and team for ``player_attributes``.
    """
    listings = feeds.league_listings(
        feeds.parse_responses(tables["league_feed"], "league_feed")
    )
    distinct_listings = listings.select("fetch_id", "position", "ent_id").distinct()
    squads = feeds.squads(feeds.parse_responses(tables["entry_feed"], "entry_feed"))
    player_ids = F.array_compact("picks.element")
    # Few squads have duplicate players, so null out the other arrays to reduce downstream data.
    ids_with_dupes = F.when(
        F.size(F.array_distinct(player_ids)) < F.size(player_ids), player_ids
    )
    documents = materialize(
        squads.select(
            "fetch_id", "gw", "ent_id", ids_with_dupes.alias("elements")
        ).distinct()
    )
    keys_by_table = {
        "managers": distinct_listings.select("ent_id", F.lit(0)),
        "picks": documents.select("fetch_id", F.explode("elements")),
        "transfer_history": documents.select("gw", "ent_id"),
        "player_attributes": unpivot_fixtures(tables).select("gw", "team").dropna(),
    }
    key_cols = ["key_1", "key_2"]
    duplicate_dfs = [
        repeated_keys(df.toDF(*key_cols), key_cols).select(
            F.lit(table).alias("check_name"), "*"
        )
        for table, df in keys_by_table.items()
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def dropped_picks(tables: Tables, gameweeks: Collection[int]) -> DataFrame:
    """Return member picks that a load drops due to missing player attributes, with the reason."""
    picks = feeds.explode_squad_picks(_get_landed_member_squads(tables, gameweeks))
    unmatched_picks = with_attributes(picks, tables, how="left_anti")
    schedule = (
        unpivot_fixtures(tables)
        .select("gw", "team", F.lit(True).alias("plays"))
        .distinct()
    )
    reason = (
        F.when(F.col("id").isNull(), "unknown_player")
        .when(F.col("plays").isNull(), "no_fixture")
        .otherwise("no_attributes")
    )
    return (
        with_players(unmatched_picks, tables, "id", "team", how="left")
        .join(broadcast_if_small(schedule), ["gw", "team"], "left")
        .select("gw", "ent_id", "el_id", "mult", reason.alias("reason"))
    )


def missing_squads(tables: Tables) -> DataFrame:
    """Return the (landed gameweek, member) pairs that have no usable squad and need refetching."""
    responses = tables["entry_feed"]
    landed_gameweeks = responses.agg(F.collect_set("gw")).scalar()
    expected_keys = (
        tables["managers"]
        .select(F.col("id").alias("ent_id"), landed_gameweeks.alias("weeks"))
        .select(F.explode("weeks").alias("gw"), "ent_id")
    )
    fetch_stats = (
        feeds.parse_responses(responses, "entry_feed")
        .groupBy("gw", "ent_id")
        .agg(
            F.bool_or("usable").alias("succeeded"),
            F.count_distinct("fetch_id").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
        )
    )
    return (
        expected_keys.join(fetch_stats, ["gw", "ent_id"], "left")
        .filter(~F.col("succeeded").eqNullSafe(True))
        .select(
            "gw", "ent_id", coalesce_zero("attempts").alias("attempts"), "last_attempt"
        )
    )


def reload_changes(tables: Tables, gameweek: int) -> DataFrame:
    """Return the picks that reloading ``gameweek`` would add, remove or change."""

    def select_with_prefix(picks: DataFrame, prefix: str) -> DataFrame:
        value_cols = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("mult", "points")
        ]
        return picks.select("ent_id", "el_id", *value_cols)

    old = select_with_prefix(tables["picks"].filter(F.col("gw") == gameweek), "old")
    new = select_with_prefix(
        pick_rows(_get_landed_member_squads(tables, [gameweek]), tables), "new"
    )
    # A pick's points are never null, so null means it is absent from that side of the join.
    change_type = (
        F.when(F.col("old_points").isNull(), "added")
        .when(F.col("new_points").isNull(), "removed")
        .when(F.col("old_points") != F.col("new_points"), "changed")
        .when(~F.col("old_mult").eqNullSafe(F.col("new_mult")), "changed")
    )
    return (
        old.join(new, ["ent_id", "el_id"], "full")
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
        .select(
            "ent_id",
            "el_id",
            "change",
            "old_mult",
            "new_mult",
            "old_points",
            "new_points",
        )
    )


def manager_renames(tables: Tables) -> DataFrame:
    """Return each manager's name and club history, flagging the stored version."""
    listings = feeds.league_listings(
        feeds.parse_responses(tables["league_feed"], "league_feed")
    )
    versions = version_history(
        listings,
        "ent_id",
        ["name", "club"],
        time="fetched_at",
        tiebreak=["fetch_id", "position"],
    )
    stored = tables["managers"].select(
        F.col("id").alias("ent_id"), F.struct("name", "club").alias("stored")
    )
    is_stored = F.col("stored").eqNullSafe(F.struct("name", "club"))
    return (
        versions.join(stored, "ent_id", "left")
        .withColumn("is_stored", is_stored)
        .drop("stored")
    )


def _get_landed_member_squads(tables: Tables, gameweeks: Collection[int]) -> DataFrame:
    responses = tables["entry_feed"].filter(F.col("gw").isin(list(gameweeks)))
    return get_latest_member_squads(
        feeds.parse_responses(responses, "entry_feed"), tables, "picks"
    )
