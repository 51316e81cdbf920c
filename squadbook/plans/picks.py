"""Base views of the picks table shared by the reports.

Picks, managers and penalties scale with league size and are only ever joined on manager id.
Players and their attributes do not, so they are broadcast to the picks. The game rules bound the
size of a squad and of a manager's season, so either fits safely in one row or window partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import is_active, multiplied_points
from squadbook.operators.joins import (
    broadcast_if_small,
    hint_shuffle_hash_if_fits,
    partition_for_join,
)
from squadbook.sources.folder import Tables

PLAYER_INFO_COLUMNS = (
    "ent_id",
    "gw",
    "name",
    "club",
    "mult",
    "points",
    "value",
    "against",
    "web_name",
    "team",
    "element_type",
)


def with_attributes(
    df: DataFrame, tables: Tables, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the weekly player attributes on ``gw`` and ``el_id``."""
    attributes = tables["player_attributes"].select(
        "gw", F.col("id").alias("el_id"), *columns
    )
    return df.join(broadcast_if_small(attributes), ["gw", "el_id"], how)


def with_players(
    df: DataFrame, tables: Tables, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the players table on ``el_id``."""
    players = tables["players"].select(F.col("id").alias("el_id"), *columns)
    return df.join(broadcast_if_small(players), "el_id", how)


def with_player_details(df: DataFrame, tables: Tables) -> DataFrame:
    """Add player price, opponent, name, team and position, dropping unmatched rows."""
    enriched = with_attributes(df, tables, "value", "against")
    return with_players(enriched, tables, "web_name", "team", "element_type")


def with_labels(df: DataFrame, tables: Tables) -> DataFrame:
    """Replace the opponent, team and position ids with their names; unknown ids become null."""
    for column, table in (
        ("against", "teams"),
        ("team", "teams"),
        ("element_type", "positions"),
    ):
        labels = tables[table].select(
            F.col("id").alias(column), F.col("name").alias("label")
        )
        df = df.join(broadcast_if_small(labels), column, "left")
        df = df.withColumn(column, F.col("label")).drop("label")
    return df


def with_managers(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``name`` and ``club`` from the managers table, dropping unmatched rows."""
    return df.join(tables["managers"].withColumnRenamed("id", "ent_id"), "ent_id")


def filter_members(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the rows whose ``ent_id`` exists in the managers table."""
    return df.join(
        tables["managers"].withColumnRenamed("id", "ent_id"), "ent_id", "left_semi"
    )


def penalties(tables: Tables) -> DataFrame:
    """Return transfer penalties (``cost``), keyed by ``gw`` and ``ent_id`` to match the picks."""
    return tables["transfer_history"].withColumnRenamed("id", "ent_id")


def union_with_penalties(picks: DataFrame, tables: Tables) -> DataFrame:
    """Union ``picks`` with the penalty rows, filling columns missing on either side with nulls.

    Aggregating the union takes one shuffle and no sort, unlike joining two aggregates.
    """
    # A union preserves the tables' bucketing only if the key is renamed on both sides.
    unioned = picks.withColumnRenamed("ent_id", "manager").unionByName(
        tables["transfer_history"].withColumnRenamed("id", "manager"),
        allowMissingColumns=True,
    )
    return unioned.withColumnRenamed("manager", "ent_id")


def player_info(tables: Tables) -> DataFrame:
    """Enrich picks with manager, player and attribute details, dropping unmatched picks."""
    # Points are identical for a given gameweek and player, so keeping these three columns adjacent
    # improves shuffle compression. The temporary alias stops Spark removing a reorder-only select.
    picks = tables["picks"].select(
        "gw", "el_id", F.col("points").alias("earned"), "mult", "ent_id"
    )
    # Join managers first to keep the player detail columns out of the shuffle.
    manager_picks = with_managers(
        picks, {"managers": hint_shuffle_hash_if_fits(tables["managers"])}
    )
    manager_picks = manager_picks.withColumnRenamed("earned", "points")
    return with_player_details(manager_picks, tables).select(*PLAYER_INFO_COLUMNS)


def labelled_picks(tables: Tables) -> DataFrame:
    """Return active :func:`player_info` rows with names in place of ids, plus ``mult_points``."""
    managers = tables["managers"].withColumnRenamed("id", "ent_id")
    managers = partition_for_join(managers, "ent_id", tables["picks"])
    # Join managers first to keep the label columns out of the shuffle.
    active_picks = with_managers(
        tables["picks"].filter(is_active()), {"managers": managers}
    )
    labelled = with_labels(with_player_details(active_picks, tables), tables)
    mult_points = multiplied_points().cast("int").alias("mult_points")
    return labelled.select(*PLAYER_INFO_COLUMNS, mult_points)


def squads(tables: Tables, *measures: Column) -> DataFrame:
    """Aggregate picks per gameweek and manager into sorted ``players`` ids and any ``measures``."""
    players = F.sort_array(F.collect_list("el_id")).alias("players")
    return tables["picks"].groupBy("gw", "ent_id").agg(players, *measures)


def scores(tables: Tables) -> DataFrame:
    """Return ``score`` and ``cost`` per manager and gameweek with active picks and a known cost."""
    return _net_points(tables, "gw", "ent_id")


def season_totals(tables: Tables) -> DataFrame:
    """Return season points minus penalties as ``total``, for each manager who has both."""
    return _net_points(tables, "ent_id").select("ent_id", F.col("score").alias("total"))


def _net_points(tables: Tables, *keys: str) -> DataFrame:
    cost = F.sum("cost")
    return (
        union_with_penalties(tables["picks"].filter(is_active()), tables)
        .groupBy(*keys)
        .agg((F.sum(multiplied_points()) - cost).alias("score"), cost.alias("cost"))
        .filter(F.col("score").isNotNull())
    )
