"""Infer transfers by comparing each manager's squads across consecutive gameweeks.

A player without a match is missing from that week's picks even if they were not sold. A player is
therefore included only if they have attributes for both the current and the previous gameweek.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadbook.functions.scoring import gross_points, coalesce_zero, sum_where
from squadbook.functions.text import format_id_list
from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.ranking import top_per_group
from squadbook.plans.picks import penalties, squads, with_players
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables

BOUGHT, SOLD, KEPT = "bought", "sold", "kept"


def comparable_players(tables: Tables) -> DataFrame:
    """Return price change and points for players with attributes in both ``gw`` and ``gw - 1``."""
    player_window = Window.partitionBy("id").orderBy("gw")
    changes = tables["player_attributes"].select(
        "gw",
        F.col("id").alias("el_id"),
        F.lag("gw").over(player_window).alias("last_match"),
        (F.col("value") - F.lag("value").over(player_window)).alias("price_change"),
        F.lag("event_points").over(player_window).alias("points_before"),
        F.col("event_points").alias("points_after"),
    )
    return changes.filter(F.col("last_match") == F.col("gw") - 1).drop("last_match")


def squad_moves(tables: Tables, with_kept: bool = False) -> DataFrame:
    """Return the ``move`` (bought, sold or optionally kept) per manager, gameweek and player."""
    moves = {
        BOUGHT: F.array_except("players", "before"),
        SOLD: F.array_except("before", "players"),
    }
    if with_kept:
        moves[KEPT] = F.array_intersect("players", "before")
    # Unlike unpivot, a generator preserves the partitioning by manager for downstream steps.
    move_structs = [
        F.struct(F.lit(move).alias("move"), ids.alias("moved"))
        for move, ids in moves.items()
    ]
    return (
        _with_previous_squad(squads(tables))
        .select("gw", "ent_id", F.inline(F.array(*move_structs)))
        .select("gw", "ent_id", "move", F.explode("moved").alias("el_id"))
        .join(
            broadcast_if_small(comparable_players(tables)), ["gw", "el_id"], "left_semi"
        )
    )


def transfer_lists(tables: Tables) -> DataFrame:
    """Collect ``bought`` and ``sold`` player id arrays per gameweek and manager with transfers."""
    agg_exprs = [
        F.collect_list(F.when(F.col("move") == move, F.col("el_id"))).alias(move)
        for move in (BOUGHT, SOLD)
    ]
    return squad_moves(tables).groupBy("gw", "ent_id").agg(*agg_exprs)


def transfer_log(tables: Tables, gameweeks: Collection[int] | None = None) -> DataFrame:
    """Return each manager's transfers per gameweek as id lists, with the penalty paid.

    If ``gameweeks`` is given, picks are read only for those gameweeks and the one before each.
    """
    if gameweeks is None:
        transfers = transfer_lists(tables)
    else:
        required_gameweeks = [
            week for gameweek in gameweeks for week in (gameweek - 1, gameweek)
        ]
        filtered_tables = {
            name: tables[name].filter(F.col("gw").isin(required_gameweeks))
            for name in ("picks", "player_attributes")
        }
        transfers = transfer_lists(filtered_tables).filter(
            F.col("gw").isin(list(gameweeks))
        )
    return transfers.join(penalties(tables), ["gw", "ent_id"], "left").select(
        "gw",
        "ent_id",
        format_id_list(BOUGHT).alias("transfers_in"),
        format_id_list(SOLD).alias("transfers_out"),
        "cost",
    )


def transfer_market(tables: Tables) -> DataFrame:
    """Count the managers who bought, sold and kept each player, adding price change and points."""
    counts = [
        F.count_if(F.col("move") == move).alias(move) for move in (BOUGHT, SOLD, KEPT)
    ]
    return (
        squad_moves(tables, with_kept=True)
        .groupBy("gw", "el_id")
        .agg(*counts)
        .withColumn("net", F.col(BOUGHT) - F.col(SOLD))
        .join(broadcast_if_small(comparable_players(tables)), ["gw", "el_id"])
    )


def transfer_payoff(tables: Tables, horizon: int = 3) -> DataFrame:
    """Compute bought minus sold players' points over ``horizon`` gameweeks, net of the penalty."""
    horizon_window = Window.partitionBy("id").orderBy("gw").rangeBetween(0, horizon - 1)
    horizon_points = tables["player_attributes"].select(
        "gw",
        F.col("id").alias("el_id"),
        F.sum("event_points").over(horizon_window).alias("returns"),
    )
    transfer_points = (
        squad_moves(tables)
        .join(broadcast_if_small(horizon_points), ["gw", "el_id"])
        .groupBy("gw", "ent_id")
        .agg(
            sum_where(F.col("move") == BOUGHT, F.col("returns")).alias("points_in"),
            sum_where(F.col("move") == SOLD, F.col("returns")).alias("points_out"),
        )
        .filter(F.col("points_in").isNotNull() & F.col("points_out").isNotNull())
    )
    return (
        transfer_points.join(penalties(tables), ["gw", "ent_id"], "left")
        .withColumn("cost", coalesce_zero("cost"))
        .withColumn("gain", F.col("points_in") - F.col("points_out") - F.col("cost"))
    )


def dormant_managers(tables: Tables, min_idle_gameweeks: int = 5) -> DataFrame:
    """Return managers with no transfers in their last ``min_idle_gameweeks`` or more squads."""
    weekly_squads = _with_previous_squad(
        squads(tables, coalesce_zero(gross_points()).alias("gross"))
    )
    changed_ids = F.concat(
        F.array_except("players", "before"), F.array_except("before", "players")
    )
    eligible_players = comparable_players(tables).select(
        "gw", "el_id", F.lit(True).alias("is_transfer")
    )
    manager_window = Window.partitionBy("ent_id")
    last_transfer_gw = F.max(F.when(F.col("is_transfer"), F.col("gw"))).over(
        manager_window
    )
    return (
        weekly_squads.select(
            "gw", "ent_id", "gross", F.explode_outer(changed_ids).alias("el_id")
        )
        .join(broadcast_if_small(eligible_players), ["gw", "el_id"], "left")
        .groupBy("ent_id", "gw", "gross")
        .agg(F.bool_or("is_transfer").alias("is_transfer"))
        .withColumn("first_gw", F.min("gw").over(manager_window))
        .withColumn("last_active_gw", F.coalesce(last_transfer_gw, "first_gw"))
        .filter(F.col("gw") > F.col("last_active_gw"))
        .groupBy("ent_id", "first_gw", "last_active_gw")
        .agg(F.count("*").alias("idle_gameweeks"), F.sum("gross").alias("idle_points"))
        .filter(F.col("idle_gameweeks") >= min_idle_gameweeks)
    )


def suggest_transfers(tables: Tables, gameweek: int) -> DataFrame:
    """Suggest each squad's best same-position transfer by expected points gain, at no extra cost.

    Upgrades are ranked once per player, not per manager. A squad of n players contains at most
    n - 1 of any player's upgrades, so the best unowned upgrade is always among the first n.
    """
    upgrades = broadcast_if_small(materialize(_ranked_upgrades(tables, gameweek)))
    unowned_upgrades = F.array_except(
        F.slice("upgrades", 1, F.size("players")), "players"
    )
    candidates = (
        squads(tables)
        .filter(F.col("gw") == gameweek)
        .withColumn("sell_id", F.explode("players"))
        .join(upgrades, "sell_id")
        .withColumn("buy_id", F.explode(F.slice(unowned_upgrades, 1, 1)))
    )
    rank = F.array_position("upgrades", F.col("buy_id")).cast("int")
    scored_candidates = candidates.select(
        "ent_id",
        "sell_id",
        "buy_id",
        F.element_at("gains", rank).alias("gain"),
        F.element_at("savings", rank).alias("saving"),
    )
    return top_per_group(
        scored_candidates, ["ent_id"], [F.desc("gain"), "sell_id"], 1
    ).drop("place")


def _with_previous_squad(weekly_squads: DataFrame) -> DataFrame:
    """Add the previous gameweek's players as ``before``, or null if the manager had no squad."""
    manager_window = Window.partitionBy("ent_id").orderBy("gw")
    is_consecutive = F.lag("gw").over(manager_window) == F.col("gw") - 1
    return weekly_squads.withColumn(
        "before", F.when(is_consecutive, F.lag("players").over(manager_window))
    )


def _ranked_upgrades(tables: Tables, gameweek: int) -> DataFrame:
    """Rank each player's same-position upgrades that cost no more, highest expected gain first."""
    attributes = tables["player_attributes"].filter(F.col("gw") == gameweek)
    players = with_players(
        attributes.withColumnRenamed("id", "el_id"), tables, "element_type"
    )
    position_window = Window.partitionBy("element_type")
    upgrades = F.filter(
        "peers",
        lambda peer: (peer["value"] <= F.col("value")) & (peer["xpts"] > F.col("xpts")),
    )
    scored_upgrades = F.transform(
        upgrades,
        lambda peer: F.struct(
            F.round(peer["xpts"] - F.col("xpts"), 6).alias("gain"),
            F.bitwise_not(peer["el_id"]).alias("lowest_id_first"),
            peer["el_id"].alias("el_id"),
            (F.col("value") - peer["value"]).alias("saving"),
        ),
    )
    return (
        players.filter(F.col("element_type").isNotNull())
        .withColumn(
            "peers",
            F.collect_list(F.struct("el_id", "value", "xpts")).over(position_window),
        )
        .withColumn("offers", F.sort_array(scored_upgrades, asc=False))
        .select(
            F.col("el_id").alias("sell_id"),
            F.col("offers.el_id").alias("upgrades"),
            F.col("offers.gain").alias("gains"),
            F.col("offers.saving").alias("savings"),
        )
    )
