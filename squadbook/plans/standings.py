"""League standings for a gameweek or the season.

A pick is included only if it has matching manager, player and attribute records. A sum over no
values stays null, as does the total of a manager with no points or no penalty record. Managers with
the same name and club are grouped into one row, except in :func:`standings_by_entry`.

* ``total``: multiplied points of the active picks, minus the penalty points in ``transfers``
* ``next`` and ``leader``: points gaps to the previous row and to first place
* ``captain``: points contributed by captains
* ``bench``: points scored by benched players
* ``value``: total price of the squad
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import (
    is_active,
    is_benched,
    is_captain,
    multiplied_points,
)
from squadbook.operators.ranking import with_ranks
from squadbook.plans.picks import (
    union_with_penalties,
    with_managers,
    with_player_details,
)
from squadbook.sources.folder import Tables

_MEASURE_COLUMNS = ("gross", "transfers", "captain", "bench", "value")
_OUTPUT_METRIC_COLUMNS = (
    "total",
    "next",
    "leader",
    "transfers",
    "captain",
    "bench",
    "value",
)

SEASON_COLUMNS = ("name", "club", *_OUTPUT_METRIC_COLUMNS)
GAMEWEEK_COLUMNS = ("name", "club", "gw", *_OUTPUT_METRIC_COLUMNS)


def season_standings(tables: Tables, current_gameweek: int) -> DataFrame:
    """Rank the league over all stored gameweeks; ``current_gameweek`` only sets the squad value."""
    current_value = F.when(F.col("gw") == current_gameweek, F.col("value"))
    totals = _club_totals(
        _measure_contributions(tables).withColumn("value", current_value), tables
    )
    return with_ranks(totals, "total", ["name", "club"]).select(*SEASON_COLUMNS)


def gameweek_standings(tables: Tables, gameweek: int) -> DataFrame:
    """Rank the league for one gameweek."""
    ranked = with_ranks(weekly_totals(tables, [gameweek]), "total", ["name", "club"])
    return ranked.select(*GAMEWEEK_COLUMNS)


def weekly_totals(
    tables: Tables, gameweeks: Collection[int] | None = None
) -> DataFrame:
    """Return unranked weekly totals for ``gameweeks``, defaulting to all stored gameweeks."""
    contributions = _measure_contributions(tables)
    if gameweeks is not None:
        contributions = contributions.filter(F.col("gw").isin(list(gameweeks)))
    return _club_totals(contributions, tables, per=["gw"])


def standings_by_entry(tables: Tables) -> DataFrame:
    """Rank the season per manager id, so managers with the same name are ranked separately."""
    total = (F.col("gross") - F.col("transfers")).alias("total")
    totals = with_managers(_sum_by(_measure_contributions(tables), ["ent_id"]), tables)
    ranked = with_ranks(
        totals.select("ent_id", "name", "club", total), "total", ["ent_id"]
    )
    return ranked.select("ent_id", "name", "club", "total", "place", "next", "leader")


def sort_standings(standings: DataFrame) -> DataFrame:
    """Sort standings for display, in the same order used to compute the ``next`` gaps."""
    return standings.orderBy(
        F.desc_nulls_last("total"), "name", F.asc_nulls_first("club")
    )


def _measure_contributions(tables: Tables) -> DataFrame:
    """Return one row per pick or penalty, with its contribution to each measure."""
    picks = with_player_details(tables["picks"], tables).select(
        "gw",
        "ent_id",
        F.when(is_active(), multiplied_points()).alias("gross"),
        F.when(is_captain(), multiplied_points()).alias("captain"),
        F.when(is_benched(), F.col("points")).alias("bench"),
        "value",
    )
    return union_with_penalties(picks, tables).withColumnRenamed("cost", "transfers")


def _club_totals(
    contributions: DataFrame, tables: Tables, per: Sequence[str] = ()
) -> DataFrame:
    # Pre-aggregate by id to keep names and clubs out of the large shuffle.
    manager_totals = with_managers(_sum_by(contributions, [*per, "ent_id"]), tables)
    totals = _sum_by(manager_totals, [*per, "name", "club"]).withColumns(
        {
            "total": F.col("gross") - F.col("transfers"),
            "value": F.col("value").cast("double"),
        }
    )
    return totals.drop("gross")


def _sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
