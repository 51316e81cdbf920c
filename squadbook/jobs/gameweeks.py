"""Weekly load jobs for player attributes, picks and transfer penalties.

Each load is idempotent: it overwrites whole gameweeks with rows that do not depend on the data
being replaced. To recover from a partial failure, rerun the load.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.concurrency import run_concurrently
from squadbook.jobs.dimensions import load_dimensions, load_managers
from squadbook.jobs.quarantine import ingest_responses, ingest_latest_squads
from squadbook.operators.versions import keep_last
from squadbook.plans.loading import attribute_rows, cost_rows, pick_rows
from squadbook.plans.picks import filter_members
from squadbook.scratch import materialize, scratch_scope
from squadbook.sources import feeds
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store, collect_gameweeks

WEEKLY_TABLES = ("player_attributes", "picks", "transfer_history")


@scratch_scope()
def refresh_attributes(
    store: Store, landed: Tables, gameweeks: Collection[int]
) -> None:
    """Rebuild player attributes for the ``gameweeks`` that have a landed player list.

    Prices that overflow the column type are stored as 0 and recorded in ``unfit_prices``.
    """
    available_gameweeks, tables = _ingest_latest_attributes(store, landed, gameweeks)
    store.replace_gameweeks(available_gameweeks, **tables)


@scratch_scope()
def load_picks(store: Store, landed: Tables, gameweeks: Collection[int]) -> None:
    """Overwrite picks for ``gameweeks`` from the members' latest squads, using stored points."""
    squads = _ingest_member_squads(store, landed, gameweeks)
    store.replace_gameweeks(gameweeks, picks=pick_rows(squads, store))


@scratch_scope()
def load_transfer_history(
    store: Store, landed: Tables, gameweeks: Collection[int]
) -> None:
    """Overwrite transfer penalties for ``gameweeks`` from the members' latest squads."""
    squads = _ingest_member_squads(store, landed, gameweeks)
    store.replace_gameweeks(gameweeks, transfer_history=cost_rows(squads))


@scratch_scope()
def load_gameweeks(
    store: Store, landed: Tables, gameweeks: Collection[int], refresh: bool = True
) -> None:
    """Load attributes (if ``refresh`` is true), picks and penalties in one pass over the feeds.

    All three datasets are built and validated before any stored row is overwritten.
    """

    def build_refreshed_tables() -> dict[str, DataFrame]:
        if not refresh:
            return {}
        available_gameweeks, tables = _ingest_latest_attributes(
            store, landed, gameweeks
        )
        missing_gameweeks = set(gameweeks) - set(available_gameweeks)
        return {
            n: tables[n].unionByName(_filter_gameweeks(store[n], missing_gameweeks))
            for n in tables
        }

    refreshed, squads = run_concurrently(
        store.spark,
        build_refreshed_tables,
        lambda: _ingest_member_squads(store, landed, gameweeks),
    )
    picks = pick_rows(squads, refreshed or store)
    store.replace_gameweeks(
        gameweeks, **refreshed, picks=picks, transfer_history=cost_rows(squads)
    )


def backfill(
    store: Store,
    landed: Tables,
    gameweeks_per_pass: int = 4,
    stop_after: int | None = None,
) -> list[int]:
    """Load the landed gameweeks that are not yet recorded as finished, oldest first.

    Progress is saved after each batch, so an interruption loses at most ``gameweeks_per_pass``
    gameweeks of work. ``stop_after`` limits how many gameweeks are loaded, leaving the rest for
    the next run. Returns the gameweeks that this run loaded.
    """
    finished = collect_gameweeks(
        store["finished_gameweeks"].withColumnRenamed("gameweek", "gw")
    )
    pending = [
        gw for gw in collect_gameweeks(landed["entry_feed"]) if gw not in finished
    ][:stop_after]
    for start in range(0, len(pending), gameweeks_per_pass):
        gameweeks = pending[start : start + gameweeks_per_pass]
        load_gameweeks(store, landed, gameweeks)
        progress_df = store.spark.tvf.explode(F.lit(gameweeks)).toDF("gameweek")
        store.append_new("finished_gameweeks", progress_df)
    return pending


def build_league(store: Store, landed: Tables) -> list[int]:
    """Create the league's tables and load all four feeds. Returns the gameweeks loaded."""
    store.create_tables()
    run_concurrently(
        store.spark,
        lambda: load_managers(store, landed),
        lambda: load_dimensions(store, landed),
    )
    gameweeks = collect_gameweeks(landed["entry_feed"])
    load_gameweeks(store, landed, gameweeks)
    return gameweeks


def _filter_gameweeks(df: DataFrame, gameweeks: Collection[int]) -> DataFrame:
    return df.filter(F.col("gw").isin(list(gameweeks)))


def _ingest_latest_attributes(
    store: Store, landed: Tables, gameweeks: Collection[int]
) -> tuple[list[int], dict[str, DataFrame]]:
    """Build player attributes from the latest player list of each gameweek.

    Returns the ``gameweeks`` that have a player list, and the DataFrames keyed by table name.
    """
    responses = _filter_gameweeks(landed["bootstrap_feed"], gameweeks)
    player_lists = feeds.extract_player_lists(
        ingest_responses(store, responses, "bootstrap_feed")
    )
    available_gameweeks, attributes = run_concurrently(
        store.spark,
        lambda: collect_gameweeks(player_lists),
        lambda: materialize(
            attribute_rows(keep_last(player_lists, ["gw"], feeds.FETCH_ORDER), store)
        ),
    )
    overflow_prices = attributes.select("gw", "id", "now_cost").dropna()
    return available_gameweeks, {
        "player_attributes": attributes.drop("now_cost"),
        "unfit_prices": overflow_prices,
    }


def _ingest_member_squads(
    store: Store, landed: Tables, gameweeks: Collection[int]
) -> DataFrame:
    responses = _filter_gameweeks(landed["entry_feed"], gameweeks)
    return filter_members(ingest_latest_squads(store, responses), store)
