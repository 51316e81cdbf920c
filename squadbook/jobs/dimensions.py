"""Load jobs for the five dimension tables.

Managers, teams and positions are insert-only: stored rows are never updated, and the earliest
listing is kept for each new id. Players and fixtures are overwritten from the latest document
that contains them, so a failed response can never empty a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.concurrency import run_concurrently
from squadbook.jobs.quarantine import ingest_responses
from squadbook.operators.versions import keep_first, keep_last
from squadbook.scratch import scratch_scope
from squadbook.sources import feeds
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store

GAME_TABLES = ("teams", "fixtures", "players", "positions")


@scratch_scope()
def load_managers(store: Store, landed: Tables) -> None:
    """Insert members from any league page that are not yet in the store."""
    listings = feeds.league_listings(
        ingest_responses(store, landed["league_feed"], "league_feed")
    )
    _append_new_dimension_rows(
        store, "managers", listings.withColumnRenamed("ent_id", "id")
    )


@scratch_scope()
def load_teams(store: Store, landed: Tables) -> None:
    """Insert teams from any game snapshot that are not yet in the store."""
    _append_new_dimension_rows(
        store, "teams", feeds.extract_teams(_ingest_snapshots(store, landed))
    )


@scratch_scope()
def load_positions(store: Store, landed: Tables) -> None:
    """Insert playing positions from any game snapshot that are not yet in the store."""
    _append_new_dimension_rows(
        store, "positions", feeds.extract_positions(_ingest_snapshots(store, landed))
    )


@scratch_scope()
def load_players(store: Store, landed: Tables) -> None:
    """Overwrite the players with the latest player list of the latest gameweek that has one."""
    _replace_players(store, _ingest_snapshots(store, landed))


@scratch_scope()
def load_fixtures(store: Store, landed: Tables) -> None:
    """Overwrite the fixtures with the latest usable fixture list."""
    fixture_lists = feeds.extract_fixture_lists(
        ingest_responses(store, landed["fixtures_feed"], "fixtures_feed")
    )
    if not fixture_lists.isEmpty():
        latest_list = keep_last(fixture_lists, keys=[], order=feeds.FETCH_ORDER)
        store.replace("fixtures", latest_list.select(F.inline("matches")))


@scratch_scope()
def load_dimensions(store: Store, landed: Tables) -> None:
    """Load teams, positions, players and fixtures, parsing the game snapshots only once."""
    run_concurrently(
        store.spark,
        lambda: _load_snapshots(store, landed),
        lambda: load_fixtures(store, landed),
    )


def _load_snapshots(store: Store, landed: Tables) -> None:
    snapshots = _ingest_snapshots(store, landed)
    run_concurrently(
        store.spark,
        lambda: _append_new_dimension_rows(
            store, "teams", feeds.extract_teams(snapshots)
        ),
        lambda: _append_new_dimension_rows(
            store, "positions", feeds.extract_positions(snapshots)
        ),
        lambda: _replace_players(store, snapshots),
    )


def _ingest_snapshots(store: Store, landed: Tables) -> DataFrame:
    return ingest_responses(store, landed["bootstrap_feed"], "bootstrap_feed")


def _append_new_dimension_rows(store: Store, table: str, listings: DataFrame) -> None:
    store.append_new(table, keep_first(listings, ["id"], feeds.LISTING_ORDER))


def _replace_players(store: Store, snapshots: DataFrame) -> None:
    player_lists = feeds.extract_player_lists(snapshots)
    if not player_lists.isEmpty():
        latest_list = keep_last(player_lists, keys=[], order=["gw", *feeds.FETCH_ORDER])
        store.replace("players", feeds.explode_player_lists(latest_list))
