"""Dry runs of the write jobs against a data folder.

Each job runs on a scratch copy of the tables it modifies and returns the result read back from
that copy, so the source folder is never modified.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook.audits import stored
from squadbook.jobs import dimensions, quarantine, rescoring, routine
from squadbook.jobs import gameweeks as weekly
from squadbook.plans import picks, standings
from squadbook.scratch import materialize, new_scratch_dir, tidy
from squadbook.sources import feeds
from squadbook.sources.folder import DataFolder
from squadbook.sources.landing import LandingArea
from squadbook.sources.schemas import IMPORTED_TABLES, VIEWS
from squadbook.sources.store import Store


@tidy
def create_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, import the folder's tables, rerun creation and describe the nine tables."""
    store = Store.scratch(spark)
    store.create_tables()
    store.import_tables(DataFolder(spark, data_dir))
    store.create_tables()
    return materialize(stored.describe_tables(store))


@tidy
def load_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managers table after inserting new members from the league pages."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "managers")
    dimensions.load_managers(store, folder)
    return store["managers"]


@tidy
def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams table after inserting new teams from the game snapshots."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "teams")
    dimensions.load_teams(store, folder)
    return store["teams"]


@tidy
def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions table after inserting new positions from the game snapshots."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "positions")
    dimensions.load_positions(store, folder)
    return store["positions"]


@tidy
def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players table after overwriting it with the latest player list."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "players")
    dimensions.load_players(store, folder)
    return store["players"]


@tidy
def load_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures table after overwriting it with the latest fixture list."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "fixtures")
    dimensions.load_fixtures(store, folder)
    return store["fixtures"]


@tidy
def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load teams, fixtures, players and positions, and count added and removed rows per table."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, *dimensions.GAME_TABLES)
    dimensions.load_dimensions(store, folder)
    return stored.compare_tables(folder, store, dimensions.GAME_TABLES)


@tidy
def refresh_attributes(
    spark: SparkSession, data_dir: str, gameweeks: Collection[int] = (17, 18)
) -> DataFrame:
    """Return the player attributes after rebuilding ``gameweeks`` from the game snapshots."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "player_attributes")
    weekly.refresh_attributes(store, folder, gameweeks)
    return store["player_attributes"]


@tidy
def load_picks(
    spark: SparkSession, data_dir: str, gameweeks: Collection[int] = (16, 17)
) -> DataFrame:
    """Return the picks table after overwriting ``gameweeks`` with the members' landed squads."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "picks")
    weekly.load_picks(store, folder, gameweeks)
    return store["picks"]


@tidy
def load_transfer_history(
    spark: SparkSession, data_dir: str, gameweeks: Collection[int] = (16, 17)
) -> DataFrame:
    """Return transfer penalties after reloading ``gameweeks`` from the members' landed squads."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "transfer_history")
    weekly.load_transfer_history(store, folder, gameweeks)
    return store["transfer_history"]


@tidy
def load_gameweek(
    spark: SparkSession, data_dir: str, gameweek: int = 16, refresh: bool = True
) -> DataFrame:
    """Run the full weekly load and return totals of the stored data for each manager."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, *weekly.WEEKLY_TABLES)
    weekly.load_gameweeks(store, folder, [gameweek], refresh)
    return stored.squad_totals(store, gameweek)


@tidy
def backfill_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the landed gameweeks in two runs: stop after one gameweek, then resume."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, *weekly.WEEKLY_TABLES)
    weekly.backfill(store, folder, stop_after=1)
    weekly.backfill(store, folder)
    return stored.gameweek_totals(store)


@tidy
def weekly_routine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed gameweek on point-in-time data and return the standings log."""
    folder = DataFolder(spark, data_dir)
    log_dir = new_scratch_dir(spark, "csv")
    routine.run_landed_weeks(
        Store.working_copy(folder, *IMPORTED_TABLES), folder, log_dir
    )
    return routine.read_standings_log(spark, log_dir)


@tidy
def feeds_to_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a league from only the four feeds and return its season standings."""
    store = Store.scratch(spark)
    loaded_gameweeks = weekly.build_league(store, DataFolder(spark, data_dir))
    return standings.season_standings(
        store, current_gameweek=max(loaded_gameweeks, default=0)
    )


@tidy
def read_landed_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the squad feed as JSON partitioned by gameweek and read it back as one row per pick."""
    folder = DataFolder(spark, data_dir)
    landing = LandingArea(spark, new_scratch_dir(spark, "landing"))
    landing.land("entry_feed", folder["entry_feed"])
    documents = quarantine.ingest_responses(
        Store.working_copy(folder), landing["entry_feed"], "entry_feed"
    )
    return feeds.explode_raw_picks(documents)


@tidy
def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from all feeds and return them with their rejection reasons."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder)
    quarantine.quarantine_feeds(store, folder)
    return store["quarantine"].select(
        "feed", "fetch_id", "fetched_at", "reason", "copies"
    )


@tidy
def rescore_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore picks with stale points and return the impact on each affected squad."""
    return rescoring.rescore_picks(
        Store.working_copy(DataFolder(spark, data_dir), "picks")
    )
