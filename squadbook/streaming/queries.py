"""Queries that run the streaming jobs by replaying a data folder's feeds into a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from squadbook.scratch import tidy
from squadbook.sources.folder import DataFolder
from squadbook.sources.store import Store
from squadbook.streaming import loads, monitors, scoreboard
from squadbook.streaming.runner import replay


@tidy
def stream_load_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the squad feed and return the members' scored picks."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder)
    replay(loads.live_picks, store, folder, ["entry_feed"])
    return store["live_picks"]


@tidy
def stream_new_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the league feed and return the managers added to the store."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder, "managers")
    replay(loads.new_managers, store, folder, ["league_feed"])
    return store["new_managers"]


@tidy
def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the squad and game snapshot feeds and return each squad's score."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder)
    replay(scoreboard.live_scores, store, folder, ["entry_feed", "bootstrap_feed"])
    return store["live_scores"].select("gw", "ent_id", "gross", "bench", "total")


@tidy
def stream_captain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the squad feed and return each player's owner and captain counts."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder)
    replay(scoreboard.live_ownership, store, folder, ["entry_feed"])
    return store["live_ownership"]


@tidy
def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the squad feed and return hourly request, manager and failure counts."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder)
    replay(monitors.feed_health, store, folder, ["entry_feed"])
    return store["feed_health"]


@tidy
def stream_squad_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squads whose line-up, captain or penalty changed after their first fetch."""
    folder = DataFolder(spark, data_dir)
    store = Store.working_copy(folder)
    replay(monitors.squad_corrections, store, folder, ["entry_feed"])
    return store["squad_corrections"]
