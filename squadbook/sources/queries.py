"""Queries that flatten a data folder's feeds for inspection before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook.sources import feeds
from squadbook.sources.folder import DataFolder


def scan_league_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager entries on each league page, deduplicating pages that landed twice."""
    documents = feeds.parse_responses(
        DataFolder(spark, data_dir)["league_feed"], "league_feed"
    )
    return feeds.league_listings(documents).drop("fetched_at").distinct()


def scan_entry_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chip, penalty and player count of the latest squad per manager and gameweek."""
    documents = feeds.parse_responses(
        DataFolder(spark, data_dir)["entry_feed"], "entry_feed"
    )
    player_count = F.size(feeds.deduplicate_picks()).alias("players")
    return feeds.get_latest_squads(documents).select(
        "gw", "ent_id", "fetch_id", "active_chip", "cost", player_count
    )
