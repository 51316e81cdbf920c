"""Entry points that run the data mining queries on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from squadbook.mining import networks, sketches, templates
from squadbook.scratch import tidy
from squadbook.sources.folder import DataFolder
from squadbook.sources.store import Store


@tidy
def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save weekly owner sketches, then estimate each player's cumulative distinct owners."""
    store = Store.working_copy(DataFolder(spark, data_dir))
    sketches.save_owner_sketches(store)
    return sketches.owners_so_far(store)


@tidy
def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per gameweek and for the season."""
    return sketches.score_percentiles(DataFolder(spark, data_dir))


@tidy
def approx_common_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the template and widely copied squads in each gameweek."""
    return templates.common_squads(DataFolder(spark, data_dir))


@tidy
def player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of players appears in the same squad."""
    return templates.player_pairs(DataFolder(spark, data_dir))


@tidy
def frequent_player_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more players across squads."""
    return templates.frequent_player_sets(DataFolder(spark, data_dir))


@tidy
def similar_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers with near-duplicate season picks, a sign of copying or a second account."""
    return networks.similar_managers(DataFolder(spark, data_dir))


@tidy
def league_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of managers linked by shared leagues."""
    return networks.league_networks(DataFolder(spark, data_dir))


@tidy
def copied_squad_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by identical squads."""
    return networks.copied_squad_rings(DataFolder(spark, data_dir))


@tidy
def transfer_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the transfer graph."""
    return networks.transfer_pull(DataFolder(spark, data_dir))
