"""Entry points for running the data quality checks on a data folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from squadbook.audits import landed, stored
from squadbook.scratch import tidy
from squadbook.sources.folder import DataFolder


@tidy
def list_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row of the five dimension tables for inspection after a load."""
    return stored.list_dimensions(DataFolder(spark, data_dir))


@tidy
def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored foreign keys that reference a missing manager, player or team."""
    return stored.find_orphans(DataFolder(spark, data_dir))


@tidy
def irregular_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored squads with an invalid captain count or multiplier, no picks or no known cost."""
    return stored.irregular_squads(DataFolder(spark, data_dir))


@tidy
def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw inputs."""
    return landed.find_duplicate_keys(DataFolder(spark, data_dir))


@tidy
def dropped_picks(
    spark: SparkSession, data_dir: str, gameweeks: Collection[int] = (16, 17)
) -> DataFrame:
    """Return the picks that loading ``gameweeks`` would drop, with the reason."""
    return landed.dropped_picks(DataFolder(spark, data_dir), gameweeks)


@tidy
def missing_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (gameweek, member) pairs that need refetching."""
    return landed.missing_squads(DataFolder(spark, data_dir))


@tidy
def reload_changes(spark: SparkSession, data_dir: str, gameweek: int = 16) -> DataFrame:
    """Return the changes that reloading ``gameweek`` would make to the stored picks."""
    return landed.reload_changes(DataFolder(spark, data_dir), gameweek)


@tidy
def manager_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's name and club history."""
    return landed.manager_renames(DataFolder(spark, data_dir))
