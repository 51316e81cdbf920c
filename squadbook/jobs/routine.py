"""Weekly pipeline: update the dimensions, load the gameweek, then save and log its standings."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook import folders
from squadbook.concurrency import run_concurrently
from squadbook.jobs.dimensions import load_dimensions, load_managers
from squadbook.jobs.gameweeks import load_gameweeks
from squadbook.jobs.publishing import is_logged, publish_gameweek_standings
from squadbook.plans.standings import GAMEWEEK_COLUMNS
from squadbook.scratch import scratch_scope
from squadbook.sources.folder import Tables
from squadbook.sources.schemas import FEEDS
from squadbook.sources.spreadsheet import read_log
from squadbook.sources.store import Store

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@scratch_scope()
def run_week(
    store: Store,
    landed: Tables,
    gameweek: int,
    csv_folder: str,
    cutoff: datetime | None = None,
) -> bool:
    """Update the store and standings log for a gameweek, using data fetched up to ``cutoff``.

    The log is written last and acts as the completion marker: a logged gameweek is skipped, and
    an interrupted run can safely be retried. Returns whether the gameweek was processed.
    """
    if is_logged(store.spark, gameweek, csv_folder):
        return False
    within_cutoff = F.lit(True) if cutoff is None else F.col("fetched_at") <= cutoff
    as_of_feeds = {feed: landed[feed].filter(within_cutoff) for feed in FEEDS}
    run_concurrently(
        store.spark,
        lambda: load_managers(store, as_of_feeds),
        lambda: load_dimensions(store, as_of_feeds),
    )
    load_gameweeks(store, as_of_feeds, [gameweek])
    publish_gameweek_standings(store, gameweek, csv_folder)
    return True


def run_landed_weeks(store: Store, landed: Tables, csv_folder: str) -> list[int]:
    """Process the landed gameweeks in order, each using data as of its last squad request.

    The latest gameweek has no cutoff. Returns the gameweeks that were not already logged.
    """
    folders.create_directory(store.spark, csv_folder)
    last_requests = (
        landed["entry_feed"].groupBy("gw").agg(F.max(F.unix_micros("fetched_at")))
    )
    cutoffs = {
        gw: _EPOCH + timedelta(microseconds=micros)
        for gw, micros in last_requests.collect()
    }
    if cutoffs:
        cutoffs[max(cutoffs)] = None
    return [
        gw
        for gw in sorted(cutoffs)
        if run_week(store, landed, gw, csv_folder, cutoffs[gw])
    ]


def read_standings_log(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the standings log with each record's ``line_no``. Empty strings are read as null."""
    column_types = {"name": "string", "club": "string", "gw": "int", "value": "string"}
    schema = ", ".join(
        f"{name} {column_types.get(name, 'bigint')}" for name in GAMEWEEK_COLUMNS
    )
    value = F.translate("value", ",", ".").cast("double")
    return read_log(spark, csv_folder, schema).withColumn("value", value)
