"""Streaming monitors for the squad feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squadbook.functions.times import truncate_to_utc_hour
from squadbook.scratch import materialize
from squadbook.sources import feeds
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store
from squadbook.streaming.runner import start


def feed_health(
    store: Store, streams: Tables, every: str | None = None
) -> StreamingQuery:
    """Maintain exact hourly counts of requests, managers and failures in ``feed_health``.

    Structured Streaming does not support exact distinct aggregations, so each response is
    unpivoted to one id per measure, and the ids are statefully deduplicated and then counted.
    """
    group_keys = ["gw", "hour_start"]
    measures = {
        "requests": F.col("fetch_id"),
        "managers": F.col("ent_id"),
        "failed": F.when(~F.col("usable"), F.col("fetch_id")),
    }
    hourly_counts = (
        feeds.parse_responses(streams["entry_feed"], "entry_feed")
        .withColumns({"hour_start": truncate_to_utc_hour("fetched_at"), **measures})
        .unpivot(group_keys, list(measures), "measure", "id")
        .filter(F.col("id").isNotNull())
        .dropDuplicates()
        .groupBy(*group_keys)
        .agg(*(F.count_if(F.col("measure") == name).alias(name) for name in measures))
    )

    def upsert_counts(batch_df: DataFrame, _stamp: str) -> None:
        store.merge("feed_health", batch_df, replacing=batch_df)

    return start(store, "feed_health", hourly_counts, upsert_counts, every)


def squad_corrections(
    store: Store, streams: Tables, every: str | None = None
) -> StreamingQuery:
    """Track squads whose earliest and latest documents differ in ``squad_corrections``.

    The state holds those two documents per squad. A squad's row is deleted if they match again.
    """
    document = F.struct("cost", "picks")
    sort_key = F.struct(*feeds.FETCH_ORDER)
    squad_versions = (
        feeds.squads(feeds.parse_responses(streams["entry_feed"], "entry_feed"))
        .groupBy("gw", "ent_id")
        .agg(
            F.min_by(document, sort_key).alias("old"),
            F.max_by(document, sort_key).alias("new"),
        )
    )

    def merge_corrections(batch_df: DataFrame, _stamp: str) -> None:
        corrections = materialize(_detect_corrections(batch_df))
        store.merge("squad_corrections", corrections, replacing=batch_df)

    return start(store, "squad_corrections", squad_versions, merge_corrections, every)


def _detect_corrections(squad_versions: DataFrame) -> DataFrame:
    def get_player_ids(version: str, min_multiplier: int) -> Column:
        picks = feeds.deduplicate_picks(f"{version}.picks")
        return F.filter(picks, lambda pick: pick["multiplier"] >= min_multiplier)[
            "element"
        ]

    def has_changed(field: str) -> Column:
        return ~F.col(f"old_{field}").eqNullSafe(F.col(f"new_{field}"))

    diffs = squad_versions.filter(F.col("old") != F.col("new")).select(
        "gw",
        "ent_id",
        F.size(
            F.array_except(get_player_ids("new", 1), get_player_ids("old", 1))
        ).alias("players_in"),
        F.size(
            F.array_except(get_player_ids("old", 1), get_player_ids("new", 1))
        ).alias("players_out"),
        F.array_min(get_player_ids("old", 2)).alias("old_captain"),
        F.array_min(get_player_ids("new", 2)).alias("new_captain"),
        F.col("old.cost").alias("old_cost"),
        F.col("new.cost").alias("new_cost"),
    )
    lineup_changed = F.col("players_in") + F.col("players_out") > 0
    return diffs.filter(lineup_changed | has_changed("captain") | has_changed("cost"))
