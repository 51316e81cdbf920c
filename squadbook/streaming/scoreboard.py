"""Streaming jobs for live scores and player ownership during a gameweek."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squadbook.functions.scoring import (
    bench_points,
    gross_points,
    is_captain,
    coalesce_zero,
)
from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.versions import keep_last
from squadbook.scratch import materialize
from squadbook.sources import feeds
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store, collect_gameweeks
from squadbook.streaming.runner import start

_SQUAD_KEY = ["gw", "ent_id"]


def live_scores(
    store: Store, streams: Tables, every: str | None = None
) -> StreamingQuery:
    """Maintain each squad's score in ``live_scores`` as squads and player points change.

    Both feeds are unioned into one query so the table has a single writer; a row with a null
    ``ent_id`` holds a gameweek's player list. A squad update rescores that squad, and a points
    update rescores the whole gameweek. Players with missing points score 0.
    """
    squads = feeds.squads(feeds.parse_responses(streams["entry_feed"], "entry_feed"))
    player_lists = feeds.extract_player_lists(
        feeds.parse_responses(streams["bootstrap_feed"], "bootstrap_feed")
    )
    documents = squads.unionByName(player_lists, allowMissingColumns=True)

    def upsert_scores(batch_df: DataFrame, _stamp: str) -> None:
        new_player_lists = batch_df.filter(F.col("ent_id").isNull())
        updated_gameweeks = collect_gameweeks(new_player_lists)
        store.replace_gameweeks(
            updated_gameweeks, live_points=feeds.explode_player_lists(new_player_lists)
        )

        new_squads = batch_df.filter(F.col("ent_id").isNotNull()).select(
            *_SQUAD_KEY, "cost", "picks"
        )
        stale_squads = (
            store["live_scores"]
            .filter(F.col("gw").isin(updated_gameweeks))
            .select(new_squads.columns)
        )
        affected_squads = stale_squads.join(
            new_squads, _SQUAD_KEY, "left_anti"
        ).unionByName(new_squads)
        scores = materialize(_score_squads(affected_squads, store["live_points"]))
        store.merge("live_scores", scores, replacing=scores)

    latest_documents = keep_last(documents, _SQUAD_KEY, feeds.FETCH_ORDER)
    return start(store, "live_scores", latest_documents, upsert_scores, every)


def live_ownership(
    store: Store, streams: Tables, every: str | None = None
) -> StreamingQuery:
    """Maintain each player's owner and captain counts in ``live_ownership``.

    Each new squad document increments the counts for its picks, decrements them for the previous
    version in ``live_squads``, and then replaces that version. The counts are committed with the
    batch's stamp, so a batch retried after a restart is not double-counted.
    """

    def compute_deltas(squads: DataFrame, sign: int) -> DataFrame:
        owners = F.lit(sign).alias("owners")
        captains = F.when(is_captain(), sign).otherwise(0).alias("captains")
        return feeds.explode_squad_picks(squads).select("gw", "el_id", owners, captains)

    def update_ownership(batch_df: DataFrame, stamp: str) -> None:
        if store.stamp("live_ownership") != stamp:
            updated_gameweeks = collect_gameweeks(batch_df)
            gameweek_filter = F.col("gw").isin(updated_gameweeks)
            squad_keys = broadcast_if_small(batch_df.select(*_SQUAD_KEY))
            previous_squads = (
                store["live_squads"]
                .filter(gameweek_filter)
                .join(squad_keys, _SQUAD_KEY, "left_semi")
            )
            deltas = compute_deltas(batch_df, 1).unionByName(
                compute_deltas(previous_squads, -1)
            )
            counts = (
                deltas.unionByName(store["live_ownership"].filter(gameweek_filter))
                .groupBy("gw", "el_id")
                .agg(*(F.sum(name).alias(name) for name in ("owners", "captains")))
                .filter(F.col("owners") > 0)
            )
            store.replace_gameweeks(
                updated_gameweeks, stamp, live_ownership=materialize(counts)
            )
        store.merge("live_squads", batch_df, replacing=batch_df)

    latest_squads = feeds.get_latest_squads(
        feeds.parse_responses(streams["entry_feed"], "entry_feed"), "picks"
    )
    return start(store, "live_ownership", latest_squads, update_ownership, every)


def _score_squads(squads: DataFrame, points: DataFrame) -> DataFrame:
    points_lookup = points.withColumnsRenamed({"id": "el_id", "event_points": "points"})
    return (
        feeds.explode_squad_picks(squads, keep_empty=True)
        .join(broadcast_if_small(points_lookup), ["gw", "el_id"], "left")
        .groupBy(*squads.columns)
        .agg(
            coalesce_zero(gross_points()).alias("gross"),
            coalesce_zero(bench_points()).alias("bench"),
        )
        .withColumn("total", F.col("gross") - F.col("cost"))
    )
