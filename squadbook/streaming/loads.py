"""Streaming ingestion jobs for picks and managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squadbook.concurrency import run_concurrently
from squadbook.operators.versions import keep_first
from squadbook.plans.loading import pick_rows
from squadbook.plans.picks import filter_members
from squadbook.scratch import materialize
from squadbook.sources import feeds
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store
from squadbook.streaming.runner import start


def live_picks(
    store: Store, streams: Tables, every: str | None = None
) -> StreamingQuery:
    """Score the members' latest squads and upsert them into ``live_picks``.

    The query keeps each squad's latest document in state and emits the squads updated by each
    micro-batch. There is no watermark, because corrections must apply however late they arrive.
    A squad is scored using the members and attributes stored when one of its documents arrives.
    Unusable responses go to ``live_quarantine``, so batch loads can run concurrently.
    """
    latest_df = feeds.get_latest_and_unusable(
        feeds.parse_responses(streams["entry_feed"], "entry_feed")
    )

    def upsert_batch(batch_df: DataFrame, _stamp: str) -> None:
        squads = feeds.squads(batch_df)
        picks = pick_rows(filter_members(squads, store), store)
        unusable = feeds.add_rejection_reason(
            batch_df.filter(~F.col("usable")), "entry_feed"
        )
        run_concurrently(
            store.spark,
            lambda: store.merge("live_picks", picks, replacing=squads),
            lambda: store.append_new("live_quarantine", unusable),
        )

    return start(store, "live_picks", latest_df, upsert_batch, every)


def new_managers(
    store: Store, streams: Tables, every: str | None = None
) -> StreamingQuery:
    """Append new members to ``managers`` and record each one's source page in ``new_managers``."""
    listings = feeds.league_listings(
        feeds.parse_responses(streams["league_feed"], "league_feed")
    )

    def append_new_managers(batch_df: DataFrame, _stamp: str) -> None:
        deduplicated_df = keep_first(
            batch_df.withColumnRenamed("ent_id", "id"), ["id"], feeds.LISTING_ORDER
        )
        new_managers_df = materialize(
            deduplicated_df.join(store["managers"], "id", "left_anti")
        )
        # Write the audit table first: a replayed batch filters out anyone already in managers.
        store.append_new("new_managers", new_managers_df)
        store.append_new("managers", new_managers_df)

    return start(store, "new_managers", listings, append_new_managers, every)
