"""Parse feeds for loading and quarantine unusable responses."""

from functools import reduce

from pyspark.sql import DataFrame

from squadbook.scratch import materialize
from squadbook.sources import feeds
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store


def ingest_responses(store: Store, responses: DataFrame, feed: str) -> DataFrame:
    """Parse ``responses`` once, quarantine the unusable ones and return the documents."""
    documents = materialize(feeds.parse_responses(responses, feed))
    store.append_new("quarantine", feeds.get_rejected_responses(documents, feed))
    return documents


def ingest_latest_squads(store: Store, responses: DataFrame) -> DataFrame:
    """Ingest squads like :func:`ingest_responses`, but drop superseded ones before any write."""
    documents = materialize(
        feeds.get_latest_and_unusable(feeds.parse_responses(responses, "entry_feed"))
    )
    store.append_new(
        "quarantine",
        feeds.add_rejection_reason(documents.filter("NOT usable"), "entry_feed"),
    )
    return feeds.squads(documents)


def quarantine_feeds(store: Store, landed: Tables) -> None:
    """Append unusable responses from all four feeds to the quarantine table, without duplicates."""
    rejected_dfs = [
        feeds.get_rejected_responses(feeds.parse_responses(landed[feed], feed), feed)
        for feed in feeds.DOCUMENT_SCHEMAS
    ]
    store.append_new("quarantine", reduce(DataFrame.unionByName, rejected_dfs))
