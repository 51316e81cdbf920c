"""Parse raw feed responses into typed rows.

:func:`parse_responses` decodes response bodies into a ``doc`` column. The other functions extract
and flatten parts of its output. All support both batch and streaming DataFrames.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.functions.documents import (
    decode_json,
    deduplicate_by_field,
    is_blank,
    is_json,
)
from squadbook.functions.text import full_name
from squadbook.operators.versions import keep_last
from squadbook.sources.schemas import PICKS_ARRAY_TYPE

# Responses can arrive late and out of order, so recency is determined by request time.
FETCH_ORDER = ("fetched_at", "fetch_id")
LISTING_ORDER = (*FETCH_ORDER, "position")


@dataclass(frozen=True)
class DocumentSchema:
    """The read schema for a feed's documents and the arrays a usable document must contain."""

    schema: str
    required: tuple[str, ...]


DOCUMENT_SCHEMAS = {
    "entry_feed": DocumentSchema(
        f"""struct<
            active_chip: string,
            entry_history: struct<event_transfers_cost: int>,
            picks: {PICKS_ARRAY_TYPE}>""",
        required=("doc.picks",),
    ),
    "league_feed": DocumentSchema(
        """struct<new_entries: struct<results: array<struct<
            entry: bigint, entry_name: string,
            player_first_name: string, player_last_name: string>>>>""",
        required=("doc.new_entries.results",),
    ),
    # The three metrics arrive as JSON strings or numbers; a string field accepts both.
    "bootstrap_feed": DocumentSchema(
        """struct<
            teams: array<struct<id: bigint, name: string>>,
            element_types: array<struct<id: bigint, singular_name: string>>,
            elements: array<struct<
                id: bigint, web_name: string, team: bigint, element_type: bigint,
                event_points: int, now_cost: int,
                ict_index: string, form: string, ep_next: string>>>""",
        required=("doc.teams", "doc.element_types", "doc.elements"),
    ),
    "fixtures_feed": DocumentSchema(
        """array<struct<
            event: int, team_h: bigint, team_a: bigint,
            team_h_difficulty: int, team_a_difficulty: int>>""",
        required=("doc",),
    ),
}


def parse_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Add the parsed ``doc`` column (null unless the body is well-formed) and a ``usable`` flag.

    ``body`` is kept only for unusable responses, so the result is small enough to store.
    """
    doc_schema = DOCUMENT_SCHEMAS[feed]
    is_usable = reduce(and_, (F.col(path).isNotNull() for path in doc_schema.required))
    # The generator blocks predicate pushdown, so downstream steps never re-parse the body.
    decoded = F.explode_outer(decode_json(F.col("body"), doc_schema.schema))
    return responses.withColumn("doc", decoded).withColumns(
        {"usable": is_usable, "body": F.when(~is_usable, F.col("body"))}
    )


def get_rejected_responses(documents: DataFrame, feed: str) -> DataFrame:
    """Return one row per unusable response, with its body, copy count and rejection reason."""
    unusable = documents.filter(~F.col("usable")).groupBy(
        "fetch_id", "fetched_at", "body"
    )
    return add_rejection_reason(unusable.agg(F.count("*").alias("copies")), feed)


def add_rejection_reason(unusable: DataFrame, feed: str) -> DataFrame:
    """Add ``feed`` and the ``reason``: empty, malformed, or well-formed but incomplete."""
    body = F.col("body")
    reason = (
        F.when(is_blank(body), "empty")
        .when(is_json(body), "incomplete")
        .otherwise("malformed")
    )
    return unusable.withColumns({"feed": F.lit(feed), "reason": reason})


def squads(documents: DataFrame) -> DataFrame:
    """Return every usable squad document with its ``active_chip``, ``cost`` and ``picks`` array."""
    return documents.filter("usable").select(
        "gw",
        "ent_id",
        *FETCH_ORDER,
        "doc.active_chip",
        F.col("doc.entry_history.event_transfers_cost").alias("cost"),
        "doc.picks",
    )


def get_latest_squads(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest usable squad per gameweek and manager, ignoring later failed fetches.

    Pass the required ``columns`` to prune the others before the shuffle.
    """
    versions = squads(documents)
    if columns:
        versions = versions.select("gw", "ent_id", *FETCH_ORDER, *columns)
    return keep_last(versions, ["gw", "ent_id"], FETCH_ORDER)


def get_latest_and_unusable(documents: DataFrame) -> DataFrame:
    """Return each squad's latest usable document and all unusable ones, with a ``copies`` count."""
    # Give each unusable response its own key so it is retained without superseding a squad.
    keyed = documents.withColumn(
        "rejected", F.when(~F.col("usable"), F.col("fetch_id"))
    )
    copies = F.count("*").alias("copies")
    return keep_last(keyed, ["gw", "ent_id", "rejected"], FETCH_ORDER, copies)


def deduplicate_picks(picks_column: str = "picks") -> Column:
    """Remove items with a null or duplicate player id from a picks array."""
    return deduplicate_by_field(F.col(picks_column), "element")


def explode_squad_picks(squads_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode picks into one row per squad and player, adding ``el_id`` and ``mult``.

    With ``keep_empty``, a squad without players produces one row in which both are null.
    """
    inline_fn = F.inline_outer if keep_empty else F.inline
    return squads_df.select("*", inline_fn(deduplicate_picks()).alias("el_id", "mult"))


def explode_raw_picks(documents: DataFrame) -> DataFrame:
    """Return every raw pick of every usable squad document, with a 1-based ``pick_no``."""
    distinct_squads = squads(documents).drop("fetched_at").distinct()
    return distinct_squads.select(
        "*", F.posexplode("picks").alias("position", "pick")
    ).select(
        "fetch_id",
        (F.col("position") + 1).alias("pick_no"),
        "gw",
        "ent_id",
        "pick.element",
        "pick.multiplier",
        "active_chip",
        F.col("cost").alias("event_transfers_cost"),
    )


def league_listings(documents: DataFrame) -> DataFrame:
    """Return one row per manager entry on each league page, with its ``position`` on the page."""
    return _explode_items(documents, "doc.new_entries.results", "entry").select(
        "league_id",
        *LISTING_ORDER,
        F.col("item.entry").alias("ent_id"),
        F.col("item.entry_name").alias("club"),
        full_name("item.player_first_name", "item.player_last_name").alias("name"),
    )


def extract_teams(documents: DataFrame) -> DataFrame:
    """Return one row per team entry in each game snapshot."""
    return _explode_items(documents, "doc.teams", "id").select(
        *LISTING_ORDER, "item.id", "item.name"
    )


def extract_positions(documents: DataFrame) -> DataFrame:
    """Return one row per playing position entry in each game snapshot."""
    return _explode_items(documents, "doc.element_types", "id").select(
        *LISTING_ORDER, "item.id", F.col("item.singular_name").alias("name")
    )


def extract_player_lists(documents: DataFrame) -> DataFrame:
    """Return the non-null player arrays of game snapshots, even if other arrays are missing."""
    player_lists = documents.select("gw", *FETCH_ORDER, "doc.elements")
    return player_lists.filter(F.col("elements").isNotNull())


def explode_player_lists(player_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per player, keeping the first occurrence of each id."""
    return player_lists.select(
        "gw", F.inline(deduplicate_by_field(F.col("elements"), "id"))
    )


def extract_fixture_lists(documents: DataFrame) -> DataFrame:
    """Return the usable fixture documents, each with its ``matches`` array."""
    return documents.filter("usable").select(
        *FETCH_ORDER, F.col("doc").alias("matches")
    )


def _explode_items(documents: DataFrame, array_path: str, id_field: str) -> DataFrame:
    items = documents.select("*", F.posexplode(array_path).alias("position", "item"))
    return items.filter(F.col("item")[id_field].isNotNull())
