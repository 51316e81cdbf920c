"""Tests for parsing feed response bodies. All invalid bodies are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from squadbook import LandingArea, SavedResponses
from squadbook.functions.text import parse_finite_number
from squadbook.jobs.gameweeks import load_picks
from squadbook.sources import feeds
from tests.support import timestamp_at, frame, collect_sorted_rows, make_squad_body

BODIES_BY_REASON = {
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "<html>busy</html>",
        '{"picks":[{"element":1}',
        '{"picks":[{"element":1}]',
        '{"picks":[],"note":"cut',
        '{"picks":[]} trailing',
        '{"picks":[]}{"picks":[]}',
        '{"picks":[]},{"picks":[]}',
        '{"picks":[]}}',
        '{"picks":[]}]}',
        '{"picks":[]}],"x":[1',
        '{"picks":[]}],"closed":true} <html>',
        '{"picks":[]}]}} <html>',
        '1]},"frame":{"<":[{"picks":[]}',
        '{"picks":[]}],">":[]},"other":{"x":[',
        '{"picks":[],}',
        "{'picks':[]}",
        '{"picks":[],"x":NaN}',
        '{"picks":[],"x":01}',
        '{"picks":[],"x":"\\q"}',
        '{"picks":[],"x":"raw\nbreak"}',
        "\N{NO-BREAK SPACE}",
    ],
    "incomplete": [
        "{}",
        '{"picks":null}',
        '{"Picks":[]}',
        "null",
        "7",
        '"x"',
        '[{"picks":[]}]',
    ],
}


def parse_squad_bodies(spark, bodies):
    responses = [(n, 1, 1, timestamp_at(n), body) for n, body in enumerate(bodies)]
    return feeds.parse_responses(frame(spark, "entry_feed", responses), "entry_feed")


@pytest.mark.parametrize("reason", BODIES_BY_REASON)
def test_invalid_bodies_are_rejected_unchanged(spark, reason):
    parsed_df = parse_squad_bodies(spark, BODIES_BY_REASON[reason])
    rejected = (
        feeds.get_rejected_responses(parsed_df, "entry_feed")
        .orderBy("fetch_id")
        .collect()
    )
    assert [(row.body, row.reason) for row in rejected] == [
        (b, reason) for b in BODIES_BY_REASON[reason]
    ]
    assert feeds.squads(parsed_df).isEmpty()


@pytest.mark.parametrize(
    "feed, good",
    [
        ("league_feed", '{"new_entries":{"results":[]}}'),
        ("bootstrap_feed", '{"teams":[],"element_types":[],"elements":[]}'),
        ("fixtures_feed", "[]"),
    ],
)
def test_feeds_reject_trailing_content_after_json_value(spark, feed, good):
    suffixes = ['],"x":[1', '],"closed":true} <html>', "]}} <html>", "," + good]
    rows = [
        (n, timestamp_at(0), good + suffix) for n, suffix in enumerate(["", *suffixes])
    ]
    responses_df = frame(
        spark, "fetch_id bigint, fetched_at timestamp, body string", rows
    )
    rejected_df = feeds.get_rejected_responses(
        feeds.parse_responses(responses_df, feed), feed
    ).select("fetch_id", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (n + 1, "malformed") for n in range(len(suffixes))
    ]


def test_malformed_body_does_not_replace_an_older_squad(spark, store):
    store.replace("managers", frame(spark, "managers", [(1, "Reds", "Ann")]))
    store.replace("player_attributes", frame(spark, "player_attributes", [(1, 7, 3)]))
    bodies = [make_squad_body([(7, 2)]), *BODIES_BY_REASON["malformed"]]
    responses_df = frame(
        spark,
        "entry_feed",
        [(n, 1, 1, timestamp_at(n), b) for n, b in enumerate(bodies)],
    )
    load_picks(store, {"entry_feed": responses_df}, [1])
    assert collect_sorted_rows(store["picks"]) == [(1, 1, 7, 2, 3)]


def test_parsing_ignores_formatting_and_unknown_fields(spark):
    bodies = [
        '{"picks":[{"element":7,"multiplier":2}]}',
        '\n {"error": {"picks": 1}, "p\\u0069cks" : [ {"multiplier":2,\r\n"element":7} ] }\t',
        '{"closed":false,"items":[],"picks":[{"element":7,"multiplier":2}]}',
        '{"picks":[{"element":7,"note":"' + "long" * 50_000 + '","multiplier":2}]}',
        '{"picks":[{"element":7,"multiplier":2}],"x":'
        + "[" * 2000
        + "9" * 2000
        + "]" * 2000
        + "}",
    ]
    picks_df = feeds.explode_squad_picks(
        feeds.squads(parse_squad_bodies(spark, bodies))
    )
    assert collect_sorted_rows(picks_df.select("el_id", "mult")) == [(7, 2)] * len(
        bodies
    )


def test_fixture_list_must_be_a_single_complete_array(spark):
    bodies = ["[]", '[{"event":1}]', '{"event":1}', '[{"event":1},', '[{"event":1}],[]']
    responses_df = frame(
        spark,
        "fixtures_feed",
        [(n, timestamp_at(0), body) for n, body in enumerate(bodies)],
    )
    fixture_lists_df = feeds.extract_fixture_lists(
        feeds.parse_responses(responses_df, "fixtures_feed")
    )
    assert collect_sorted_rows(fixture_lists_df.select("fetch_id")) == [(0,), (1,)]


def test_latest_valid_squad_is_selected_by_timestamp_then_fetch_id(spark):
    responses = [
        (9, 1, 1, timestamp_at(0), make_squad_body([(1, 1)], cost=4)),
        (2, 1, 1, timestamp_at(5), make_squad_body([(2, 1)], cost=4)),
        (3, 1, 1, timestamp_at(5), make_squad_body([], cost=None)),
        (4, 1, 1, timestamp_at(9), "{}"),
    ]
    latest_df = feeds.get_latest_squads(
        feeds.parse_responses(frame(spark, "entry_feed", responses), "entry_feed")
    )
    assert collect_sorted_rows(latest_df.select("fetch_id", "cost", "picks")) == [
        (3, None, [])
    ]


def test_duplicate_picks_keep_first_occurrence_per_player(spark):
    body = make_squad_body([(None, 2), (5, None), (6, 0), (5, 3), (None, 1)])
    picks_df = feeds.explode_squad_picks(
        feeds.squads(parse_squad_bodies(spark, [body]))
    )
    assert set(collect_sorted_rows(picks_df.select("el_id", "mult"))) == {
        (5, None),
        (6, 0),
    }


def test_parses_only_finite_decimal_numbers(spark):
    valid = {"4.5": 4.5, "-2": -2.0, "1E2": 100.0, " .5 ": 0.5}
    invalid = dict.fromkeys(
        [None, "", "n/a", "NaN", "-Infinity", "1e999", "4f", "0x1p3", "4,5"]
    )
    texts_df = frame(spark, "text string", [(text,) for text in valid | invalid])
    assert (
        dict(texts_df.select("text", parse_finite_number(F.col("text"))).collect())
        == valid | invalid
    )


def test_landing_area_round_trips_responses_unchanged(spark, tmp_path):
    bodies = [body for group in BODIES_BY_REASON.values() for body in group]
    rows = [
        (n, n % 2, 2**40, timestamp_at(n / 7), body) for n, body in enumerate(bodies)
    ]
    responses_df = frame(spark, "entry_feed", rows)
    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.land("entry_feed", responses_df)
    assert {folder.name for folder in tmp_path.glob("entry_feed/gw=*")} == {
        "gw=0",
        "gw=1",
    }
    assert collect_sorted_rows(landing_area["entry_feed"]) == collect_sorted_rows(
        responses_df
    )
    landing_area.land("fixtures_feed", responses_df.drop("gw", "ent_id"))
    assert collect_sorted_rows(landing_area["fixtures_feed"]) == collect_sorted_rows(
        responses_df.drop("gw", "ent_id")
    )


def test_saved_responses_infer_partitions_from_paths_and_order_by_mtime(
    spark, tmp_path
):
    partition_dir = tmp_path / "entry_feed" / "gw=3" / f"ent_id={2**40}"
    partition_dir.mkdir(parents=True)
    for name, player_id, mtime in (("a.json", 8, 2000), ("b.json", 7, 1000)):
        (partition_dir / name).write_text(
            make_squad_body([(player_id, 1)]).replace(" ", "\n")
        )
        os.utime(partition_dir / name, (mtime, mtime))
    parsed_df = feeds.parse_responses(
        SavedResponses(spark, str(tmp_path))["entry_feed"], "entry_feed"
    )
    picks_df = feeds.explode_squad_picks(feeds.get_latest_squads(parsed_df))
    assert collect_sorted_rows(picks_df.select("gw", "ent_id", "el_id")) == [
        (3, 2**40, 8)
    ]
