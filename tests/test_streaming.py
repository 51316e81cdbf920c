"""Streaming job tests for late, duplicate and failed batches. Malformed payloads are synthetic."""

import json

import pytest

from squadbook import StreamFolder, definitions
from squadbook.streaming import loads, monitors, queries, scoreboard
from tests.support import (
    timestamp_at,
    list_parquet_files,
    frame,
    make_league_body,
    count_parquet_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    make_squad_body,
)


@pytest.fixture
def streams(spark, tmp_path):
    return StreamFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def deliver(spark, store, streams):
    """Return a helper that lands rows and runs a job from its checkpoint to completion."""

    def run_job(job, **feeds):
        for feed, rows in feeds.items():
            streams.land(feed, frame(spark, feed, rows))
        job(store, streams).awaitTermination()

    return run_job


@pytest.fixture
def crash_after(store, monkeypatch):
    """Return a helper that patches a store method to raise after its next call completes."""

    def inject_failure(method_name):
        original = getattr(store, method_name)

        def call_then_raise(*args, **kwargs):
            original(*args, **kwargs)
            monkeypatch.undo()
            raise InterruptedError("crashed before the batch was committed")

        monkeypatch.setattr(store, method_name, call_then_raise)

    return inject_failure


def squad(minute, picks, manager=1, cost=0):
    return minute, 1, manager, timestamp_at(minute), make_squad_body(picks, cost)


def points(minute, points_by_player):
    elements = [
        {"id": player_id, "event_points": value}
        for player_id, value in points_by_player.items()
    ]
    return minute, 1, timestamp_at(minute), json.dumps({"elements": elements})


def test_latest_squad_replaces_all_previous_picks(spark, store, deliver):
    store.replace("managers", frame(spark, "managers", [(1, "Reds", "Ann")]))
    attributes = [(1, player_id, player_id * 10) for player_id in (1, 2, 3)]
    store.replace("player_attributes", frame(spark, "player_attributes", attributes))

    def collect_live_picks():
        return collect_sorted_rows(
            store["live_picks"].select("el_id", "points", "fetch_id")
        )

    unknown_manager_squad = squad(3, [(1, 1)], manager=9)
    deliver(
        loads.live_picks, entry_feed=[squad(2, [(1, 1), (2, 1)]), unknown_manager_squad]
    )
    assert collect_live_picks() == [(1, 10, 2), (2, 20, 2)]
    deliver(
        loads.live_picks,
        entry_feed=[squad(5, [(3, 2)]), (6, 1, 1, timestamp_at(6), "<html>")] * 2,
    )
    assert collect_live_picks() == [(3, 30, 5)]
    deliver(loads.live_picks, entry_feed=[squad(8, [])])
    deliver(loads.live_picks, entry_feed=[squad(7, [(1, 1)])])
    assert collect_live_picks() == []
    rejected_df = store["live_quarantine"].select(
        "fetch_id", "reason", "copies", "body"
    )
    assert collect_sorted_rows(rejected_df) == [(6, "malformed", 2, "<html>")]


def test_picks_batch_replay_after_crash_is_idempotent(
    spark, store, deliver, crash_after
):
    store.replace("managers", frame(spark, "managers", [(1, "Reds", "Ann")]))
    store.replace("player_attributes", frame(spark, "player_attributes", [(1, 7, 3)]))
    crash_after("merge")
    with pytest.raises(Exception, match="crashed"):
        deliver(
            loads.live_picks,
            entry_feed=[squad(1, [(7, 2)]), (2, 1, 1, timestamp_at(2), "")],
        )
    deliver(loads.live_picks)
    assert collect_sorted_rows(store["live_picks"]) == [(1, 1, 7, 2, 3, 1)]
    assert store["live_quarantine"].count() == 1


def test_points_update_rescores_squads_after_crash(store, deliver, crash_after):
    def collect_live_scores():
        return collect_sorted_rows(
            store["live_scores"].select("gross", "bench", "total")
        )

    first_squad = squad(1, [(1, 2), (2, 0), (3, 1)], cost=4)
    deliver(scoreboard.live_scores, entry_feed=[first_squad], bootstrap_feed=[])
    assert collect_live_scores() == [(0, 0, -4)]
    crash_after("replace_gameweeks")
    with pytest.raises(Exception, match="crashed"):
        deliver(scoreboard.live_scores, bootstrap_feed=[points(5, {1: 6, 2: 3})])
    deliver(scoreboard.live_scores, bootstrap_feed=[points(4, {1: 1, 2: 1, 3: 1})])
    assert collect_live_scores() == [(12, 3, 8)]


@pytest.mark.parametrize("step", ["replace_gameweeks", "merge"])
def test_superseded_squad_is_retracted_exactly_once_after_crash(
    store, deliver, crash_after, step
):
    other_manager_squad = squad(2, [(2, 2)], manager=2)
    deliver(
        scoreboard.live_ownership,
        entry_feed=[squad(1, [(1, 2), (2, 1)]), other_manager_squad],
    )
    crash_after(step)
    with pytest.raises(Exception, match="crashed"):
        deliver(scoreboard.live_ownership, entry_feed=[squad(3, [(2, 0), (3, 3)])] * 2)
    deliver(scoreboard.live_ownership)
    assert collect_sorted_rows(store["live_ownership"].drop("gw")) == [
        (2, 2, 1),
        (3, 1, 1),
    ]


@pytest.mark.parametrize(
    "job, table, changed",
    [
        (loads.live_picks, "live_picks", "el_id = 3"),
        (scoreboard.live_scores, "live_scores", "cost = 4"),
        (scoreboard.live_ownership, "live_ownership", "el_id = 3 AND owners = 1"),
        (monitors.squad_corrections, "squad_corrections", "new_captain = 3"),
    ],
)
def test_single_correction_writes_few_rows_in_large_partition(
    spark, store, deliver, job, table, changed
):
    manager_ids = range(1, 1_001)
    store.replace("managers", frame(spark, "managers", zip(manager_ids)))
    store.replace(
        "player_attributes", frame(spark, "player_attributes", [(1, 2, 5), (1, 3, 5)])
    )
    squads = [
        squad(2 * m + n, [(1 + n, 2)], manager=m) for m in manager_ids for n in (0, 1)
    ]
    deliver(job, entry_feed=squads, bootstrap_feed=[])
    files_before = list_parquet_files(store.location)
    deliver(job, entry_feed=[squad(5_000, [(3, 2)], manager=7, cost=4)])
    assert count_parquet_rows(list_parquet_files(store.location) - files_before) <= 4
    assert store[table].filter(changed).count() == 1
    assert store[table].count() == (2 if table == "live_ownership" else 1_000)


def test_stream_preserves_session_config(spark, store, tmp_path):
    streams = StreamFolder(spark, str(tmp_path / "landing"), state_partitions=2)
    streams.land("entry_feed", frame(spark, "entry_feed", [squad(1, [(1, 1)])]))
    query = monitors.squad_corrections(store, streams)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 2


def test_correction_is_retracted_when_late_earliest_squad_matches_latest(
    store, deliver
):
    deliver(
        monitors.squad_corrections,
        entry_feed=[squad(2, [(1, 2)]), squad(3, [(1, 0), (2, 2)])],
    )
    assert collect_sorted_rows(store["squad_corrections"]) == [(1, 1, 1, 1, 1, 2, 0, 0)]
    deliver(monitors.squad_corrections, entry_feed=[squad(1, [(2, 3)])])
    assert collect_sorted_rows(store["squad_corrections"]) == []


def test_late_and_duplicate_rows_count_once_in_their_hourly_window(store, deliver):
    failed_fetch = (1, 1, 1, timestamp_at(0), None)
    month_minutes = 60 * 24 * 30
    deliver(
        monitors.feed_health,
        entry_feed=[failed_fetch, squad(60, []), squad(month_minutes, [])],
    )
    deliver(
        monitors.feed_health,
        entry_feed=[failed_fetch, squad(58, []), squad(59, [], manager=2)],
    )
    hourly_df = store["feed_health"].orderBy("hour_start").drop("gw", "hour_start")
    assert hourly_df.collect() == [(3, 2, 1), (1, 1, 0), (1, 1, 0)]


def test_manager_is_inserted_exactly_once_after_crash_between_writes(
    store, deliver, crash_after
):
    page = (1, 7, timestamp_at(5), make_league_body([(1, "Reds", "A", "L")]))
    crash_after("append_new")
    with pytest.raises(Exception, match="crashed"):
        deliver(loads.new_managers, league_feed=[page])
    deliver(
        loads.new_managers,
        league_feed=[
            (2, 7, timestamp_at(0), make_league_body([(1, "Blues", "A", "L")]))
        ],
    )
    assert collect_sorted_rows(store["managers"]) == [(1, "Reds", "A L")]
    assert collect_sorted_rows(store["new_managers"]) == [(1, "Reds", "A L", 1)]


def test_running_query_processes_new_files(spark, store, streams):
    streams.land("entry_feed", frame(spark, "entry_feed", [squad(1, [(1, 1)])]))
    query = scoreboard.live_ownership(store, streams, every="100 milliseconds")
    try:
        query.processAllAvailable()
        streams.land(
            "entry_feed", frame(spark, "entry_feed", [squad(2, [(1, 2)], manager=2)])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store["live_ownership"]) == [(1, 1, 2, 1)]


@pytest.mark.parametrize("league", ["sample_dir", "awkward_dir"])
def test_stream_new_managers_emits_one_source_listing_per_new_manager(
    spark, request, league
):
    data_dir = request.getfixturevalue(league)
    listings = fetch_sql_rows(
        f"SELECT ent_id, club, name, fetch_id FROM ({definitions.sql('league_listings')}) "
        "WHERE ent_id NOT IN (SELECT id FROM managers)",
        data_dir,
    )
    inserted_rows = collect_sorted_rows(queries.stream_new_managers(spark, data_dir))
    assert inserted_rows and set(inserted_rows) <= set(listings)
    assert sorted(row[0] for row in inserted_rows) == sorted(
        {row[0] for row in listings}
    )
