"""Idempotency, failure recovery and resumption of the batch jobs. Failed responses are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from squadbook import DataFolder, Store, definitions, folders
from squadbook.jobs import dimensions, gameweeks, queries, routine
from squadbook.jobs.rescoring import rescore_picks
from squadbook.plans.picks import player_info
from squadbook.sources.schemas import FEEDS, IMPORTED_TABLES
from tests.five_managers import build_feed_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    connect_duckdb,
    list_parquet_files,
    frame,
    make_league_body,
    collect_sorted_rows,
    write_data_dir,
)

LOOKUP_TABLES = ("managers", "players", "fixtures")


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return DataFolder(
        spark, write_data_dir(tmp_path_factory.mktemp("feeds"), build_feed_rows())
    )


@pytest.fixture(scope="module")
def loaded(spark, feeds, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    gameweeks.build_league(store, feeds)
    return store


def collect_tables(store, names=gameweeks.WEEKLY_TABLES):
    return {name: collect_sorted_rows(store[name]) for name in names}


def files(store, table, gameweek):
    return list_parquet_files(f"{store.location}/{table}/gw={gameweek}")


def inject_rename_failure(monkeypatch, path_fragment):
    """Raise ``InterruptedError`` on any rename whose destination contains ``path_fragment``."""
    original_rename = folders.rename

    def failing_rename(spark, src, dst):
        if path_fragment in dst:
            raise InterruptedError
        original_rename(spark, src, dst)

    monkeypatch.setattr(folders, "rename", failing_rename)


def test_reload_is_idempotent_with_duplicated_and_reordered_rows(spark, store, loaded):
    store.import_tables(loaded)
    duplicated_feeds = {
        name: frame(spark, name, rows[::-1] * 2)
        for name, rows in build_feed_rows().items()
    }
    gameweeks.build_league(store, duplicated_feeds)
    assert collect_tables(store, IMPORTED_TABLES) == collect_tables(
        loaded, IMPORTED_TABLES
    )


def test_load_managers_inserts_earliest_record_and_preserves_existing_rows(
    spark, store
):
    store.replace("managers", frame(spark, "managers", [(1, "Reds", "Ann Lee")]))
    pages = [
        (
            1,
            7,
            timestamp_at(9),
            make_league_body([(1, "Renamed", "A", "L"), (2, "Late", "Bo", "Kay")]),
        ),
        (
            2,
            8,
            timestamp_at(1),
            make_league_body([(2, " Early ", None, "Kay"), (2, "Second", "Bo", "Kay")]),
        ),
        (
            3,
            8,
            timestamp_at(2),
            make_league_body([(None, "Nobody", "No", "One"), (3, None, None, None)]),
        ),
    ]
    dimensions.load_managers(store, {"league_feed": frame(spark, "league_feed", pages)})
    expected = [(1, "Reds", "Ann Lee"), (2, " Early ", "Kay"), (3, None, "")]
    assert collect_sorted_rows(store["managers"]) == expected


def test_failed_responses_leave_tables_unchanged_and_are_quarantined_once(
    spark, store, loaded
):
    table_names = [*dimensions.GAME_TABLES, "player_attributes"]
    store.import_tables(loaded, table_names)
    failed_feeds = {
        "bootstrap_feed": frame(
            spark, "bootstrap_feed", [(9, 2, timestamp_at(9), '{"elements":[{"id":1}')]
        ),
        "fixtures_feed": frame(
            spark, "fixtures_feed", [(9, timestamp_at(9), '{"error":429}')]
        ),
    }
    dimensions.load_dimensions(store, failed_feeds)
    gameweeks.refresh_attributes(store, failed_feeds, [2])
    assert collect_tables(store, table_names) == collect_tables(loaded, table_names)
    assert collect_sorted_rows(
        store["quarantine"].select("feed", "reason", "body")
    ) == [
        ("bootstrap_feed", "malformed", '{"elements":[{"id":1}'),
        ("fixtures_feed", "incomplete", '{"error":429}'),
    ]


def test_empty_list_responses_overwrite_stored_rows(spark, store, loaded):
    store.import_tables(loaded, ["players", "fixtures", "player_attributes"])
    empty_feeds = {
        "bootstrap_feed": frame(
            spark, "bootstrap_feed", [(9, 2, timestamp_at(9), '{"elements":[]}')]
        ),
        "fixtures_feed": frame(spark, "fixtures_feed", [(9, timestamp_at(9), "[]")]),
    }
    gameweeks.refresh_attributes(store, empty_feeds, [1, 2])
    dimensions.load_dimensions(store, empty_feeds)
    assert collect_sorted_rows(store["player_attributes"].groupBy("gw").count()) == [
        (1, 5)
    ]
    assert store["players"].isEmpty() and store["fixtures"].isEmpty()


def test_weekly_load_recovers_from_failure_between_writes(
    store, feeds, loaded, monkeypatch
):
    store.import_tables(loaded, LOOKUP_TABLES)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        inject_rename_failure(patched, "/picks/_commits/")
        gameweeks.backfill(store, feeds)
    assert store["picks"].isEmpty() and not store["player_attributes"].isEmpty()
    assert gameweeks.backfill(store, feeds) == [1, 2]
    assert collect_tables(store) == collect_tables(loaded)


def test_backfill_resumes_in_new_catalog_and_skips_completed_gameweeks(
    spark, store, feeds, loaded
):
    store.import_tables(loaded, LOOKUP_TABLES)
    assert gameweeks.backfill(store, feeds, stop_after=1) == [1]
    gw1_files = files(store, "picks", 1)
    resumed_store = Store(spark, store.location, database=store.database + "_resumed")
    assert gameweeks.backfill(resumed_store, feeds) == [2]
    assert gameweeks.backfill(resumed_store, feeds) == []
    assert files(store, "picks", 1) == gw1_files
    assert collect_tables(resumed_store) == collect_tables(loaded)


def correct_points(store, loaded):
    """Give player 12 ten more points in gameweek 2."""
    bonus = F.when((F.col("gw") == 2) & (F.col("id") == 12), 10).otherwise(0)
    corrected_columns = {"event_points": F.col("event_points") + bonus}
    store.replace(
        "player_attributes", loaded["player_attributes"].withColumns(corrected_columns)
    )


def test_weekly_load_without_refresh_uses_stored_points(store, feeds, loaded):
    store.import_tables(loaded, LOOKUP_TABLES)
    correct_points(store, loaded)
    gameweeks.load_gameweeks(store, feeds, [2], refresh=False)
    assert collect_sorted_rows(
        store["picks"].filter("el_id = 12").select("points").distinct()
    ) == [(16,)]


def test_rescoring_rewrites_only_stale_partitions_and_is_idempotent(store, loaded):
    store.import_tables(loaded, ["picks"])
    correct_points(store, loaded)
    gw1_files = files(store, "picks", 1)
    expected_changes = [(2, 1, 1, 19, 49), (2, 2, 1, 14, 24), (2, 3, 1, 7, 17)]
    assert collect_sorted_rows(rescore_picks(store)) == expected_changes
    assert collect_sorted_rows(rescore_picks(store)) == []
    assert files(store, "picks", 1) == gw1_files
    assert store["picks"].count() == 16


def test_overflowing_price_is_stored_as_zero_and_reported(spark, store, loaded):
    def refresh_prices(prices):
        elements = [{"id": player, "now_cost": cost} for player, cost in prices.items()]
        body = json.dumps({"elements": elements})
        snapshot_df = frame(spark, "bootstrap_feed", [(1, 1, timestamp_at(0), body)])
        gameweeks.refresh_attributes(store, {"bootstrap_feed": snapshot_df}, [1])

    store.import_tables(loaded, LOOKUP_TABLES)
    refresh_prices({10: 999_999, 11: 1_000_000, 12: -(2**31), 13: None})
    values = collect_sorted_rows(
        store["player_attributes"].select("id", F.col("value").cast("double"))
    )
    assert values == [(10, 99_999.9), (11, 0), (12, 0), (13, 0)]
    assert collect_sorted_rows(store["unfit_prices"]) == [
        (1, 11, 1_000_000),
        (1, 12, -(2**31)),
    ]
    refresh_prices({11: 50})
    assert store["unfit_prices"].isEmpty()


def test_interrupted_gameweek_is_logged_exactly_once(
    spark, store, feeds, tmp_path, monkeypatch
):
    log_dir = str(tmp_path / "log")
    for path_fragment in ("/stat/_commits/", "-gw2-"):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            inject_rename_failure(patched, path_fragment)
            routine.run_week(store, feeds, 2, log_dir)
    assert not routine.run_week(store, feeds, 2, log_dir)
    log_df = routine.read_standings_log(spark, log_dir).select(
        "line_no", "name", "gw", "total"
    )
    expected = [(1, "Ann Lee", 2, 15), (2, "Bo Kay", 2, 14), (3, "Cy Orr", 2, 7)]
    assert collect_sorted_rows(log_df) == [*expected, (4, "Di Poe", 2, None)]


def test_weekly_routine_matches_reference_sql_run_incrementally(spark, awkward_dir):
    steps = {name: f"load_{name}" for name in ("managers", "players", "fixtures")} | {
        "player_attributes": "attributes_after_load",
        "picks": "picks_after_load",
        "transfer_history": "costs_after_load",
    }
    log_rows = []
    with connect_duckdb(awkward_dir) as conn:
        conn.sql(
            "SELECT gw, max(fetched_at) AS cut FROM entry_feed GROUP BY gw"
        ).create("weeks")
        conn.execute(
            "UPDATE weeks SET cut = 'infinity' WHERE gw = (SELECT max(gw) FROM weeks)"
        )
        for (gw,) in conn.sql("SELECT gw FROM weeks ORDER BY gw").fetchall():
            conn.execute(
                f"CREATE OR REPLACE VIEW loading AS FROM weeks WHERE gw = {gw}"
            )
            for feed in FEEDS:
                conn.execute(
                    f"CREATE OR REPLACE VIEW {feed} AS FROM '{awkward_dir}/{feed}.parquet' "
                    "WHERE fetched_at <= (SELECT cut FROM loading)"
                )
            for table, step in steps.items():
                conn.execute(f"CREATE TABLE {table}_{gw} AS {definitions.sql(step)}")
                conn.execute(f"CREATE OR REPLACE VIEW {table} AS FROM {table}_{gw}")
            table = conn.sql(definitions.sql("gameweek_tables")).filter(f"gw = {gw}")
            log_rows += table.order(
                "total DESC NULLS LAST, name, club NULLS FIRST"
            ).fetchall()
    expected = [
        (n, row[0] or None, row[1] or None, *row[2:])
        for n, row in enumerate(log_rows, 1)
    ]
    assert len({record[2] for record in log_rows}) > 2
    assert_same_rows(queries.weekly_routine(spark, awkward_dir).collect(), expected)
