"""Tests for Store write operations."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F

from squadbook import DataFolder, Store, folders
from squadbook.sources.store import InvalidRowsError, StoreError
from tests.support import (
    list_parquet_files,
    frame,
    to_local_path,
    count_parquet_rows,
    collect_sorted_rows,
)

COST_ROWS = [(1, 7, 0), (2, 7, 4), (2, 8, None)]


@pytest.fixture
def costs(spark):
    return lambda *rows: frame(spark, "transfer_history", rows)


@pytest.fixture
def filled(store, costs):
    store.replace("transfer_history", costs(*COST_ROWS))
    return store


def test_replace_gameweeks_does_not_rewrite_other_partitions(filled, costs):
    gw1_path = f"{filled.location}/transfer_history/gw=1"
    files = list_parquet_files(gw1_path)
    filled.replace_gameweeks([2], transfer_history=costs((2, 9, 8)))
    assert collect_sorted_rows(filled["transfer_history"]) == [(1, 7, 0), (2, 9, 8)]
    assert files and list_parquet_files(gw1_path) == files


def test_replace_gameweeks_clears_partition_without_new_rows(filled, costs):
    filled.replace_gameweeks([2, 3], transfer_history=costs((3, 9, 8)))
    assert collect_sorted_rows(filled["transfer_history"]) == [(1, 7, 0), (3, 9, 8)]


def test_duplicate_key_in_one_table_aborts_all_writes(spark, filled, costs):
    picks_df = frame(spark, "picks", [(2, 7, 1, 1, 5), (2, 7, 1, 0, 5)])
    with pytest.raises(InvalidRowsError, match="repeated"):
        filled.replace_gameweeks([2], transfer_history=costs(), picks=picks_df)
    assert collect_sorted_rows(filled["transfer_history"]) == COST_ROWS


def test_replace_gameweeks_rejects_rows_from_other_gameweeks(filled, costs):
    with pytest.raises(InvalidRowsError, match="other gameweeks"):
        filled.replace_gameweeks([2], transfer_history=costs((1, 9, 8)))
    assert collect_sorted_rows(filled["transfer_history"]) == COST_ROWS


def test_failed_write_preserves_existing_partition(spark, filled):
    failing_cost = F.when(F.col("id") < 3, 0).otherwise(F.raise_error("task failed"))
    df = spark.range(4, numPartitions=4).select(
        F.lit(2).alias("gw"), "id", failing_cost.alias("cost")
    )
    with pytest.raises(Exception, match="task failed"):
        filled.replace_gameweeks([2], transfer_history=df)
    assert collect_sorted_rows(filled["transfer_history"]) == COST_ROWS


@pytest.mark.parametrize("table", ["players", "fixtures"])
def test_failed_write_preserves_existing_lookup_table(spark, store, table):
    store.replace(table, frame(spark, table, [(1,), (2,)]))
    original_rows = collect_sorted_rows(store[table])
    first_column = store[table].columns[0]
    failing_expr = F.when(F.col(first_column) == 1, 3).otherwise(
        F.raise_error("task failed")
    )
    with pytest.raises(Exception, match="task failed"):
        store.replace(table, store[table].withColumn(first_column, failing_expr))
    assert (
        len(original_rows) == 2
        and collect_sorted_rows(Store(spark, store.location)[table]) == original_rows
    )


@pytest.mark.parametrize(
    "table, rows, partitioning",
    [("teams", [(1, "North")], []), ("transfer_history", COST_ROWS, ["gw"])],
)
def test_plain_parquet_table_is_rejected_but_can_be_imported(
    spark, store, tmp_path, table, rows, partitioning
):
    parquet_dir = tmp_path / "plain"
    frame(spark, table, rows).write.parquet(
        str(parquet_dir / table), partitionBy=partitioning
    )
    with pytest.raises(StoreError, match=f"{table} is a plain Parquet table"):
        Store(spark, str(parquet_dir))
    store.import_tables({table: spark.read.parquet(str(parquet_dir / table))}, [table])
    assert collect_sorted_rows(store[table]) == rows


def test_uncommitted_initial_write_leaves_table_empty(spark, store, costs, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "create_text", raise_interrupted)
        store.replace("transfer_history", costs(*COST_ROWS))
    assert list_parquet_files(f"{store.location}/transfer_history")
    assert collect_sorted_rows(Store(spark, store.location)["transfer_history"]) == []


def test_crash_before_commit_preserves_data_and_hides_uncommitted_rows(
    spark, filled, costs, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "rename", raise_interrupted)
        filled.replace_gameweeks([1, 2], transfer_history=costs((1, 5, 5), (2, 5, 5)))
    reopened_store = Store(spark, filled.location)
    assert collect_sorted_rows(reopened_store["transfer_history"]) == COST_ROWS
    reopened_store.replace_gameweeks([1, 2], transfer_history=costs((2, 9, 8)))
    assert collect_sorted_rows(reopened_store["transfer_history"]) == [(2, 9, 8)]


def test_overwrites_reuse_storage_and_preserve_reader_snapshot(filled, costs):
    for cost in range(3):
        snapshot_df = filled["transfer_history"]
        rows_before = collect_sorted_rows(snapshot_df)
        filled.replace_gameweeks([1], transfer_history=costs((1, 7, cost + 10)))
        assert collect_sorted_rows(snapshot_df.select("*")) == rows_before
    assert (
        count_parquet_rows(
            list_parquet_files(f"{filled.location}/transfer_history/gw=1")
        )
        == 2
    )


def test_random_merges_match_reference_dict_via_python_and_sql(spark, store, costs):
    rng, expected = Random(1), {}
    store.create_tables(["transfer_history"])
    for step, batch_size in enumerate([60, 9, 2, 2, 1, 3, 1, 70]):
        keys = {(rng.randint(1, 2), rng.randrange(40)) for _ in range(batch_size)}
        rows = [(*key, step) for key in keys if rng.random() < 0.7]
        store.merge("transfer_history", costs(*rows), replacing=costs(*keys))
        expected = {key: row for key, row in expected.items() if key not in keys}
        expected |= {row[:2]: row for row in rows}
        catalog_df = spark.table(store.qualified("transfer_history"))
        assert (
            collect_sorted_rows(store["transfer_history"])
            == collect_sorted_rows(catalog_df)
            == sorted(expected.values())
        )
    assert (
        len(list(to_local_path(store.location).glob("transfer_history/gw=1/slot=*")))
        <= 5
    )


def test_merge_updates_inserts_and_deletes(spark, filled, costs):
    keys_df = frame(spark, "gw int, id bigint", [(1, 7), (2, 7), (2, 9)])
    for _ in range(2):
        filled.merge(
            "transfer_history", costs((2, 7, 12), (2, 9, 0)), replacing=keys_df
        )
        assert collect_sorted_rows(filled["transfer_history"]) == [
            (2, 7, 12),
            (2, 9, 0),
            (2, 8, None),
        ]


def test_delete_only_merge_preserves_other_rows_in_partition(spark, filled, costs):
    filled.merge(
        "transfer_history",
        costs(),
        replacing=frame(spark, "gw int, id bigint", [(2, 8)]),
    )
    assert collect_sorted_rows(filled["transfer_history"]) == COST_ROWS[:2]


def test_append_new_skips_existing_keys(spark, store):
    store.append_new("teams", frame(spark, "teams", [(1, "Ash")]))
    store.append_new("teams", frame(spark, "teams", [(1, "Renamed"), (2, "Birch")]))
    assert collect_sorted_rows(store["teams"]) == [(1, "Ash"), (2, "Birch")]


def test_small_appends_are_compacted(spark, store):
    for team_id in range(7):
        store.append_new(
            "teams", frame(spark, "teams", [(0, "First"), (team_id + 1, "Next")])
        )
    assert collect_sorted_rows(store["teams"].select("id")) == [
        (team_id,) for team_id in range(8)
    ]
    assert (
        len({to_local_path(file).parent for file in store["teams"].inputFiles()}) <= 3
    )


def test_new_catalog_reflects_writes_and_truncation(spark, filled):
    def reopen_table(suffix):
        return Store(spark, filled.location, database=filled.database + suffix)[
            "transfer_history"
        ]

    assert collect_sorted_rows(reopen_table("_before")) == COST_ROWS
    filled.truncate("transfer_history")
    assert (
        collect_sorted_rows(filled["transfer_history"])
        == collect_sorted_rows(reopen_table("_after"))
        == []
    )


def test_external_writes_are_visible(spark, filled, costs):
    filled.create_tables(["transfer_history"])
    assert collect_sorted_rows(filled["transfer_history"]) == COST_ROWS
    other_store = Store(spark, filled.location, database=filled.database + "_other")
    other_store.replace_gameweeks([2, 3], transfer_history=costs((2, 7, 8), (3, 7, 0)))
    assert collect_sorted_rows(filled["transfer_history"]) == [
        (1, 7, 0),
        (2, 7, 8),
        (3, 7, 0),
    ]
    filled.create_tables(["transfer_history"])
    catalog_df = spark.table(filled.qualified("transfer_history"))
    assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
        filled["transfer_history"]
    )


def test_database_name_cannot_be_reused_for_another_location(spark, filled, tmp_path):
    filled.create_tables(["teams"])
    with pytest.raises(StoreError, match="belongs to"):
        Store(spark, str(tmp_path / "elsewhere"), database=filled.database)


def test_location_supports_quotes_and_spaces(spark, tmp_path, costs):
    store = Store(spark, str(tmp_path / "Ann's league"))
    store.replace("transfer_history", costs(*COST_ROWS))
    assert collect_sorted_rows(store["transfer_history"]) == COST_ROWS
    assert (tmp_path / "Ann's league" / "transfer_history" / "gw=1").is_dir()
    assert (
        collect_sorted_rows(
            Store(spark, store.location, store.database)["transfer_history"]
        )
        == COST_ROWS
    )


def test_bucket_count_cannot_change(spark, filled):
    with pytest.raises(StoreError, match="buckets"):
        Store(spark, filled.location, buckets=4)


def test_bucket_count_is_persisted(spark, tmp_path):
    Store(spark, str(tmp_path), buckets=4).create_tables()
    assert Store(spark, str(tmp_path)).buckets == 4


def test_relative_path_resolves_to_same_store(spark, filled):
    relative_store = Store(
        spark, os.path.relpath(to_local_path(filled.location)), database="relative"
    )
    assert relative_store.location == filled.location
    assert collect_sorted_rows(relative_store["transfer_history"]) == COST_ROWS


def test_working_copy_base_tables_are_read_only(spark, awkward_dir):
    store = Store.working_copy(DataFolder(spark, awkward_dir))
    assert not store["teams"].isEmpty()
    with pytest.raises(StoreError):
        store.truncate("teams")
