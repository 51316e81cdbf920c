"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from squadbook import DataFolder, Store
from squadbook.jobs.gameweeks import load_picks
from squadbook.mining import templates
from squadbook.operators.joins import broadcast_if_small, lookup, with_group_aggregates
from squadbook.plans import captains, leagues, picks, selections, standings, transfers
from squadbook.plans.lineups import bench_regret
from squadbook.plans.ownership import holding_spells, squad_value_history
from squadbook.scratch import materialize
from tests.support import get_executed_plan, write_data_dir


@pytest.fixture(scope="module")
def league(spark, small_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("plans")))
    store.import_tables(DataFolder(spark, small_dir))
    return store


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Return a synthetic league of 8,000 managers who field five players each."""
    managers, players = range(8_000), range(5)
    tables = {
        "managers": [(manager, "Reds", f"Manager {manager}") for manager in managers],
        "players": [(player, f"Player {player}", 1, 1) for player in players],
        "player_attributes": [(1, player, 2, 0, 0, 7, 0, 2) for player in players],
        "picks": [
            (1, manager, player, 1, 2) for manager in managers for player in players
        ],
    }
    return DataFolder(spark, write_data_dir(tmp_path_factory.mktemp("crowd"), tables))


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.requireAllClusterKeysForCoPartition": "true",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_shuffle_keys(df):
    """Return the keys of each hash shuffle between the plan's single picks scan and its root."""
    nodes = [
        re.fullmatch(r"([ :+-]*)(.*)", line).groups()
        for line in get_executed_plan(df).splitlines()
    ]
    (scan_index,) = [
        n
        for n, (_, node) in enumerate(nodes)
        if re.match(r"FileScan [^]]*ent_id", node)
    ]
    depth, keys = len(nodes[scan_index][0]), []
    for indent, node in reversed(nodes[:scan_index]):
        if len(indent) < depth and node.startswith("Exchange hashpartitioning"):
            keys.append(set(re.findall(r"(\w+)#", node)))
        depth = min(depth, len(indent))
    return keys


def count_manager_shuffles(df):
    return sum("ent_id" in keys for keys in get_shuffle_keys(df))


def test_broadcasts_only_tables_of_known_small_size(spark, small_dir, as_if_large):
    players_df = DataFolder(spark, small_dir)["players"]
    unknown_size_df = spark.createDataFrame([(1,)], "id bigint")

    def is_broadcast(df):
        return "BroadcastHashJoin" in get_executed_plan(spark.range(9).join(df, "id"))

    assert is_broadcast(broadcast_if_small(players_df))
    assert not is_broadcast(broadcast_if_small(players_df, limit_bytes=100))
    assert not is_broadcast(broadcast_if_small(unknown_size_df))


@pytest.mark.parametrize("on_all_keys", [True, False])
def test_group_aggregates_balance_partitions_under_skew(
    spark, as_if_large, on_all_keys
):
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", on_all_keys)
    skewed_df = spark.range(60_000).withColumn("key", F.greatest("id", F.lit(30_000)))
    result_df = with_group_aggregates(
        skewed_df, ["key"], [F.count("*").alias("size")], spread_by=["id"]
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert all(count < 6_500 and size == 30_001 for _, count, size in partition_stats)


def test_large_table_lookup_balances_partitions_under_skew(
    spark, as_if_large, no_broadcasts
):
    skewed_df = spark.range(60_000).withColumn("key", F.greatest("id", F.lit(30_000)))
    lookup_df = spark.range(50_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup(skewed_df, lookup_df, ["key"], spread_by=["id"], how="left")
    match_count = F.count_if(F.col("value") == -F.col("key"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), match_count)
        .collect()
    )
    assert all(count < 6_500 for _, count, _ in partition_stats)
    assert [sum(row[n] for row in partition_stats) for n in (1, 2)] == [60_000, 50_000]


@pytest.mark.parametrize("hot_key, matches", [(30_000, 55_000), (None, 25_000)])
def test_bulky_lookup_balances_partitions_under_skew(
    spark, as_if_large, hot_key, matches
):
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = spark.range(60_000, numPartitions=12).withColumn("key", join_key)
    lookup_df = spark.range(50_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup(
        skewed_df, lookup_df, ["key"], spread_by=["id"], how="left", bulky=True
    )
    match_count = F.count_if(F.col("value") == -F.col("key"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), match_count)
        .collect()
    )
    assert all(count < 6_500 for _, count, _ in partition_stats)
    assert [sum(row[n] for row in partition_stats) for n in (1, 2)] == [60_000, matches]


def test_common_squads_avoids_skewed_gameweek_joins(league, no_broadcasts, monkeypatch):
    plans = []
    monkeypatch.setattr(
        templates,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans.append(get_executed_plan(templates.common_squads(league)))
    join_keys = re.findall(r"Join\S* \[([^]]*)\]", "\n".join(plans))
    assert join_keys and all(
        "_salt" in key or "ent_id" in key for key in join_keys if "," in key
    )
    # The only join keyed on gameweek alone has one row per (gameweek, salt) on its larger side.
    (gw_join_plan,) = [plan for plan in plans if re.search(r"Join\S* \[gw#\d+\]", plan)]
    assert re.search(
        r"Join\S* \[gw#\d+\](.*\n){1,6}.*HashAggregate\(keys=\[gw#\d+, _salt",
        gw_join_plan,
    )


@pytest.mark.parametrize("report", [captains.chip_returns, leagues.memberships])
def test_json_bodies_are_parsed_once(spark, small_dir, report):
    assert (
        get_executed_plan(report(DataFolder(spark, small_dir))).count("from_json(") == 1
    )


@pytest.mark.parametrize(
    "report, most",
    [
        (picks.scores, 1),
        (picks.labelled_picks, 1),
        (selections.points_means, 1),
        (standings.weekly_totals, 2),
        (transfers.transfer_lists, 2),
    ],
)
def test_picks_are_scanned_once_with_bounded_shuffles(
    league, as_if_large, report, most
):
    result_df = report(league)
    assert 1 <= count_manager_shuffles(result_df) <= most
    assert not re.search(r"SortMergeJoin \[[^]]*el_id", get_executed_plan(result_df))


def test_gameweek_report_prunes_partitions_and_columns(league):
    plan = get_executed_plan(selections.pick_counts(league, gameweek=15))
    (scan,) = [
        line for line in plan.splitlines() if re.search(r"FileScan [^]]*mult#", line)
    ]
    assert re.search(r"PartitionFilters: \[[^]]*gw#\d+ = 15", scan)
    assert "GreaterThan(mult,0)" in scan
    assert "ReadSchema: struct<ent_id:bigint,el_id:bigint,mult:int>" in scan


def test_player_info_uses_shuffled_hash_join_within_size_limit(
    league, as_if_large, monkeypatch
):
    plan = get_executed_plan(picks.player_info(league))
    assert "ShuffledHashJoin [ent_id" in plan and "Sort" not in plan
    monkeypatch.setattr("squadbook.operators.joins.BROADCAST_LIMIT_BYTES", 1)
    assert "SortMergeJoin [ent_id" in get_executed_plan(picks.player_info(league))


def test_picks_shuffle_keeps_points_column_adjacent_to_player_id(league, as_if_large):
    plan = get_executed_plan(picks.player_info(league))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(ent_id.*\n(.*)", plan)
    (projection,) = [node for node in shuffle_inputs if "mult#" in node]
    assert re.search(r"Project \[gw#\d+, el_id#\d+L, points#", projection)
