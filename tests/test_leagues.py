"""League reports on synthetic data: physical plans, and results on hot keys and edge cases."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from squadbook import DataFolder, definitions
from squadbook.operators import ranking
from squadbook.plans import leagues
from squadbook.scratch import materialize
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_league_body,
    get_executed_plan,
    write_data_dir,
)

MANAGERS = range(1, 1_201)
SMALL_LEAGUES = {league: MANAGERS[league * 4 : league * 4 + 6] for league in range(300)}


def make_league_pages(members_by_league):
    return [
        (n, league, timestamp_at(0), make_league_body(zip(members)))
        for n, (league, members) in enumerate(members_by_league.items())
    ]


def write_season(data_dir, members_by_league):
    rng = Random(1)
    squad_keys = [(gw, manager) for gw in (1, 2, 3) for manager in MANAGERS]
    picks = [
        (*squad_key, player, rng.randrange(3), rng.randrange(-1, 4))
        for squad_key in squad_keys
        for player in rng.sample(range(8), 4)
    ]
    costs = [(*squad_key, rng.choice([0, 0, 4, None])) for squad_key in squad_keys]
    tables = {
        "picks": picks,
        "transfer_history": costs,
        "league_feed": make_league_pages(members_by_league),
    }
    return write_data_dir(data_dir, tables)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    new_session.conf.set("spark.sql.shuffle.partitions", "12")
    return new_session


@pytest.fixture(scope="module")
def even(session, tmp_path_factory):
    return DataFolder(
        session, write_season(tmp_path_factory.mktemp("even"), SMALL_LEAGUES)
    )


@pytest.fixture(scope="module")
def skewed(session, tmp_path_factory):
    """Return a dataset where one league has every manager and one manager is in every league."""
    members_by_league = {
        league: [7, *members] for league, members in SMALL_LEAGUES.items()
    } | {-1: MANAGERS}
    return DataFolder(
        session, write_season(tmp_path_factory.mktemp("skewed"), members_by_league)
    )


@pytest.fixture
def whole_plan(monkeypatch):
    """Return a function that combines the plans of a result and its materialized intermediates."""
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(leagues, "materialize", materialize_spy)
    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    return lambda result_df: "\n".join([*plans, get_executed_plan(result_df)])


def parse_shuffle_keys(plan):
    exchanges = re.findall(r"- Exchange hashpartitioning(.*)", plan)
    return [tuple(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_leader_gap_shuffles_seasons_only_by_manager_and_by_league(even, whole_plan):
    plan = whole_plan(leagues.explain_leader_gap(even))
    membership_shuffles = [("league_id", "ent_id"), ("ent_id",)]
    assert sorted(parse_shuffle_keys(plan)) == sorted(
        [*membership_shuffles, ("ent_id",), ("league_id",)]
    )
    assert "Broadcast" not in plan


def test_leader_gap_matches_sql_and_balances_partitions_under_skew(skewed):
    gaps_df = leagues.explain_leader_gap(skewed)
    assert_matches_sql(
        gaps_df.toArrow(), definitions.sql("explain_leader_gap"), skewed.path
    )
    assert largest_task_share(gaps_df) < 0.1


def test_small_league_scores_are_ranked_in_one_shuffle(even, whole_plan):
    plan = whole_plan(leagues.all_play_all(even))
    league_shuffles = [
        keys
        for keys in parse_shuffle_keys(plan)
        if "league_id" in keys and "ent_id" not in keys
    ]
    assert league_shuffles == [("league_id",)]
    assert "Broadcast" not in plan and "_salt" not in plan


def test_all_play_all_matches_sql_and_salts_keys_under_skew(skewed, whole_plan):
    records_df = leagues.all_play_all(skewed)
    assert_matches_sql(
        records_df.toArrow(), definitions.sql("all_play_all"), skewed.path
    )
    salted_keys = {("ent_id", "_salt"), ("league_id", "gw", "score", "_salt")}
    assert salted_keys <= set(parse_shuffle_keys(whole_plan(records_df)))
