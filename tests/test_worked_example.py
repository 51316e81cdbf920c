"""End-to-end tests from raw feeds to reports, with hand-calculated expected results."""

import pytest

from squadbook import DataFolder, Store
from squadbook.audits.landed import dropped_picks, missing_squads
from squadbook.jobs.gameweeks import build_league
from squadbook.plans.captains import captain_summary
from squadbook.plans.leagues import all_play_all
from squadbook.plans.selections import pick_counts, points_means
from squadbook.plans.standings import (
    gameweek_standings,
    sort_standings,
    season_standings,
)
from tests.five_managers import MATCHES, MEMBERS, build_feed_rows
from tests.support import assert_same_rows, collect_sorted_rows, write_data_dir

# (Multiplier-weighted points, pick count) for active picks, by dimension and label.
LABEL_TOTALS = {
    "web_name": {"Brook": (32, 3), "Cole": (44, 6), "Łoś": (8, 3), "Adams": (2, 1)},
    "element_type": {
        "Forward": (32, 3),
        "Midfielder": (53, 8),
        "Keeper": (2, 1),
        "Defender": (-1, 1),
    },
    "team": {"Cedar": (45, 5), "Birch": (40, 6), "Ash": (2, 1), "Dale": (-1, 1)},
    "against": {"Ash": (30, 3), "Birch": (32, 4), "Dale": (15, 2), "Cedar": (9, 4)},
}


def load_league(spark, base_dir, **overrides):
    feeds = DataFolder(
        spark, write_data_dir(base_dir / "feeds", build_feed_rows(**overrides))
    )
    store = Store(spark, str(base_dir / "store"), base=feeds)
    build_league(store, feeds)
    return store


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return load_league(spark, tmp_path_factory.mktemp("example"))


def test_picks_without_fixture_are_dropped(league):
    row_counts = [
        league[name].count()
        for name in ("player_attributes", "picks", "transfer_history")
    ]
    assert row_counts == [8, 16, 7]
    assert collect_sorted_rows(dropped_picks(league, [1, 2])) == [
        (2, 2, 13, 0, "no_fixture"),
        (2, 3, 10, 2, "no_fixture"),
        (2, 4, 10, 2, "no_fixture"),
        (2, 4, 13, 1, "no_fixture"),
    ]


def test_season_standings(league):
    assert sort_standings(season_standings(league, current_gameweek=2)).collect() == [
        ("Ann Lee", "Reds", 36, 0, 0, 4, 34, 6, 23.7),
        ("Bo Kay", "Blues", 23, 13, 13, 0, 18, 3, 17.7),
        ("Cy Orr", "Greens", 23, 0, 13, 0, 6, None, 13.6),
        ("Di Poe", "Golds", None, 0, None, 8, None, None, None),
    ]


def test_current_gameweek_changes_only_the_squad_value(league):
    leader = sort_standings(season_standings(league, current_gameweek=1)).first()
    assert (leader.total, leader.value) == (36, 22.0)


def test_gameweek_standings(league):
    assert sort_standings(gameweek_standings(league, 2)).collect() == [
        ("Ann Lee", "Reds", 2, 15, 0, 0, 4, 18, 4, 23.7),
        ("Bo Kay", "Blues", 2, 14, 1, 1, 0, 8, None, 17.7),
        ("Cy Orr", "Greens", 2, 7, 7, 8, 0, None, None, 13.6),
        ("Di Poe", "Golds", 2, None, 0, None, 8, None, None, None),
    ]


def test_captain_summary_skips_captains_without_fixture(league):
    assert_same_rows(
        captain_summary(league, 2).collect(),
        [("Ann Lee", "Cole", "triple", -4), ("Bo Kay", "Brook", None, 0)],
    )


def test_points_means_and_pick_counts(league):
    groups = [
        (dimension, label, points, pick_count)
        for dimension, totals_by_label in LABEL_TOTALS.items()
        for label, (points, pick_count) in totals_by_label.items()
    ]
    assert_same_rows(
        points_means(league).collect(), [(*g[:2], g[2] / g[3]) for g in groups]
    )
    assert_same_rows(pick_counts(league).collect(), [(*g[:2], g[3]) for g in groups])


def test_all_play_all(league):
    # The three managers score 21, 9 and 16 in gameweek 1, and 15, 14 and 7 in gameweek 2.
    records_df = all_play_all(league).select("ent_id", "wins", "draws", "losses")
    assert collect_sorted_rows(records_df) == [(1, 4, 0, 0), (2, 1, 0, 3), (3, 1, 0, 3)]


def test_missing_squads_reports_unfetched_members(league):
    assert collect_sorted_rows(missing_squads(league)) == [
        (1, 4, 0, None),
        (1, 5, 0, None),
        (2, 5, 0, None),
    ]


def test_double_gameweek_and_duplicate_manager_names_add_no_rows(spark, tmp_path):
    members = [(2, "Blues", "Ann", "Lee"), *MEMBERS]
    league = load_league(
        spark, tmp_path, matches=[*MATCHES, (1, 2, 3)], members=members
    )
    assert league["player_attributes"].count() == 8
    assert league["player_attributes"].filter("gw = 1 AND id = 12").first().against == 2
    assert_same_rows(
        captain_summary(league, 2).collect(),
        [("Ann Lee", "Cole", "triple", -4), ("Ann Lee", "Brook", None, 0)],
    )
