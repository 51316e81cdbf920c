"""Tests for tie, null and gap handling, using synthetic rows and hand-calculated results."""

from decimal import Decimal

import pytest

from squadbook.audits import landed, stored
from squadbook.plans import leagues, ownership, picks, progress, selections, transfers
from tests.support import (
    timestamp_at,
    frame,
    make_league_body,
    collect_sorted_rows,
    make_squad_body,
)

PRICE = Decimal("7.0")

# Manager 9 and player 13 are not stored, player 12 has no attributes, and team 3 has no name.
SMALL_LEAGUE = {
    "managers": [(1, None, "Ann"), (2, "B;lues", "Bo")],
    "teams": [(1, "Ash"), (2, "Birch")],
    "positions": [(1, "Keeper")],
    "players": [(10, "Zed", 1, 1), (11, "Abe", 2, None), (12, "Out", 1, 1)],
    "player_attributes": [
        (gw, player_id, 99, 0, 0, PRICE, 0, opponent_id)
        for gw in (1, 2)
        for player_id, opponent_id in [(10, 2), (11, 3), (13, 1)]
    ],
    "picks": [
        (1, 1, 10, 3, 5),
        (1, 1, 11, None, 4),
        (1, 1, 12, 1, 1),
        (1, 2, 11, 1, -2),
        (1, 2, 13, 1, 1),
        (1, 9, 10, 1, 5),
        (2, 2, 10, 0, 6),
    ],
    "transfer_history": [(1, 1, None), (1, 2, 0), (3, 9, 4)],
    "fixtures": [(None, 3, 1), (None, 3, 1), (2, None, 3)],
}


@pytest.fixture
def tables(spark):
    return lambda **table_rows: {
        name: frame(spark, name, rows) for name, rows in table_rows.items()
    }


def make_tables_from_scores(scores):
    """Build picks and transfer_history rows from a (gameweek, manager) -> score mapping."""
    return {
        "picks": [(*squad_key, 10, 1, score) for squad_key, score in scores.items()],
        "transfer_history": [(*squad_key, 0) for squad_key in scores],
    }


def make_league_pages(members_by_league):
    return [
        (n, n, timestamp_at(0), make_league_body(zip(member_ids)))
        for n, member_ids in members_by_league.items()
    ]


def test_player_info_inner_joins_three_parent_tables_and_keeps_nulls(tables):
    assert set(collect_sorted_rows(picks.player_info(tables(**SMALL_LEAGUE)))) == {
        (1, 1, "Ann", None, 3, 5, PRICE, 2, "Zed", 1, 1),
        (1, 1, "Ann", None, None, 4, PRICE, 3, "Abe", 2, None),
        (2, 1, "Bo", "B;lues", 1, -2, PRICE, 3, "Abe", 2, None),
        (2, 2, "Bo", "B;lues", 0, 6, PRICE, 2, "Zed", 1, 1),
    }


def test_player_info_keeps_duplicates_and_drops_null_join_keys(tables, no_broadcasts):
    overrides = {
        "managers": [(1, None, "Ann"), (1, None, "Ann"), (None, "Reds", "Bo")],
        "picks": [(1, 1, 10, 2, 5), (1, 1, 10, 2, 5), (1, 1, 10, None, None)]
        + [(None, 1, 10, 1, 3), (1, None, 10, 1, 3), (1, 1, None, 1, 3)],
    }
    info_df = picks.player_info(tables(**SMALL_LEAGUE | overrides))
    actual = collect_sorted_rows(info_df.select("ent_id", "club", "mult", "points"))
    assert (
        sorted(actual, key=str) == [(1, None, 2, 5)] * 4 + [(1, None, None, None)] * 2
    )


def test_counts_and_means_sort_by_dimension_then_descending_value(tables):
    league = tables(**SMALL_LEAGUE)
    assert selections.pick_counts(league, gameweek=1, top=1).collect() == [
        ("web_name", "Abe", 1),
        ("element_type", "Keeper", 1),
        ("team", "Ash", 1),
        ("team", "Birch", 1),
        ("against", "Birch", 1),
    ]
    assert selections.pick_counts(league, gameweek=2).collect() == []
    assert selections.points_means(league).collect()[:3] == [
        ("web_name", "Zed", 15),
        ("web_name", "Abe", -2),
        ("element_type", "Keeper", 15),
    ]


def test_list_dimensions_keeps_nulls_and_duplicates(tables):
    rows = collect_sorted_rows(stored.list_dimensions(tables(**SMALL_LEAGUE)))
    assert len(rows) == 11 and rows[:2] == [
        ("managers", 1, "Ann"),
        ("managers", 2, "Bo"),
    ]
    assert rows[-3:] == [
        ("fixtures", 2, None),
        ("fixtures", None, "3"),
        ("fixtures", None, "3"),
    ]


def test_find_orphans_counts_duplicates_and_ignores_null_keys(tables):
    assert set(collect_sorted_rows(stored.find_orphans(tables(**SMALL_LEAGUE)))) == {
        ("picks.ent_id", 9, 1, 1, 1),
        ("picks.el_id", 13, 1, 1, 1),
        ("transfer_history.id", 9, 1, 3, 3),
        ("player_attributes.id", 13, 2, 1, 2),
        ("fixtures.team_h", 3, 2, None, None),
        ("fixtures.team_a", 3, 1, 2, 2),
    }


def test_irregular_squads_distinguishes_missing_cost_row_from_null_cost(tables):
    assert collect_sorted_rows(stored.irregular_squads(tables(**SMALL_LEAGUE))) == [
        (1, 1, "invalid_multiplier"),
        (1, 1, "unknown_cost"),
        (1, 2, "no_captain"),
        (1, 9, "no_captain"),
        (1, 9, "no_cost"),
        (2, 2, "no_captain"),
        (2, 2, "no_cost"),
        (3, 9, "no_picks"),
    ]


def test_find_duplicate_keys_deduplicates_responses_and_skips_nulls(tables):
    duplicate_response = (
        1,
        5,
        7,
        timestamp_at(0),
        make_squad_body([(10, 1), (10, 0), (None, 1), (None, 1)]),
    )
    inputs = tables(
        entry_feed=[
            duplicate_response,
            duplicate_response,
            (2, 5, 7, timestamp_at(1), make_squad_body([])),
            (3, 5, 7, timestamp_at(2), "{"),
        ],
        league_feed=make_league_pages({1: [7, 8, None], 2: [7, None]}) * 2,
        fixtures=[(4, 1, 2), (4, 3, 1), (None, 2, 2)],
    )
    assert collect_sorted_rows(landed.find_duplicate_keys(inputs)) == [
        ("managers", 7, 0, 2),
        ("picks", 1, 10, 2),
        ("player_attributes", 4, 1, 2),
        ("transfer_history", 5, 7, 2),
    ]


def test_strongest_leagues_ranks_ties_equally_and_excludes_small_leagues(tables):
    table_rows = make_tables_from_scores({(1, 1): 9, (1, 2): 9, (1, 3): 1, (1, 4): 17})
    inputs = tables(
        **table_rows,
        league_feed=make_league_pages({1: [1, 2, 3], 2: [3, 4], 3: [1, 3], 4: [4, 5]})
    )
    expected = [(1, 1, 18, 1, 0), (2, 4, 18, 1, 0), (3, 1, 10, 3, 8)]
    assert (
        collect_sorted_rows(leagues.strongest_leagues(inputs, counted_members=2))
        == expected
    )


def test_rank_history_forward_fills_total_for_missing_gameweek(tables):
    table_rows = make_tables_from_scores({(1, 1): 5, (1, 2): 3, (2, 2): 2, (2, 3): 4})
    history_df = leagues.league_rank_history(
        tables(**table_rows, league_feed=make_league_pages({7: [1, 2, 3]}))
    )
    assert sorted(history_df.collect()) == [
        (7, 1, 1, 5, 1, 0, None),
        (7, 1, 2, 3, 2, 2, None),
        (7, 2, 1, 5, 1, 0, 0),
        (7, 2, 2, 5, 1, 0, 1),
        (7, 2, 3, 4, 3, 1, None),
    ]


def test_late_joiner_scores_from_earliest_sign_up(tables):
    table_rows = make_tables_from_scores(
        {(1, 1): 50, (2, 1): 4, (1, 2): 1, (2, 2): 3, (1, 3): 9}
    )
    members = [(7, 1, 3), (7, 1, 2), (7, 2, None), (7, 2, 2), (7, 3, 2)]
    standings_df = leagues.standings_since_joining(
        tables(**table_rows, league_members=members)
    )
    assert collect_sorted_rows(standings_df) == [
        (7, 1, 2, 1, 4, 1, 0),
        (7, 2, 1, 2, 4, 1, 0),
    ]


def test_leader_gap_components_sum_to_total(tables):
    leader_picks = [(1, 1, 10, 3, 5), (1, 1, 11, 1, 4)]
    inputs = tables(
        picks=[*leader_picks, (1, 2, 10, 1, 5), (1, 2, 11, 0, 4), (2, 2, 12, 2, 1)],
        transfer_history=[(1, 1, 0), (1, 2, 4)],
        league_feed=make_league_pages({7: [1, 2, 3]}),
    )
    assert collect_sorted_rows(leagues.explain_leader_gap(inputs)) == [
        (7, 2, 1, 16, 1, 4, 1, 9, 4)
    ]


def test_leaders_ownership_includes_ties_at_cutoff(tables):
    table_rows = make_tables_from_scores({(1, 1): 9, (1, 2): 9, (1, 3): 1, (1, 4): 0})
    table_rows["picks"] += [
        (2, 1, 20, 1, 0),
        (2, 2, 21, 0, 0),
        (2, 3, 20, 1, 0),
        (2, 5, 20, 1, 0),
    ]
    ownership_df = ownership.leaders_ownership(
        tables(**table_rows), gameweek=2, top_percent=25
    )
    assert collect_sorted_rows(ownership_df) == [
        (20, 1, 2, 0.5, 1.0),
        (21, 1, 0, 0.5, 0.0),
    ]


def test_holding_spell_spans_blank_gameweek_and_missing_squad_but_ends_on_sale(tables):
    player_picks = [
        (1, 1, 10, 2, 3),
        (3, 1, 10, 0, 9),
        (5, 1, 10, 1, 1),
        (7, 1, 10, None, 4),
    ]
    inputs = tables(
        picks=[*player_picks, (2, 1, 11, 1, 0), (6, 1, 11, 1, 2)],
        player_attributes=[(gw, 10) for gw in (1, 3, 4, 5, 6, 7)],
    )
    expected = [(1, 10, 1, 5, 3, 2, 7), (1, 10, 7, 7, 1, 0, 0), (1, 11, 2, 6, 2, 2, 2)]
    assert collect_sorted_rows(ownership.holding_spells(inputs)) == expected


def test_form_skips_gaps_and_streak_resets_on_gap_or_average_score(tables):
    manager_scores = {(1, 1): 8, (2, 1): 4, (4, 1): 6, (5, 1): 2}
    form_df = progress.manager_form(
        tables(
            **make_tables_from_scores(
                manager_scores | {(gw, 2): 2 for gw in range(1, 6)}
            )
        )
    )
    expected = [
        (1, 1, 8, 8.0, 1),
        (2, 1, 4, 6.0, 2),
        (4, 1, 6, 6.0, 1),
        (5, 1, 2, 4.0, 0),
    ]
    assert collect_sorted_rows(form_df.filter("ent_id = 1")) == expected


def test_suggest_transfers_breaks_ties_by_lowest_player_ids(tables):
    # Player ID -> (position, price, forecast). 14 is too expensive; 15 plays another position.
    players = {10: (1, 7, 1), 11: (1, 7, 1), 12: (1, 6, 3), 13: (1, 7, 3)}
    players |= {14: (1, 8, 9), 15: (2, 1, 9)}
    inputs = tables(
        players=[
            (player_id, None, None, position)
            for player_id, (position, _, _) in players.items()
        ],
        player_attributes=[
            (1, player_id, 0, 0, 0, Decimal(price), forecast)
            for player_id, (_, price, forecast) in players.items()
        ],
        picks=[(1, 1, 10), (1, 1, 11), (1, 2, 11), (1, 2, 12), (1, 3, 13)],
    )
    expected = [(1, 10, 12, 2.0, 1), (2, 11, 13, 2.0, 0)]
    assert (
        collect_sorted_rows(transfers.suggest_transfers(inputs, gameweek=1)) == expected
    )


def test_only_transfers_between_consecutive_gameweeks_end_dormancy(tables):
    consecutive_picks = [
        (1, 1, 10, 1, 1),
        (2, 1, 11, 1, 1),
        (3, 1, 11, 2, 5),
        (4, 1, 11, 0, 7),
    ]
    picks_with_gap = [(1, 2, 10, 1, 1), (3, 2, 11, 1, 2), (4, 2, 11, 1, 3)]
    inputs = tables(
        picks=[*consecutive_picks, *picks_with_gap, (3, 3, 10, 1, 1), (4, 3, 10, 1, 1)],
        player_attributes=[
            (gw, player_id) for gw in range(1, 5) for player_id in (10, 11)
        ],
    )
    dormant_df = transfers.dormant_managers(inputs, min_idle_gameweeks=2)
    assert collect_sorted_rows(dormant_df) == [(1, 1, 2, 2, 10), (2, 1, 1, 2, 5)]
