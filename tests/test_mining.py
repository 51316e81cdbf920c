"""Compare approximate and graph algorithms with exact reference results."""

from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from squadbook.mining import queries, sketches
from tests.brute_force import jaccard, reference_pagerank
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_owners_is_within_tolerance(spark, data_dir):
    owners, exact_counts = defaultdict(set), {}
    for gw, manager, player in sorted(
        fetch_sql_rows("SELECT gw, ent_id, el_id FROM picks", data_dir)
    ):
        owners[player].add(manager)
        exact_counts[gw, player] = len(owners[player])
    estimates = queries.approx_distinct_owners(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for gw, player, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[gw, player], rel=0.03)


def test_owner_sketches_update_incrementally(spark, store):
    for gameweek, owner_id_range in {1: (0, 60_000), 2: (30_000, 100_000)}.items():
        columns = [
            f"{gameweek} AS gw",
            "id AS ent_id",
            "7 AS el_id",
            "1 AS mult",
            "0 AS points",
        ]
        store.replace("picks", spark.range(*owner_id_range).selectExpr(*columns))
        sketches.save_owner_sketches(store, [gameweek])
    estimates = [
        estimate
        for _, _, estimate in collect_sorted_rows(sketches.owners_so_far(store))
    ]
    assert estimates == pytest.approx([60_000, 100_000], rel=0.03)
    assert all(len(row.sketch) < 17_000 for row in store["owner_sketches"].collect())


def test_percentile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    scores_by_gw = defaultdict(list)
    season_totals = Counter()
    for gw, manager, score, _ in fetch_sql_rows("weekly_scores", data_dir):
        scores_by_gw[gw].append(score)
        season_totals[manager] += score
    scores_by_gw[None] = list(season_totals.values())
    percentiles = queries.approx_score_percentiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in percentiles) == Counter(
        product(scores_by_gw, sketches.TIERS)
    )
    for gw, percent, num_managers, cutoff in percentiles:
        values = scores_by_gw[gw]
        assert num_managers == len(values) and cutoff in values
        assert (
            100 * sum(value < cutoff for value in values) / num_managers
            <= percent + 0.5
        )
        assert (
            100 * sum(value <= cutoff for value in values) / num_managers
            >= percent - 0.5
        )


def test_similar_managers_matches_brute_force(spark, data_dir):
    season_picks = defaultdict(set)
    for gw, manager, player in fetch_sql_rows(
        "SELECT gw, ent_id, el_id FROM picks", data_dir
    ):
        season_picks[manager].add((gw, player))
    expected_ids = {
        manager
        for left, right in combinations(season_picks, 2)
        if 9 * len(season_picks[left] & season_picks[right])
        >= 4 * (len(season_picks[left]) + len(season_picks[right]))
        for manager in (left, right)
    }
    matches = queries.similar_managers(spark, data_dir).collect()
    for left, right, similarity in matches:
        assert (
            left != right
            and similarity == jaccard(season_picks[left], season_picks[right]) >= 0.8
        )
    assert expected_ids and sorted(row.ent_id for row in matches) == sorted(
        expected_ids
    )


def test_transfer_pull_matches_reference_pagerank(spark, data_dir):
    transfers = defaultdict(lambda: defaultdict(list))
    for gw, manager, player, move in fetch_sql_rows("squad_moves", data_dir):
        transfers[gw, manager][move].append(player)
    weights = Counter()
    for moves in transfers.values():
        for edge in product(moves["sold"], moves["bought"]):
            weights[edge] += 1 / len(moves["bought"])
    ranks = queries.transfer_pull(spark, data_dir).collect()
    assert_same_rows(ranks, reference_pagerank(weights, iterations=20).items())
    assert sum(row.pull for row in ranks) == pytest.approx(1)
