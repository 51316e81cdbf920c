"""Compare the generic operators with brute-force results on inputs with hot keys, ties and nulls."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from squadbook.operators.components import with_components
from squadbook.operators.itemsets import frequent_sets, pair_counts, weighted_baskets
from squadbook.operators.joins import lookup
from squadbook.operators.pagerank import pagerank
from squadbook.operators.ranking import with_ranks
from squadbook.operators.similarity import (
    CLASS_BITS,
    find_similar_sets,
    initial_candidate_pairs,
    remaining_candidate_pairs,
    build_signature_postings,
)
from squadbook.operators.versions import version_history
from tests.brute_force import jaccard, reference_pagerank
from tests.support import assert_same_rows, timestamp_at, frame, collect_sorted_rows


def test_ranks_and_gaps_match_brute_force(spark):
    rng = Random(1)
    rows = [
        (rng.choice("aaaab"), n, rng.choice([None, -5, 0, 3, 3, 3, 40]))
        for n in range(200)
    ]
    rows += [("alone", 1, 9), ("unscored", 1, None)]
    expected = []
    for group, member, score in rows:
        if score is None:
            expected.append((group, member, None, None, None, None, 0, None))
            continue
        standings = sorted((-s, m) for g, m, s in rows if g == group and s is not None)
        scores = [-negated for negated, _ in standings]
        score_above = scores[max(standings.index((-score, member)) - 1, 0)]
        gap_below = next((score - other for other in scores if other < score), None)
        counts = (scores.index(score) + 1, scores.count(score) - 1, len(scores))
        expected.append(
            (group, member, *counts, scores[0] - score, score_above - score, gap_below)
        )

    ranked_df = with_ranks(
        frame(spark, "g string, m int, s int", rows), "s", ["m"], within=["g"]
    )
    rank_columns = ["place", "tied", "entrants", "leader", "next", "cushion"]
    assert_same_rows(ranked_df.select("g", "m", *rank_columns).collect(), expected)


@pytest.mark.parametrize("hot_group", ["a", None])
def test_small_group_ranking_matches_default_strategy(spark, hot_group):
    rng = Random(9)
    groups = [hot_group] * 10 + [None, *"abcdefghijklmnopqrst"]
    rows = [
        (
            rng.choice(groups),
            rng.choice([1, 1, 2, None]),
            n,
            rng.choice([None, -5, 0, 3, 3, 40]),
        )
        for n in range(600)
    ]
    rows += [("alone", 1, 1, 9), ("unscored", 1, 1, None)]
    scores_df = frame(spark, "g string, week int, m int, s int", rows)
    expected_df = with_ranks(scores_df, "s", ["m"], within=["g", "week"])
    ranked_df = with_ranks(
        scores_df, "s", ["m"], within=["g", "week"], mostly_small=True
    )
    assert ranked_df.dtypes == expected_df.select(ranked_df.columns).dtypes
    assert collect_sorted_rows(
        ranked_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_version_history_merges_versions_across_hour_boundaries(spark):
    rng = Random(2)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            25 * rng.randrange(60),
            n,
            rng.choice(["a"] * 5 + [None]),
        )
        for n in range(400)
    ]
    expected = []
    for key, observations in groupby(sorted(rows), key=lambda row: row[0]):
        starts = [next(run) for _, run in groupby(observations, key=lambda row: row[3])]
        times = [int(timestamp_at(start[1]).timestamp()) for start in starts] + [None]
        expected += [
            (key, n + 1, s[3], times[n], times[n + 1]) for n, s in enumerate(starts)
        ]

    timestamped = [
        (key, timestamp_at(minutes), n, value) for key, minutes, n, value in rows
    ]
    observations = frame(
        spark,
        "key int, seen timestamp, n int, value string",
        timestamped + timestamped[:50],
    )
    history_df = version_history(
        observations, "key", ["value"], time="seen", tiebreak=["n"]
    )
    epoch_columns = {name: F.unix_seconds(name) for name in ("valid_from", "valid_to")}
    assert_same_rows(history_df.withColumns(epoch_columns).collect(), expected)


def test_connected_components_on_long_chain_and_hub(spark):
    groups = Random(3).sample(range(-500, 500), 600)
    chain = [
        (member, groups[member + step]) for member in range(599) for step in (0, 1)
    ]
    hub = [(2**40, group) for group in range(1000, 1300)] + [
        (m, 1000) for m in range(700, 1000)
    ]
    # Member 1000 has the same ID as the hub's first group but is not connected to it.
    expected = [chain, hub, [(1000, 2000)]]
    memberships_df = frame(
        spark, "member bigint, grp bigint", [row for edges in expected for row in edges]
    )
    grouped = with_components(memberships_df, "member", "grp").groupBy("component")
    components_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("member", "grp"))).alias("rows")
    )
    assert sorted(row.rows for row in components_df.collect()) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("iterations", [1, 12])
def test_pagerank_with_sources_sinks_and_cycles(spark, iterations):
    edges = {
        (0, 1): 3.0,
        (0, 2): 0.5,
        (1, 2): 1.0,
        (2, 1): 2.0,
        (2, -7): 1.0,
        (2**40, 9): 0.25,
    }
    rows = [(*edge, weight) for edge, weight in edges.items()]
    ranks_df = pagerank(
        frame(spark, "source bigint, target bigint, weight double", rows), iterations
    )
    assert_same_rows(ranks_df.collect(), reference_pagerank(edges, iterations).items())


def test_pair_counts_and_frequent_itemsets_match_brute_force(spark):
    rng = Random(4)
    random_baskets = [
        sorted(rng.sample(range(-2, 12), rng.randint(1, 7))) for _ in range(150)
    ]
    rows = random_baskets + [[1, 3, 5, 7, 9, 2**40]] * 80
    support_counts = Counter(
        s for row in rows for n in range(2, 8) for s in combinations(row, n)
    )
    baskets_df = weighted_baskets(
        frame(spark, "items array<bigint>", zip(rows)), "items"
    )
    expected_pairs = sorted(
        (*itemset, n) for itemset, n in support_counts.items() if len(itemset) == 2
    )
    assert collect_sorted_rows(pair_counts(baskets_df)) == expected_pairs
    expected_itemsets = sorted(
        (list(itemset), n) for itemset, n in support_counts.items() if n >= 4
    )
    assert (
        collect_sorted_rows(frequent_sets(baskets_df, min_baskets=4))
        == expected_itemsets
    )


def test_similar_sets_with_duplicates_and_many_near_misses(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("squadbook.operators.similarity._SETS_PER_SLICE", 5)
    rng = Random(5)

    def perturb(tokens, num_changes):
        return rng.sample(tokens, len(tokens) - num_changes) + generate_tokens(
            num_changes
        )

    def generate_tokens(size):
        return [rng.getrandbits(64) - 2**63 for _ in range(size)]

    template = generate_tokens(60)
    small_set = generate_tokens(5)
    variants = [perturb(template, 9) for _ in range(120)]
    sets = (
        [template] * 100 + variants + [perturb(tokens, 6) for tokens in variants[60:]]
    )
    sets += [small_set, small_set[:4], generate_tokens(1), generate_tokens(60)]
    # Add pairs at and just below the threshold, with both fewer and more tokens than classes.
    for size, subset_size in [
        (40, 32),
        (35, 28),
        (35, 27),
        (75, 60),
        (75, 59),
        (155, 124),
    ]:
        superset = generate_tokens(size)
        sets += [superset, superset[:subset_size]]
    sets_df = frame(
        spark, "id bigint, tokens array<bigint>", enumerate(map(sorted, sets))
    )
    matches = find_similar_sets(sets_df, threshold=0.8).collect()

    for left, right, similarity in matches:
        assert left != right and similarity == jaccard(sets[left], sets[right]) >= 0.8
    pairs = combinations(range(len(sets)), 2)
    expected_ids = {
        n for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8 for n in (a, b)
    }
    assert sorted(row.id for row in matches) == sorted(expected_ids)


@pytest.mark.parametrize("own", [2, 1], ids=["near_misses", "matches"])
def test_candidate_pairs_grow_linearly_with_shared_template(spark, own):
    def count_candidate_pairs(num_managers):
        """Count candidates when squads differ only by one or two rarely picked players a week."""
        rng = Random(6)
        player_pool = range(10, num_managers // 2)

        def generate_season():
            squads = (
                [*range(own, 10), *rng.sample(player_pool, own)] for _ in range(16)
            )
            return [
                p << CLASS_BITS | gw for gw, squad in enumerate(squads) for p in squad
            ]

        seasons = [(manager, generate_season()) for manager in range(num_managers)]
        postings_df = build_signature_postings(
            frame(spark, "id bigint, tokens array<bigint>", seasons), 0.8
        )
        initial_pairs_df = initial_candidate_pairs(postings_df).filter("id != other_id")
        # With one non-template player per squad all managers match; with two, none do.
        matched_ids_df = initial_pairs_df.filter(F.lit(own == 1)).select("id")
        return (
            initial_pairs_df.count()
            + remaining_candidate_pairs(postings_df, matched_ids_df).count()
        )

    small_count = count_candidate_pairs(500)
    large_count = count_candidate_pairs(2_000)
    assert large_count < 5 * small_count and large_count < 100 * 2_000


def test_most_near_misses_with_few_classes_are_pruned_before_full_comparison(
    spark, monkeypatch
):
    rng, comparison_counts = Random(7), []

    def generate_season():
        squads = ([*range(8), *rng.sample(range(8, 40), 2)] for _ in range(16))
        return sorted(
            p << CLASS_BITS | gw for gw, squad in enumerate(squads) for p in squad
        )

    def lookup_spy(df, table, keys, **options):
        if keys == ["low"]:
            comparison_counts.append(df.count())
        return lookup(df, table, keys, **options)

    monkeypatch.setattr("squadbook.operators.similarity.lookup", lookup_spy)
    seasons = [generate_season() for _ in range(300)]
    sets_df = frame(
        spark, "id bigint, tokens array<bigint>", enumerate([*seasons, seasons[0][32:]])
    )
    assert collect_sorted_rows(find_similar_sets(sets_df, 0.8)) == [
        (0, 300, 0.8),
        (300, 0, 0.8),
    ]
    assert 0 < sum(comparison_counts) < len(seasons)


def test_similar_sets_are_independent_of_slice_size(spark, monkeypatch):
    rng = Random(8)
    sets = [
        sorted(rng.sample(range(0, 640, 32), rng.randint(10, 13))) for _ in range(120)
    ]
    sets_df = frame(spark, "id bigint, tokens array<bigint>", enumerate(sets))
    baseline = collect_sorted_rows(find_similar_sets(sets_df, 0.8))
    pairs = combinations(range(len(sets)), 2)
    expected_ids = {
        n for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8 for n in (a, b)
    }
    assert expected_ids and [row[0] for row in baseline] == sorted(expected_ids)
    monkeypatch.setattr("squadbook.operators.similarity._SETS_PER_SLICE", 3)
    assert collect_sorted_rows(find_similar_sets(sets_df, 0.8)) == baseline
