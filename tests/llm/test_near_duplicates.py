"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from squadbook.llm import near_duplicates, queries
from squadbook.llm.links import lowest_linked
from squadbook.llm.minhash import MinHash
from squadbook.llm.near_duplicates import TileSize, near_duplicate_groups
from tests.llm.support import (
    BLANK_TEXTS,
    read_column_by_id,
    corpus,
    generate_text,
    shingles,
    words,
)
from tests.support import frame, collect_sorted_rows


def brute_force_clusters(texts, percent):
    lowercased = {n: (text or "").encode().lower() for n, text in texts.items()}
    shingle_sets = {
        n: shingles(re.findall(rb"[^\x20\x09-\x0D]+", text))
        for n, text in lowercased.items()
    }
    clusters = {n: {n} for n in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    )


def replace_random_tokens(rng, tokens, num_edits):
    edit_indices = set(rng.sample(range(len(tokens)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_indices else token
        for i, token in enumerate(tokens)
    )


def test_sample_corpus(spark, sample_dir):
    expected = brute_force_clusters(
        read_column_by_id(sample_dir, "documents", "text"), percent=85
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_edge_cases_and_pair_exactly_at_similarity_threshold(spark):
    tokens = [f"w{n}" for n in range(24)]
    long_text = generate_text(Random(1), 400_000)
    texts = [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        "A  b",
        "a\vB\n",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        long_text,
    ]
    texts += [
        long_text + " more",
        " ".join(tokens),
        " ".join(tokens[:20]),
        " ".join(tokens[5:]),
    ]
    texts = dict(enumerate(texts, -3))
    rows = [*texts.items(), (5, "a b c"), (5, "a"), (None, "a b")]
    expected = [*brute_force_clusters(texts, percent=80), (None, 1, None, True)]
    assert collect_sorted_rows(near_duplicate_groups(corpus(spark, rows))) == expected
    assert [row[0] for row in expected if not row[3]] == [4, 10, 12]


def test_large_buckets_split_across_tiles_lose_no_matches(spark):
    rng = Random(2)
    base_tokens = words(rng, 120)
    texts = [
        replace_random_tokens(rng, base_tokens, rng.choice([1, 1, 2, 2, 3]))
        for _ in range(150)
    ]
    texts = dict(enumerate(texts + texts[:1] * 80))
    clusters_df = near_duplicate_groups(
        corpus(spark, texts.items()), tile=TileSize(documents=20)
    )
    expected = brute_force_clusters(texts, percent=80)
    assert (
        collect_sorted_rows(clusters_df) == expected
        and 5 < sum(row[3] for row in expected) < 100
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of document-to-tile assignments in each comparison pass."""
    compare, counts = near_duplicates._compare, []
    monkeypatch.setattr(
        near_duplicates,
        "_compare",
        lambda df, *args: counts.append(df.count()) or compare(df, *args),
    )
    return counts


def test_large_bucket_of_duplicates_avoids_all_pairs_comparison(spark, seats):
    base_text = generate_text(Random(3), 200)
    docs_df = corpus(spark, [(n, f"{base_text} {n}") for n in range(600)])
    assert (
        near_duplicate_groups(docs_df, tile=TileSize(documents=20))
        .filter("kept")
        .count()
        == 1
    )
    assert sum(seats) <= 6 * 600


def test_large_bucket_sharing_only_boilerplate_avoids_all_pairs_comparison(
    spark, seats
):
    rng = Random(6)
    boilerplate = generate_text(rng, 140)
    pages = [f"{boilerplate} {generate_text(rng, 60)}" for _ in range(500)]
    variants = [f"{page} {n}" for page in pages[:2] for n in range(50)]
    texts = dict(
        enumerate(pages + variants + [f"{page} again" for page in pages[2:12]])
    )
    clusters_df = near_duplicate_groups(
        corpus(spark, texts.items()), tile=TileSize(documents=20)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, percent=80)
    assert clusters_df.filter("kept").count() == len(pages)
    assert sum(seats) <= 3 * len(texts)


def test_large_bucket_keeps_matches_exactly_at_similarity_threshold(
    spark, no_broadcasts
):
    prefix = " ".join(f"w{n}" for n in range(20))
    texts = {
        n: f"{prefix} a{n} b{n} c{n} d{n}" + f" e{n}" * (n % 2) for n in range(60)
    } | {60: prefix}
    actual = collect_sorted_rows(
        near_duplicate_groups(corpus(spark, texts.items()), tile=TileSize(documents=4))
    )
    assert actual == brute_force_clusters(texts, percent=80)
    assert [row[0] for row in actual if row[2] == 0] == list(range(0, 61, 2))


def test_empty_corpus(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


def test_connected_components_resolve_a_chain_without_broadcasts(spark, no_broadcasts):
    nodes = Random(4).sample(range(-50, 50), 12)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(71, 70)] * 2
    expected = sorted(
        [(node, min(nodes)) for node in nodes if node != min(nodes)] + [(71, 70)]
    )
    assert (
        collect_sorted_rows(
            lowest_linked(frame(spark, "node bigint, lower bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(5)
    estimates = []
    for _ in range(40):
        values = rng.integers(2**64, size=400 - shared, dtype=np.uint64)
        minima = minhash.minima(
            np.append(values[:200], values[-200:]), np.array([0, 200, 400])
        )
        signatures = minhash.signatures(minima)
        estimates.append(minhash.estimate(*signatures))
    assert signatures[0].nbytes == bits * 32
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.03)
