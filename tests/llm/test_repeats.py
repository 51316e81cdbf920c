"""Tests for suffix sorting and substring deduplication against brute-force references."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squadbook.llm import queries, repeats
from squadbook.llm.arrays import flatten_bytes
from squadbook.llm.excerpts import MinimiserFilter, SuffixSearch
from squadbook.llm.prefix_free import parse, suffix_order
from tests.llm.support import BLANK_TEXTS, read_column_by_id, corpus, generate_text
from tests.support import collect_sorted_rows


def brute_force_remove_repeats(texts, length=50):
    """Map each document ID to its size in bytes, removed ranges and retained bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset in (
            offset for offset, window in enumerate(windows) if window in seen
        ):
            duplicate_mask[offset : offset + length] = b"x" * length
        seen.update(windows)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return results


def generate_texts_with_repeats(rng, count):
    """Generate texts from slices of random and periodic passages, plus a line most texts share."""
    passages = [
        generate_text(rng, 40),
        generate_text(rng, 40),
        "ab" * 90,
        "\0" * 150,
        "😀é" * 40,
    ]
    shared_line = generate_text(rng, 12)

    def sample_slice():
        start = rng.randrange(100)
        return rng.choice(passages)[start : start + rng.choice([20, 49, 50, 51, 120])]

    return [
        f"{sample_slice()}{generate_text(rng, 2)}{shared_line * (n % 4 > 0)}{sample_slice()}"
        for n in range(count)
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab\0é", min_size=1, max_size=90), min_size=1, max_size=5))
def test_suffix_order_matches_naive_sort(texts):
    strings = [
        text.encode() for text in texts + [texts[0] * 3 + texts[-1], texts[0] * 3]
    ]
    data, bounds = flatten_bytes(pa.array(strings))
    suffixes = [string[offset:] for string in strings for offset in range(len(string))]
    order = suffix_order(data, bounds, np.arange(len(data)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary_and_parse():
    data, bounds = flatten_bytes(pa.array([generate_text(Random(1), 200)] * 50))
    parsed = parse(data, bounds)
    assert len(parsed.dictionary) + len(parsed.codes) < len(data) / 8


@pytest.mark.parametrize("step", [MinimiserFilter(50, 1), SuffixSearch(50, 1)])
def test_incremental_shard_compaction_preserves_results(step):
    batches = [
        pa.record_batch({"doc_id": [n], "start": [0], "bytes": [text.encode()]})
        for n, text in enumerate(generate_texts_with_repeats(Random(2), 120), 1)
        if len(text) >= 50
    ]
    shard_batches = list(step.parcels(batches[::-1]))

    def get_covered_offsets(limit):
        ranges = [
            row.values()
            for batch in step.answers(shard_batches, limit)
            for row in batch.to_pylist()
        ]
        return {
            (doc_id, offset)
            for doc_id, start, end in ranges
            for offset in range(start, end)
        }

    assert get_covered_offsets(limit=100) == get_covered_offsets(limit=10**9) != set()


def test_sample_corpus(spark, sample_dir):
    expected = brute_force_remove_repeats(
        read_column_by_id(sample_dir, "documents", "text")
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (doc_id, size, size - len(retained), len(ranges), sha256(retained).hexdigest())
        for doc_id, (size, ranges, retained) in expected.items()
    ]


@pytest.mark.parametrize("length", [50, 17])
def test_many_small_shards_with_skew_match_brute_force(spark, monkeypatch, length):
    original_fn, plans = repeats._planned, []
    monkeypatch.setattr(
        repeats, "_planned", lambda *args: plans.append(original_fn(*args)) or plans[-1]
    )
    rng = Random(3)
    texts = dict(
        zip(rng.sample(range(-300, 300), 200), generate_texts_with_repeats(rng, 200))
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        actual = repeats.remove_repeats(
            corpus(spark, texts.items()), length, 3_000
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {row[0]: row[1:] for row in actual} == brute_force_remove_repeats(
        texts, length
    )
    assert plans[0].crowded


def test_edge_cases_and_repeat_spanning_a_chunk_boundary(spark, no_broadcasts):
    long_text = Random(4).randbytes(550_000).hex()
    boundary_text = long_text[2**20 - 25 : 2**20 + 25]
    self_repeating_text = "only this document has these words, twice over. " * 3
    excerpts = [
        boundary_text,
        boundary_text[:25],
        boundary_text[25:],
        f"é{long_text[-60:]}é",
    ]
    texts = dict(enumerate([*BLANK_TEXTS, self_repeating_text, long_text, *excerpts]))
    rows = [
        *texts.items(),
        (3, self_repeating_text),
        (3, "a lesser text"),
        (None, boundary_text),
    ]
    actual = repeats.remove_repeats(corpus(spark, rows)).collect()
    expected = brute_force_remove_repeats(texts) | {
        None: (50, [], boundary_text.encode())
    }
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == len(
        expected
    )
    assert [doc_id for doc_id, result in expected.items() if result[1]] == [5, 8]


def test_empty_corpus(spark):
    assert repeats.remove_repeats(corpus(spark, [])).collect() == []
