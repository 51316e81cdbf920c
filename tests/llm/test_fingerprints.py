"""Tests for closed syncmers, syncmer fingerprints and positional matching."""

from random import Random

import pytest
from pyspark.sql import functions as F

from squadbook.llm.fingerprints import (
    SyncmerScheme,
    find_aligned_passages,
    extract_anchors,
    fingerprint_documents,
)
from tests.llm.support import BLANK_TEXTS, corpus, generate_text, words
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("k, s", [(8, 2), (4, 1), (3, 2)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s):
    tokens = words(Random(1), 400) + ["same"] * 12
    padded = [""] * (k - 1) + tokens + [""] * (k - 1)
    smers = [(padded[i : i + s],) for i in range(len(padded) - s + 1)]
    smer_hashes = (
        frame(spark, "smer array<string>", smers).select(F.xxhash64("smer")).collect()
    )
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    expected = [
        i - k + 1
        for i, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]

    text_df = frame(spark, "text string", [(" ".join(tokens),)])
    (actual,) = text_df.select(
        extract_anchors(F.col("text"), SyncmerScheme(k, s))["position"]
    ).first()
    assert actual == expected
    assert max(b - a for a, b in zip(actual, actual[1:])) <= k - s


def test_similarity_reflects_overlap_and_handles_edge_cases(spark):
    rng = Random(2)
    text = generate_text(rng, 600)
    other_text = generate_text(rng, 600)
    long_text = generate_text(rng, 100_000)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(999)) for _ in range(900))
    pairs = [
        (text, text),
        (text, f"{text} {other_text}"),
        (text, other_text),
        (long_text, f"x {long_text}"),
    ]
    pairs += [(cjk_text, cjk_text[450:]), ("one", "two"), ("one", None)]
    pairs += [(blank, "") for blank in BLANK_TEXTS] + [(text, text)]
    docs = frame(
        spark, "doc_id int, text string, copy string", [(None, *pair) for pair in pairs]
    )
    rows = fingerprint_documents(
        docs.withColumn("fingerprint", F.lit(7)), ["copy"]
    ).collect()
    expected = [1, 0.5, 0, 1, 0.5, 0, 0, 1, 1, 1, 1]
    assert [row.near_copy for row in rows] == pytest.approx(expected, abs=0.06)
    assert rows[0].fingerprint == rows[0].copy_fingerprint == rows[-1].fingerprint
    assert rows[5].fingerprint and rows[7].fingerprint == "" and rows[3].near_copy < 1
    assert len(rows[0].fingerprint) < len(text) / 2
    assert fingerprint_documents(corpus(spark, [])).collect() == []


def test_aligns_reordered_passages(spark):
    rng = Random(3)
    passage_a = generate_text(rng, 100)
    passage_b = generate_text(rng, 60)
    reordered_pair = (
        1,
        f"{passage_a} {passage_b}",
        f"{generate_text(rng, 7)} {passage_b} {passage_a}",
    )
    rows = [reordered_pair, reordered_pair, (2, passage_a, None)]
    pairs = frame(spark, "pair_id int, text string, other_text string", rows)
    (_, offset_b, *span_b), (_, offset_a, *span_a) = collect_sorted_rows(
        find_aligned_passages(pairs).drop("n_anchors")
    )
    assert (offset_b, offset_a) == (-93, 67)
    assert span_a == pytest.approx([0, 99], abs=6) and span_b == pytest.approx(
        [100, 159], abs=6
    )
