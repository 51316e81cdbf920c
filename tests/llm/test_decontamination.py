"""Tests comparing the containment search with a brute-force scan of all document-item pairs."""

from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from squadbook.llm import queries
from squadbook.llm.decontamination import (
    ContainmentRule,
    decontaminate,
    find_contamination,
    signature,
)
from tests.llm.support import (
    BLANK_TEXTS,
    read_column_by_id,
    corpus,
    generate_text,
    shingles,
)
from tests.support import frame, collect_sorted_rows


def brute_force_overlaps(docs, items):
    def build_shingle_sets(rows):
        tokenise = regex.compile(r"[\p{L}\p{N}\p{M}]+").findall
        return [
            (key, shingles(tokenise((text or "").lower()))) for key, text in set(rows)
        ]

    item_shingle_sets = build_shingle_sets(items)
    return {
        (
            doc_id,
            item_id,
            num_shared,
            len(item_shingles),
            num_shared / len(item_shingles),
        )
        for doc_id, doc_shingles in build_shingle_sets(docs)
        for item_id, item_shingles in item_shingle_sets
        if (num_shared := len(item_shingles & doc_shingles))
        and 5 * num_shared >= 4 * len(item_shingles)
    }


def benchmark(spark, rows):
    return frame(spark, "item_id bigint, text string", rows)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs, items = (
        read_column_by_id(sample_dir, t, "text").items()
        for t in ("documents", "benchmark")
    )
    actual = collect_sorted_rows(queries.benchmark_leaks(spark, sample_dir))
    assert actual and actual == sorted(brute_force_overlaps(docs, items))


def test_handles_edge_cases_exact_threshold_and_short_item_in_long_document(
    spark, no_broadcasts
):
    rng = Random(1)
    tokens = [f"wörd{n}" for n in range(24)]
    item_text = " ".join(tokens)
    items = [
        (1, item_text),
        (1, item_text),
        (None, generate_text(rng, 90)),
        (2, "two words"),
        (3, None),
        (4, "?!"),
    ]
    long_text = f"{generate_text(rng, 200_000)} {item_text.upper()}"
    texts = [*BLANK_TEXTS, "Two, WORDS.", "just two words", long_text]
    texts += [
        "\n".join(tokens[:20]),
        " ".join(tokens[:19]),
        f"{items[2][1]}; {item_text}",
    ]
    rows = [
        *enumerate(texts),
        (6, texts[6]),
        (7, " ".join(tokens[10:])),
        (None, item_text),
    ]
    docs = corpus(spark, rows)
    actual = collect_sorted_rows(find_contamination(docs, benchmark(spark, items)))
    assert set(actual) == brute_force_overlaps(rows, items) and len(actual) == 6
    assert (6, 1, 16, 20, 0.8) in actual
    clean_docs = decontaminate(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs.select("doc_id")) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (7,),
        (7,),
    ]


def test_compact_signatures_detect_long_items(spark):
    rng = Random(2)
    items = [(n, generate_text(rng, 104)) for n in range(30)]
    rows = [
        (n, f"{generate_text(rng, 3 ** (n % 9))} {text.split(' ', n)[-1]}")
        for n, text in items
    ]
    docs = corpus(spark, rows)
    actual = set(collect_sorted_rows(find_contamination(docs, benchmark(spark, items))))
    assert actual == brute_force_overlaps(rows, items) and len(actual) == 21
    total_signature_size = docs.agg(
        F.sum(F.size(signature(F.col("text"), 5, ContainmentRule().spare_bits(80))))
    )
    # With two to four shingles per hash bucket, the signature retains 24% to 44% of them.
    assert (
        0.24
        < total_signature_size.first()[0] / sum(len(text.split()) for _, text in rows)
        < 0.44
    )


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_input_returns_no_matches(spark, docs, items):
    assert (
        find_contamination(corpus(spark, docs), benchmark(spark, items)).collect() == []
    )
