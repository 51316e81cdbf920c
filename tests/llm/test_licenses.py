"""Tests for patience alignment and license scanning."""

from itertools import combinations
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from squadbook.llm import queries
from squadbook.llm.license_templates import MIT_GRANT, TEMPLATES, Template
from squadbook.llm.licenses import LicenseScanner, scan_licenses
from squadbook.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_id,
    read_column_by_id,
    corpus,
    generate_text,
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    increasing = [
        c for n in range(9) for c in combinations(values, n) if list(c) == sorted(c)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_align_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(text, text)) == len(text)


def test_repeated_tokens_are_aligned_between_anchors():
    pairs = align("x the cat y the dog".split(), "the cat the dog".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_each_template_matches_only_its_own_license():
    rng = Random(1)
    texts = [
        f"{generate_text(rng, 9)} {template.text} {generate_text(rng, 9)}"
        for template in TEMPLATES
    ]
    for template, notices in zip(
        TEMPLATES, LicenseScanner(TEMPLATES, 0.8).scan(pa.array(texts))
    ):
        assert [(n["license"], n["coverage"]) for n in notices] == [
            (template.license, 1.0)
        ]


def test_ties_resolve_to_the_first_template():
    tied_templates = [
        Template(name, "permissive", "free for all") for name in ("first", "second")
    ]
    ((notice,),) = LicenseScanner(tied_templates, 1.0).scan(pa.array(["Free for all!"]))
    assert notice["license"] == "first"


def test_detects_edited_repeated_and_embedded_notices_among_edge_cases(spark):
    statement = "under the MIT License."
    commented = (
        MIT_GRANT.upper().replace("\n", "\n * ").replace("SOFTWARE", "MATERIALS")
    )
    texts = [
        *BLANK_TEXTS,
        "under the table is a license",
        " ".join(reversed(MIT_GRANT.split())),
        commented,
        f"{statement} " * 3,
        f"😀 {generate_text(Random(2), 400_000)} - {statement} All rights reserved",
    ]
    rows = [*enumerate(texts), (None, statement), (None, statement)]
    actual = scan_licenses(corpus(spark, rows)).orderBy("doc_id").collect()
    assert actual[0] == actual[1] and actual[0].category == "permissive"
    assert all(row.notices == [] and row.category is None for row in actual[2:7])
    (edited,), repeated, (embedded, reserved) = (row.notices for row in actual[7:])
    assert edited.license == "MIT" and 0.9 < edited.coverage < 1
    assert [notice.start for notice in repeated] == [0, 23, 46]
    assert texts[-1][embedded.start : embedded.end] == statement
    assert reserved.end == len(texts[-1]) and actual[-1].category == "proprietary"
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_sample_corpus(spark, sample_dir):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    assert collect_by_id(queries.license_notices(spark, sample_dir), "licenses") == {
        doc_id: ",".join(name for name, phrase in phrases.items() if phrase in text)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
