"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from squadbook.llm import pii, queries
from squadbook.llm.label_model import (
    LabelPriors,
    estimate_reliabilities,
    fit_classifier,
)
from tests.llm.support import BLANK_TEXTS, collect_by_id, read_column_by_id, corpus
from tests.support import collect_sorted_rows


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(span)[::-1])
    )
    return (
        14 <= len(extract_digits(span)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def untrained(spark):
    return pii.fit_span_model(corpus(spark, []))


def test_base_spans_match_reference_rules(spark, untrained):
    rng = Random(1)
    parts = [*"a_@.. -+()😀\n07", "255", "256", "0001.", "1.2.", "b@c.d"]
    parts += ["+1 202 555 01", "4" + "1" * 15]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
    texts += [*BLANK_TEXTS, "a@b.c_d@e.f", "1 " * 50_000, "é a@b.co " * 5_000]
    spans_by_id = collect_by_id(
        pii.find_personal_data(corpus(spark, enumerate(texts)), untrained), "spans"
    )
    actual = {
        doc_id: [span[:3] for span in spans if span.base]
        for doc_id, spans in spans_by_id.items()
    }
    assert actual == dict(enumerate(map(base_spans, texts)))
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_labeling_functions_add_spans_without_false_positives(spark):
    redactions = {
        "Yesterday Maria Quillfeather wrote.": "Yesterday [PERSON] wrote.",
        "Dear Orsolya Vantongeren, hello": "Dear [PERSON], hello",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
        "call (202) 555-0147 or +1 (202) 555-0147": "call [LOCAL_PHONE] or [PHONE]",
        "born 1990-02-03, SSN 219-09-9999": "born [BIRTH_DATE], SSN [NATIONAL_ID]",
        "lives at 12 Nowhere Lane": "lives at [ADDRESS]",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "ann [at] example [dot] org": "[SPELLED_EMAIL]",
        "\ufeff😀 x@1.2.3.4\ufeff 4111 1111 1111 1111": "\ufeff😀 [EMAIL]\ufeff [CARD]",
    }
    non_pii_texts = [
        *BLANK_TEXTS,
        "the General Public License of 2020-01-01 at Thomas Edison University",
        "order 4111111111111112, version 1.2.3.400, commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "x" * 1_000_000 + "@ 7",
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    docs_df = corpus(spark, [*enumerate(expected), *[(None, "a@b.co")] * 2])
    redacted_df = pii.redact(docs_df, pii.fit_span_model(docs_df))
    assert redacted_df.columns == docs_df.columns
    texts = collect_sorted_rows(redacted_df.select("doc_id", "text"))
    assert dict(texts) == dict(enumerate(expected.values())) | {None: "[EMAIL]"}
    assert len(texts) == len(expected) + 2


def test_sample_corpus_counts_and_digests(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = [":".join(map(str, span)) for span in base_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in spans.split(",") if s and not s.startswith("secret")
        ] == expected


def test_reliabilities_are_recovered_without_ground_truth():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.95, 0.8, 0.6])
    labels = np.where(rng.random((40_000, 1)) < 0.2, 1, -1)
    votes = labels * np.where(rng.random((40_000, 3)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.6
    features, counts = np.unique(
        np.hstack([votes, labels > 0]), axis=0, return_counts=True
    )
    known_mask = np.zeros(len(counts), bool)
    reliabilities, probabilities = estimate_reliabilities(
        features[:, :3], known_mask, counts, LabelPriors()
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    assert (
        fit_classifier(features, probabilities, counts, reliabilities, LabelPriors())[
            1:4
        ].argmax()
        == 0
    )
