"""Tests for the quality and toxicity classifiers. All insults and low-quality text are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from squadbook.llm import bigru, quality, queries, toxicity
from squadbook.llm.corpus import SampleLimits, sample_labelled_texts
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_id,
    read_column_by_id,
    corpus,
    generate_text,
    words,
)
from tests.support import frame, collect_sorted_rows

INSULTS = ["zorblax", "zorblaxes", "quuxwit", "quuxwitted"]


def labels(spark, rows):
    return frame(spark, "doc_id bigint, label int", rows)


def logistic_loss(logits, targets):
    return np.mean(np.logaddexp(0, logits) - targets * logits)


def assert_gradients(logits_fn, targets, weights, gradients):
    """Check each gradient against central finite differences along a random direction."""
    for name, gradient in gradients.items():
        direction = np.random.default_rng(0).normal(size=gradient.shape)
        perturbed_weights = (
            weights | {name: weights[name] + step * direction} for step in (1e-6, -1e-6)
        )
        loss_plus, loss_minus = (
            logistic_loss(logits_fn(w), targets) for w in perturbed_weights
        )
        assert (gradient * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4
        )


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradients():
    batch = pa.record_batch(
        {"text": ["a B c a", "", "!! 7 x"], "metadata": [[3], [4], [3]]}
    )
    features = quality.featurise(batch)
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=w.shape) for name, w in quality.zero_weights(3).items()
    }
    for row, logit in enumerate(quality.logits(weights, features)):
        row_features = features.take(np.array([row]))
        vectors = (weights["factors"][:, row_features.indices] * row_features.values).T
        interaction_term = sum(left @ right for left, right in combinations(vectors, 2))
        linear_term = (
            weights["bias"][0]
            + weights["linear"][row_features.indices] @ row_features.values
        )
        assert logit == pytest.approx(linear_term + interaction_term)

    targets = np.array([1.0, 0.0, 0.5])
    gradients = quality.gradients(weights, features, targets)
    assert_gradients(lambda w: quality.logits(w, features), targets, weights, gradients)


def test_toxicity_gradients_match_finite_differences_including_embeddings():
    rng, np_rng = Random(1), np.random.default_rng(1)
    texts = [
        f"{generate_text(rng, 3 * n)} {rng.choice(INSULTS) * (n % 2)}"
        for n in range(1, 25)
    ]
    sample = pa.table({"text": texts, "label": [float(n % 2) for n in range(1, 25)]})
    model = toxicity.train(sample, searches=0, steps=0)
    weights = {
        name: np_rng.normal(0, 0.5, value.shape)
        for name, value in model.weights.items()
    }
    windows = toxicity.Windows.of(
        toxicity.extract_normalised_words(pa.array(texts)), model
    )
    targets = sample["label"].to_numpy()[windows.text_of]
    gradients = toxicity.gradients(
        windows, weights, np.arange(len(targets)), targets, noise=0
    )
    assert gradients.keys() == weights.keys()
    assert_gradients(lambda w: toxicity.logits(windows, w), targets, weights, gradients)


def test_bigru_is_order_sensitive_and_ignores_padding():
    rng = np.random.default_rng(2)
    weights = bigru.initialise_weights(3, 4, rng)
    inputs = rng.normal(size=(9, 3, 1))
    mask = np.arange(9)[:, None] < 5
    padded_output = bigru.forward(weights, inputs, mask)[0]
    assert padded_output == pytest.approx(
        bigru.forward(weights, inputs[:5], mask[:5])[0]
    )
    assert padded_output != pytest.approx(
        bigru.forward(weights, inputs[4::-1], mask[:5])[0]
    )


def test_quality_classifier_handles_edge_cases(spark):
    rng = Random(3)

    def generate_spam(num_words):
        return " ".join(f"{word.upper()}!!" for word in words(rng, num_words))

    train_rows = [
        (n, generate_text(rng, 80) if n % 3 else generate_spam(80)) for n in range(60)
    ]
    train_labels = labels(
        spark, [(n, int(n % 3 > 0)) for n in range(60)] + [(0, None), (None, 1), (1, 7)]
    )
    model = quality.fit_quality(
        corpus(spark, train_rows), train_labels, metadata=["label"], steps=100
    )
    clean_text = generate_text(rng, 50)
    rows = [
        (0, clean_text),
        (0, clean_text),
        (None, clean_text),
        (1, clean_text + " " + generate_spam(400_000)),
    ]
    docs = corpus(spark, rows + list(enumerate(BLANK_TEXTS, 2)))
    scored_rows = collect_sorted_rows(quality.score_quality(docs, model))
    scores = dict(scored_rows)
    assert len(scored_rows) == 7 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[None] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3]
    )
    filtered_docs = quality.filter_by_quality(
        docs.filter("doc_id < 2"), model, threshold=scores[0]
    )
    assert filtered_docs.columns == docs.columns and collect_sorted_rows(
        filtered_docs.select("doc_id")
    ) == [(0,), (0,)]


def test_detects_toxicity_in_long_texts_and_unseen_word_forms(spark):
    rng = Random(4)

    def generate_toxic_text():
        return " ".join(
            f"{generate_text(rng, rng.randrange(60))} {rng.choice(INSULTS)}"
            for _ in "ab"
        )

    train_rows = [
        (n, generate_text(rng, 70) if n % 4 else generate_toxic_text())
        for n in range(240)
    ] + [(-1, None)]
    train_labels = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(240)] + [(-1, 1), (1, None)]
    )
    model = toxicity.fit_toxicity(corpus(spark, train_rows), train_labels)
    long_text = generate_text(rng, 400_000)
    clean_texts = dict(enumerate([*BLANK_TEXTS, long_text]))
    toxic_texts = dict(
        enumerate(
            [f"{long_text} Zorblax!", "quuxwit", f"{generate_text(rng, 9)} zorblaxed"],
            10,
        )
    )
    rows = [
        *clean_texts.items(),
        *toxic_texts.items(),
        (11, "quuxwit"),
        (None, "quuxwit"),
    ]
    scored_rows = collect_sorted_rows(
        toxicity.score_toxicity(corpus(spark, rows), model)
    )
    assert {row[0] for row in scored_rows if row[1] >= 0.3} == {
        *toxic_texts,
        None,
    } and len(scored_rows) == 9
    results_by_id = {row[0]: row[1:] for row in scored_rows}
    assert results_by_id[0] == results_by_id[1] == results_by_id[2] == (0.0, 0, None)
    assert results_by_id[10][1:] == (14_286, 14_285)


def test_single_insult_prediction_follows_training_labels():
    rng = Random(5)

    def make_text(num_insults):
        parts = [
            f"{generate_text(rng, 60)} {rng.choice(INSULTS) * (n < num_insults)}"
            for n in range(4)
        ]
        return " ".join(parts)

    def train_and_score(single_insult_label):
        insult_counts = [(0, 0, 0, 0, 4, 4, 4, 1)[n % 8] for n in range(400)]
        targets = [
            {0: 0.0, 1: single_insult_label, 4: 1.0}[count] for count in insult_counts
        ]
        sample = pa.table(
            {"text": list(map(make_text, insult_counts)), "label": targets}
        )
        model = toxicity.train(sample, searches=2, steps=60)
        return toxicity.score_texts(
            pa.array([make_text(0), make_text(1), make_text(4)]), model
        )[0]

    assert list(train_and_score(single_insult_label=0.0) >= 0.3) == [False, False, True]
    assert list(train_and_score(single_insult_label=1.0) >= 0.3) == [False, True, True]


def test_scores_are_neutral_without_training_data(spark):
    empty_docs = corpus(spark, [])
    docs = corpus(spark, [(1, "some words"), (2, None)])
    quality_model = quality.fit_quality(empty_docs, labels(spark, [(1, 1)]))
    toxicity_model = toxicity.fit_toxicity(docs, labels(spark, []))
    assert collect_by_id(quality.score_quality(docs, quality_model), "score") == {
        1: 0.5,
        2: 0.5,
    }
    assert collect_by_id(toxicity.score_toxicity(docs, toxicity_model), "score") == {
        1: 0.0,
        2: 0.0,
    }
    assert quality.score_quality(empty_docs, quality_model).isEmpty()
    assert toxicity.score_toxicity(empty_docs, toxicity_model).isEmpty()


def test_sampling_respects_limits_and_deduplicates(spark):
    docs = corpus(spark, [(n, f"text {n % 10}") for n in range(20)] * 2)
    train_labels = labels(spark, [(n, int(n < 10)) for n in range(20)])
    assert sample_labelled_texts(docs, train_labels, SampleLimits(rows=4)).count() == 4
    sample = sample_labelled_texts(docs, train_labels, SampleLimits(text_bytes=20))
    assert collect_sorted_rows(sample.select("example.label")) == [(0.5,)] * 3


@pytest.mark.parametrize(
    "query, holdout, least",
    [
        (queries.quality_scores, queries.QUALITY, 0.98),
        (queries.toxicity_scores, queries.TOXICITY, 0.9),
    ],
)
def test_holdout_auc_and_accuracy_meet_threshold(
    spark, sample_dir, query, holdout, least
):
    true_labels = read_column_by_id(sample_dir, "labels", holdout.label)
    rows = query(spark, sample_dir).collect()
    assert len(rows) == len(read_column_by_id(sample_dir, "documents", "text"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    train_labels = collect_by_id(holdout.training_labels(spark, sample_dir), "label")
    assert train_labels.keys() == true_labels.keys() - {
        row.doc_id for row in holdout_rows
    }
    pos_scores, neg_scores = (
        [row.score for row in holdout_rows if true_labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert np.greater.outer(pos_scores, neg_scores).mean() >= least
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in holdout_rows])
        >= least
    )
