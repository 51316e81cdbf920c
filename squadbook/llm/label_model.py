"""Weak supervision: learning from labeler votes without ground-truth labels.

The input is a frequency table with a count for each distinct combination of votes and features.
Its size is bounded by the number of labelers and features, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from squadbook.llm.learning import sigmoid


@dataclass(frozen=True)
class LabelPriors:
    """Priors for the label model.

    ``positive`` is the probability that a candidate is positive when every labeler abstains.
    ``reliability`` is the prior accuracy of a vote, weighted as ``strength`` observed votes.
    """

    positive: float = 0.2
    reliability: float = 0.9
    strength: float = 20.0


def estimate_reliabilities(
    votes: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
    priors: LabelPriors,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and each row's probability of being positive.

    Uses the expectation-maximisation of Dawid and Skene (1979) with one accuracy per labeler.
    Rows flagged by ``is_known_positive`` stay positive. A single vote can be neither confirmed nor
    refuted, so only rows with multiple votes contribute to the reliabilities.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], priors.reliability)
    for _ in range(500):
        logits = _log_odds(priors.positive) + votes @ _log_odds(reliabilities)
        posteriors = np.where(is_known_positive, 1.0, sigmoid(logits))
        correct_votes = (weights * posteriors) @ (votes > 0) + (
            weights * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = weights @ np.abs(votes) + priors.strength
        updated = np.clip(
            (correct_votes + priors.strength * priors.reliability) / total_votes,
            0.5,
            0.999,
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities, posteriors


def fit_classifier(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    priors: LabelPriors,
) -> np.ndarray:
    """Fit a logistic regression on ``soft_labels`` and return its intercept and weights.

    The leading features are the votes. The weights are regularised towards those of the label
    model, which therefore determines the predictions for unseen combinations.
    """
    inputs = np.column_stack([np.ones(len(features)), features])
    prior_weights = np.zeros(inputs.shape[1])
    prior_weights[: len(reliabilities) + 1] = _log_odds(
        np.append(priors.positive, reliabilities)
    )
    weights = prior_weights.copy()
    for _ in range(200):
        predicted = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - soft_labels)) + priors.strength * (
            weights - prior_weights
        )
        hessian = (inputs.T * counts * predicted * (1 - predicted)) @ inputs
        step = np.linalg.solve(
            hessian + priors.strength * np.eye(len(prior_weights)), gradient
        )
        weights -= step / (1 + np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
