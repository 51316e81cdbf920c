"""Shared training utilities: the logistic function, class balancing and an optimiser."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def balanced_sampling_probabilities(targets: np.ndarray) -> np.ndarray:
    """Return per-example sampling probabilities that make both classes equally likely."""
    sample_weights = sum(
        membership / max(membership.sum(), 1) for membership in (targets, 1 - targets)
    )
    return sample_weights / sample_weights.sum()


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, ICLR 2019)."""

    def __init__(
        self,
        weights: Weights,
        rate: float,
        decay: dict[str, float],
        floor: float = 1e-8,
    ):
        """Initialise the optimiser. ``floor`` is Adam's epsilon: it damps much smaller gradients."""
        self.weights = weights
        self.rate = rate
        self.decay = decay
        self.floor = floor
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        self.steps += 1
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.steps)) + self.floor
            self.weights[name] *= 1 - self.rate * self.decay.get(name, 0.0)
            self.weights[name] -= (
                self.rate / (1 - 0.9**self.steps) * first_moment / denominator
            )
