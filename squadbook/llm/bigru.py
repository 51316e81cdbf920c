"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

The cell follows Cho et al. (EMNLP 2014) and the pooling follows Yang et al. (NAACL 2016).
Arrays have shape (step, direction, unit, window), so each step is vectorised over all windows
and both directions. The backward direction processes the steps in reverse order.
"""

from dataclasses import dataclass

import numpy as np

from squadbook.llm.learning import Weights, sigmoid


@dataclass(frozen=True)
class ForwardCache:
    """Activations cached by the forward pass for backpropagation."""

    inputs: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray


def initialise_weights(
    input_size: int, units: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise the weights for ``units`` hidden units in each direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute one logit per window from ``inputs`` of shape (step, feature, window).

    Steps where ``mask`` (step, window) is false are padding and have no effect. Set ``traced`` to
    cache the gate activations that ``backward`` needs.
    """
    units = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, units, inputs.shape[2]), inputs.dtype)
    states = np.empty((len(inputs), 2 * units, inputs.shape[2]), inputs.dtype)
    gates = []
    for step, features in enumerate(bidir_inputs):
        input_proj = weights["input"] @ features
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gate_values = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        reset = gate_values[:, :units]
        update = gate_values[:, units:] * bidir_mask[step]
        candidate = np.tanh(
            input_proj[:, 2 * units :] + reset * hidden_proj[:, 2 * units :]
        )
        if traced:
            gates.append((state, reset, update, candidate, hidden_proj[:, 2 * units :]))
        state = state + update * (candidate - state)
        states[step, :units], states[-1 - step, units:] = state

    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    logits = (attention * values).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(bidir_inputs, gates, states, attention, values)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the logit gradients and return the weight and input gradients."""
    units = weights["recurrent"].shape[2]
    d_values = d_logits * cache.attention
    d_scores = d_values * (cache.values - (cache.attention * cache.values).sum(axis=0))
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

    d_state, d_recurrent, d_input_proj = 0, 0, []
    for step in reversed(range(len(cache.gates))):
        prev_state, reset, update, candidate, hidden_proj = cache.gates[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj

    d_input_proj = np.stack(d_input_proj[::-1])
    d_inputs = weights["input"].mT @ d_input_proj
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("suw,sw->u", cache.states, d_scores),
        "output": np.einsum("suw,sw->u", cache.states, d_values),
        "bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
