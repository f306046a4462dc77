"""A bidirectional GRU that classifies every byte in a window (Cho et al., 2014).

Array axes are ordered (time, direction, gate, window, unit), omitting any that do not apply.
Both directions are computed in the same step, with the backward one reading the reversed window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8, so it is safe for padding short windows.
PADDING = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_GATES = slice(_UPDATE, _CANDIDATE)
# Row offset of each direction and gate in the flattened embedding table.
_TABLE_OFFSETS = 256 * np.arange(6).reshape(2, 3, 1)


class Weights(NamedTuple):
    embeddings: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(units: int, labels: int, random: np.random.Generator) -> Weights:
    embeddings = random.normal(0, 0.5, (2, 3, 256, units))
    # Padding forces the update gate to zero, so it leaves the state unchanged and gets no gradient.
    embeddings[:, _UPDATE, PADDING] = -1e4
    recurrent = random.normal(0, units**-0.5, (2, 3, units, units))
    output = random.normal(0, units**-0.5, (2, labels, units))
    arrays = (embeddings, recurrent, output, np.zeros((labels, 1)))
    return Weights(*(array.astype(np.float32) for array in arrays))


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Map (window, time) bytes to (time, label, window) probabilities, with zeros at padding."""
    states = _forward_pass(weights, _stack_bidirectional(windows))
    return _softmax(weights, states) * (windows.T != PADDING)[:, None]


def loss_and_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean per-byte cross-entropy and its gradient by backpropagation through time."""
    tokens, cache = _stack_bidirectional(windows), []
    states = _forward_pass(weights, tokens, cache)
    text_mask = (windows.T != PADDING).astype(states.dtype)
    loss_weights = text_mask / text_mask.sum()
    d_logits = _softmax(weights, states)
    target_idx = (slice(None), labels, np.arange(len(windows)))
    loss = -float((np.log(d_logits[target_idx] + 1e-30) * loss_weights).sum())
    d_logits[target_idx] -= 1
    d_logits *= loss_weights[:, None]
    d_stacked = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_state_from_output = d_stacked.swapaxes(2, 3) @ weights.output

    d_inputs = np.empty((len(tokens), 2, 3, *states.shape[2:]), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    recurrent_transposed = weights.recurrent.swapaxes(2, 3).copy()
    d_state = np.zeros_like(states[0])
    for t in reversed(range(len(tokens))):
        prev_state, update, reset, candidate, candidate_proj = cache[t]
        d_state += d_state_from_output[t]
        d_input = d_inputs[t]
        d_input[:, _UPDATE] = d_state * (candidate - prev_state) * update * (1 - update)
        d_input[:, _CANDIDATE] = d_state * update * (1 - candidate * candidate)
        d_input[:, _RESET] = (
            d_input[:, _CANDIDATE] * candidate_proj * reset * (1 - reset)
        )
        d_h_proj = d_input.copy()
        d_h_proj[:, _CANDIDATE] *= reset
        d_recurrent += prev_state.swapaxes(1, 2)[:, None] @ d_h_proj
        d_state = d_state * (1 - update) + (d_h_proj @ recurrent_transposed).sum(1)

    rows = (tokens[:, :, None] + _TABLE_OFFSETS).ravel()
    grads = [
        np.bincount(rows, d_unit, 6 * 256)
        for d_unit in d_inputs.reshape(len(rows), -1).T
    ]
    d_embeddings = (
        np.stack(grads, axis=1).reshape(weights.embeddings.shape).astype(states.dtype)
    )
    d_bias = d_logits.sum((0, 2))[:, None]
    return loss, Weights(d_embeddings, d_recurrent, (d_stacked @ states).sum(0), d_bias)


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows.T, windows.T[::-1]], axis=1)


def _forward_pass(
    weights: Weights, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return each step's hidden state, saving activations for backprop in ``cache`` if given."""
    table = weights.embeddings.reshape(6 * 256, -1)
    states = np.empty((*tokens.shape, table.shape[1]), table.dtype)
    state = np.zeros_like(states[0])
    for t, token in enumerate(tokens):
        inputs = table.take(token[:, None] + _TABLE_OFFSETS, axis=0)
        h_proj = state[:, None] @ weights.recurrent
        gates = _sigmoid_in_place(inputs[:, _GATES] + h_proj[:, _GATES])
        update = gates[:, _UPDATE]
        reset = gates[:, _RESET]
        candidate_proj = h_proj[:, _CANDIDATE]
        candidate = np.tanh(inputs[:, _CANDIDATE] + reset * candidate_proj)
        if cache is not None:
            cache.append((state, update, reset, candidate, candidate_proj))
        state = np.add(state, update * (candidate - state), out=states[t])
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    direction_logits = weights.output @ states.swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
