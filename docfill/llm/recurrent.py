"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The model outputs one logit per window of words. Windows are batched along the last axis, so each
time step takes only a few large vectorized operations. The two directions are stacked along another
axis and computed together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MASK_VALUE = -1e4


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. GRU rows are stacked as reset gate, update gate, candidate state."""
    weights = {
        "from_input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "from_state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def window_logits(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the forward pass and return the logits and a backward function.

    The backward function maps the logit gradients to the weight and input gradients. It can only
    be called if ``training`` is true.

    Args:
        inputs: Array of shape (steps, features, windows).
        attention_mask: Array of shape (steps, windows), true at positions to attend to.
    """
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["from_state"].shape[2]
    history = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    cache = []
    for step in range(num_steps):
        state = history[step]
        input_proj = weights["from_input"] @ bidir_inputs[step] + weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        reset, update, candidate_proj = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            state_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        np.add(candidate, update * (state - candidate), out=history[step + 1])
        if training:
            cache.append((reset, update, candidate_proj, candidate))

    states = np.concatenate([history[1:, 0], history[:0:-1, 1]], axis=1)
    attention_scores = np.where(
        attention_mask, weights["attention"] @ states, _MASK_VALUE
    )
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled_logits = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - pooled_logits)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attention_scores[:, None]
        )
        d_history = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )
        d_input_proj, d_state_proj = np.zeros(
            (2, num_steps, 2, 3 * hidden_size, num_windows), inputs.dtype
        )
        d_state = np.zeros_like(history[0])
        for step in reversed(range(num_steps)):
            reset, update, candidate_proj, candidate = cache[step]
            d_state = d_state + d_history[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_state * (history[step] - candidate) * update * (1 - update)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1, out=d_state_proj[step]
            )
            d_state = d_state * update + weights["from_state"].mT @ d_state_proj[step]

        d_bidir_inputs = weights["from_input"].mT @ d_input_proj
        d_weights = {
            "from_input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "from_state": (d_state_proj @ history[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("shw,sw->h", states, d_attention_scores),
            "output": np.einsum("shw,sw->h", states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled_logits + weights["output_bias"], backward


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    _MEAN_DECAY, _SQUARE_DECAY, _FLOOR = 0.9, 0.99, 1e-6

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += (1 - self._MEAN_DECAY) * (gradient - self._means[name])
            self._squares[name] += (1 - self._SQUARE_DECAY) * (
                gradient**2 - self._squares[name]
            )
            m_hat = self._means[name] / (1 - self._MEAN_DECAY**self._steps)
            v_hat = self._squares[name] / (1 - self._SQUARE_DECAY**self._steps)
            self._weights[name] -= (
                learning_rate * m_hat / (np.sqrt(v_hat) + self._FLOOR)
            )
