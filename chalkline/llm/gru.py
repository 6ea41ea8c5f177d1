"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, windows, features). Shorter windows are padded with all-zero inputs, which leave a zero
hidden state unchanged and are masked from attention. Outside the padding, the last feature is 1 and acts as the bias.
Hidden states have shape (steps, units, windows), so each time step takes a few operations on long contiguous rows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, n_units: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "keys": (n_units, 2 * n_units),
        "query": (n_units,),
        "output": (2 * n_units,),
    }
    for direction in DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * n_units, n_features),
            f"{direction}_state": (3 * n_units, n_units),
        }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {"bias": np.zeros(1, np.float32)}


def _forward_through_time(
    inputs: np.ndarray,
    w_input: np.ndarray,
    w_state: np.ndarray,
    states: np.ndarray,
    cache: list | None,
) -> None:
    """Run the GRU in one direction, filling ``states`` in place and saving activations to ``cache`` if given."""
    n = w_state.shape[1]
    state = np.zeros_like(states[0])
    for step, features in enumerate(inputs):
        x_proj = w_input @ features.T
        h_proj = w_state @ state
        gates = sigmoid(x_proj[: 2 * n] + h_proj[: 2 * n])
        reset, update = gates[:n], gates[n:]
        candidate = np.tanh(x_proj[2 * n :] + reset * h_proj[2 * n :])
        if cache is not None:
            cache.append((state, reset, update, candidate, h_proj[2 * n :]))
        state = np.add(candidate, update * (state - candidate), out=states[step])


def _backprop_through_time(
    inputs: np.ndarray,
    w_input: np.ndarray,
    w_state: np.ndarray,
    cache: list,
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients for ``inputs``, ``w_input`` and ``w_state``."""
    d_inputs = np.empty_like(inputs)
    d_w_input = np.zeros_like(w_input)
    d_w_state = np.zeros_like(w_state)
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(len(inputs))):
        h_prev, reset, update, candidate, h_proj = cache[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_candidate * h_proj * reset * (1 - reset),
            d_state * (h_prev - candidate) * update * (1 - update),
        ]
        d_x_proj = np.concatenate([*d_gates, d_candidate])
        d_h_proj = np.concatenate([*d_gates, d_candidate * reset])
        d_inputs[step] = d_x_proj.T @ w_input
        d_w_input += d_x_proj @ inputs[step]
        d_w_state += d_h_proj @ h_prev.T
        d_state = d_state * update + w_state.T @ d_h_proj
    return d_inputs, d_w_input, d_w_state


def forward(
    weights: Weights, inputs: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return one logit per window and a backward function that maps logit gradients to weight and input gradients.

    The backward function requires ``learning=True``.
    """
    n = len(weights["query"])
    states = np.empty((len(inputs), 2 * n, inputs.shape[1]), inputs.dtype)
    unit_slices = dict(zip(DIRECTIONS, (slice(0, n), slice(n, None)), strict=True))
    caches = {name: [] if learning else None for name in DIRECTIONS}
    for name, order in DIRECTIONS.items():
        cell = weights[f"{name}_input"], weights[f"{name}_state"]
        _forward_through_time(
            inputs[order], *cell, states[order, unit_slices[name]], caches[name]
        )
    keys = np.tanh(weights["keys"] @ states)
    energy = np.where(inputs[:, :, -1] != 0, weights["query"] @ keys, -np.inf)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_energy = d_step_logits * (step_logits - pooled)
        d_keys = d_energy[:, None] * weights["query"][:, None] * (1 - keys**2)
        d_states = (
            d_step_logits[:, None] * weights["output"][:, None]
            + weights["keys"].T @ d_keys
        )
        gradients = {
            "bias": d_logits.sum(keepdims=True),
            "output": np.einsum("tw,tuw->u", d_step_logits, states),
            "query": np.einsum("tw,tkw->k", d_energy, keys),
            "keys": (d_keys @ states.transpose(0, 2, 1)).sum(axis=0),
        }
        d_inputs = np.zeros_like(inputs)
        for name, order in DIRECTIONS.items():
            cell = weights[f"{name}_input"], weights[f"{name}_state"]
            cell_grads = _backprop_through_time(
                inputs[order], *cell, caches[name], d_states[order, unit_slices[name]]
            )
            d_inputs[order] += cell_grads[0]
            gradients[f"{name}_input"], gradients[f"{name}_state"] = cell_grads[1:]
        return gradients, d_inputs

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimizer that updates ``weights`` in place, with a separate learning rate for each weight array."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self._weights = weights
        self._rates = learning_rates
        self._n_steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, scale: float = 1.0) -> None:
        self._n_steps += 1
        scale *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                scale
                * self._rates[name]
                * first_moment
                / (np.sqrt(second_moment) + 1e-5)
            )
