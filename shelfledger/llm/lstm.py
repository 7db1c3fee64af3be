"""A bidirectional LSTM that predicts a probability for each item of a sequence, trained by backpropagation.

Sequences are not padded. They are sorted by descending length, so timestep t processes only those longer than t.
Direction is the first array axis, so both directions are batched into the same matrix multiplications.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shelfledger.llm.training import Model, sigmoid

_DIRECTIONS = np.arange(2)[:, None]


def init_weights(input_size: int, hidden_size: int, rng: np.random.Generator) -> Model:
    def sample_normal(*shape: int, scale: float) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) * np.float32(scale)

    gate_bias = np.zeros((2, 1, 4 * hidden_size), np.float32)
    gate_bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        # Zero-initialized so that features unseen during training have no effect.
        "embedding": np.zeros((input_size, hidden_size), np.float32),
        "from_input": sample_normal(
            2, hidden_size, 4 * hidden_size, scale=2 * hidden_size**-0.5
        ),
        "from_state": sample_normal(
            2, hidden_size, 4 * hidden_size, scale=0.5 * hidden_size**-0.5
        ),
        "gate_bias": gate_bias,
        "readout": sample_normal(2, hidden_size, scale=2 * hidden_size**-0.5),
        "bias": np.zeros(1, np.float32),
    }


def _iter_timesteps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices that the forward and backward directions read at each timestep."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = np.stack([offsets[order], offsets[order + 1] - 1])
    stride = np.array([[1], [-1]])
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:, :n_active] + step * stride


def _forward(
    model: Model, inputs: np.ndarray, offsets: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    embedded = np.tanh(inputs @ model["embedding"])
    hidden_size = embedded.shape[1]
    states = np.zeros((2, *embedded.shape), embedded.dtype)
    state = cell = np.zeros((2, len(offsets) - 1, hidden_size), embedded.dtype)
    for indices in _iter_timesteps(offsets):
        prev_state = state[:, : indices.shape[1]]
        prev_cell = cell[:, : indices.shape[1]]
        preact = (
            embedded[indices] @ model["from_input"]
            + prev_state @ model["from_state"]
            + model["gate_bias"]
        )
        gates = sigmoid(preact[..., :-hidden_size])
        candidate = np.tanh(preact[..., -hidden_size:])
        cell = (
            gates[..., :hidden_size] * candidate
            + gates[..., hidden_size:-hidden_size] * prev_cell
        )
        cell_tanh = np.tanh(cell)
        states[_DIRECTIONS, indices] = state = gates[..., -hidden_size:] * cell_tanh
        if tape is not None:
            tape.append((indices, prev_state, prev_cell, gates, candidate, cell_tanh))
    return (
        sigmoid(np.einsum("dnw,dw->n", states, model["readout"]) + model["bias"]),
        embedded,
        states,
    )


def predict(model: Model, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a probability for each row of `inputs`, where sequence `i` is `inputs[offsets[i]:offsets[i + 1]]`."""
    return _forward(model, inputs, offsets)[0]


def compute_gradients(
    model: Model, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Model:
    """Return the gradient of the mean cross-entropy loss with respect to each model parameter."""
    tape = []
    probabilities, embedded, states = _forward(model, inputs, offsets, tape)
    d_logits = ((probabilities - labels) / len(labels)).astype(embedded.dtype)
    hidden_size = embedded.shape[1]
    d_preacts = np.zeros((2, len(labels), 4 * hidden_size), embedded.dtype)
    prev_states = np.zeros_like(states)
    d_next_state, d_next_cell = np.zeros(
        (2, 2, len(offsets) - 1, hidden_size), embedded.dtype
    )
    for indices, prev_state, prev_cell, gates, candidate, cell_tanh in reversed(tape):
        n_active = indices.shape[1]
        d_state = (
            d_logits[indices][..., None] * model["readout"][:, None]
            + d_next_state[:, :n_active]
        )
        d_cell = (
            d_state * gates[..., -hidden_size:] * (1 - cell_tanh**2)
            + d_next_cell[:, :n_active]
        )
        d_gates = np.concatenate(
            [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh], axis=2
        )
        d_candidate_preact = d_cell * gates[..., :hidden_size] * (1 - candidate**2)
        d_preact = np.concatenate(
            [d_gates * gates * (1 - gates), d_candidate_preact], axis=2
        )
        d_preacts[_DIRECTIONS, indices], prev_states[_DIRECTIONS, indices] = (
            d_preact,
            prev_state,
        )
        d_next_state[:, :n_active] = d_preact @ model["from_state"].swapaxes(1, 2)
        d_next_cell[:, :n_active] = d_cell * gates[..., hidden_size:-hidden_size]
    d_embedding_preact = (d_preacts @ model["from_input"].swapaxes(1, 2)).sum(
        axis=0
    ) * (1 - embedded**2)
    return {
        "embedding": inputs.T @ d_embedding_preact,
        "from_input": embedded.T @ d_preacts,
        "from_state": prev_states.swapaxes(1, 2) @ d_preacts,
        "gate_bias": d_preacts.sum(axis=1, keepdims=True),
        "readout": d_logits @ states,
        "bias": d_logits.sum(keepdims=True),
    }


def train(
    model: Model,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Model:
    """Train the model in place with Adam, taking one step per (inputs, offsets, labels) batch and its learning rate."""
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(weights) for name, weights in model.items()}
        for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for name, gradient in compute_gradients(model, *batch).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            model[name] -= (
                lr
                * exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-7)
            )
    return model
