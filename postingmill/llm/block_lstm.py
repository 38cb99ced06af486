"""A NumPy implementation of a bidirectional LSTM that classifies each block of a page.

A block's input features are the summed embeddings of its hashed tag path and a dense vector. The page is processed
both forward and backward, so each label can depend on all other blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PATH_BUCKETS = 8_192

_DIRECTIONS = np.arange(2)[:, None]
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99

# BLAS parallelizes larger products across all cores. At these widths that only adds wait time, which grows with
# Spark's CPU load.
_TILE_ROWS = 96

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Sequences:
    """Concatenated features of a batch of pages: ``lengths`` blocks per page and ``path_sizes`` buckets per block."""

    lengths: np.ndarray
    path_sizes: np.ndarray
    paths: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def joined(batches: Sequence["Sequences"]) -> "Sequences":
        return Sequences(
            *(
                np.concatenate(arrays)
                for arrays in zip(*(vars(batch).values() for batch in batches))
            )
        )


def init_weights(
    vector_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Path embeddings start at zero so that names unseen in training have no effect."""

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = {
        "paths": np.zeros((PATH_BUCKETS, hidden_size)),
        "vectors": lecun_normal(vector_size, hidden_size),
        "block_bias": np.zeros(hidden_size),
        "inputs": lecun_normal(2, hidden_size, 4 * hidden_size),
        "recurrent": lecun_normal(2, hidden_size, 4 * hidden_size),
        # Gate order is input, forget, output, candidate. A forget bias of 1 helps retain cell state early in training.
        "gate_bias": np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1, 1)),
        "output": lecun_normal(3, hidden_size, 1),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """A forward pass over a batch of pages. Each page must have at least one block."""

    def __init__(self, weights: Weights, pages: Sequences):
        self._weights, self._pages = weights, pages
        lengths = pages.lengths
        hidden_size = len(weights["block_bias"])
        path_embeddings = np.add.reduceat(
            weights["paths"][pages.paths],
            np.cumsum(pages.path_sizes) - pages.path_sizes,
        )
        blocks = np.tanh(
            path_embeddings
            + _tiled_matmul(pages.vectors, weights["vectors"])
            + weights["block_bias"]
        )

        # Both directions start at step 0 and are right-padded, so padding cannot affect any block.
        page_ids = np.repeat(np.arange(len(lengths)), lengths)
        reverse_steps = np.cumsum(lengths)[page_ids] - 1 - np.arange(len(page_ids))
        self._slots = (
            np.stack([lengths[page_ids] - 1 - reverse_steps, reverse_steps]),
            _DIRECTIONS,
            page_ids,
        )
        gates = np.zeros(
            (lengths.max(), 2, len(lengths), 4 * hidden_size), blocks.dtype
        )
        gates[self._slots] = (
            _tiled_matmul(blocks, weights["inputs"]) + weights["gate_bias"]
        )
        cells, states = np.zeros(
            (2, len(gates) + 1, 2, len(lengths), hidden_size), blocks.dtype
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=-1)
        for t, z in enumerate(gates):
            z += states[t] @ weights["recurrent"]
            z[..., :-hidden_size], z[..., -hidden_size:] = _sigmoid(
                z[..., :-hidden_size]
            ), np.tanh(z[..., -hidden_size:])
            cells[t + 1] = forget_gate[t] * cells[t] + input_gate[t] * candidate[t]
            states[t + 1] = output_gate[t] * np.tanh(cells[t + 1])

        self._gates = gates
        self._cells = cells
        self._states = states
        self._views = np.concatenate([states[1:][self._slots], blocks[None]])
        self.probabilities = _sigmoid(
            _tiled_matmul(self._views, weights["output"]).sum(axis=0)[:, 0]
            + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray, sample_weights: np.ndarray) -> Weights:
        """Compute gradients of the sample-weighted cross-entropy loss using backpropagation through time."""
        weights = self._weights
        pages = self._pages
        blocks = self._views[2]
        d_logits = ((self.probabilities - labels) * sample_weights).astype(
            blocks.dtype
        )[:, None]
        d_views = d_logits * _transpose(weights["output"])
        d_states = np.zeros_like(self._states)
        d_gates = np.zeros_like(self._gates)
        d_states[1:][self._slots] = d_views[:2]

        input_gate, forget_gate, output_gate, candidate = np.split(
            self._gates, 4, axis=-1
        )
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = np.split(
            d_gates, 4, axis=-1
        )
        tanh_cells, d_cell = np.tanh(self._cells[1:]), 0
        for t in reversed(range(len(d_gates))):
            d_cell = d_cell + d_states[t + 1] * output_gate[t] * (
                1 - tanh_cells[t] ** 2
            )
            d_input_gate[t] = (
                d_cell * candidate[t] * input_gate[t] * (1 - input_gate[t])
            )
            d_forget_gate[t] = (
                d_cell * self._cells[t] * forget_gate[t] * (1 - forget_gate[t])
            )
            d_output_gate[t] = (
                d_states[t + 1] * tanh_cells[t] * output_gate[t] * (1 - output_gate[t])
            )
            d_candidate[t] = d_cell * input_gate[t] * (1 - candidate[t] ** 2)
            d_states[t] += d_gates[t] @ _transpose(weights["recurrent"])
            d_cell = d_cell * forget_gate[t]

        d_block_gates = d_gates[self._slots]
        d_blocks = (
            d_views[2]
            + _tiled_matmul(d_block_gates, _transpose(weights["inputs"])).sum(axis=0)
        ) * (1 - blocks**2)
        d_buckets = np.repeat(d_blocks.T, pages.path_sizes, axis=1)
        return {
            "paths": np.array(
                [np.bincount(pages.paths, column, PATH_BUCKETS) for column in d_buckets]
            ).T,
            "vectors": _sum_outer_products(pages.vectors, d_blocks),
            "block_bias": d_blocks.sum(axis=0),
            "inputs": _sum_outer_products(blocks, d_block_gates),
            "recurrent": _sum_outer_products(self._states[self._slots], d_block_gates),
            "gate_bias": d_block_gates.sum(axis=1, keepdims=True),
            "output": _sum_outer_products(self._views, d_logits),
            "output_bias": d_logits.sum(axis=0),
        }


def train(
    examples: Sequence[tuple[Sequences, np.ndarray, np.ndarray]],
    hidden_size: int = 24,
    epochs: int = 8,
) -> Weights:
    """Train the network with Adam. Each example is a page with per-block labels and sample weights."""
    rng = np.random.default_rng(0)
    # Batch pages of similar length to reduce padding.
    sorted_examples = sorted(examples, key=lambda example: len(example[1]))
    batches = []
    for start in range(0, len(sorted_examples), _BATCH_SIZE):
        pages, labels, sample_weights = zip(
            *sorted_examples[start : start + _BATCH_SIZE]
        )
        sample_weights = np.concatenate(sample_weights)
        batches.append(
            (
                Sequences.joined(pages),
                np.concatenate(labels),
                sample_weights / len(sample_weights),
            )
        )

    weights = init_weights(sorted_examples[0][0].vectors.shape[1], hidden_size, rng)
    moments = {
        name: np.zeros((2, *value.shape), np.float32) for name, value in weights.items()
    }
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order):
        pages, labels, sample_weights = batches[batch_index]
        learning_rate = _LEARNING_RATE * (1 - step / len(batch_order))
        for name, gradient in (
            ForwardPass(weights, pages).gradients(labels, sample_weights).items()
        ):
            first_moment, second_moment = moments[name]
            gradient = np.ascontiguousarray(gradient, np.float32)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _tiled_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.concatenate([tile @ matrix for tile in _split_tiles(rows)], axis=-2)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        _transpose(a) @ b for a, b in zip(_split_tiles(left), _split_tiles(right))
    )


def _split_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[..., start : start + _TILE_ROWS, :]
        for start in range(0, rows.shape[-2], _TILE_ROWS)
    ]


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
