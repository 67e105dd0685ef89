"""Data structure and forward pass for a feed-forward sentiment classifier."""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from clipmood.functions.labels import CATEGORIES

REGULAR_PREFIX = "mlp_layers"
DEFAULT_NETWORK = "mlp_layers100_200_3"

# Maximum weights a task holds at once. A network above this limit is processed on its own.
MAX_WEIGHTS_PER_TASK = 4_000_000

_ROW_BATCH_SIZE = 256


def build_network_name(layers: Sequence[int]) -> str:
    return REGULAR_PREFIX + "_".join(map(str, layers))


def batch_networks[T](networks: Sequence[T]) -> Iterator[list[T]]:
    """Batch consecutive networks, or any objects with ``layers``, by the per-task weight limit."""
    batch, n_weights = [], 0
    for network in networks:
        size = sum(
            (n_in + 1) * n_out for n_in, n_out in itertools.pairwise(network.layers)
        )
        if batch and n_weights + size > MAX_WEIGHTS_PER_TASK:
            yield batch
            batch, n_weights = [], 0
        batch.append(network)
        n_weights += size
    yield batch


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        result = np.exp(-values)
    result += 1
    return np.reciprocal(result, out=result)


def softmax(logits: np.ndarray) -> np.ndarray:
    result = np.exp(logits - logits.max(axis=1, keepdims=True))
    return result / result.sum(axis=1, keepdims=True)


class Network(NamedTuple):
    """An MLP with sigmoid hidden layers and a softmax output, using Spark ML's weight layout.

    ``weights`` stores each layer's inputs-by-outputs matrix followed by its biases.
    ``categories`` maps each output unit to its category.
    """

    name: str
    layers: tuple[int, ...]
    weights: np.ndarray
    categories: tuple[int, ...] = CATEGORIES

    def parameters(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and biases as views of ``weights``."""
        views, start = [], 0
        for n_in, n_out in itertools.pairwise(self.layers):
            layer = self.weights[start : start + (n_in + 1) * n_out].reshape(
                n_in + 1, n_out
            )
            views.append((layer[:-1], layer[-1]))
            start += layer.size
        return views

    def with_output_order(self, categories: Sequence[int]) -> "Network":
        """Return a copy with its outputs in the given order; unlisted categories come last."""
        order = tuple(dict.fromkeys([*categories, *self.categories]))
        reordered = self._replace(weights=self.weights.copy(), categories=order)
        output_indices = [self.categories.index(category) for category in order]
        for values in reordered.parameters()[-1]:
            values[:] = values[..., output_indices]
        return reordered

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive, negative and normal class probabilities for each feature row."""
        *hidden_layers, (output_matrix, output_biases) = self.parameters()
        n_rows = len(features)
        # Fixed-shape batches stay in the CPU cache and give equal rows bit-identical results.
        padded = np.pad(features, ((0, -n_rows % _ROW_BATCH_SIZE), (0, 0)))
        logits = np.empty((len(padded), self.layers[-1]))
        for start in range(0, n_rows, _ROW_BATCH_SIZE):
            activations = padded[start : start + _ROW_BATCH_SIZE]
            for matrix, biases in hidden_layers:
                activations = sigmoid(activations @ matrix + biases)
            logits[start : start + _ROW_BATCH_SIZE] = (
                activations @ output_matrix + output_biases
            )
        output_indices = [self.categories.index(category) for category in CATEGORIES]
        return softmax(logits[:n_rows, output_indices])
