"""Logistic regression on sparse features, fitted to a sample of bounded size."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from clipmood.llm.batches import Columns, group_into_lists

SPARSE_ENTRY_FIELDS = "columns array<int>, values array<float>"

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


class SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def binary(cls, feature_indices: Sequence[Sequence[int]]) -> Self:
        rows = np.repeat(
            np.arange(len(feature_indices)),
            [len(indices) for indices in feature_indices],
        )
        columns = np.array(
            [column for indices in feature_indices for column in indices], np.int64
        )
        return cls(rows, columns, np.ones(len(rows)), len(feature_indices))

    @classmethod
    def from_entries(cls, entries: pa.ChunkedArray) -> Self:
        """Build the matrix from a struct column with the ``SPARSE_ENTRY_FIELDS`` schema."""
        columns, values = entries.combine_chunks().flatten()
        rows = columns.value_parent_indices()
        columns = columns.flatten().cast(pa.int64())
        return cls(
            rows.to_numpy(),
            columns.to_numpy(),
            values.flatten().to_numpy(),
            len(entries),
        )

    def entries(self) -> Columns:
        arrays = {"columns": self.columns, "values": self.values}
        return {
            name: group_into_lists(array, self.rows, self.n_rows)
            for name, array in arrays.items()
        }


class LinearModel(NamedTuple):
    """Linear classifier with one row of weights and one bias per class."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, x: SparseFeatures) -> np.ndarray:
        scores = [
            np.bincount(x.rows, weight_row[x.columns] * x.values, x.n_rows)
            for weight_row in self.weights
        ]
        return np.stack(scores, axis=1) + self.biases

    def probabilities(self, x: SparseFeatures) -> np.ndarray:
        return np.exp(log_softmax(self.logits(x)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_logistic(
    x: SparseFeatures,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
    max_steps: int = 60,
) -> LinearModel:
    """Minimise the summed cross-entropy plus ``penalty / 2`` times the parameters' squared L2 norm.

    ``labels`` holds each example's class probabilities. With no examples, predictions are uniform.
    """

    def unpack_model(params: np.ndarray) -> LinearModel:
        param_matrix = params.reshape(labels.shape[1], n_features + 1)
        return LinearModel(param_matrix[:, :-1], param_matrix[:, -1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(unpack_model(params).logits(x))
        gradient = [
            np.append(
                np.bincount(x.columns, residuals[x.rows] * x.values, n_features),
                residuals.sum(),
            )
            for residuals in np.ascontiguousarray((np.exp(log_probs) - labels).T)
        ]
        loss = penalty / 2 * (params @ params) - (labels * log_probs).sum()
        return loss, np.concatenate(gradient) + penalty * params

    initial_params = np.zeros(labels.shape[1] * (n_features + 1))
    return unpack_model(_minimise_lbfgs(loss_and_gradient, initial_params, max_steps))


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction
