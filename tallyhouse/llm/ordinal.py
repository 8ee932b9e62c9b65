"""Cumulative-link ordinal regression (McCullagh, 1980) with a logistic link and sparse features.

A single weight vector scores each row. The probability that its grade exceeds ``k`` is
``logistic(score - thresholds[k])``, where the thresholds increase with ``k``.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_LEARNING_RATE = 0.2
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def with_columns(self, column_mask: np.ndarray) -> Self:
        """Return a matrix with only the columns selected by the boolean mask."""
        entry_mask = column_mask[self.column]
        column = (np.cumsum(column_mask) - 1)[self.column[entry_mask]]
        return type(self)(
            self.row[entry_mask],
            column,
            self.value[entry_mask],
            (self.shape[0], column_mask.sum()),
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeding(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and every grade ``k`` except the highest."""
        return logistic(features.times(self.weights)[:, None] - self.thresholds)

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        grades: np.ndarray,
        sample_weights: np.ndarray,
        l1_penalty: float = 0.1,
        n_steps: int = 500,
    ) -> Self:
        """Fit the model by maximising the weighted log-likelihood with L1 regularisation.

        Grades are zero-based. Thresholds are parameterised as the first threshold plus successive
        gaps, which are constrained to be positive. Uses Adam with a decaying learning rate.
        """
        n_features = features.shape[1]
        n_thresholds = int(grades.max(initial=1))
        params = np.concatenate([np.zeros(n_features + 1), np.ones(n_thresholds - 1)])
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, n_steps + 1):
            model = cls(params[:n_features], np.cumsum(params[n_features:]))
            weight_grad, threshold_grad = model._slopes(
                features, grades, sample_weights
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
            gradient = np.concatenate(
                [weight_grad - l1_penalty * np.sign(model.weights), gap_grad]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            step_size = _LEARNING_RATE * (1 - step / n_steps) / np.sqrt(1 - 0.9**step)
            params = params + step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
            params[n_features + 1 :] = np.maximum(
                params[n_features + 1 :], _MIN_THRESHOLD_GAP
            )
        return cls(params[:n_features], np.cumsum(params[n_features:]))

    def _slopes(
        self, features: SparseRows, grades: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and the thresholds."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        scores = features.times(self.weights)
        p_below = logistic(edges[grades] - scores)
        p_above = logistic(scores - edges[grades + 1])
        gap_term = (1 / np.expm1(np.diff(edges)))[grades]
        upper_terms = np.bincount(
            grades + 1, sample_weights * (p_above + gap_term), len(edges)
        )
        lower_terms = np.bincount(
            grades, sample_weights * (p_below + gap_term), len(edges)
        )
        weight_grad = features.transposed_times(sample_weights * (p_below - p_above))
        return weight_grad, (upper_terms - lower_terms)[1:-1]
