"""Maximum likelihood for the cumulative logit model: P(level >= k) = sigmoid(features @ weights - threshold_k)."""

from collections import deque
from collections.abc import Callable
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Minimum number of rows a feature must occur in. Below this, any correlation is treated as noise.
_MIN_ROWS = 3


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row i is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the weights."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        products = np.zeros(len(self.offsets) - 1)
        products[nonempty_rows] = np.add.reduceat(
            weights[self.columns] * self.values, self.offsets[nonempty_rows]
        )
        return products

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weighted sum of the rows."""
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            num_features,
        )

    def restricted(self, selected_columns: np.ndarray) -> "SparseRows":
        """Return the submatrix of the selected columns, which must be in ascending order."""
        entries = np.flatnonzero(np.isin(self.columns, selected_columns, kind="table"))
        columns = selected_columns.searchsorted(self.columns[entries])
        return SparseRows(
            entries.searchsorted(self.offsets),
            columns,
            self.values[entries].astype(float),
        )


def select_correlated_features(
    blocks: list[SparseRows],
    levels: np.ndarray,
    num_features: int,
    expected_false_positives: float,
) -> np.ndarray:
    """Return the indices of the features that correlate significantly with `level >= k` for some k.

    About `expected_false_positives` features pass by chance for each k. The z-score threshold grows with the number
    of features tested, so a small sample is not held to the threshold of a large one.
    """

    def sum_columns(row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        pairs = zip(blocks, _split_by_block(blocks, row_weights))
        return sum(
            block._replace(values=block.values**power).weighted_sum(
                weights, num_features
            )
            for block, weights in pairs
        )

    unit_weights = np.ones(len(levels))
    is_significant = np.zeros(num_features, bool)
    is_tested = sum_columns(unit_weights, 0) >= _MIN_ROWS
    min_z = NormalDist().inv_cdf(
        1
        - expected_false_positives / 2 / max(is_tested.sum(), expected_false_positives)
    )
    centred_norms = np.sqrt(
        np.maximum(
            sum_columns(unit_weights, 2) - sum_columns(unit_weights) ** 2 / len(levels),
            1e-9,
        )
    )
    for target in (levels >= level for level in range(1, levels.max() + 1)):
        is_significant |= (
            np.abs(sum_columns(target - target.mean()))
            >= min_z * target.std() * centred_norms
        )
    return np.flatnonzero(is_significant & is_tested)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_logit(
    blocks: list[SparseRows], levels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to blocks of rows and return the feature weights and the ascending thresholds.

    `levels` must include every value from 0 to its maximum. An L2 term, `penalty` times half the sum of squared
    weights, is added to the summed loss. The thresholds are parameterised as the first threshold and the logarithms
    of the gaps, so they cannot cross.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    marginal_logits = np.log(cumulative_probs / (1 - cumulative_probs))

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        edges = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = np.concatenate([block.times(weights) for block in blocks])
        logit_below = edges[levels] - scores
        logit_above = scores - edges[levels + 1]
        gap_factor = -np.expm1(logit_below + logit_above)
        loss = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        ).sum()

        gap_term = 1 / gap_factor - 1
        grad_thresholds = (
            np.bincount(levels, sigmoid(logit_below) + gap_term)[1:]
            - np.bincount(levels, sigmoid(logit_above) + gap_term)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        grad_weights = penalty * weights
        for block, grad_scores in zip(
            blocks, _split_by_block(blocks, sigmoid(logit_above) - sigmoid(logit_below))
        ):
            grad_weights += block.weighted_sum(grad_scores, num_features)
        return loss + penalty * (weights @ weights) / 2, np.append(
            grad_weights, grad_threshold_params
        )

    initial_params = np.concatenate(
        [np.zeros(num_features), marginal_logits[:1], np.log(np.diff(marginal_logits))]
    )
    fitted_params = minimise(loss_and_gradient, initial_params)
    return fitted_params[:num_features], compute_thresholds(fitted_params)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the objective's relative improvement is within `tolerance`."""
    value, gradient = objective(params)
    history = deque(maxlen=10)
    while True:
        direction, alphas = gradient.copy(), []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while not (trial := objective(params - direction))[0] <= value - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (gradient - trial[1]) > 0:
            history.append((-direction, trial[1] - gradient))
        params = params - direction
        improvement = value - trial[0]
        value, gradient = trial
        if improvement <= tolerance * abs(value):
            return params


def _split_by_block(
    blocks: list[SparseRows], row_values: np.ndarray
) -> list[np.ndarray]:
    return np.split(
        row_values, np.cumsum([len(block.offsets) - 1 for block in blocks])[:-1]
    )
