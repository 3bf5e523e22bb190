"""Sparse logistic regression using coordinate descent on a bounded, in-memory sample."""

import math
from collections.abc import Sequence

import numpy as np

# One column of the design matrix: the row indices and values of its nonzero entries.
SparseColumn = tuple[np.ndarray, np.ndarray]

_MAX_STEP = 2.0
# If no margin changes by more than this, the curvature less than doubles, so the step can't overshoot.
_SAFE_SHIFT = math.log(2)
_SWEEPS = 30
_SWEEPS_PER_CHECK = 6
_TOLERANCE = 1e-2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    l1: float,
    l2: float,
    scales: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with an elastic-net penalty (Friedman, Hastie and Tibshirani, 2010).

    Rows with NaN ``labels`` are excluded and each weight is penalised in units of its scale, so neither filtering nor
    scaling copies the columns. Columns are updated in the given order, so the most predictive should come first. Most
    sweeps update only the active set (columns with nonzero weights).
    """
    n_positive = np.count_nonzero(labels == 1)
    n_negative = np.count_nonzero(labels == 0)
    prior_log_odds = math.log((n_positive + 0.5) / (n_negative + 0.5))
    if not n_positive or not n_negative:
        return np.zeros(len(columns)), prior_log_odds
    intercept_idx = len(columns)
    columns = [*columns, (np.arange(len(labels)), np.ones(len(labels)))]
    weights = np.append(np.zeros(intercept_idx), prior_log_odds)
    scales = np.append(np.broadcast_to(scales, intercept_idx), 1)
    state = _FitState(labels, prior_log_odds)
    for sweep in range(_SWEEPS):
        previous_weights = weights.copy()
        active_set = (
            np.flatnonzero(weights[:intercept_idx])
            if sweep % _SWEEPS_PER_CHECK
            else range(intercept_idx)
        )
        for index in [*active_set, intercept_idx]:
            rows, values = columns[index]
            penalties = (0.0, 1e-9) if index == intercept_idx else (l1, l2)
            weights[index] += state.advance(
                weights[index], rows.astype(np.intp), values * scales[index], *penalties
            )
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return (weights * scales)[:intercept_idx], weights[intercept_idx]


class _FitState:
    """Per-row margins and predicted probabilities. Excluded rows are treated as negatives with probability zero."""

    def __init__(self, labels: np.ndarray, prior_log_odds: float):
        self._truth = np.nan_to_num(labels)
        self._margins = np.where(np.isnan(labels), -np.inf, prior_log_odds)
        self._likely = sigmoid(self._margins)

    def advance(
        self, weight: float, rows: np.ndarray, values: np.ndarray, l1: float, l2: float
    ) -> float:
        """Apply and return a Newton step for one weight, using backtracking line search on the penalised loss."""
        labels = self._truth[rows]
        probabilities = self._likely[rows]
        curvature = (values * values) @ (probabilities * (1 - probabilities))
        linear_term = curvature * weight + values @ (labels - probabilities)
        target_weight = math.copysign(max(abs(linear_term) - l1, 0), linear_term) / (
            curvature + l2
        )
        if not (step := min(max(target_weight - weight, -_MAX_STEP), _MAX_STEP)):
            return 0.0
        margins, max_abs_value = self._margins[rows], np.abs(values).max()

        def compute_loss(step: float) -> float:
            margin_deltas = step * values
            abs_weight = abs(weight + step)
            return (
                np.logaddexp(0, margins + margin_deltas).sum()
                - labels @ margin_deltas
                + l1 * abs_weight
                + l2 / 2 * abs_weight**2
            )

        while abs(step) * max_abs_value > _SAFE_SHIFT and compute_loss(
            step
        ) > compute_loss(0):
            step /= 2
        margins += step * values
        self._margins[rows], self._likely[rows] = margins, sigmoid(margins)
        return step
