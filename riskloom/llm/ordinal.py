"""Cumulative-link (proportional-odds) regression on sparse count features.

The probability that a row's grade exceeds the k-th is `sigmoid(weights @ x - thresholds[k])`. All
thresholds share the same weights, so rare high grades borrow strength from the common ones.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import row_sums

_MAX_ITERATIONS = 400
_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.95
_SMALL_GRADIENT = 0.1
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: sorted grades, ascending thresholds between them, and a weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each row's grade probabilities. Rows list a feature index once per occurrence."""
        scores = row_sums(self.weights[features], offsets)
        p_above = _sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf])
        return p_above[:, :-1] - p_above[:, 1:]


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    l1: float,
    signs: np.ndarray | int = 0,
) -> OrdinalModel:
    """Fit an ordinal model by maximising the log-likelihood with an L1 penalty of strength `l1`.

    A `signs` entry of 1 constrains the feature's weight to be non-negative, and -1 non-positive.

    Rows are weighted by `sample_weights`. The optimiser is full-batch Adam with soft thresholding,
    so fitting is deterministic. A single grade or empty input produces a constant model.
    """
    levels, level_idx = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(np.append(levels, 0)[:1], np.empty(0), np.zeros(n_features))
    cdf = np.cumsum(np.bincount(level_idx, sample_weights))[:-1] / sample_weights.sum()
    params = np.concatenate([np.zeros(n_features), np.log(cdf / (1 - cdf))])
    weights = params[:n_features]
    thresholds = params[n_features:]
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _MAX_ITERATIONS + 1):
        score_grad, threshold_grad = _compute_gradients(
            row_sums(weights[features], offsets), thresholds, level_idx, sample_weights
        )
        weight_grad = np.bincount(
            features, np.repeat(score_grad, np.diff(offsets)), n_features
        )
        gradient = np.concatenate([weight_grad, threshold_grad])
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + _SMALL_GRADIENT
        step_size = _LEARNING_RATE * (1 - step / _MAX_ITERATIONS) / scale
        params -= step_size * first_moment / (1 - _MOMENTUM**step)
        magnitudes = np.abs(weights) - l1 * step_size[:n_features]
        weights[:] = (
            np.sign(weights) * np.maximum(magnitudes, 0) * (weights * signs >= 0)
        )
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return OrdinalModel(levels, thresholds, weights)


def _compute_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    level_idx: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to row scores and thresholds."""
    bounds = np.r_[-np.inf, thresholds, np.inf]
    lower = bounds[level_idx]
    upper = bounds[level_idx + 1]
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    bound_grad = np.bincount(
        level_idx, sample_weights * (p_below + gap_term), len(bounds)
    )
    bound_grad -= np.bincount(
        level_idx + 1, sample_weights * (p_above + gap_term), len(bounds)
    )
    return sample_weights * (p_above - p_below), bound_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
