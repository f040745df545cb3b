"""Cumulative-link (proportional-odds) regression on sparse binary features.

``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is the sum of an example's feature weights.
All grades share the weights and differ only in their ordered thresholds.
"""

from collections.abc import Sequence

import numpy as np

_MAX_SWEEPS = 150
_FULL_SWEEP_EVERY = 10
_TOLERANCE = 1e-3


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    rows_by_feature: Sequence[np.ndarray],
    grades: np.ndarray,
    l1: float,
    l2: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by maximum likelihood with an elastic-net penalty.

    The problem is convex and is solved by coordinate descent with Newton steps. Most sweeps update only the active
    set (features with a nonzero weight).

    Args:
        rows_by_feature: For each feature, the row indices of the examples that have it.
        grades: Each example's grade. Every grade from 0 to the maximum must be present.
    """
    empirical_cdf = np.cumsum(np.bincount(grades))[:-1] / max(1, len(grades))
    thresholds = np.concatenate(
        [[-np.inf], np.log(empirical_cdf / (1 - empirical_cdf)), [np.inf]]
    )
    weights = np.zeros(len(rows_by_feature))
    scores = np.zeros(len(grades))
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        prev_params = np.concatenate([weights, thresholds[1:-1]])
        for feature in (
            range(len(rows_by_feature)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = rows_by_feature[feature]
            lower_cdf, upper_cdf = _cumulative_probabilities(
                thresholds, grades[rows], scores[rows]
            )
            gradient = np.sum(1 - lower_cdf - upper_cdf) + l1 + l2 * weights[feature]
            hessian = (
                np.sum(lower_cdf * (1 - lower_cdf) + upper_cdf * (1 - upper_cdf)) + l2
            )
            step = max(_newton_step(gradient, hessian), -weights[feature])
            weights[feature] += step
            scores[rows] += step
        for index in range(1, len(thresholds) - 1):
            thresholds[index] += _threshold_step(thresholds, index, grades, scores)
        if is_full_sweep and np.allclose(
            prev_params,
            np.concatenate([weights, thresholds[1:-1]]),
            rtol=0,
            atol=_TOLERANCE,
        ):
            break
    return weights, thresholds[1:-1]


def _threshold_step(
    thresholds: np.ndarray, index: int, grades: np.ndarray, scores: np.ndarray
) -> float:
    """Compute the Newton step for one threshold, clipped to less than half the distance to either neighbor."""
    rows = np.flatnonzero((grades == index - 1) | (grades == index))
    lower_cdf, upper_cdf = _cumulative_probabilities(
        thresholds, grades[rows], scores[rows]
    )
    is_lower_grade = grades[rows] < index
    threshold_cdf = np.where(is_lower_grade, upper_cdf, lower_cdf)
    loglik_grads = (
        np.where(is_lower_grade, 1, -1)
        * threshold_cdf
        * (1 - threshold_cdf)
        / np.maximum(upper_cdf - lower_cdf, 1e-12)
    )
    step = _newton_step(
        -loglik_grads.sum(),
        np.sum(loglik_grads * loglik_grads - loglik_grads * (1 - 2 * threshold_cdf)),
    )
    return float(
        np.clip(
            step, *(0.45 * (thresholds[[index - 1, index + 1]] - thresholds[index]))
        )
    )


def _cumulative_probabilities(
    thresholds: np.ndarray, grades: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(grade < y)`` and ``P(grade <= y)`` for each example's observed grade ``y``."""
    return _sigmoid(thresholds[grades] - scores), _sigmoid(
        thresholds[grades + 1] - scores
    )


def _newton_step(gradient: float, hessian: float) -> float:
    return min(1.0, max(-1.0, -gradient / max(hessian, 1e-9)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))
