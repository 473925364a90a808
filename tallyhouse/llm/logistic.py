"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

_ITERATIONS = 200
_REMEMBERED_STEPS = 10
# Label of a single pseudo-observation with no features. It keeps the intercept finite when a class is missing.
_PRIOR = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and intercept.

    Minimizes the log loss plus ``penalty / 2`` times the sum of squared weights. The input is a sparse matrix in
    coordinate format: entry ``(rows[i], features[i])`` is ``scales[features[i]]``, and all other entries are 0.
    """
    rows, features, labels = (
        rows.astype(np.intp),
        features.astype(np.intp),
        np.append(labels, _PRIOR),
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_odds = (
            np.bincount(rows, (weights * scales)[features], len(labels)) + params[-1]
        )
        errors = sigmoid(log_odds) - labels
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty / 2 * (
            weights @ weights
        )
        gradient = (
            np.bincount(features, errors[rows], len(scales)) * scales
            + penalty * weights
        )
        return loss, np.append(gradient, errors.sum())

    solution = _minimize_lbfgs(loss_and_gradient, np.zeros(len(scales) + 1))
    return solution[:-1], float(solution[-1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= 1e-7 * loss:
            return params
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    log.warning(
        "The fit was still improving after %d steps; its weights are not the best possible.",
        _ITERATIONS,
    )
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
