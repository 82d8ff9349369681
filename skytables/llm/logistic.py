"""Logistic regression on a few dense features, used to calibrate raw scores into probabilities."""

from __future__ import annotations

import numpy as np

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A weak L2 penalty on the standardised weights keeps them finite when the classes are separable.
_RIDGE = 0.01
_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_odds(n_positive: int, n_negative: int) -> float:
    """Return the log odds of two counts with add-one smoothing."""
    return float(np.log((n_positive + 1) / (n_negative + 1)))


def fit_calibration(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept of the log odds. If either class is missing, fit only the smoothed class prior."""
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        return np.zeros(features.shape[1]), log_odds(
            n_positive, len(labels) - n_positive
        )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-9
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + _RIDGE * weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[:-1] / std
    return slopes, float(weights[-1] - slopes @ mean)
