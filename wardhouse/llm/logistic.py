"""Logistic regression on a small sample of labelled rows."""

from collections.abc import Sequence

import numpy as np

_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the total negative log-likelihood of 0/1 labels given their logits."""
    return (np.logaddexp(0, logits) - labels * logits).sum()


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], l2_penalty: float
) -> list[float]:
    """Fit one weight per column of `features` using Newton's method.

    L2 regularization shrinks the weights towards `prior`, keeping them finite even for empty or single-class input.
    """
    prior = np.array(prior, float)

    def loss(weights: np.ndarray) -> float:
        return (
            log_loss(features @ weights, labels)
            + l2_penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * (weights - prior)
        )
        while np.abs(step).max() > _CONVERGENCE_TOLERANCE and loss(
            weights - step
        ) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
        weights = weights - step
    return weights.tolist()
