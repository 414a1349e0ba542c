"""Logistic regression on small dense matrices, used for calibration and classifier chains."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-6
_BIAS_PENALTY = 1e-3


class LogisticModel(NamedTuple):
    """A linear model of the log odds."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        return sigmoid(features @ self.weights + self.bias)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities that sum to 1 along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(features: np.ndarray, targets: np.ndarray, l2: float) -> LogisticModel:
    """Minimize the log loss plus ``l2 / 2`` times the squared weights, using damped Newton steps.

    Targets must be in [0, 1]. The bias is weakly regularized so that it stays finite when all
    targets are the same. With no training rows, the model always predicts 0.5.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], l2), _BIAS_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - targets) + penalties * weights
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return LogisticModel(weights[:-1], float(weights[-1]))
