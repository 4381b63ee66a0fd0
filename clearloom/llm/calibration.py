"""Platt scaling of classifier margins to probabilities (Platt, "Probabilistic Outputs for SVMs", 1999)."""

from dataclasses import dataclass

import numpy as np

_REGULARIZATION_STRENGTH = 0.1
_NEWTON_STEPS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


@dataclass(frozen=True)
class Calibration:
    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def fit_calibration(margins: np.ndarray, is_positive: np.ndarray) -> Calibration:
    """Fit a sigmoid to the margins of held-out examples. Return the default calibration if either class is missing."""
    num_positive = int(is_positive.sum())
    num_negative = int((~is_positive).sum())
    if not num_positive or not num_negative:
        return Calibration()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        l2_penalty = _REGULARIZATION_STRENGTH / 2 * np.sum((params - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - targets * logits) + l2_penalty

    params = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ params)
        gradient = features.T @ (probs - targets) + _REGULARIZATION_STRENGTH * (
            params - prior
        )
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _REGULARIZATION_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-7 and loss(params - step) > loss(params):
            step /= 2
        params = params - step
    return Calibration(*params.tolist())
