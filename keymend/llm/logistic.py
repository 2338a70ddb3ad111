"""Logistic regression on a bounded number of rows, for small classifiers and score calibration."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit using the damped Newton method, with a ``ridge`` (L2) penalty on the standardised feature weights.

    With empty input, every probability is 0.5. With only one class, the model always predicts that class.
    """
    if not len(labels):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0, dtype=np.float64)
    std = features.std(axis=0, dtype=np.float64)
    std[std < 1e-9] = np.inf
    design = np.column_stack(((features - mean) / std, np.ones(len(labels))))
    penalty = np.append(np.full(len(mean), ridge), 0.01)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits).sum() - labels @ logits + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - labels) + penalty * weights
        weighted_design = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return LinearModel(
        weights[:-1] / std, float(weights[-1] - weights[:-1] @ (mean / std))
    )
