"""Optimisers for the small models that are fitted on bounded samples."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few raw scores to the probability of label 1."""

    weights: np.ndarray
    bias: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid((scores * self.weights).sum(axis=1) + self.bias)


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | None = None
) -> Calibration:
    """Fit Platt scaling by Newton's method, given one row of held-out scores per example.

    The targets are smoothed as Platt proposes, so that the weights stay finite when the classes are separable.
    """
    sample_weight = (
        np.ones(len(labels))
        if sample_weight is None
        else sample_weight / sample_weight.mean()
    )
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    mean = scores.mean(axis=0)
    scale = scores.std(axis=0) + 1e-9
    features = np.column_stack([(scores - mean) / scale, np.ones(len(labels))])
    ridge = 1e-3 * np.eye(features.shape[1])

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weight * (predicted - targets)) + ridge @ coefficients
        )
        step = np.linalg.solve(
            (features.T * sample_weight * predicted * (1 - predicted)) @ features
            + ridge,
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    weights = coefficients[:-1] / scale
    return Calibration(weights, float(coefficients[-1] - weights @ mean))


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates the given parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]) -> None:
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self._parameters[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-6)
            )
