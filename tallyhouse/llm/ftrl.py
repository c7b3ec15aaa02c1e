"""Sparse multinomial logistic regression and probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse training example: (feature indices, feature values, class index).
Example = tuple[np.ndarray, np.ndarray, int]

_TEMPERATURES = np.geomspace(0.05, 20, 201)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader with elastic net regularisation (McMahan et al., 2013).

    Attributes:
        alpha: Scale of the per-coordinate learning rate.
        beta: Smoothing term that damps the learning rate during a weight's first updates.
        l1: L1 strength. A weight is exactly zero while its accumulated gradient is within ``±l1``.
        l2: L2 strength, which shrinks the non-zero weights.
        epochs: Number of passes over the training examples.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], features: int, classes: int
    ) -> np.ndarray:
        """Train on the examples and return a weight matrix of shape ``(features, classes)``."""
        z = np.zeros((features, classes), np.float32)
        sqrt_n = np.zeros_like(z)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                indices, values, label = examples[example_index]
                active_z = z.take(indices, axis=0)
                active_sqrt_n = sqrt_n.take(indices, axis=0)
                weights = self._weights(active_z, active_sqrt_n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                sqrt_n[indices] = new_sqrt_n = np.sqrt(active_sqrt_n**2 + gradient**2)
                z[indices] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + sqrt_n) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy, or 1 if there are no examples.

    As in Platt scaling, the targets are smoothed to allow for one extra misclassified example.
    Otherwise a calibration set without errors would drive every probability to 0 or 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def cross_entropy(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1)
            - (targets * scaled_logits).sum(axis=1)
        ).mean()

    return float(min(_TEMPERATURES, key=cross_entropy))
