"""Multinomial logistic regression by FTRL-Proximal (McMahan et al. 2013), and temperature scaling (Guo et al. 2017)."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURE_BOUNDS = 0.01, 100.0
_BISECTION_STEPS = 40


@dataclass(frozen=True)
class FtrlParams:
    """Elastic net penalties and the per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`."""

    l1: float = 0.02
    l2: float = 0.01
    alpha: float = 1.0
    beta: float = 0.05


class FtrlLearner:
    """Online FTRL-Proximal learner. A weight stays exactly zero until its accumulated gradient exceeds `l1` in magnitude."""

    def __init__(self, features: int, classes: int, penalties: FtrlParams):
        self._penalties = penalties
        self._pull = np.zeros((features, classes), np.float32)
        self._squares = np.zeros((features, classes), np.float32)

    def weights(self) -> np.ndarray:
        return self._leader(self._pull, self._squares)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example. Its feature indices must be unique."""
        z = self._pull.take(features, axis=0)
        grad_sq_sum = self._squares.take(features, axis=0)
        weights = self._leader(z, grad_sq_sum)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        self._pull[features] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum))
            / self._penalties.alpha
            * weights
        )
        self._squares[features] = new_grad_sq_sum

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        l1 = self._penalties.l1
        l2 = self._penalties.l2
        alpha = self._penalties.alpha
        beta = self._penalties.beta
        return (np.clip(z, -l1, l1) - z) / ((beta + np.sqrt(grad_sq_sum)) / alpha + l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on these examples, or 1 if there are none.

    Targets use Laplace smoothing, so a sample with no misclassifications doesn't push probabilities to 0 and 1.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    low, high = _TEMPERATURE_BOUNDS
    for _ in range(_BISECTION_STEPS):
        mid = (low * high) ** 0.5
        is_overconfident = np.sum((softmax(logits / mid) - targets) * logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid
