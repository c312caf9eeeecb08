"""A two-layer neural network for binary classification, calibrated with temperature scaling.

For temperature scaling, see Guo et al., "On calibration of modern neural networks" (ICML 2017).
"""

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1_500
BATCH_ROWS = 256
LEARNING_RATE = 0.01
FOLDS = 4

# L2 penalty, divided by the training row count so that smaller datasets are regularized more.
WEIGHT_PENALTY = 0.5

_TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class NeuralNetwork(NamedTuple):
    """A network with standardized inputs, one hidden ReLU layer and a single output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each row's label is 1."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> NeuralNetwork:
    """Train on all rows and fit the temperature on out-of-fold logits. Needs at least two rows."""
    fold_ids = np.arange(len(labels)) % FOLDS
    oof_logits = np.empty(len(labels))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        network = _fit(features[~is_held_out], labels[~is_held_out], seed)
        oof_logits[is_held_out] = network.logits(features[is_held_out])
    temperature = fit_temperature(oof_logits, labels)
    return _fit(features, labels, seed)._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Targets are Laplace-smoothed to avoid overconfidence on a few perfectly classified rows.
    """
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _fit(features: np.ndarray, labels: np.ndarray, seed: int) -> NeuralNetwork:
    """Minimize L2-regularized log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 0.02
    inputs = (features - center) / scale
    params = [
        rng.normal(0, 0.1, (features.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, 0.1, HIDDEN_UNITS),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, STEPS + 1):
        rows = rng.integers(len(labels), size=min(BATCH_ROWS, 2 * len(labels)))
        gradients = _compute_gradients(
            params, inputs[rows], labels[rows], WEIGHT_PENALTY / len(labels)
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (mean, mean_square) in zip(
            params, gradients, moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    return NeuralNetwork(center, scale, *params)


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + l2_penalty * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + l2_penalty * output_weights,
        errors.sum(keepdims=True),
    ]
