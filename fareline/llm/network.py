"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN_UNITS = 32
CALIBRATION_STRIDE = 5
_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_FEATURE_LIMIT = 6.0


@dataclass
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, self.standardized(features))[1]

    def standardized(self, features: np.ndarray) -> np.ndarray:
        """Convert features to z-scores, clipped so that one out-of-distribution value cannot dominate a prediction."""
        return np.clip(
            (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train a network, holding out every fifth row of each class to fit the temperature. Assumes shuffled rows."""
    holdout_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        holdout_mask[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    train_features = features[~holdout_mask].astype(np.float64)
    network = Network(
        train_features.mean(axis=0), train_features.std(axis=0) + 1e-3, []
    )
    network.weights = _train(
        network.standardized(train_features),
        labels[~holdout_mask],
        np.random.default_rng(seed),
    )
    if holdout_mask.any():
        network.temperature = fit_temperature(
            network.logits(features[holdout_mask]), labels[holdout_mask]
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes the cross-entropy of the scaled logits.

    Targets are Laplace-smoothed (rule of succession) to avoid overconfidence on a small sample with no errors.
    """
    num_positive = (labels == 1).sum()
    num_negative = (labels == 0).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Minimize the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    num_features = inputs.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[batch_indices])
        output_errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_errors = np.outer(output_errors, weights[2]) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_errors + _WEIGHT_DECAY * weights[0],
            hidden_errors.sum(axis=0),
            output_errors @ hidden + _WEIGHT_DECAY * weights[2],
            output_errors.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
