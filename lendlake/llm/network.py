"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
CALIBRATION_FOLDS = 3

_TRAINING_STEPS = 800
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer, and one output logit divided by ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.spread @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MlpClassifier:
    """Train a classifier on labels in [0, 1] and calibrate its temperature on out-of-fold logits.

    With fewer than two distinct labels, return a constant model that predicts the smoothed label mean.
    """
    if len(np.unique(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        n_features = features.shape[1]
        return MlpClassifier(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        )

    fold_ids = np.empty(len(labels), int)
    fold_ids[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )
    oof_logits = np.zeros(len(labels))
    for val_mask in (fold_ids == fold for fold in range(CALIBRATION_FOLDS)):
        oof_logits[val_mask] = _fit(
            features[~val_mask], labels[~val_mask], seed
        ).logits(features[val_mask])
    return replace(
        _fit(features, labels, seed), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature minimising log loss. Platt's smoothed targets keep it bounded on separable data."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda t: np.mean(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(features: np.ndarray, labels: np.ndarray, seed: int) -> MlpClassifier:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    feature_mean = features.mean(axis=0)
    feature_std = features.std(axis=0) + 1e-3
    inputs = (features - feature_mean) / feature_std
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    hidden_bias = np.zeros(HIDDEN_UNITS)
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    output_bias = np.zeros(1)
    parameters = (hidden_weights, hidden_bias, output_weights, output_bias)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * output_weights,
            error.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MlpClassifier(feature_mean, feature_std, *parameters)
