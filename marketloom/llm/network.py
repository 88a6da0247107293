"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 1e-4
_FOLDS = 3
_TEMPERATURES = np.geomspace(0.1, 10, 81)


class Network(NamedTuple):
    """Binary classifier with standardised inputs, a ReLU hidden layer and one logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    feature_dims: Sequence[int] = (1,),
    augmentations: Sequence[np.ndarray] = (),
    seed: int = 0,
) -> Network:
    """Train the network on 0/1 labels and calibrate its temperature on out-of-fold logits.

    ``feature_dims`` gives the number of columns in each feature. Features are scaled to equal total variance, so that
    high-dimensional ones don't dominate when labels are scarce. Each of the ``augmentations`` is an alternative feature
    matrix for the same examples, used to train the weights but not to calibrate the temperature.

    With fewer than two classes, return a constant model that predicts the smoothed positive rate, which is 0.5 for
    empty input.
    """
    if len(np.unique(labels)) < 2:
        input_dim = features.shape[1]
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return Network(
            np.zeros(input_dim),
            np.ones(input_dim),
            np.zeros((input_dim, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        )

    def fit_subset(rows: np.ndarray) -> Network:
        views = [view[rows] for view in (features, *augmentations)]
        return _fit_weights(
            np.vstack(views), np.tile(labels[rows], len(views)), feature_dims, seed
        )

    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    out_of_fold_logits = np.empty(len(labels))
    for fold in np.unique(folds):
        out_of_fold_logits[folds == fold] = fit_subset(folds != fold).logits(
            features[folds == fold]
        )
    return fit_subset(np.arange(len(labels)))._replace(
        temperature=fit_temperature(out_of_fold_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature. Labels are smoothed to avoid overconfidence on small samples."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, feature_dims: Sequence[int], seed: int
) -> Network:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    centre = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) * np.sqrt(
        np.repeat(feature_dims, feature_dims)
    )
    inputs = (features - centre) / scale
    input_dim = features.shape[1]
    params = [
        rng.normal(0, input_dim**-0.5, (input_dim, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = params
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        logit_grads = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
        grads = [
            inputs[batch_indices].T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            regularized_grad = grad + _WEIGHT_DECAY * param
            first_moment += 0.1 * (regularized_grad - first_moment)
            second_moment += 0.001 * (regularized_grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *params)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
