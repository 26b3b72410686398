"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
# Adam's decay rates for the first and second moments (beta1 and beta2).
MOMENTUM, SMOOTHING = 0.9, 0.999
# Every nth row of each label is held out for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer, and one output."""

    centre: np.ndarray
    scale: np.ndarray
    # Hidden weights and biases, then output weights and bias.
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 3000,
    seed: int = 0,
) -> Network:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    If either class is missing, training is skipped and the network always predicts
    (positives + 1) / (rows + 2), which is 0.5 for empty input.
    """
    num_features = features.shape[1]
    num_positive = int(labels.sum())
    rng = np.random.default_rng(seed)
    prior_log_odds = np.log([(num_positive + 1) / (len(labels) - num_positive + 1)])
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_size))
    weights = (
        hidden_weights,
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        prior_log_odds,
    )
    if num_positive in (0, len(labels)):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    _train(
        weights, (features[~is_holdout] - mean) / scale, labels[~is_holdout], steps, rng
    )
    network = Network(mean, scale, weights)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small, error-free sample.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t) for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train(
    weights: tuple,
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss with Adam and linear learning rate decay, updating `weights` in place."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        lr = LEARNING_RATE * (1 - step / steps)
        lr *= np.sqrt(1 - SMOOTHING**step) / (1 - MOMENTUM**step)
        gradients = _gradients(weights, inputs[batch_idx], labels[batch_idx])
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += (1 - MOMENTUM) * (gradient - m)
            v += (1 - SMOOTHING) * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)


def _gradients(weights: tuple, inputs: np.ndarray, labels: np.ndarray) -> tuple:
    activations, logits = _forward(weights, inputs)
    error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(error, weights[2]) * (activations > 0)
    return (
        inputs.T @ hidden_error + WEIGHT_DECAY * weights[0],
        hidden_error.sum(axis=0),
        activations.T @ error + WEIGHT_DECAY * weights[2],
        error.sum(keepdims=True),
    )


def _forward(weights: tuple, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    activations = np.maximum(inputs @ weights[0] + weights[1], 0)
    return activations, activations @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
