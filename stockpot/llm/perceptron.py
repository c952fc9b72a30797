"""A two-layer perceptron for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from stockpot.llm.fitting import Adam, fit_temperature, sigmoid

HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Perceptron:
    """An MLP with standardized inputs, a ReLU layer and one logit. Biases are in the last rows."""

    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return each layer's input (with bias column) and raw logits."""
        ones = np.ones((len(features), 1))
        inputs = np.hstack([(features - self.centre) / self.spread, ones])
        hidden = np.hstack([np.maximum(inputs @ self.first, 0), ones])
        return inputs, hidden, hidden @ self.second

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> Perceptron:
    """Minimize log loss with weight decay. If a class is missing, predict the smoothed prior."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    w_hidden = np.zeros((n_features + 1, HIDDEN_UNITS))
    w_output = np.zeros(HIDDEN_UNITS + 1)
    w_output[-1] = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    if labels.all() or not labels.any():
        return Perceptron(np.zeros(n_features), np.ones(n_features), w_hidden, w_output)

    w_hidden[:-1] = rng.normal(0, 0.3 * n_features**-0.5, (n_features, HIDDEN_UNITS))
    network = Perceptron(
        features.mean(axis=0), features.std(axis=0) + 1e-4, w_hidden, w_output
    )
    hidden_optimizer = Adam(w_hidden)
    output_optimizer = Adam(w_output)
    for step in range(_STEPS):
        batch_indices = rng.integers(len(features), size=_BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch_indices])
        logit_grads = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, w_output[:-1]) * (hidden[:, :-1] > 0)
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        hidden_optimizer.step(inputs.T @ hidden_grads + _WEIGHT_DECAY * w_hidden, lr)
        output_optimizer.step(hidden.T @ logit_grads + _WEIGHT_DECAY * w_output, lr)
    return network


def fit_perceptron(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Perceptron:
    """Train on a stratified 80% split and fit the temperature on the held-out 20%."""
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    held_out = rank_in_class % _CALIBRATION_STRIDE == 0
    network = _train(features[~held_out], labels[~held_out], seed)
    logits = network.layers(features[held_out])[2]
    return replace(network, temperature=fit_temperature(logits, labels[held_out]))
