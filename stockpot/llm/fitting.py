"""Training utilities shared by the model-based operators: Adam and temperature scaling."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_TEMPERATURES = np.geomspace(0.02, 50, 400)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._sum = np.zeros_like(parameters)
        self._squares = np.zeros_like(parameters)
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step using ``gradient``."""
        self.steps += 1
        # The epsilon keeps the moments of unused parameters out of the slow subnormal range.
        buffer = gradient + 1e-15
        self._sum *= _MEAN_DECAY
        self._sum += buffer
        self._squares *= _SQUARE_DECAY
        self._squares += np.square(buffer, out=buffer)
        # Bias correction: divide each decayed sum by its total weight.
        learning_rate *= _geometric_sum(_SQUARE_DECAY, self.steps) ** 0.5
        learning_rate /= _geometric_sum(_MEAN_DECAY, self.steps)
        np.sqrt(self._squares, out=buffer)
        buffer += 1e-6
        np.divide(self._sum, buffer, out=buffer)
        buffer *= learning_rate
        self._parameters -= buffer


def _geometric_sum(decay: float, steps: int) -> float:
    return (1 - decay**steps) / (1 - decay)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_temperature(logits: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are none.

    Targets are smoothed as in Platt (1999) to avoid overconfidence when the sample has no errors.
    """
    if not len(logits):
        return 1.0
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(_TEMPERATURES, key=log_loss))
