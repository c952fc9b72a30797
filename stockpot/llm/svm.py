"""One-versus-one linear support vector machines on sparse rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from stockpot.llm.fitting import fit_temperature, sigmoid

_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.02
_CALIBRATION_STEP = 5


class SparseRow(NamedTuple):
    """The non-zero features of one example."""

    positions: np.ndarray
    values: np.ndarray


def fit_linear_svm(
    rows: Sequence[SparseRow], is_positive: np.ndarray, n_features: int
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    signs = np.where(is_positive, 1.0, -1.0)
    ridge = 0.5 / _COST
    hessian_diag = [row.values @ row.values + ridge for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = (
                signs[i] * (weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            step = max(-duals[i], -gradient / hessian_diag[i])
            if step:
                duals[i] += step
                weights[indices] += step * signs[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _fit_calibrated_svm(
    rows: Sequence[SparseRow], is_positive: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit an SVM whose margins are log odds, using temperature scaling on a 20% holdout."""
    is_holdout = np.arange(1, len(rows) + 1) % _CALIBRATION_STEP == 0
    weights = fit_linear_svm(
        [rows[i] for i in np.flatnonzero(~is_holdout)],
        is_positive[~is_holdout],
        n_features,
    )
    margins = np.array(
        [
            weights[rows[i].positions] @ rows[i].values
            for i in np.flatnonzero(is_holdout)
        ]
    )
    return fit_linear_svm(rows, is_positive, n_features) / fit_temperature(
        margins, is_positive[is_holdout]
    )


@dataclass(frozen=True)
class OneVersusOne:
    """One binary SVM per label pair. A positive margin predicts the first label of the pair."""

    labels: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, rows: Sequence[SparseRow], labels: Sequence[str], n_features: int
    ) -> "OneVersusOne":
        """Fit each pairwise SVM on the rows that have one of its two labels."""
        classes = tuple(sorted(set(labels)))
        pair_weights = []
        for pair in combinations(classes, 2):
            indices = [i for i, label in enumerate(labels) if label in pair]
            is_positive = np.array([labels[i] == pair[0] for i in indices])
            pair_weights.append(
                _fit_calibrated_svm([rows[i] for i in indices], is_positive, n_features)
            )
        return cls(classes, np.array(pair_weights, np.float32).reshape(-1, n_features))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each dense row's most-voted label and that label's minimum pairwise probability.

        Ties are broken by the higher minimum pairwise probability, then by label name.
        """
        margins = features @ self.weights.T
        votes = np.zeros((len(features), len(self.labels)))
        min_probs = np.ones_like(votes)
        for margin, pair in zip(margins.T, combinations(range(len(self.labels)), 2)):
            for label_index, label_margin in zip(pair, (margin, -margin)):
                votes[:, label_index] += label_margin > 0
                min_probs[:, label_index] = np.minimum(
                    min_probs[:, label_index], sigmoid(label_margin)
                )
        predicted = np.argmax(votes + min_probs / 2, axis=1)
        return (
            np.array(self.labels, object)[predicted],
            min_probs[np.arange(len(predicted)), predicted],
        )
