"""One-vs-one multiclass classification with linear support vector machines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAX_EPOCHS = 30
_TOLERANCE = 0.1


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per class pair. Column ``m`` of ``weights`` scores ``pairs[m, 0]`` positive, ``pairs[m, 1]`` negative."""

    classes: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, rows: np.ndarray, cost: float
    ) -> OneVsOneClassifier:
        """Train a binary SVM for each pair of classes on the samples indexed by ``rows``."""
        classes, class_ids = np.unique(labels[rows], return_inverse=True)
        pairs = np.array(list(combinations(range(len(classes)), 2)), int).reshape(-1, 2)
        weights = np.zeros((features.shape[1], len(pairs)))
        for i, (positive, negative) in enumerate(pairs):
            weights[:, i] = _fit_binary_svm(
                features, rows[class_ids == positive], rows[class_ids == negative], cost
            )
        return cls(classes, pairs, weights)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its minimum margin for each sample.

        Ties are broken by the minimum margin, which is +inf if there is only one class.
        """
        scores = features @ self.weights
        votes, min_margins = np.empty((2, len(features), len(self.classes)))
        for i in range(len(self.classes)):
            margins = np.hstack(
                [scores[:, self.pairs[:, 0] == i], -scores[:, self.pairs[:, 1] == i]]
            )
            votes[:, i], min_margins[:, i] = (margins > 0).sum(axis=1), margins.min(
                axis=1, initial=np.inf
            )
        predicted_ids = (votes + np.tanh(min_margins) / 3).argmax(axis=1)
        return (
            self.classes[predicted_ids],
            min_margins[np.arange(len(features)), predicted_ids],
        )


def _fit_binary_svm(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray, cost: float
) -> np.ndarray:
    """Minimize the class-balanced squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    rows = np.concatenate([positives, negatives])
    signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    diagonal = np.where(signs > 0, len(positives), len(negatives)) / (cost * len(rows))
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            sample = features[rows[i]]
            gradient = signs[i] * (weights @ sample) - 1 + diagonal[i] * duals[i]
            if gradient < 0 or duals[i] > 0:
                max_violation = max(max_violation, abs(gradient))
                delta = max(-gradient / (sample @ sample + diagonal[i]), -duals[i])
                duals[i] += delta
                weights += np.float32(delta * signs[i]) * sample
        if max_violation < _TOLERANCE:
            break
    return weights
