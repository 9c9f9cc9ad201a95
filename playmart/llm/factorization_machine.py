"""A second-order factorization machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a latent factor vector. Each pair of features adds the dot product of their
factors, times both feature values, to the log-odds. The sum over all pairs is half of (the square of the sum - the
sum of the squares), so it can be computed in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_BATCH_PER_CLASS = 64
_WEIGHT_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.07
_INIT_SCALE = 0.02
# Pairwise interactions overfit far more easily than linear terms, so factors are regularized more than weights.
_FACTOR_PENALTY = 2.0
# Factors are frozen for this fraction of the steps, so interactions fit only what the linear terms can't explain.
_LINEAR_WARMUP_FRACTION = 0.4


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        get_features: Callable[[np.ndarray], np.ndarray],
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        steps: int,
    ) -> FactorizationMachine:
        """Minimize the logistic loss with proximal AdaGrad on class-balanced mini-batches.

        ``get_features`` returns the feature matrix for the given row indices. Each feature's penalty applies to the
        absolute value of its weight and the L2 norm of its factors, shrinking both to zero for irrelevant features.
        """
        rng = np.random.default_rng(0)
        n_features = len(penalties)
        model = cls(
            0.0, np.zeros(n_features), rng.normal(0, _INIT_SCALE, (n_features, rank))
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        targets = np.repeat([0, 1], _BATCH_PER_CLASS)
        bias_sum_sq = weight_sum_sq = factor_sum_sq = 1e-8
        for step in range(steps):
            batch = np.concatenate(
                [rng.choice(indices, _BATCH_PER_CLASS) for indices in class_indices]
            )
            bias_grad, weight_grads, factor_grads = model._slopes(
                get_features(batch), targets
            )
            bias_sum_sq += bias_grad**2
            weight_sum_sq += weight_grads**2
            factor_sum_sq += (factor_grads**2).sum(axis=1, keepdims=True) / max(rank, 1)
            lr_scale = min(1, 2 * (1 - step / steps))
            weight_lr = lr_scale * _WEIGHT_LEARNING_RATE / np.sqrt(weight_sum_sq)
            factor_lr = (
                lr_scale
                * _FACTOR_LEARNING_RATE
                / np.sqrt(factor_sum_sq)
                * (step >= _LINEAR_WARMUP_FRACTION * steps)
            )
            weights = model.weights - weight_lr * weight_grads
            factors = model.factors - factor_lr * factor_grads
            norms = np.linalg.norm(factors, axis=1, keepdims=True) + 1e-12
            model = cls(
                model.bias
                - lr_scale * _WEIGHT_LEARNING_RATE * bias_grad / np.sqrt(bias_sum_sq),
                np.sign(weights)
                * np.maximum(np.abs(weights) - weight_lr * penalties, 0),
                factors
                / (1 + factor_lr * _FACTOR_PENALTY * penalties[:, None] / norms),
            )
        return model

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        pairwise = ((features @ self.factors) ** 2).sum(axis=1) - features**2 @ (
            self.factors**2
        ).sum(axis=1)
        return (
            1 + np.tanh((self.bias + features @ self.weights + pairwise / 2) / 2)
        ) / 2

    def _slopes(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        errors = (self.probability(features) - targets) / len(targets)
        all_pairs_grads = features.T @ (errors[:, None] * (features @ self.factors))
        return (
            errors.sum(),
            errors @ features,
            all_pairs_grads - (errors @ features**2)[:, None] * self.factors,
        )
