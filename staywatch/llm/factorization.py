"""A second-order factorization machine (Rendle, 2010) for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from staywatch.llm.arrays import expand_ranges, sigmoid

FACTORS = 8
MINIBATCH_SIZE = 64
EPOCHS = 8
MIN_STEPS = 600
LEARNING_RATE = 0.3
WEIGHT_PENALTY = 1e-4
FACTOR_PENALTY = 1e-3
# AdaGrad epsilon, added to the square root of the accumulated squared gradients to keep rare features' updates small.
DAMPING = 1e-2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dense(self, rows: np.ndarray) -> np.ndarray:
        starts = self.offsets[rows]
        stops = self.offsets[rows + 1]
        entries = expand_ranges(starts, stops)
        matrix = np.zeros((len(rows), self.width), np.float32)
        matrix[
            np.repeat(np.arange(len(rows)), stops - starts), self.columns[entries]
        ] = self.values[entries]
        return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """The logit is ``bias + sum(weights[i] x[i]) + sum over i < j of (factors[i] . factors[j]) x[i] x[j]``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, num_factors: int = FACTORS
    ) -> FactorizationMachine:
        """Minimise the L2-regularised logistic loss with AdaGrad. With ``num_factors=0`` the model is linear."""
        rng = np.random.default_rng(0)
        prior_log_odds = np.log([(labels.sum() + 0.5) / ((~labels).sum() + 0.5)])
        initial_factors = rng.normal(0, 0.01, (features.width, num_factors))
        model = cls(
            prior_log_odds.astype(np.float32),
            np.zeros(features.width, np.float32),
            initial_factors.astype(np.float32),
        )
        parameters = (model.bias, model.weights, model.factors)
        accumulators = [np.zeros_like(parameter) for parameter in parameters]
        num_steps = (
            max(MIN_STEPS, EPOCHS * len(features) // MINIBATCH_SIZE)
            if len(features)
            else 0
        )
        for rows in np.resize(
            rng.permutation(len(features)), (num_steps, MINIBATCH_SIZE)
        ):
            gradients = model._gradients(features.dense(rows), labels[rows])
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter -= LEARNING_RATE * gradient / (np.sqrt(accumulator) + DAMPING)
        return model

    def logits(self, features: SparseRows) -> np.ndarray:
        row_batches = np.array_split(
            np.arange(len(features)), len(features) // MINIBATCH_SIZE + 1
        )
        return np.concatenate(
            [self._logits(features.dense(rows).astype(float)) for rows in row_batches]
        )

    def _logits(self, batch: np.ndarray) -> np.ndarray:
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        interactions = ((batch @ self.factors) ** 2).sum(axis=1) - batch**2 @ (
            self.factors**2
        ).sum(axis=1)
        return self.bias + batch @ self.weights + interactions / 2

    def _gradients(
        self, batch: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        errors = (sigmoid(self._logits(batch)) - labels) / len(batch)
        factor_grad = (
            batch.T @ (errors[:, None] * (batch @ self.factors))
            - self.factors * (errors @ batch**2)[:, None]
        )
        return (
            errors.sum(),
            errors @ batch + WEIGHT_PENALTY * self.weights,
            factor_grad + FACTOR_PENALTY * self.factors,
        )
