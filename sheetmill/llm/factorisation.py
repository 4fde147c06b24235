"""A second-order factorisation machine for sparse rows (Rendle, "Factorization machines", 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sheetmill.storage.task_files import register_pickle_by_value


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format: ``(row, feature, value)``."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one per non-zero entry, by row. Each sum is independent of other rows."""
        return np.bincount(self.row, terms, self.count)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimising the logistic loss with Adam."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.03
    weight_decay: float = 1e-3
    factor_decay: float = 1e-2
    seed: int = 42


@dataclass(frozen=True)
class FactorisationMachine:
    """A bias, linear weights, and latent factors whose dot products model pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        width: int,
        config: TrainingConfig,
    ) -> "FactorisationMachine":
        """Fit a model to rows of (features, values). With no rows, it always predicts 0.5."""
        model = cls(np.zeros(1), np.zeros(width), np.zeros((config.rank, width)))
        if not rows:
            return model
        rng = np.random.default_rng(config.seed)
        model.bias[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
        parameters = (model.bias, model.weights, model.factors)
        moments = [
            (np.zeros_like(values), np.zeros_like(values)) for values in parameters
        ]
        for step in range(1, config.steps + 1):
            batch_indices = rng.integers(len(rows), size=config.batch_rows)
            features, values = zip(*(rows[i] for i in batch_indices))
            row_indices = np.repeat(
                np.arange(len(batch_indices)), list(map(len, features))
            )
            batch = SparseRows(
                len(batch_indices),
                row_indices,
                np.concatenate(features),
                np.concatenate(values),
            )
            gradients = model._gradients(batch, labels[batch_indices], config)
            step_size = config.learning_rate * min(
                1, 2 * (1 - step / (config.steps + 1))
            )
            step_size *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for values, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                values -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-factor projections.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
        """
        logits = self.bias + rows.sums(self.weights[rows.feature] * rows.value)
        projections = [
            rows.sums(factor[rows.feature] * rows.value) for factor in self.factors
        ]
        sum_of_squares = rows.sums(
            (self.factors**2).sum(axis=0)[rows.feature] * rows.value**2
        )
        logits += (
            sum(projection**2 for projection in projections) - sum_of_squares
        ) / 2
        return (1 + np.tanh(logits / 2)) / 2, projections

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, config: TrainingConfig
    ) -> list[np.ndarray]:
        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.feature, terms, len(self.weights))

        probabilities, projections = self._forward(rows)
        errors = (probabilities - labels) / rows.count
        weighted_errors = errors[rows.row] * rows.value
        factor_gradients = (
            config.factor_decay - sum_by_feature(weighted_errors * rows.value)
        ) * self.factors
        for gradient, projection in zip(factor_gradients, projections):
            gradient += sum_by_feature(weighted_errors * projection[rows.row])
        return [
            errors.sum(),
            sum_by_feature(weighted_errors) + config.weight_decay * self.weights,
            factor_gradients,
        ]


register_pickle_by_value(__name__)
