"""A second-order factorization machine over sets of terms.

Factors have alternating signs in the dot products, as in Blondel et al. (ICML 2016). Otherwise, terms that all
interact with the same other terms, such as many insults with group names, would be forced to interact with
each other too.
"""

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from barwright.llm.texts import Ragged


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Hyperparameters for training with ``steps`` iterations of mini-batch Adagrad on the logistic loss.

    ``weight_penalty`` is an L1 penalty on the weights and ``factor_penalty`` is a group lasso penalty on each
    term's factor vector, both relative to the summed loss. They shrink uninformative terms to exactly 0, so long
    texts do not accumulate noise. Terms more strongly associated with one label get a higher learning rate and
    a lower penalty, as in Wang and Manning (ACL 2012).
    """

    rank: int = 8
    steps: int = 1_500
    batch_size: int = 128
    learning_rate: float = 0.5
    factor_learning_rate: float = 0.1
    weight_penalty: float = 0.2
    factor_penalty: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model of a term set's log-odds as the sum of a bias, term weights and pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, term_sets: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each row of distinct term IDs."""
        factors = self.factors[term_sets.items]
        linear_scores = term_sets.totals(
            self.weights[term_sets.items] - _half_signed_squared_norms(factors),
            np.float64,
        )
        return _sigmoid(
            self.bias
            + linear_scores
            + _half_signed_squared_norms(term_sets.totals(factors, np.float64))
        )


def fit_factorization_machine(
    term_sets: Ragged,
    labels: np.ndarray,
    num_terms: int,
    settings: FactorizationMachineSettings,
) -> FactorizationMachine:
    """Fit a model to rows of term IDs below ``num_terms``. Return a bias-only model unless both labels occur."""
    rng = np.random.default_rng(settings.seed)
    num_positives = int(labels.sum())
    bias = _AdagradParameter(
        np.log([[(num_positives + 0.5) / (len(labels) - num_positives + 1)]]),
        settings.learning_rate,
        0,
    )
    if num_positives in (0, len(labels)):
        return FactorizationMachine(
            bias.values.item(),
            np.zeros(num_terms),
            np.zeros((num_terms, settings.rank)),
        )
    log_odds_shift = _term_log_odds_shift(term_sets, labels, num_terms)[:, None]
    penalty_scale = 1 / (len(labels) * log_odds_shift)
    weights = _AdagradParameter(
        np.zeros((num_terms, 1)),
        settings.learning_rate * log_odds_shift,
        settings.weight_penalty * penalty_scale,
    )
    initial_factors = rng.normal(0, 0.01, (num_terms, settings.rank))
    factors = _AdagradParameter(
        initial_factors,
        settings.factor_learning_rate * log_odds_shift,
        settings.factor_penalty * penalty_scale,
    )

    rows = term_sets.to_arrow()
    for _ in range(settings.steps):
        batch_indices = rng.integers(len(labels), size=settings.batch_size)
        batch = Ragged.of(rows.take(batch_indices))
        multi_hot = np.zeros((settings.batch_size, num_terms), np.float32)
        multi_hot[batch.owners(), batch.items.to_numpy()] = 1
        factor_sums = multi_hot @ factors.values
        linear_scores = multi_hot @ (
            weights.values - _half_signed_squared_norms(factors.values)[:, None]
        )
        logits = (
            bias.values
            + linear_scores
            + _half_signed_squared_norms(factor_sums)[:, None]
        )
        errors = (
            _sigmoid(logits) - labels[batch_indices, None].astype(np.float32)
        ) / settings.batch_size
        weight_grad = multi_hot.T @ errors
        factors.descend(
            (multi_hot.T @ (errors * factor_sums) - weight_grad * factors.values)
            * _signs(settings.rank)
        )
        weights.descend(weight_grad)
        bias.descend(errors.sum(keepdims=True))
    return FactorizationMachine(
        bias.values.item(), weights.values[:, 0], factors.values
    )


class _AdagradParameter:
    """A parameter matrix optimized by proximal Adagrad, with per-row step size and shrinkage."""

    def __init__(
        self, values: np.ndarray, learning_rate: ArrayLike, penalty: ArrayLike
    ):
        self.values = values.astype(np.float32)
        self._learning_rate = np.float32(learning_rate)
        self._penalty = np.float32(penalty)
        self._squares = np.full((len(values), 1), 1e-4, np.float32)

    def descend(self, gradient: np.ndarray) -> None:
        self._squares += (gradient**2).sum(axis=1, keepdims=True) / max(
            gradient.shape[1], 1
        )
        step_size = self._learning_rate / np.sqrt(self._squares)
        updated = self.values - step_size * gradient
        row_norms = np.sqrt((updated**2).sum(axis=1, keepdims=True))
        self.values = updated * np.maximum(
            0, 1 - step_size * self._penalty / np.maximum(row_norms, 1e-12)
        )


def _term_log_odds_shift(
    term_sets: Ragged, labels: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return each term's absolute log-odds shift, smoothed by two pseudo-counts at the base rate and floored at 0.1."""
    term_ids = np.asarray(term_sets.items)
    base_rate = labels.mean()
    is_positive = np.repeat(labels == 1, term_sets.sizes())
    pos_counts, neg_counts = (
        np.bincount(term_ids[mask], minlength=num_terms)
        for mask in (is_positive, ~is_positive)
    )
    return np.maximum(
        np.abs(
            np.log((pos_counts / base_rate + 2) / (neg_counts / (1 - base_rate) + 2))
        ),
        0.1,
    )


def _signs(rank: int) -> np.ndarray:
    return np.resize(np.float32([1, -1]), rank)


def _half_signed_squared_norms(vectors: np.ndarray) -> np.ndarray:
    return 0.5 * (vectors**2 * _signs(vectors.shape[1])).sum(axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
