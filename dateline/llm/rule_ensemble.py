"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, "Predictive learning via rule
ensembles", 2008) to a bounded sample and compile it into a Spark expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
threshold conditions. Logistic regression with a lasso (L1) penalty then selects a sparse subset.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BINS = 64
_MIN_LEAF = 5
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """A threshold predicate on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability as a Spark expression over the feature columns."""
        terms = (
            F.when(_evaluate_rule(rule, features), w).otherwise(0.0)
            for rule, w in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, minimising mean log loss with L1 strength ``penalty``.

    If either class is missing or no split is found, the model predicts the smoothed positive rate.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if labels.sum() in (0, len(labels)):
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same samples, keeping the first (the shortest on its path).
    rules_by_mask = {}
    for rule in _Booster(features, labels, prior, seed).rules(n_trees, max_depth):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    if not (rules := list(rules_by_mask.values())):
        return RuleEnsemble(prior, {})
    intercept, *weights = lasso_logistic(
        [_evaluate_rule(rule, features) for rule in rules], labels, penalty
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def lasso_logistic(
    columns: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty: float,
    tolerance: float = 1e-6,
) -> list[float]:
    """Fit an intercept and weights for boolean columns by accelerated proximal gradient descent.

    Stops when no weight can reduce the penalised loss by more than ``tolerance`` per unit change.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be positive, or separable labels have no best weights."
        )
    # Collapse samples that match the same rules into one row, weighted by their count.
    matrix = np.column_stack([np.ones(len(labels), bool), *columns])
    packed = np.packbits(matrix, axis=1)
    _, unique_indices, inverse, counts = np.unique_all(
        packed.view(f"S{packed.shape[1]}").ravel()
    )
    matrix = matrix[unique_indices].astype(float)
    freq = counts / len(labels)
    positive_freq = np.bincount(inverse, labels) / len(labels)

    means = np.append(0, freq @ matrix[:, 1:])
    matrix -= means
    step = 4 / np.linalg.eigvalsh(matrix.T * freq @ matrix)[-1]
    shrinkage = np.append(0, np.full(len(columns), step * penalty))
    weights = lookahead = np.zeros(len(means))
    n_steps = 0
    while True:
        updated = lookahead - step * (
            (freq * _sigmoid(matrix @ lookahead) - positive_freq) @ matrix
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(updated - lookahead).max() <= step * tolerance:
            return [float(updated[0] - updated @ means), *updated[1:].tolist()]
        # Adaptive restart: reset the momentum whenever it opposes the descent direction.
        n_steps = 0 if (lookahead - updated) @ (updated - weights) > 0 else n_steps + 1
        weights, lookahead = updated, updated + n_steps / (n_steps + 3) * (
            updated - weights
        )


class _Booster:
    """Gradient boosting on binned features, used only to generate candidate rules."""

    def __init__(
        self,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        prior: float,
        seed: int,
    ):
        self.features, self.labels = features, labels
        self.thresholds = {
            name: _candidate_thresholds(values) for name, values in features.items()
        }
        self.bins = {
            name: np.searchsorted(self.thresholds[name], features[name])
            for name in features
        }
        self.log_odds = np.full(len(labels), prior)
        self.random = np.random.default_rng(seed)

    def rules(self, n_trees: int, max_depth: int) -> Iterator[Rule]:
        names = list(self.features)
        for _ in range(n_trees):
            probs = _sigmoid(self.log_odds)
            stats = np.stack(
                [self.labels - probs, probs * (1 - probs), np.ones(len(probs))]
            )
            # Subsample half of the features per tree to diversify the rules.
            candidates = self.random.permutation(names)[
                : math.ceil(len(names) / 2)
            ].tolist()
            yield from self._grow(
                (), np.arange(len(probs)), stats, candidates, max_depth
            )

    def _grow(
        self,
        path: Rule,
        rows: np.ndarray,
        stats: np.ndarray,
        candidates: list[str],
        max_depth: int,
    ) -> Iterator[Rule]:
        node_stats = stats[:, rows]
        splits = (
            self._best_split(name, rows, node_stats)
            for name in candidates
            if len(path) < max_depth
        )
        gain, feature, threshold = max(splits, default=(0, None, None))
        if gain <= 0:
            self.log_odds[rows] += (
                _LEARNING_RATE * node_stats[0].sum() / (node_stats[1].sum() + 1)
            )
            return
        for above in (False, True):
            condition = Condition(feature, above, threshold)
            yield (rule := (*path, condition))
            child_rows = rows[condition.holds(self.features)[rows]]
            yield from self._grow(rule, child_rows, stats, candidates, max_depth)

    def _best_split(
        self, name: str, rows: np.ndarray, stats: np.ndarray
    ) -> tuple[float, str, float]:
        """Find a feature's best split; ``stats`` holds each row's residual, Hessian and count (1)."""
        thresholds = np.append(self.thresholds[name], np.inf)
        bins = self.bins[name][rows]
        left = np.cumsum(
            [np.bincount(bins, values, len(thresholds)) for values in stats], axis=1
        )
        total = left[:, -1:]
        left_score, right_score, parent_score = (
            s[0] ** 2 / (s[1] + 1) for s in (left, total - left, total)
        )
        is_valid = np.minimum(left[2], total[2] - left[2]) >= _MIN_LEAF
        gains = np.where(is_valid, left_score + right_score - parent_score, 0)
        return float(gains.max()), name, float(thresholds[gains.argmax()])


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at the quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(_BINS) / _BINS, method="lower")
    widest_gaps = np.argsort(np.diff(distinct))[-_BINS:]
    indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    indices = indices[indices + 1 < len(distinct)]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _evaluate_rule(
    rule: Rule, features: Mapping[str, Column | np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
