"""A sparse rule ensemble (Friedman and Popescu, 2008) for two classes.

Shallow boosted trees propose the rules: the path to each of their nodes is one conjunction of
thresholds. A lasso logistic regression then weighs all rules together and sets most weights to zero.
What remains is short enough to read, and compiles to a single column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from staywatch.llm.arrays import sigmoid

NUM_TREES = 40
TREE_DEPTH = 3
SHRINKAGE = 0.3
NUM_QUANTILES = 128
MIN_LEAF_ROWS = 3
LASSO_PENALTY = 1e-3
NEWTON_STEPS = 25
COORDINATE_DESCENT_PASSES = 30
TOLERANCE = 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Works alike on an array and on a column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """The logit is the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        positive: np.ndarray,
        shares: np.ndarray,
        penalty: float = LASSO_PENALTY,
    ) -> RuleEnsemble:
        """Fit to rows whose ``shares`` add up to one. Without both classes there are no rules, only a prior."""
        if positive.all() or not positive.any():
            return cls(
                float(np.log((positive.sum() + 0.5) / ((~positive).sum() + 0.5))), {}
            )
        by_rows: dict[bytes, Rule] = {}
        for rule in sorted(
            set(_generate_candidate_rules(features, positive)),
            key=lambda rule: (len(rule), rule),
        ):
            by_rows.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(by_rows.values())
        design = np.column_stack(
            [
                np.ones(len(positive), bool),
                *(_evaluate_rule(rule, features) for rule in rules),
            ]
        )
        intercept, *weights = fit_lasso_logistic(
            design, positive, shares, penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """The model as a column expression over the given feature columns."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_lasso_logistic(
    design: np.ndarray, positive: np.ndarray, shares: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus ``penalty`` times the absolute weights of all columns but the first.

    Each Newton step solves its quadratic model by coordinate descent (Friedman et al., 2010). Equal
    rows of the Boolean ``design`` are pooled first.
    """
    packed = np.ascontiguousarray(np.packbits(design, axis=1))
    _, firsts, pools = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    design = design[firsts].astype(float)
    wanted, shares = np.bincount(pools, shares * positive), np.bincount(pools, shares)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            shares @ np.logaddexp(0, logits)
            - wanted @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        fitted = sigmoid(design @ weights)
        curvature = design.T @ (
            design * (shares * (fitted * (1 - fitted) + 1e-6))[:, None]
        )
        step = (
            _coordinate_descent(
                weights, design.T @ (shares * fitted - wanted), curvature, penalties
            )
            - weights
        )
        while np.abs(step).max() > TOLERANCE and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights


def _coordinate_descent(
    start: np.ndarray, slope: np.ndarray, curvature: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    weights = start.copy()
    for _ in range(COORDINATE_DESCENT_PASSES):
        for column in np.flatnonzero((weights != 0) | (np.abs(slope) > penalties)):
            pull = weights[column] * curvature[column, column] - slope[column]
            best = (
                np.sign(pull)
                * max(abs(pull) - penalties[column], 0)
                / curvature[column, column]
            )
            slope = slope + (best - weights[column]) * curvature[column]
            weights[column] = best
    return weights


def _evaluate_rule(rule: Rule, features: Mapping):
    return reduce(
        and_, (condition.holds(features[condition.feature]) for condition in rule)
    )


def _generate_candidate_rules(
    features: Features, positive: np.ndarray
) -> Iterator[Rule]:
    """Grow trees by gradient boosting, each on a random half of the rows, and give the path to every node."""
    random = np.random.default_rng(0)
    logits = np.zeros(len(positive))
    levels = np.linspace(0, 1, NUM_QUANTILES + 1)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(values, levels), values)
        for name, values in features.items()
    }
    for _ in range(NUM_TREES):
        fitted = sigmoid(logits)
        drawn = random.random(len(positive)) < 0.5
        moments = np.stack(
            [positive - fitted, fitted * (1 - fitted), np.ones(len(positive))]
        )
        nodes = [((), np.ones(len(positive), bool))]
        while nodes:
            path, inside = nodes.pop()
            rows = np.flatnonzero(inside & drawn)
            sides = (
                _find_best_split(features, bins, moments, rows)
                if len(path) < TREE_DEPTH
                else ()
            )
            for side in sides:
                nodes.append(
                    ((*path, side), inside & side.holds(features[side.feature]))
                )
                yield tuple(sorted((*path, side)))
            if not sides:
                logits[inside] += (
                    SHRINKAGE * moments[0, rows].sum() / (moments[1, rows].sum() + 1)
                )


def _find_best_split(
    features: Features, bins: Features, moments: np.ndarray, rows: np.ndarray
) -> Sequence[Condition]:
    """The two sides of the split that lowers the loss most, or none. ``moments`` are gradient, curvature and count."""
    own = moments[:, rows]
    best_gain = 1e-6
    best = None
    total = own.sum(axis=1, keepdims=True)
    for name, binned in bins.items():
        left = np.cumsum(
            [np.bincount(binned[rows], moment, NUM_QUANTILES) for moment in own], axis=1
        )
        right = total - left
        gains = (
            left[0] ** 2 / (left[1] + 1)
            + right[0] ** 2 / (right[1] + 1)
            - total[0] ** 2 / (total[1] + 1)
        )
        gains[np.minimum(left[2], right[2]) < MIN_LEAF_ROWS] = 0
        if gains.max() > best_gain:
            best_gain = gains.max()
            best = (name, binned[rows] <= gains.argmax())
    if best is None:
        return ()
    name, below = best
    values = features[name][rows]
    threshold = float(values[below].max() + values[~below].min()) / 2
    return Condition(name, False, threshold), Condition(name, True, threshold)
