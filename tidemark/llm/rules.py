"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Boosted trees are used only to generate candidate rules, one per root-to-node path. Lasso logistic regression then
selects a small subset, which is compiled into an interpretable Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tidemark.llm.learning import sigmoid

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 3
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 30, 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, values: T) -> T:
        """Evaluate the condition on a Spark column or NumPy array of the statistic's values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model: the log-odds are ``intercept`` plus the weights of the rules whose conditions all hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Build a Spark expression for the predicted probability from a struct column of statistics."""
        terms = [
            when(
                reduce(and_, [cond.holds(statistics[cond.statistic]) for cond in rule]),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_pairwise_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    middle = len(terms) // 2
    return (
        _pairwise_sum(terms[:middle]) + _pairwise_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain (reduction in squared error) and threshold of the best split on ``values``."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    left_counts = np.arange(1, len(values))
    right_counts = len(values) - left_counts
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(left_counts, right_counts) >= _MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 * len(values) / (left_counts * right_counts)
    best = int(gains.argmax())
    return float(gains[best]), float(sorted_values[best] + sorted_values[best + 1]) / 2


def _extend_path(path: Rule, condition: Condition) -> Rule:
    """Add a condition to the path, replacing any looser one with the same statistic and direction."""
    others = [
        old
        for old in path
        if (old.statistic, old.above) != (condition.statistic, condition.above)
    ]
    return tuple(sorted([*others, condition]))


def _iter_tree_paths(
    features: dict[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree on ``rows`` and yield ``(path, is_leaf)`` for each node."""
    gain = 0.0
    if depth and len(rows) >= 2 * _MIN_LEAF_ROWS:
        splits = [
            (*_find_best_split(values[rows], residuals[rows]), name)
            for name, values in features.items()
        ]
        gain, threshold, name = max(splits)
    is_leaf = gain < 1e-9
    yield path, is_leaf
    for above in () if is_leaf else (False, True):
        condition = Condition(name, above, threshold)
        child_rows = rows[condition.holds(features[name][rows])]
        yield from _iter_tree_paths(
            features, residuals, child_rows, depth - 1, _extend_path(path, condition)
        )


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    log_odds: float,
    num_trees: int,
    max_depth: int,
) -> dict[Rule, np.ndarray]:
    """Return rules from boosted trees with their row masks. Each tree subsamples half of the rows and features."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), log_odds)
    all_rows = np.ones(len(labels), bool)
    masks: dict[Rule, np.ndarray] = {}
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        rows = np.flatnonzero(rng.random(len(labels)) < max(0.5, 50 / len(labels)))
        names = rng.permutation(list(features))[: (len(features) + 1) // 2].tolist()
        for rule, is_leaf in _iter_tree_paths(
            {name: features[name] for name in names}, residuals, rows, max_depth
        ):
            mask = masks[rule] = reduce(
                and_, [cond.holds(features[cond.statistic]) for cond in rule], all_rows
            )
            if is_leaf:
                margins[mask] += (
                    _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )
    shortest_by_mask = {
        np.packbits(masks[rule]).tobytes(): rule
        for rule in sorted(masks, key=len, reverse=True)
    }
    return {
        rule: masks[rule] for rule in sorted(shortest_by_mask.values(), key=len) if rule
    }


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean logistic loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step solves a penalised quadratic approximation by coordinate descent, with columns centred to
    eliminate the intercept. A backtracking line search halves the step until the objective decreases.
    """

    def objective(intercept: float, weights: np.ndarray) -> float:
        margins = intercept + design @ weights.astype(design.dtype)
        return float(
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalty * np.abs(weights).sum()
        )

    intercept, weights = 0.0, np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(intercept + design @ weights.astype(design.dtype))
        residuals = (labels - probs).astype(design.dtype)
        hessians = np.maximum(probs * (1 - probs), 1e-5)
        means = hessians @ design / hessians.sum()
        scaled = design - means
        neg_gradient = (residuals @ scaled / len(labels)).astype(np.float64)
        scaled *= np.sqrt(hessians / len(labels))[:, None]
        gram = (scaled.T @ scaled).astype(np.float64) + 1e-9 * np.eye(len(weights))
        new_weights = weights.copy()
        for _ in range(_SWEEPS):
            for column in np.flatnonzero(
                (new_weights != 0) | (np.abs(neg_gradient) > penalty)
            ):
                correlation = (
                    neg_gradient[column] + gram[column, column] * new_weights[column]
                )
                soft_thresholded = (
                    np.sign(correlation)
                    * max(abs(correlation) - penalty, 0)
                    / gram[column, column]
                )
                neg_gradient -= gram[column] * (soft_thresholded - new_weights[column])
                new_weights[column] = soft_thresholded
        step = new_weights - weights
        intercept_step = float(residuals.sum() / hessians.sum() - means @ step)
        loss = objective(intercept, weights)
        while (step_size := np.abs(step).max(initial=abs(intercept_step))) > _TOLERANCE:
            if objective(intercept + intercept_step, weights + step) < loss:
                break
            intercept_step = intercept_step / 2
            step = step / 2
        if step_size <= _TOLERANCE:
            break
        intercept, weights = intercept + intercept_step, weights + step
    return intercept, weights


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts binary labels (0 or 1) from the named features.

    If either class is missing or no rule separates them, return an intercept-only model that predicts the smoothed
    positive rate.
    """
    positives = int(labels.sum())
    log_odds = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    masks = (
        _generate_candidate_rules(features, labels, log_odds, trees, depth)
        if 0 < positives < len(labels)
        else {}
    )
    if not masks:
        return RuleEnsemble(log_odds, {})
    intercept, weights = fit_lasso_logistic(
        np.array(list(masks.values()), np.float32).T, labels, penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(masks, weights) if weight},
    )
