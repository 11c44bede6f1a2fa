"""A sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Boosted shallow trees generate candidate rules: each path to a node is a conjunction of threshold
conditions. Lasso logistic regression selects a few, which compile into one Spark expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from wiretally.llm.logistic import fit_logistic, sigmoid

_LEARNING_RATE, _ROWS_PER_TREE = 0.4, 4_000

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Any) -> Any:
        """Evaluate the rule on a mapping of feature names to arrays or on a Spark struct column."""
        predicates = (
            features[name] > threshold if above else features[name] <= threshold
            for name, above, threshold in self.conditions
        )
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {'>' if above else '<='} {threshold:.4g}"
            for name, above, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return a Spark expression for the probability of label 1, given a feature struct."""
        terms = (
            when(rule.holds(features), w).otherwise(0.0)
            for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = (f"{weight:+.2f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rules(
    features: Features,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble. If a class is absent, it has no rules and predicts a smoothed prior."""
    num_positives = int(labels.sum())
    prior = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    has_both_labels = 0 < num_positives < len(labels)
    rules = (
        _generate_candidate_rules(features, labels, prior, num_trees, max_depth)
        if has_both_labels
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})

    # Aggregate examples that match the same rules into one weighted row for the regression.
    matches = np.packbits([rule.holds(features) for rule in rules], axis=0).T
    patterns, pattern_ids, counts = np.unique(
        matches, axis=0, return_inverse=True, return_counts=True
    )
    design = np.unpackbits(patterns, axis=1, count=len(rules))
    # Penalise longer rules more, so the simpler of two equally predictive rules is selected.
    penalties = np.sqrt([len(rule.conditions) for rule in rules])
    targets = np.bincount(pattern_ids, labels) / counts
    intercept, weights = fit_logistic(design / penalties, targets, counts, lasso)
    selected = (
        (rule, weight)
        for rule, weight in zip(rules, (weights / penalties).tolist())
        if weight
    )
    return RuleEnsemble(
        intercept,
        {_centre_thresholds(rule, features): weight for rule, weight in selected},
    )


def _centre_thresholds(rule: Rule, features: Features) -> Rule:
    """Centre each threshold between the nearest values of examples matching the other conditions.

    An early split can lie close to examples that later splits exclude anyway. The adjusted rule
    matches the same training examples.
    """
    conditions = list(rule.conditions)
    for i, condition in enumerate(rule.conditions):
        others = (*conditions[:i], *conditions[i + 1 :])
        values = features[condition.feature][
            Rule(others).holds(features) if others else ...
        ]
        low = values[values <= condition.threshold]
        high = values[values > condition.threshold]
        if len(low) and len(high):
            conditions[i] = condition._replace(
                threshold=float(low.max() + high.min()) / 2
            )
    return Rule(tuple(conditions))


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, prior: float, num_trees: int, max_depth: int
) -> list[Rule]:
    """Boost trees on sampled rows and features; return the shortest rule per matched row set."""
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), prior)
    candidates = []
    for _ in range(num_trees):
        residuals = labels - sigmoid(logits)
        rows = rng.permutation(len(labels))[:_ROWS_PER_TREE]
        names = rng.permutation(list(features))[: len(features) // 2 + 1].tolist()
        sampled_features = {name: features[name] for name in names}
        tree_predictions = np.zeros(len(labels))
        for rule, node_rows in _grow_tree(
            sampled_features, residuals, rows, (), max_depth
        ):
            candidates.append(rule)
            tree_predictions[rule.holds(features)] = residuals[node_rows].mean()
        logits += _LEARNING_RATE * tree_predictions

    shortest_rules: dict[bytes, Rule] = {}
    for rule in sorted(candidates, key=lambda rule: len(rule.conditions)):
        shortest_rules.setdefault(np.packbits(rule.holds(features)).tobytes(), rule)
    return list(shortest_rules.values())


def _grow_tree(
    features: Features,
    residuals: np.ndarray,
    rows: np.ndarray,
    path: tuple[Condition, ...],
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow a regression tree and yield each non-root node's rule and row indices in pre-order."""
    if max_depth == 0 or len(rows) < 2:
        return
    gain, _, threshold, name = max(
        (*_find_best_split(values[rows], residuals[rows]), name)
        for name, values in features.items()
    )
    if gain < 1e-9:
        return
    for above in (False, True):
        child_path = (*path, Condition(name, above, threshold))
        child_rows = rows[(features[name][rows] > threshold) == above]
        yield Rule(child_path), child_rows
        yield from _grow_tree(
            features, residuals, child_rows, child_path, max_depth - 1
        )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray
) -> tuple[float, float, float]:
    """Return the best split's squared error reduction, relative gap width and gap midpoint."""
    order = np.argsort(values, kind="stable")
    values, size = values[order], len(values)
    left_sizes = np.arange(1, size)
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    gains = np.where(
        np.diff(values) > 0, left_sums**2 * size / (left_sizes * (size - left_sizes)), 0
    )
    best = gains.argmax()
    low, high = values[best : best + 2].tolist()
    return (
        round(float(gains[best]), 9),
        (high - low) / (np.ptp(values) or 1),
        (low + high) / 2,
    )
