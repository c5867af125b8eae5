"""A sparse rule ensemble (Friedman and Popescu, "Predictive Learning via Rule Ensembles").

Shallow boosted trees generate candidate rules: every path from a root is a conjunction of
comparisons. Logistic regression with a lasso penalty then selects and weights a few of them. The
model is fitted on an in-memory sample and compiles to a single Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_TREES = 60
MAX_DEPTH = 3
L1_PENALTY = 3e-4

_ROWS_PER_TREE = 5000
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.1
# Logit magnitude used to represent a probability of 0 or 1.
_MAX_LOGIT = 40.0


class Condition(NamedTuple):
    """A threshold test: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose logit is the intercept plus the weights of the matching rules."""

    features: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    def probability(self, values: Column) -> Column:
        """Return the probability of label 1, given a struct column with one field per feature."""

        def to_predicate(condition: Condition) -> Column:
            above = values[self.features[condition.feature]] > condition.threshold
            return above if condition.above else ~above

        terms = (
            F.when(reduce(and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return one human-readable line per rule, in descending order of absolute weight."""

        def format_condition(condition: Condition) -> str:
            op = ">" if condition.above else "<="
            return f"{self.features[condition.feature]} {op} {condition.threshold:.4g}"

        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, rule))}"
            for rule, weight in ranked
        ]


def fit_rules(
    values: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    penalty: float = L1_PENALTY,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to the feature matrix `values`, with one 0/1 label per row.

    If all labels are equal, the model always predicts that label. With no labels, it predicts 1.
    """
    if labels.all() or not labels.any():
        return RuleEnsemble(
            tuple(features), _MAX_LOGIT if labels.all() else -_MAX_LOGIT, {}
        )
    candidates = set(
        _generate_candidate_rules(
            values, labels, num_trees, max_depth, np.random.default_rng(seed)
        )
    )
    # Deduplicate rules that match the same rows, keeping the shortest. The empty rule is the intercept.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted({(), *candidates}, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, values)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    matrix = np.column_stack([_evaluate_rule(rule, values) for rule in rules])
    intercept, *weights = fit_lasso(matrix, labels, penalty).tolist()
    nonzero_weights = {
        rule: weight for rule, weight in zip(rules[1:], weights) if weight
    }
    return RuleEnsemble(tuple(features), intercept, nonzero_weights)


def fit_lasso(matrix: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L1 logistic regression on boolean columns by proximal Newton. Column 0 is not penalized."""
    packed_rows = np.packbits(np.column_stack([matrix, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed_rows, axis=0, return_index=True, return_counts=True
    )
    design, labels, sample_weights = (
        matrix[unique_idx].astype(float),
        labels[unique_idx],
        counts / len(labels),
    )
    penalties = np.r_[0, np.full(design.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = (sample_weights * (probs - labels)) @ design
        scaled = (
            design
            * np.sqrt(sample_weights * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        target = _minimize_quadratic(weights, gradient, scaled.T @ scaled, penalties)
        next_weights = min(
            (target + (weights - target) * (1 - 0.5**k) for k in range(8)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-8:
            break
        weights = next_weights
    return weights


def _minimize_quadratic(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run greedy coordinate descent, updating the weight with the largest gain so that few change."""
    weights = initial_weights.copy()
    curvature = hessian.diagonal()
    for _ in range(2000):
        unpenalized = weights - gradient / curvature
        targets = np.sign(unpenalized) * np.maximum(
            np.abs(unpenalized) - penalties / curvature, 0
        )
        gains = curvature * (targets - weights) ** 2
        best = gains.argmax()
        if gains[best] < 1e-12:
            break
        gradient = gradient + hessian[best] * (targets[best] - weights[best])
        weights[best] = targets[best]
    return weights


def _generate_candidate_rules(
    values: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to every node of boosted trees, each fitted on a row sample and half the features."""
    residuals = labels - labels.mean()
    num_rows, num_features = values.shape
    for _ in range(num_trees):
        row_indices = rng.permutation(num_rows)[
            : min(_ROWS_PER_TREE, num_rows - num_rows // 4)
        ]
        feature_indices = rng.permutation(num_features)[: (num_features + 1) // 2]
        sample_values = values[row_indices]
        sample_residuals = residuals[row_indices]
        stack: list[Rule] = [()]
        while stack:
            path = stack.pop()
            mask = _evaluate_rule(path, sample_values)
            split = len(path) < max_depth and _find_best_split(
                sample_values[mask], sample_residuals[mask], feature_indices
            )
            if split:
                stack += [(*path, split), (*path, split._replace(above=False))]
            else:
                residuals[_evaluate_rule(path, values)] -= (
                    _LEARNING_RATE * sample_residuals[mask].mean()
                )
            yield tuple(sorted(path))


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, feature_indices: np.ndarray
) -> Condition | None:
    """Return the split that reduces the squared error most, or None if no valid split reduces it."""
    num_rows = len(residuals)
    if num_rows < 2 * _MIN_LEAF_ROWS:
        return None
    order = np.argsort(values[:, feature_indices], axis=0)
    sorted_values = np.take_along_axis(values[:, feature_indices], order, axis=0)
    left_counts = np.arange(1, num_rows)[:, None]
    left_sums = np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1]
    midpoints = (sorted_values[:-1] + sorted_values[1:]) / 2
    is_valid = (midpoints < sorted_values[1:]) & (
        np.minimum(left_counts, num_rows - left_counts) >= _MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 / (left_counts * (num_rows - left_counts))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] < 1e-12:
        return None
    return Condition(int(feature_indices[column]), True, float(midpoints[row, column]))


def _evaluate_rule(rule: Rule, values: np.ndarray) -> np.ndarray:
    masks = (
        (values[:, feature] > threshold) == above for feature, above, threshold in rule
    )
    return reduce(and_, masks, np.ones(len(values), bool))
