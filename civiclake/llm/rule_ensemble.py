"""A sparse rule ensemble: tree paths weighted by lasso logistic regression and evaluated as a Spark expression."""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.3
_MIN_SAMPLES_LEAF = 2
_NEWTON_STEPS = 30
_COORDINATE_DESCENT_SWEEPS = 40
_CONVERGENCE_TOLERANCE = 1e-3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def strongest_objection(self, features: Column) -> Column:
        """Return the matching rule with the most negative weight as a string, or null if no negative rule matches."""
        negative_rules = sorted(
            (rule for rule, weight in self.weights.items() if weight < 0),
            key=self.weights.get,
        )
        descriptions = [
            F.when(_evaluate_rule(rule, features), " and ".join(map(str, rule)))
            for rule in negative_rules
        ]
        return F.coalesce(*descriptions, F.lit(None).cast("string"))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. A larger ``penalty`` keeps fewer rules; single-class labels yield no rules."""
    n_positive = int(labels.sum())
    intercept = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
    if n_positive in (0, len(labels)):
        return RuleEnsemble(intercept, {})

    # Deduplicate rules that match identical or complementary rows: keep the shortest, breaking ties by lowest support.
    candidates: dict[bytes, Rule] = {}
    paths = _generate_boosted_rules(features, labels, intercept, n_trees, max_depth)
    for rule in sorted(
        paths, key=lambda rule: (len(rule), _evaluate_rule(rule, features).sum())
    ):
        matches = _evaluate_rule(rule, features)
        candidates.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(candidates.values())
    design_matrix = np.column_stack(
        [
            np.ones(len(labels), bool),
            *[_evaluate_rule(rule, features) for rule in rules],
        ]
    )
    intercept, *weights = fit_lasso_logistic(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for boolean columns by minimising the mean log loss plus ``penalty`` times the weights' L1 norm.

    The first column is the intercept and is not penalised. Each Newton step is solved by coordinate descent.
    """
    packed = np.packbits(np.column_stack([design_matrix, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design_matrix = design_matrix[unique_idx].astype(float)
    sample_weights = counts / len(labels)
    labels = labels[unique_idx]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        prev_weights = weights.copy()
        neg_gradient = (sample_weights * (labels - probs)) @ design_matrix
        active_set = np.union1d(
            [0], np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalty))
        )
        active_columns = design_matrix[:, active_set]
        neg_gradient = neg_gradient[active_set]
        hessian = (
            active_columns.T * (sample_weights * np.maximum(probs * (1 - probs), 1e-3))
        ) @ active_columns
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for index, column in enumerate(active_set.tolist()):
                rho = neg_gradient[index] + hessian[index, index] * weights[column]
                new_weight = (
                    math.copysign(max(abs(rho) - (penalty if column else 0), 0), rho)
                    / hessian[index, index]
                )
                if new_weight != weights[column]:
                    neg_gradient -= hessian[index] * (new_weight - weights[column])
                    weights[column] = new_weight
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    intercept: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees with row and feature subsampling, and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), intercept)
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < 0.7
        feature_names = rng.choice(
            list(features), math.ceil(len(features) / 2), replace=False
        ).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            split = len(path) < max_depth and _find_best_split(
                {name: features[name][rows] for name in feature_names}, residuals[rows]
            )
            if not split:
                margins[node_mask] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield (*path, condition)


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the split, midway between adjacent values, that most reduces the residuals' squared error, if any."""
    n_samples = len(residuals)
    if n_samples < 2 * _MIN_SAMPLES_LEAF:
        return None
    n_left = np.arange(_MIN_SAMPLES_LEAF, n_samples - _MIN_SAMPLES_LEAF + 1)
    best_split, best_gain = None, 1e-9
    for name, values in features.items():
        order = np.argsort(values)
        lower = values[order[n_left - 1]]
        upper = values[order[n_left]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[n_left - 1]
        gains = np.where(
            lower < upper, left_sums**2 * n_samples / (n_left * (n_samples - n_left)), 0
        )
        best_idx = gains.argmax()
        if gains[best_idx] > best_gain:
            best_split = Condition(
                name, True, float(lower[best_idx] + upper[best_idx]) / 2
            )
            best_gain = gains[best_idx]
    return best_split


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, [condition.holds(features) for condition in rule])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    # Chaining hundreds of additions would build an expression tree deep enough to overflow the Spark analyser's stack.
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
