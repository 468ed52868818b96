"""Decision lists of threshold rules, learnt by sequential covering (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every third example is held out from rule growing and used for pruning.
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def covers(self, examples: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in a structured array that match the rule."""
        covered = np.ones(len(examples), bool)
        for condition in self.conditions:
            covered &= (
                examples[condition.statistic] > condition.threshold
            ) == condition.above
        return covered


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(F.expr(str(rule)), str(rule))
    return case_expr


def learn_rules(
    examples: np.ndarray,
    labels: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive rows of a structured array of statistics, best first.

    Each rule is grown until it covers only positive rows, then pruned on held-out rows. The rows
    it covers are removed before the next iteration. Learning stops at the first rule that covers
    fewer than `min_support` positive rows or has precision below `min_precision`.
    """
    rules = []
    while labels.any():
        label_order = np.argsort(labels, kind="stable")
        examples = examples[label_order]
        labels = labels[label_order]
        is_holdout = np.arange(len(labels)) % _PRUNING_STRIDE == _PRUNING_STRIDE - 1
        conditions = _grow_rule(examples[~is_holdout], labels[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout], labels[is_holdout])
        covered = rule.covers(examples)
        if labels[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> tuple[Condition, ...]:
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name in examples.dtype.names
            for split in _find_best_splits(name, examples, labels)
        ]
        gain, _, condition = max(
            splits, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = Rule((condition,)).covers(examples)
        examples, labels = examples[covered], labels[covered]
    return tuple(conditions)


def _find_best_splits(
    name: str, examples: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    """Return `(FOIL gain, margin, condition)` for the statistic's best split in each direction."""
    values, codes = np.unique(examples[name], return_inverse=True)
    if len(values) < 2:
        return []
    n_rows = np.cumsum(np.bincount(codes))[:-1]
    n_pos = np.cumsum(np.bincount(codes, labels))[:-1]
    splits = []
    for above, n, p in (
        (False, n_rows, n_pos),
        (True, len(labels) - n_rows, labels.sum() - n_pos),
    ):
        gains = p * np.log(np.maximum(p, 1) / n / labels.mean())
        best_idx = int(np.argmax(gains))
        low, high = values[best_idx : best_idx + 2].tolist()
        margin = (high - low) / (abs(high) + abs(low))
        splits.append(
            (
                gains[best_idx],
                margin,
                Condition(name, above, _rounded_midpoint(low, high)),
            )
        )
    return splits


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a threshold near the midpoint of two values, using few significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (n for n in rounded if abs(n - midpoint) < (high - low) / 4 and n < high), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...], examples: np.ndarray, labels: np.ndarray
) -> Rule:
    """Prune a rule to the shortest prefix of its conditions that maximises smoothed precision."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.covers(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(conditions[: n + 1]) for n in range(len(conditions))),
        key=smoothed_precision,
    )
