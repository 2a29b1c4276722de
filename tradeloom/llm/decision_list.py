"""Learn an ordered list of threshold rules by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

Each rule is grown on two thirds of the examples by greedily adding the condition with the highest FOIL
information gain, then pruned to the prefix that scores best on the held-out third. The covered examples are
removed and the next rule is learned from the remainder, until a rule's weighted precision no longer exceeds 50%.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tradeloom.functions.expressions import case_when

MAX_RULES = 32
# Minimum number of positive examples that a rule must cover.
MIN_SUPPORT = 3


class Condition(NamedTuple):
    statistic: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. Rows that match no rule are classified as negative."""

    rules: tuple[tuple[Condition, ...], ...]

    def conjunctions(self) -> list[str]:
        """Return each rule as a human-readable SQL predicate."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_rule(self) -> str:
        """Build a SQL `CASE` expression that returns the text of the first matching rule, or null."""
        return (
            case_when({rule: rule for rule in self.conjunctions()})
            if self.rules
            else "string(NULL)"
        )


@dataclass(frozen=True)
class _Examples:
    statistics: dict[str, np.ndarray]
    in_class: np.ndarray
    weights: np.ndarray

    def select(self, mask: np.ndarray) -> "_Examples":
        statistics = {name: values[mask] for name, values in self.statistics.items()}
        return _Examples(statistics, self.in_class[mask], self.weights[mask])

    def meeting(self, rule: Sequence[Condition]) -> np.ndarray:
        mask = np.ones(len(self.weights), bool)
        for statistic, at_least, threshold in rule:
            mask &= (self.statistics[statistic] >= threshold) == at_least
        return mask

    def net_gain(self, rule: Sequence[Condition]) -> float:
        """Return the total weight of the rule's true positives minus that of its false positives."""
        return float(
            np.where(self.in_class, self.weights, -self.weights)[
                self.meeting(rule)
            ].sum()
        )


def learn_decision_list(
    statistics: dict[str, np.ndarray], in_class: np.ndarray, weights: np.ndarray
) -> DecisionList:
    """Learn rules that cover the positive (`in_class`) examples. Example order must be independent of content."""
    remaining = _Examples(statistics, in_class, weights)
    rules = []
    while len(rules) < MAX_RULES:
        rank_in_class = np.where(
            remaining.in_class,
            np.cumsum(remaining.in_class),
            np.cumsum(~remaining.in_class),
        )
        # On small datasets the pruning fold may contain no examples covered by a good rule, so try each fold.
        for fold in range(3):
            prune_mask = rank_in_class % 3 == fold
            if rule := _prune_rule(
                _grow_rule(remaining.select(~prune_mask)), remaining.select(prune_mask)
            ):
                break
        else:
            break
        rules.append(rule)
        remaining = remaining.select(~remaining.meeting(rule))
    return DecisionList(tuple(rules))


def _grow_rule(examples: _Examples) -> list[Condition]:
    rule = []
    while examples.in_class.any() and not examples.in_class.all():
        splits = [
            _find_best_split(examples, name, at_least)
            for name in examples.statistics
            for at_least in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule.append(condition)
        examples = examples.select(examples.meeting([condition]))
    return rule


def _find_best_split(
    examples: _Examples, statistic: str, at_least: bool
) -> tuple[float, float, Condition | None]:
    """Return the gain, normalized gap width and condition of the best split for one statistic and direction."""
    order = np.argsort(examples.statistics[statistic], kind="stable")[
        :: -1 if at_least else 1
    ]
    values = examples.statistics[statistic][order]
    in_class = examples.in_class[order]
    weights = examples.weights[order]
    true_pos = np.cumsum(weights * in_class)
    covered = np.cumsum(weights)
    splits = np.flatnonzero(
        (np.diff(values) != 0) & (np.cumsum(in_class)[:-1] >= MIN_SUPPORT)
    )
    if not len(splits):
        return 0.0, 0.0, None
    gains = true_pos[splits] * (
        np.log2(true_pos[splits] / covered[splits])
        - np.log2(true_pos[-1] / covered[-1])
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    condition = Condition(statistic, at_least, _round_between(low, high))
    return round(float(gains.max()), 9), (high - low) / float(values.std()), condition


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if low < value and abs(2 * value - low - high) <= (high - low) / 2
        ),
        high,
    )


def _prune_rule(rule: list[Condition], examples: _Examples) -> tuple[Condition, ...]:
    """Return the shortest best-scoring prefix without redundant conditions, or `()` if none has a positive gain."""
    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=examples.net_gain,
        default=[],
    )
    if not best_prefix or examples.net_gain(best_prefix) <= 0:
        return ()
    return tuple(
        {
            (condition.statistic, condition.at_least): condition
            for condition in best_prefix
        }.values()
    )
