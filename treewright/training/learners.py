"""First- and second-order boosting with logistic loss, and their hyperparameters.

Both grow trees from two sums over a node's rows: the *residual* (label minus current probability) and a
*weight*. Split gain is ``residual**2 / (weight + l2_penalty)`` summed over both children, minus the same term
for the parent. Each residual sum is first soft-thresholded by ``l1_penalty``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, raise_error, when

from treewright.functions.values import column, nan_to_null
from treewright.model.ensemble import Condition, Node, binary_split, rule_split

# Gains within this relative tolerance are tied, so task completion order cannot affect split selection.
GAIN_TOLERANCE = 1e-9
# Relative gains and leaf scores below this are treated as rounding error.
ROUNDING_NOISE = 1e-12
MAX_DEPTH = 20


@dataclass(frozen=True, kw_only=True)
class Learner:
    """Shared hyperparameters. A split requires gain above ``min_gain`` and at least ``min_child_weight`` per child.

    Rows are weighted by ``weight_column``, multiplied by ``positive_weight`` when the label is 1. Sample weights
    affect only the trees: means, vocabularies and bins are unweighted.
    """

    n_trees: int
    step_size: float
    max_bins: int
    l2_penalty: float
    min_gain: float
    max_depth: int = 6
    min_child_weight: float = 1.0
    l1_penalty: float = 0.0
    weight_column: str | None = None
    positive_weight: float = 1.0
    objective: str = "binary:logistic"

    # Whether rows are weighted by the Hessian of the loss, p(1 - p), rather than by 1.
    second_order: ClassVar[bool]
    # Whether numeric comparisons and the exported model's score summation use float32.
    float32: ClassVar[bool]
    # Comparison operator for numeric thresholds.
    comparison: ClassVar[str]
    # Scale factor from margin to log-odds.
    coefficient: ClassVar[float]

    def __post_init__(self) -> None:
        checks = {
            "n_trees": isinstance(self.n_trees, int) and self.n_trees >= 1,
            "step_size": 0 < self.step_size <= 1,
            "max_bins": isinstance(self.max_bins, int) and self.max_bins >= 2,
            "l2_penalty": self.l2_penalty >= 0,
            "l1_penalty": self.l1_penalty >= 0,
            "positive_weight": 0 < self.positive_weight < math.inf,
            "max_depth": isinstance(self.max_depth, int)
            and 1 <= self.max_depth <= MAX_DEPTH,
            "min_child_weight": self.min_child_weight > 0,
            "objective": self.objective == "binary:logistic",
        }
        if invalid := [
            f"{name}={getattr(self, name)!r}"
            for name, is_valid in checks.items()
            if not is_valid
        ]:
            raise ValueError(f"training parameters out of range: {', '.join(invalid)}")

    @classmethod
    def from_parameters(cls, parameters: Mapping[str, object]) -> Self:
        """Create a learner, using defaults for omitted parameters. Raise ValueError listing any unknown ones."""
        known = sorted(field.name for field in fields(cls))
        if unknown := sorted(set(parameters) - set(known)):
            raise ValueError(
                f"unknown training parameters: {', '.join(unknown)} (known: {', '.join(known)})"
            )
        return cls(**parameters)

    def row_weight(self, label: str) -> Column | None:
        """Return the sample weight expression, or None if unweighted. An invalid weight fails the job."""
        class_weight = when(column(label) == 1, float(self.positive_weight)).otherwise(
            1.0
        )
        if self.weight_column is None:
            return None if self.positive_weight == 1 else class_weight
        weight = nan_to_null(column(self.weight_column))
        error = raise_error(
            lit(
                f"{self.weight_column} must be finite and not negative in every training row"
            )
        )
        return class_weight * when(
            (weight >= 0) & (weight < math.inf), weight
        ).otherwise(error)

    def shrunk(self, residual):
        """Apply L1 soft-thresholding to the residual. Like ``quality``, accepts NumPy arrays and Spark columns."""
        if not self.l1_penalty:
            return residual
        if isinstance(residual, Column):
            return residual - greatest(
                least(residual, lit(self.l1_penalty)), lit(-self.l1_penalty)
            )
        return residual - np.clip(residual, -self.l1_penalty, self.l1_penalty)

    def quality(self, residual, weight):
        """Return the loss reduction of a leaf with the given residual and weight sums."""
        residual = self.shrunk(residual)
        return residual * residual / (weight + self.l2_penalty)

    def starting_log_odds(self, n_positive: float, n_rows: float) -> float:
        """Return the initial log-odds assigned to every row before the first tree."""
        raise NotImplementedError

    def leaf_score(self, residual, weight, tree_idx: int):
        """Return the score of a leaf with the given sums in tree ``tree_idx`` (zero-based)."""
        raise NotImplementedError

    def tree_weight(self, tree_idx: int) -> float:
        """Return the weight of the given tree's scores in the margin."""
        raise NotImplementedError

    def split_node(
        self, condition: Condition, left: Node, right: Node, missing_goes_left: bool
    ) -> Node:
        """Build a binary split in this learner's export format. Rows that satisfy ``condition`` go left."""
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class GradientBoosting(Learner):
    """First-order boosting (Friedman, 2001) with the conventions of Spark ML's ``GBTClassifier``.

    The first tree fits the labels, encoded as -1 and 1, and has weight 1. Later trees fit the negative gradient
    of the loss by least squares and have weight ``step_size``.
    """

    n_trees: int = 120
    step_size: float = 0.1
    max_bins: int = 32
    l2_penalty: float = 0.0
    min_gain: float = 0.0

    second_order = False
    float32 = False
    comparison = "lessOrEqual"
    coefficient = 2.0

    def starting_log_odds(self, n_positive: float, n_rows: float) -> float:
        return 0.0

    def leaf_score(self, residual, weight, tree_idx: int):
        # At p = 0.5, a label of -1 or 1 is twice the residual. The negative gradient is four times the residual.
        return (
            (4.0 if tree_idx else 2.0)
            * self.shrunk(residual)
            / (weight + self.l2_penalty)
        )

    def tree_weight(self, tree_idx: int) -> float:
        return self.step_size if tree_idx else 1.0

    def split_node(
        self, condition: Condition, left: Node, right: Node, missing_goes_left: bool
    ) -> Node:
        return rule_split(condition, left, right)


@dataclass(frozen=True, kw_only=True)
class NewtonBoosting(Learner):
    """Regularised second-order boosting (Chen and Guestrin, KDD 2016), initialised to the mean label's log-odds."""

    n_trees: int = 100
    step_size: float = 0.3
    max_bins: int = 256
    l2_penalty: float = 1.0
    min_gain: float = 1e-6

    second_order = True
    float32 = True
    comparison = "lessThan"
    coefficient = 1.0

    def starting_log_odds(self, n_positive: float, n_rows: float) -> float:
        if not 0 < n_positive < n_rows:
            raise ValueError(
                "second-order boosting needs training rows of both classes, with some weight on each"
            )
        return math.log(n_positive / (n_rows - n_positive))

    def leaf_score(self, residual, weight, tree_idx: int):
        return self.step_size * self.shrunk(residual) / (weight + self.l2_penalty)

    def tree_weight(self, tree_idx: int) -> float:
        return 1.0

    def split_node(
        self, condition: Condition, left: Node, right: Node, missing_goes_left: bool
    ) -> Node:
        return binary_split(condition, left, right, missing_goes_left)
