"""Plain data structures for a boosted-tree classifier, shared by training, PMML serialisation and scoring."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

# Comparison operators used in splits, keyed by PMML name. Each works on both NumPy arrays and Spark columns.
COMPARISONS = {
    "equal": operator.eq,
    "notEqual": operator.ne,
    "lessThan": operator.lt,
    "lessOrEqual": operator.le,
    "greaterOrEqual": operator.ge,
}
_NEGATED_COMPARISONS = {
    "equal": "notEqual",
    "notEqual": "equal",
    "lessThan": "greaterOrEqual",
    "lessOrEqual": "greaterThan",
    "greaterOrEqual": "lessThan",
}

UNKNOWN_CATEGORY = "__unknown"


class InputField(NamedTuple):
    """An input column and the preprocessing applied to its raw values before tree evaluation.

    Missing values are replaced with ``missing_replacement``, if set. A non-missing value outside ``listed`` is
    invalid and handled according to ``invalid_treatment``: ``asValue`` substitutes ``invalid_replacement``,
    ``asMissing`` treats it as missing, ``asIs`` keeps it, and ``returnInvalid`` leaves the row unscored.
    """

    name: str
    data_type: str = "double"
    listed: tuple[str | float, ...] = ()
    missing_replacement: str | float | None = None
    invalid_treatment: str = "asIs"
    invalid_replacement: str | float | None = None

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"

    def category(self, index: int) -> str:
        """Return the category at ``index``, or the unknown-value placeholder if the index is past the end."""
        return (
            self.listed[index] if index < len(self.listed) else self.invalid_replacement
        )


class Condition(NamedTuple):
    """A predicate on one input. With ``narrow``, both the input and the value are cast to float32 first."""

    field: str
    operator: str
    value: str | float
    narrow: bool = False

    @property
    def operand(self) -> str | float:
        """The comparison value, rounded to float32 if ``narrow`` is set."""
        return float(np.float32(self.value)) if self.narrow else self.value

    @property
    def opposite(self) -> Condition:
        """The negated condition, which matches exactly the non-missing values that fail this one."""
        return Condition(
            self.field, _NEGATED_COMPARISONS[self.operator], self.value, self.narrow
        )


class Node(NamedTuple):
    """A tree node. Traversal enters the first child whose condition holds; the root has no condition.

    If no child matches, the result is the node's own score. If a child's condition encounters a missing
    value, traversal enters the child marked ``is_default``, or returns null if there is none.
    """

    condition: Condition | None = None
    score: float | None = None
    children: tuple[Node, ...] = ()
    node_id: str | None = None
    is_default: bool = False

    @property
    def has_default(self) -> bool:
        return any(child.is_default for child in self.children)

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order (PMML document order)."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))


class Tree(NamedTuple):
    """A tree and the weight of its score in the margin."""

    root: Node
    weight: float = 1.0


class Ensemble(NamedTuple):
    """A boosted-tree binary classifier.

    The margin is the weighted sum of tree scores, computed in float32 if ``float32`` is set. The log-odds of class 1
    are ``coefficient * margin + intercept``, and ``class_codes`` holds the predictions for classes 0 and 1.
    """

    inputs: tuple[InputField, ...]
    trees: tuple[Tree, ...]
    coefficient: float = 1.0
    intercept: float = 0.0
    float32: bool = False
    class_codes: tuple[float, float] = (0.0, 1.0)
    target: str = "label"

    @property
    def n_nodes(self) -> int:
        return sum(1 for _ in self.nodes())

    @property
    def nullable(self) -> frozenset[str]:
        """The names of the inputs that can still be missing after preprocessing."""
        return frozenset(
            field.name for field in self.inputs if field.missing_replacement is None
        )

    def nodes(self) -> Iterator[Node]:
        """Iterate over the nodes of all trees in PMML document order."""
        return (node for tree in self.trees for node in tree.root.walk())

    def conditions(self) -> Iterator[Condition]:
        """Iterate over the conditions of all trees in PMML document order."""
        return (node.condition for node in self.nodes() if node.condition)

    def map_conditions(self, transform: Callable[[Condition], Condition]) -> Ensemble:
        """Return a copy with ``transform`` applied to every condition."""

        def transform_node(node: Node) -> Node:
            condition = transform(node.condition) if node.condition else None
            return node._replace(
                condition=condition, children=tuple(map(transform_node, node.children))
            )

        return self._replace(
            trees=tuple(
                tree._replace(root=transform_node(tree.root)) for tree in self.trees
            )
        )

    def without_unused_inputs(self) -> Ensemble:
        """Return a copy with only the inputs referenced by a tree condition."""
        used_fields = {condition.field for condition in self.conditions()}
        return self._replace(
            inputs=tuple(field for field in self.inputs if field.name in used_fields)
        )


def category_input(name: str, categories: tuple[str, ...]) -> InputField:
    """Build a string input that maps null and unseen values to one placeholder distinct from every category."""
    placeholder = UNKNOWN_CATEGORY
    while placeholder in categories:
        placeholder += "_"
    return InputField(name, "string", categories, placeholder, "asValue", placeholder)


def rule_split(condition: Condition, passing: Node, other: Node) -> Node:
    """Build a binary split as first-match rules: ``passing`` comes first, and the rest falls through to ``other``."""
    return other._replace(
        children=(passing._replace(condition=condition), *other.children)
    )


def binary_split(
    condition: Condition, passing: Node, other: Node, missing_passes: bool = False
) -> Node:
    """Build a binary split whose children have complementary conditions. One is the default for missing values."""
    passing = passing._replace(condition=condition, is_default=missing_passes)
    other = other._replace(condition=condition.opposite, is_default=not missing_passes)
    return Node(children=(passing, other))
