"""Executor-side scoring: find the exit that each row of an Arrow batch reaches in each tree.

Each exit (terminal outcome) of a tree is one bit. Each input value selects a precomputed bitmask of reachable
exits, and ANDing the masks leaves one set bit per tree. This replaces tree traversal with one table lookup
per input for many trees at once (based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from treewright.model.ensemble import COMPARISONS, Condition, Ensemble, Node
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

# Trees share mask tables in groups of about this many exits, so memory grows only linearly with model size.
EXITS_PER_GROUP = 8_192
# Rows are processed in slices of about this many mask words to fit in the CPU cache.
WORDS_PER_SLICE = 49_152


class Exit(NamedTuple):
    """A terminal outcome of a tree: ``node``'s score, or null if a child's condition tests a missing value.

    ``path`` holds the node numbers from the root to ``node``, and ``tested`` holds the fields they split on.
    Trees and nodes are numbered from 1 in document order.
    """

    tree_no: int
    node: Node
    is_null: bool
    path: tuple[int, ...]
    tested: tuple[str, ...]

    @property
    def score(self) -> float:
        return np.nan if self.is_null or self.node.score is None else self.node.score


class _Branch(NamedTuple):
    """A child node and the exit ranges that its condition controls.

    The child's exits are ``[first, later)``, and its parent's subsequent exits are ``[later, end)``.
    """

    child: Node
    has_null_exit: bool
    first: int
    later: int
    end: int


def _list_exits(
    tree_no: int, root: Node, nullable: frozenset[str]
) -> tuple[list[Exit], list[_Branch]]:
    """Return a tree's exits and branches, with the exits of each subtree stored contiguously."""
    exits: list[Exit] = []
    branches: list[_Branch] = []

    def visit(
        node: Node,
        path: tuple[int, ...],
        split_fields: tuple[str, ...],
        maybe_null: frozenset[str],
    ) -> int:
        last_node_no, spans = path[-1], []
        for child in node.children:
            field = child.condition.field
            has_null_exit = field in maybe_null and not node.has_default
            if has_null_exit:
                exits.append(Exit(tree_no, node, True, path, split_fields))
                maybe_null = maybe_null - {field}
            child_start = len(exits)
            last_node_no = visit(
                child, (*path, last_node_no + 1), (*split_fields, field), maybe_null
            )
            spans.append((child, has_null_exit, child_start, len(exits)))
        if not _has_complementary_children(node):
            exits.append(Exit(tree_no, node, False, path, split_fields))
        branches.extend(_Branch(*span, len(exits)) for span in spans)
        return last_node_no

    visit(root, (1,), (), nullable)
    return exits, branches


def _has_complementary_children(node: Node) -> bool:
    return (
        len(node.children) == 2
        and node.children[0].condition.opposite == node.children[1].condition
    )


def _comparison_boundaries(comparison: str, value: float) -> list[float]:
    """Return the boundaries where the comparison result changes, as inclusive lower bounds."""
    next_up = np.nextafter(value, np.inf)
    return {
        "lessThan": [value],
        "greaterOrEqual": [value],
        "lessOrEqual": [next_up],
    }.get(comparison, [value, next_up])


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to an Arrow list, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


class LeafMasks:
    """Precomputed bitmask lookup tables for an ensemble.

    ``operands`` lists the inputs used in splits, each with a flag for float32 rounding. Each tree occupies a whole
    number of words: ``word_bounds`` holds each tree's starting word offset, followed by the total word count.
    A *slot*, as returned by ``places``, is a lookup index that encodes a word and the position of its set bit,
    or one past the last position if no bit is set.
    """

    def __init__(
        self, model: Ensemble, trees: Sequence[tuple[list[Exit], list[_Branch]]]
    ) -> None:
        self.operands = list(
            dict.fromkeys((cond.field, cond.narrow) for cond in model.conditions())
        )
        self._codes: dict[str, dict[str, int]] = {
            field.name: {} for field in model.inputs if field.is_text
        }
        for cond in model.conditions():
            if cond.field in self._codes:
                self._codes[cond.field].setdefault(
                    cond.value, len(self._codes[cond.field])
                )

        sizes = np.array([len(exits) for exits, _ in trees])
        self._bits = 32 if sizes.max() <= 32 else 64
        self.word_bounds = np.concatenate([[0], np.cumsum(-(-sizes // self._bits))])
        starts = self.word_bounds * self._bits
        self._exit_bits = np.concatenate(
            [start + np.arange(size) for start, size in zip(starts, sizes)]
        )
        group_bounds = np.flatnonzero(np.diff(starts[:-1] // EXITS_PER_GROUP)) + 1
        self._groups = [
            self._tabulate(
                [trees[i] for i in tree_indexes],
                starts[tree_indexes[0] : tree_indexes[-1] + 2],
            )
            for tree_indexes in np.split(np.arange(len(trees)), group_bounds)
        ]

    @classmethod
    def compile(cls, model: Ensemble) -> tuple[LeafMasks, list[Exit]]:
        """Compile a model into masks for the executors and exits that stay on the driver to interpret results."""
        trees = [
            _list_exits(tree_no, tree.root, model.nullable)
            for tree_no, tree in enumerate(model.trees, start=1)
        ]
        return cls(model, trees), [
            tree_exit for exits, _ in trees for tree_exit in exits
        ]

    def by_place(self, values: np.ndarray) -> np.ndarray:
        """Build a slot-indexed lookup table from one value per exit. A word with no set bit maps to zero."""
        lookup = np.zeros(self.word_bounds[-1] * (self._bits + 1), values.dtype)
        lookup[self._exit_bits + self._exit_bits // self._bits] = values
        return lookup

    def per_tree(self, word_values: np.ndarray) -> np.ndarray:
        """Reduce slot lookup results from one column per word to one column per tree."""
        if word_values.shape[1] == len(self.word_bounds) - 1:
            return word_values
        return np.add.reduceat(
            word_values, self.word_bounds[:-1], axis=1, dtype=word_values.dtype
        )

    def places(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row slice's slots, shaped (rows, words), and operand values, shaped (operands, rows)."""
        values = np.array(
            [
                self._as_numbers(name, array)
                for (name, _), array in zip(self.operands, columns)
            ]
        )
        values = values.reshape(len(self.operands), len(columns[0]))
        slot_offsets = np.arange(self.word_bounds[-1]) * (self._bits + 1)
        slice_size = max(64, WORDS_PER_SLICE // len(slot_offsets))
        for start in range(0, max(values.shape[1], 1), slice_size):
            slice_values = values[:, start : start + slice_size]
            words = np.concatenate(
                [self._allowed(*group, slice_values) for group in self._groups], axis=1
            )
            yield slot_offsets + np.bitwise_count(words - 1), slice_values

    def _as_numbers(self, field: str, values: pa.Array) -> np.ndarray:
        """Convert to doubles, with NaN for nulls. Strings map to category codes, or -1 if no split uses them."""
        if field in self._codes:
            codes = pc.index_in(
                values, pa.array(list(self._codes[field]), values.type)
            ).fill_null(-1)
            values = pc.if_else(values.is_valid(), codes, None)
        return values.cast(pa.float64()).to_numpy(zero_copy_only=False)

    @staticmethod
    def _allowed(
        full_mask: np.ndarray, tables: list[tuple], values: np.ndarray
    ) -> np.ndarray:
        words = np.tile(full_mask, (values.shape[1], 1))
        for operand_index, edges, masks in tables:
            words &= masks.take(
                np.searchsorted(edges, values[operand_index], side="right"), axis=0
            )
        return words

    def _tabulate(
        self, trees: Sequence[tuple], starts: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Build the mask of all exits, and each operand's bin edges and masks, for a group of trees."""
        full_mask = np.zeros((starts[-1] - starts[0], 1), bool)
        branches_by_operand = defaultdict(list)
        for (exits, branches), start in zip(trees, (starts - starts[0]).tolist()):
            full_mask[start : start + len(exits)] = True
            for branch in branches:
                branches_by_operand[
                    branch.child.condition.field, branch.child.condition.narrow
                ].append((start, branch))
        tables = [
            (
                self.operands.index(operand),
                *self._operand_masks(branches, len(full_mask)),
            )
            for operand, branches in branches_by_operand.items()
        ]
        return self._pack(full_mask)[0], tables

    def _operand_masks(
        self, branches: list[tuple[int, _Branch]], n_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the operand's bin edges and one mask per bin. NaN sorts last and gets the last mask."""
        conditions = {branch.child.condition for _, branch in branches}
        edges = sorted(
            {
                edge
                for cond in conditions
                for edge in _comparison_boundaries(cond.operator, self._number(cond))
            }
        )
        samples = np.array([-np.inf, *edges, np.nan])
        results = {
            cond: COMPARISONS[cond.operator](samples, self._number(cond))
            for cond in conditions
        }
        reachable = np.ones((n_bits, len(samples)), bool)
        for start, (
            child,
            has_null_exit,
            child_start,
            child_end,
            parent_end,
        ) in branches:
            matches = results[child.condition]
            matches[-1] = child.is_default
            # A row routed to this child reaches one of its exits, so the subsequent exits are unreachable.
            reachable[start + child_start : start + child_end] &= matches
            reachable[start + child_end : start + parent_end] &= ~matches
            if has_null_exit:
                # Only missing values reach the null exit, and traversal stops there.
                reachable[start + child_start - 1, :-1] = False
                reachable[start + child_end : start + parent_end, -1] = False
        return samples[1:], self._pack(reachable)

    def _number(self, cond: Condition) -> float:
        return (
            float(self._codes[cond.field][cond.value])
            if cond.field in self._codes
            else cond.operand
        )

    def _pack(self, reachable: np.ndarray) -> np.ndarray:
        packed = np.packbits(
            np.ascontiguousarray(reachable.T), axis=1, bitorder="little"
        )
        return packed.view(f"<u{self._bits // 8}")
