"""Exact second-order split finding over all distinct feature values, without binning.

Evaluating every threshold would require a distributed sort of each feature for every node. Branch and bound
gives the same result: the first pass aggregates cells by value range, which yields the gain at each range
boundary and an upper bound for any split within the range. Later passes subdivide only the ranges that could
still contain the best split. Task output size is bounded by the number of ranges rather than rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftleft

from treewright.functions.values import column
from treewright.model.ensemble import Condition, Node, binary_split
from treewright.operators.encoding import FeatureSpec, fit_encoding
from treewright.sources.tables import create_small_dataframe
from treewright.training import range_tasks
from treewright.training.block_tasks import CODE_BITS, decode_float
from treewright.training.blocks import BlockCache, CellTable
from treewright.training.learners import GAIN_TOLERANCE, NewtonBoosting
from treewright.training.range_tasks import STAT_COLUMNS, CodeTest

# Number of low-order code bits dropped at each range granularity, from a whole node down to single values.
_SHIFTS = (CODE_BITS, 17, 8, 0)
MAX_RANGES_PER_PASS = 2_000
# Ranges with at most this many cells in total are subdivided directly into single values.
MAX_CELLS_TO_FINISH = 100_000

_NODE_SCHEMA = "node_id int, n_rows bigint, field_name string, threshold float, category string, gain double, leaf_value double"
_SUM_COLUMNS = ["n_rows", "residual", "weight"]
_PREFIX_SUM_COLUMNS = [f"before_{name}" for name in _SUM_COLUMNS]
_TOTAL_COLUMNS = [f"all_{name}" for name in _SUM_COLUMNS]


class NodeStats(NamedTuple):
    """Row count, residual sum and weight sum for a node."""

    n_rows: float
    residual: float
    weight: float


class Split(NamedTuple):
    """A node split. A row passes if its code is below ``code`` (numeric) or equal to it (categorical)."""

    field_name: str
    code: int
    gain: float
    passing: NodeStats
    other: NodeStats


class ExactSplitFinder:
    """Finds exact splits over the distinct encoded rows of a labelled DataFrame. Search within a ``with`` block."""

    def __init__(
        self, df: DataFrame, spec: FeatureSpec, learner: NewtonBoosting
    ) -> None:
        if spec.unimputed:
            raise ValueError("the exact search needs every number imputed")
        self.spec, self.learner = spec, learner
        self.encoding = fit_encoding(df, spec)
        # Shift category indexes into the high-order bits so that the first pass already separates most categories.
        self._index_shifts = {
            name: CODE_BITS - 1 - size.bit_length()
            for name, size in self.encoding.sizes.items()
        }
        self.table = CellTable.of(
            self.encoding.transform(df), list(map(self._coded, spec.fields)), spec.label
        )

    def __enter__(self) -> Self:
        self.start = self.learner.starting_log_odds(
            self.table.n_positive, self.table.n_rows
        )
        self._blocks = BlockCache([self.table], [[self.start]])
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.close()

    def leaf_scores(self, split: Split) -> list[float]:
        """Return the log-odds updates for the split's left (passing) and right (other) children."""
        return [
            self.learner.leaf_score(stats.residual, stats.weight, 0)
            for stats in (split.passing, split.other)
        ]

    def as_stump(self, split: Split) -> Node:
        """Convert the split to a decision stump over the encoded columns."""
        is_numeric = split.field_name in self.spec.numeric
        comparison = self.learner.comparison if is_numeric else "equal"
        condition = Condition(
            self.spec.encoded_name(split.field_name),
            comparison,
            self._value(split),
            is_numeric,
        )
        return binary_split(
            condition, *(Node(score=score) for score in self.leaf_scores(split))
        )

    def describe(
        self, splits: Sequence[Split]
    ) -> list[tuple[str, float | None, str | None]]:
        """Return ``(field_name, threshold, category)`` for each split, with None where not applicable."""
        split_values = [(split.field_name, self._value(split)) for split in splits]
        indexes = {
            int(value) for name, value in split_values if name in self.spec.categorical
        }
        vocabs = {
            name: self.encoding.categories(name, indexes)
            for name in self.spec.categorical
        }
        return [
            (
                (name, None, vocabs[name].get(value))
                if name in vocabs
                else (name, value, None)
            )
            for name, value in split_values
        ]

    def best_splits(
        self,
        node_ids: Sequence[int],
        tree: Mapping[int, Split],
        stumps: Sequence[Split] = (),
    ) -> dict[int, Split]:
        """Find the best split, if any, for each given node of ``tree``, using the residuals left by ``stumps``."""
        tests = {node_id: self._test(split) for node_id, split in tree.items()}
        stump_updates = [
            (self._test(split), *self.leaf_scores(split)) for split in stumps
        ]
        subdivide = partial(
            self._divide,
            partial(
                range_tasks.sum_ranges, tests=tests, stumps=(self.start, stump_updates)
            ),
        )

        node_ranges = product(
            range(len(self.spec.fields)), (node_id << CODE_BITS for node_id in node_ids)
        )
        pending = subdivide(
            pd.DataFrame(node_ranges, columns=["field_no", "low"]),
            _SHIFTS[0],
            _SHIFTS[1],
        )
        top_splits = _filter_near_best_splits(self._splits_at_edges(pending))
        while len(pending := self._still_promising(pending, top_splits)):
            min_shift = int(pending.n_ignored.min())
            batch = pending[pending.n_ignored == min_shift].nlargest(
                MAX_RANGES_PER_PASS, "ceiling"
            )
            is_small_batch = batch.n_cells.sum() <= MAX_CELLS_TO_FINISH
            subranges = subdivide(
                batch,
                min_shift,
                0 if is_small_batch else _SHIFTS[_SHIFTS.index(min_shift) + 1],
            )
            top_splits = _filter_near_best_splits(
                pd.concat([top_splits, self._splits_at_edges(subranges)])
            )
            pending = pd.concat(
                [pending.drop(batch.index), subranges], ignore_index=True
            )

        splits = {}
        for best in (
            top_splits.sort_values(["field_no", "low"])
            .drop_duplicates("node_id")
            .to_dict("records")
        ):
            left = NodeStats(*(best[name] for name in _SUM_COLUMNS))
            right = NodeStats(
                *(best[name] - left_sum for name, left_sum in zip(_TOTAL_COLUMNS, left))
            )
            field_name = self.spec.fields[best["field_no"]]
            code = best["low"] % 2**CODE_BITS
            splits[best["node_id"]] = Split(field_name, code, best["gain"], left, right)
        return splits

    def _coded(self, name: str) -> Column:
        value = column(self.spec.encoded_name(name))
        return (
            value.cast("float")
            if name in self.spec.numeric
            else shiftleft(value, self._index_shifts[name])
        )

    def _value(self, split: Split) -> float:
        if split.field_name in self.spec.numeric:
            return decode_float(split.code)
        return float(split.code >> self._index_shifts[split.field_name])

    def _test(self, split: Split) -> CodeTest:
        code_range = (
            (0, split.code - 1)
            if split.field_name in self.spec.numeric
            else (split.code, split.code)
        )
        return self.spec.fields.index(split.field_name), *code_range

    def _divide(
        self, sum_ranges: partial, parents: pd.DataFrame, parent_shift: int, shift: int
    ) -> pd.DataFrame:
        """Subdivide the parent ranges in a single pass and return one row per subrange.

        Each row holds ``field_no``, ``node_id``, the ``low`` and ``high`` keys, the number of dropped bits
        (``n_ignored``), the subrange's statistics, exclusive prefix sums within its node and field
        (``before_*``), and node totals (``all_*``).
        """
        parents = parents.assign(parent=parents.low // 2**parent_shift)
        parent_keys = [
            parents.parent[parents.field_no == i].to_numpy()
            for i in range(len(self.spec.fields))
        ]
        n_cells = (
            parents.n_cells.sum()
            if "n_cells" in parents
            else self.table.n_cells * len(parent_keys)
        )
        max_subranges = min(int(n_cells), len(parents) * 2 ** (parent_shift - shift))
        field_ranges = self._blocks.aggregate(
            partial(
                sum_ranges, parents=parent_keys, parent_shift=parent_shift, shift=shift
            ),
            partial(range_tasks.merge_ranges, shift=shift),
            n_bytes=max_subranges * 8 * (len(STAT_COLUMNS) + 2),
        )
        lows, highs, stats = map(np.concatenate, zip(*field_ranges))
        field_indexes = np.repeat(
            np.arange(len(field_ranges)), [len(field[0]) for field in field_ranges]
        )
        keys = {"field_no": field_indexes, "parent": lows >> parent_shift}
        range_columns = {
            "node_id": lows >> CODE_BITS,
            "low": lows,
            "high": highs,
            "n_ignored": shift,
        }
        ranges = pd.DataFrame(keys | range_columns | dict(zip(STAT_COLUMNS, stats.T)))
        by_parent = ranges.groupby(list(keys))[_SUM_COLUMNS]
        prefix_sums = (by_parent.cumsum() - ranges[_SUM_COLUMNS]).add_prefix("before_")
        if parent_shift == CODE_BITS:
            return ranges.join(
                [prefix_sums, by_parent.transform("sum").add_prefix("all_")]
            )
        ranges = ranges.merge(
            parents[[*keys, *_PREFIX_SUM_COLUMNS, *_TOTAL_COLUMNS]],
            how="left",
            on=list(keys),
        )
        ranges[_PREFIX_SUM_COLUMNS] += prefix_sums
        return ranges

    def _is_category(self, ranges: pd.DataFrame) -> pd.Series:
        return ranges.field_no.isin(
            [self.spec.fields.index(name) for name in self.spec.categorical]
        )

    def _gain(
        self, ranges: pd.DataFrame, residual: pd.Series, weight: pd.Series
    ) -> pd.Series:
        quality = self.learner.quality
        split_quality = quality(residual, weight) + quality(
            ranges.all_residual - residual, ranges.all_weight - weight
        )
        return split_quality - quality(ranges.all_residual, ranges.all_weight)

    def _splits_at_edges(self, ranges: pd.DataFrame) -> pd.DataFrame:
        """Return the valid splits at each range's minimum value or single category, with their left-child sums."""
        is_categorical = self._is_category(ranges)
        sizes = self.encoding.sizes
        unknown_codes = [
            sizes.get(name, 0) << self._index_shifts.get(name, 0)
            for name in self.spec.fields
        ]
        has_slot = self.spec.unknown_slot | (
            ranges.low % 2**CODE_BITS < np.take(unknown_codes, ranges.field_no)
        )
        left = {
            name: ranges[name].where(is_categorical, ranges[f"before_{name}"])
            for name in _SUM_COLUMNS
        }
        splits = ranges.assign(
            **left, gain=self._gain(ranges, left["residual"], left["weight"])
        )
        smaller_weight = np.minimum(splits.weight, splits.all_weight - splits.weight)
        is_valid = (smaller_weight >= self.learner.min_child_weight) & (
            splits.gain > self.learner.min_gain
        )
        return splits[
            is_valid & (~is_categorical | (has_slot & (ranges.low == ranges.high)))
        ]

    def _still_promising(
        self, ranges: pd.DataFrame, top_splits: pd.DataFrame
    ) -> pd.DataFrame:
        """Prune ranges with no interior split that could match the node's best, adding the gain bound as ``ceiling``."""
        is_numeric = ~self._is_category(ranges)
        min_weight = self.learner.min_child_weight
        residual = ranges.before_residual * is_numeric
        weight = ranges.before_weight * is_numeric
        residual_bounds = (
            residual + ranges.rise,
            residual + ranges.residual - ranges.rise,
        )
        weight_bounds = np.maximum(weight, min_weight), np.minimum(
            weight + ranges.weight, ranges.all_weight - min_weight
        )
        # The gain is convex in both sums, so its values at their extremes bound it over the whole range.
        upper_bound = np.max(
            [self._gain(ranges, r, w) for r in residual_bounds for w in weight_bounds],
            axis=0,
        )
        best_gain = ranges.node_id.map(top_splits.groupby("node_id").gain.max()).fillna(
            self.learner.min_gain
        )
        is_splittable = (ranges.low < ranges.high) & (
            weight_bounds[0] <= weight_bounds[1]
        )
        return ranges.assign(ceiling=upper_bound)[
            is_splittable & (upper_bound >= best_gain - 1e-6 * best_gain.abs())
        ]


def _filter_near_best_splits(splits: pd.DataFrame) -> pd.DataFrame:
    best_gain = splits.groupby("node_id").gain.transform("max")
    return splits[splits.gain >= best_gain - GAIN_TOLERANCE * best_gain.abs()]


def grow_exact_tree(
    df: DataFrame, spec: FeatureSpec, learner: NewtonBoosting = NewtonBoosting()
) -> DataFrame:
    """Grow the first tree of second-order boosting with exact splits and return one row per node.

    The root has ``node_id`` 1. Rows that pass node n's split go to node 2n, and the rest to 2n + 1. Internal
    nodes have ``field_name``, ``threshold`` or ``category``, and ``gain``. Leaves have ``leaf_value``.
    """
    finder = ExactSplitFinder(df, spec, learner)
    splits: dict[int, Split] = {}
    if 0 < finder.table.n_positive < finder.table.n_rows:
        with finder:
            active_ids = [1]
            while active_ids and active_ids[0] < 2**learner.max_depth:
                level_splits = finder.best_splits(active_ids, splits)
                splits |= level_splits
                active_ids = [
                    2 * node_id + side for node_id in level_splits for side in (0, 1)
                ]

    nodes = {1: (finder.table.n_rows, None, None, None, None, 0.0)}
    for (node_id, split), condition in zip(
        splits.items(), finder.describe(list(splits.values()))
    ):
        nodes[node_id] = (nodes[node_id][0], *condition, split.gain, None)
        for side, (stats, score) in enumerate(
            zip((split.passing, split.other), finder.leaf_scores(split))
        ):
            nodes[2 * node_id + side] = (
                round(stats.n_rows),
                None,
                None,
                None,
                None,
                score,
            )
    return create_small_dataframe(
        df.sparkSession,
        [(node_id, *nodes[node_id]) for node_id in sorted(nodes)],
        _NODE_SCHEMA,
    )
