"""Aggregate labelled rows into *cells*: distinct combinations of binned features, with their class counts.

Rows in a cell are indistinguishable to a tree, so training on cells produces exactly the same model. The cell
count is bounded by the product of the features' bin counts, which is far below the row count of a large table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, collect_set, when

from treewright.functions.values import column
from treewright.model.ensemble import Condition, Node
from treewright.operators.encoding import Encoding
from treewright.operators.quantiles import exact_quantile_splits
from treewright.operators.treatment import round_to_float32
from treewright.training.blocks import CellTable
from treewright.training.learners import Learner


class SplitCandidate(NamedTuple):
    """A candidate split. A cell matches if its slot for the field is in the range ``[low, high)``."""

    field_no: int
    low: int
    high: int


def _cast_to_learner_precision(
    encoding: Encoding, name: str, learner: Learner
) -> Column:
    """Return an encoded numeric feature at the precision the learner uses for comparisons."""
    value = column(encoding.spec.encoded_name(name))
    return round_to_float32(value) if learner.float32 else value


def find_thresholds(
    df: DataFrame, encoding: Encoding, learner: Learner
) -> dict[str, list[float]]:
    """Compute thresholds per numeric feature: distinct values if they fit in ``max_bins``, else exact quantiles.

    Neither depends on row order or partitioning, so the same data always produces the same model.
    """
    features = {
        name: _cast_to_learner_precision(encoding, name, learner)
        for name in encoding.spec.numeric
    }
    if not features:
        return {}
    imputed_df = encoding.impute(df)
    approx_counts = imputed_df.agg(
        *map(approx_count_distinct, features.values())
    ).collect()[0]
    thresholds = {}
    if low_cardinality := [
        name
        for name, count in zip(features, approx_counts)
        if count <= 2 * learner.max_bins
    ]:
        distinct = imputed_df.agg(
            *(collect_set(features[name]) for name in low_cardinality)
        ).collect()[0]
        split_slice = (
            slice(None, -1) if learner.comparison == "lessOrEqual" else slice(1, None)
        )
        thresholds = {
            name: sorted(set(values))[split_slice]
            for name, values in zip(low_cardinality, distinct)
            if len(values) <= learner.max_bins
        }
    if high_cardinality := {
        name: value for name, value in features.items() if name not in thresholds
    }:
        thresholds |= exact_quantile_splits(
            imputed_df, high_cardinality, learner.max_bins
        )
    return thresholds


class Binning:
    """Assigns each bin a global index across all fields (its *slot*) and converts slot splits to tree conditions.

    A categorical field has one slot per category index, including unknown. A numeric field has one for missing
    values, then one per bin. ``bounds`` holds each field's first slot, followed by the total slot count.
    """

    def __init__(
        self,
        encoding: Encoding,
        thresholds: Mapping[str, Sequence[float]],
        learner: Learner,
    ) -> None:
        spec = encoding.spec
        if spec.unimputed and not learner.second_order:
            raise ValueError(
                "only second-order boosting learns where missing values go; impute them"
            )
        self.encoding = encoding
        self.spec = spec
        self.learner = learner
        self.split_on_unknown = spec.categorical if spec.unknown_slot else ()
        self.thresholds = {
            name: sorted(set(filter(math.isfinite, thresholds[name])))
            for name in spec.numeric
        }
        slot_counts = {name: size + 1 for name, size in encoding.sizes.items()}
        slot_counts |= {
            name: len(cut_points) + 2 for name, cut_points in self.thresholds.items()
        }
        self.bounds = list(
            accumulate((slot_counts[name] for name in spec.fields), initial=0)
        )
        self.n_slots = self.bounds[-1]

    @cached_property
    def candidates(self) -> np.ndarray:
        """One row per ``SplitCandidate``, in tie-breaking order: by feature vector position, then by threshold."""
        splits = []
        for field_no, (name, start, end) in enumerate(
            zip(self.spec.fields, self.bounds, self.bounds[1:])
        ):
            if name in self.spec.categorical:
                slots = range(start, end if name in self.split_on_unknown else end - 1)
                splits += [(field_no, slot, slot + 1) for slot in slots]
            else:
                lower_bounds = (
                    (start + 1, start) if name in self.spec.unimputed else (start + 1,)
                )
                splits += [
                    (field_no, low, high)
                    for high in range(start + 2, end)
                    for low in lower_bounds
                ]
        return np.array(splits, int).reshape(-1, 3)

    def tree(
        self,
        splits: Mapping[int, SplitCandidate],
        scores: Mapping[int, float],
        node_id: int = 1,
    ) -> Node:
        """Build a tree over the encoded columns from splits and leaf scores keyed by node ID."""
        if node_id in scores:
            return Node(score=scores[node_id])
        field_no, low, high = splits[node_id]
        name = self.spec.fields[field_no]
        start = self.bounds[field_no]
        if name in self.spec.categorical:
            predicate = ("equal", float(low - start))
            default_left = False
        else:
            predicate = (
                self.learner.comparison,
                self.thresholds[name][high - start - 2],
                self.learner.float32,
            )
            default_left = low == start
        left = self.tree(splits, scores, 2 * node_id)
        right = self.tree(splits, scores, 2 * node_id + 1)
        return self.learner.split_node(
            Condition(self.spec.encoded_name(name), *predicate),
            left,
            right,
            default_left,
        )

    def cells(self, df: DataFrame) -> CellTable:
        """Aggregate raw labelled rows into cells, keyed by the slot of each field."""
        encoded_df = self.encoding.transform(df)
        bin_cols = {
            name: f"_bin_{i}"
            for i, name in enumerate(self.spec.numeric)
            if self.thresholds[name]
        }
        if bin_cols:
            values = {
                f"{bin_cols[name]}_value": _cast_to_learner_precision(
                    self.encoding, name, self.learner
                )
                for name in bin_cols
            }
            edges = [
                [-math.inf, *map(self._first_failing, self.thresholds[name]), math.inf]
                for name in bin_cols
            ]
            bucketizer = Bucketizer(
                splitsArray=edges,
                inputCols=list(values),
                outputCols=list(bin_cols.values()),
            )
            encoded_df = bucketizer.transform(encoded_df.withColumns(values))

        def get_slot_offset(name: str) -> Column:
            value = column(self.spec.encoded_name(name))
            if name in self.spec.categorical:
                return value
            return when(value.isNull(), 0).otherwise(
                col(bin_cols[name]).cast("int") + 1 if name in bin_cols else 1
            )

        slots = [
            start + get_slot_offset(name)
            for start, name in zip(self.bounds, self.spec.fields)
        ]
        return CellTable.of(
            encoded_df, slots, self.spec.label, self.learner.row_weight(self.spec.label)
        )

    def _first_failing(self, threshold: float) -> float:
        return (
            math.nextafter(threshold, math.inf)
            if self.learner.comparison == "lessOrEqual"
            else threshold
        )
