"""Executor-side tasks for exact split finding: aggregate cells by tree node and value range.

A cell's *key* for a field is its node id followed by the 32-bit code of its value. Keys preserve value order, so
dropping a key's low-order bits gives a prefix that identifies a range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

from treewright.training.block_tasks import CODE_BITS, CellBlock
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

# Statistics summed for each range. "rise" is the sum of the positive residuals only.
STAT_COLUMNS = ("n_cells", "n_rows", "residual", "weight", "rise")

# Split condition: a field index and the minimum and maximum passing codes, inclusive.
CodeTest = tuple[int, int, int]
# The initial log-odds, plus each stump's condition and its left (passing) and right log-odds updates.
Stumps = tuple[float, Sequence[tuple[CodeTest, float, float]]]
# The minimum key, maximum key and statistics of each range.
Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]


def sum_ranges(
    blocks: Iterable[CellBlock],
    tests: Mapping[int, CodeTest],
    stumps: Stumps,
    parents: Sequence[np.ndarray],
    parent_shift: int,
    shift: int,
) -> Iterator[list[Ranges]]:
    """Aggregate a partition by field and ``key >> shift``, keeping keys whose ``key >> parent_shift`` is a parent.

    ``tests`` maps node ids to the split conditions of the current tree.
    """
    parts = []
    for _, codes, (n_positive, n_rows), _ in blocks:
        node_ids = np.ones(len(n_rows), np.int64)
        log_odds = np.full(len(n_rows), stumps[0])
        for node_id, test in sorted(tests.items()):
            node_cells = np.flatnonzero(node_ids == node_id)
            node_ids[node_cells] = (
                2 * node_id + ~_evaluate_code_test(test, codes)[node_cells]
            )
        for test, left_score, right_score in stumps[1]:
            log_odds += np.array([right_score, left_score]).take(
                _evaluate_code_test(test, codes)
            )
        probability = 0.5 + 0.5 * np.tanh(0.5 * log_odds)
        residual = n_positive - n_rows * probability
        weight = n_rows * (probability * (1 - probability))
        stats = np.column_stack(
            [np.ones(len(n_rows)), n_rows, residual, weight, np.maximum(residual, 0)]
        )
        field_ranges = []
        for keys, parent_keys in zip(node_ids << CODE_BITS | codes, parents):
            matched = np.flatnonzero(np.isin(keys >> parent_shift, parent_keys))
            field_ranges.append(
                _aggregate_by_range(
                    keys[matched], keys[matched], stats.take(matched, axis=0), shift
                )
            )
        parts.append(field_ranges)
    if parts:
        yield merge_ranges(*parts, shift=shift)


def merge_ranges(*parts: list[Ranges], shift: int) -> list[Ranges]:
    """Merge partial range aggregates for each field."""
    return [
        _aggregate_by_range(*map(np.concatenate, zip(*field_parts)), shift)
        for field_parts in zip(*parts)
    ]


def _evaluate_code_test(test: CodeTest, codes: np.ndarray) -> np.ndarray:
    field_idx, min_code, max_code = test
    return (min_code <= codes[field_idx]) & (codes[field_idx] <= max_code)


def _aggregate_by_range(
    lows: np.ndarray, highs: np.ndarray, amounts: np.ndarray, shift: int
) -> Ranges:
    order = np.argsort(lows)
    lows = lows[order]
    starts = np.flatnonzero(np.diff(lows >> shift, prepend=-1))
    return (
        lows[starts],
        np.maximum.reduceat(highs[order], starts),
        np.add.reduceat(amounts.take(order, axis=0), starts),
    )
