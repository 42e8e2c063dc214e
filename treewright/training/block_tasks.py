"""Executor-side training functions that pack cells into blocks, compute histograms and update scores.

A set of tree nodes is encoded as bitmasks: each slot has one bit per node, set if the node accepts that slot.
ANDing the masks of a cell's slots gives the bit of the node that contains the cell.

Adjacent low-cardinality fields are combined into field groups (``joints``), with one joint code per combination
of slots. Each cell then needs one lookup and one addition per group rather than per field.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

PACKED_SCHEMA = "table_no int, slots binary, counts binary"
CELLS_PER_BLOCK = 30_000
WORD_BITS = 64
CODE_BITS = 32
_SIGN_BIT = 2**31

# Table index, then per-cell arrays: slot or code per field, positive and total row counts, and log-odds per model.
CellBlock = tuple[int, np.ndarray, np.ndarray, Sequence[np.ndarray]]
# The slot range of each field in each group.
FieldGroups = Sequence[Sequence[range]]
# Cell table index and model index within that table.
ModelKey = tuple[int, int]
# Leaf masks and leaf values (log-odds increments, indexed by word and bit) of completed trees.
LeafTables = tuple[np.ndarray, np.ndarray]
# Node masks, node count, leaves not yet applied to the log-odds, and whether weights are Hessians, p(1 - p).
HistogramRequest = tuple[np.ndarray, int, LeafTables, bool]
# Residual and weight sums per model, with shape (n_nodes, n_slots, 2).
Histograms = dict[ModelKey, np.ndarray]


def _to_sortable_codes(values: np.ndarray) -> np.ndarray:
    """Encode float32 values as order-preserving 32-bit codes. Integers keep their values."""
    if values.dtype != np.float32:
        return values.astype(np.int64)
    magnitude = np.abs(values).view(np.int32).astype(np.int64)
    return _SIGN_BIT + np.where(values < 0, -magnitude, magnitude)


def decode_float(code: int) -> float:
    """Decode a sortable code back to its float32 value."""
    return float(
        np.copysign(np.int32(abs(code - _SIGN_BIT)).view(np.float32), code - _SIGN_BIT)
    )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each table's cells into rows of contiguous arrays for bulk transfer out of the DataFrame."""
    buffers: dict[int, list[pa.RecordBatch]] = {}

    def flush_buffer(table_no: int) -> pa.RecordBatch:
        cells = pa.Table.from_batches(buffers.pop(table_no))
        *keys, n_positive, n_rows, table_nos = (
            values.to_numpy() for values in cells.columns
        )
        slots = np.array([*map(_to_sortable_codes, keys)], np.uint32)
        counts = np.array([n_positive, n_rows], float)
        return pa.record_batch(
            {
                "table_no": table_nos[:1],
                "slots": [slots.tobytes()],
                "counts": [counts.tobytes()],
            }
        )

    for batch in batches:
        table_nos = batch["table_no"].to_numpy()
        for table_no in np.unique(table_nos).tolist():
            buffers.setdefault(table_no, []).append(batch.filter(table_nos == table_no))
            if sum(map(len, buffers[table_no])) >= CELLS_PER_BLOCK:
                yield flush_buffer(table_no)
    yield from map(flush_buffer, list(buffers))


def start_block(
    packed: tuple[int, bytes, bytes], starts: Sequence[Sequence[float]]
) -> CellBlock:
    """Unpack a row into a block, downcasting losslessly and setting each model's initial log-odds."""
    table_no = packed[0]
    counts = np.frombuffer(packed[2], float).reshape(2, -1)
    slots = np.frombuffer(packed[1], np.uint32).reshape(-1, counts.shape[1])
    log_odds = np.repeat(
        np.array(starts[table_no], float)[:, None], counts.shape[1], axis=1
    )
    return table_no, _downcast_counts(slots), _downcast_counts(counts), log_odds


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    can_downcast = values.max() < 2**32 and not (values % 1).any()
    return (
        values.astype(np.min_scalar_type(int(values.max()))) if can_downcast else values
    )


def group_fields(bounds: Sequence[int], max_codes: int) -> FieldGroups:
    """Group adjacent fields, given their slot bounds, extending each group while it fits in ``max_codes`` codes."""
    joints: list[list[range]] = []
    for field in map(range, bounds, bounds[1:]):
        if not joints or _count_joint_codes([*joints[-1], field]) > max_codes:
            joints.append([])
        joints[-1].append(field)
    return joints


class _Histogram:
    """Accumulates one model's residual and weight sums for a request, by field group, node and joint code."""

    def __init__(self, request: HistogramRequest, joints: FieldGroups) -> None:
        masks, self.n_nodes, (leaf_masks, self.leaf_amounts), self.second_order = (
            request
        )
        self.joints = joints
        self.leaves = _build_mask_tables(leaf_masks, joints)
        self.is_root = self.n_nodes == 1 and masks.all()
        self.nodes = _build_mask_tables(
            masks.astype(np.min_scalar_type(masks.max())), joints
        )
        self.sums = [
            np.zeros(_count_joint_codes(group) * self.n_nodes, complex)
            for group in joints
        ]

    def add(
        self, codes: Sequence[np.ndarray], counts: np.ndarray, log_odds: np.ndarray
    ) -> None:
        """Accumulate the cells of a block that belong to the requested nodes."""
        if self.is_root:
            self._scatter(codes, self._amounts(codes, counts.copy(), log_odds.copy()))
            return
        for word_no, tables in enumerate(self.nodes):
            words = _lookup_node_masks(tables, codes)
            cells = np.flatnonzero(words != 0)
            node_nos = (
                np.bitwise_count(_take_in_range(words, cells) - 1).astype(np.int32)
                + word_no * WORD_BITS
            )
            matched_codes = [
                _take_in_range(group_codes, cells) for group_codes in codes
            ]
            indices = (
                group_codes + node_nos * len(table)
                for group_codes, table in zip(matched_codes, tables)
            )
            self._scatter(
                indices,
                self._amounts(
                    matched_codes,
                    _take_in_range(counts, cells),
                    _take_in_range(log_odds, cells),
                ),
            )

    def by_slot(self) -> np.ndarray:
        """Return the per-slot sums, with shape ``(n_nodes, n_slots, 2)``."""
        field_sums = []
        for group, sums in zip(self.joints, self.sums):
            for field in group:
                reshaped = sums.reshape(self.n_nodes, len(field), -1)
                field_sums.append(reshaped.sum(axis=2))
                sums = reshaped.sum(axis=1)
        return np.hstack(field_sums).view(float).reshape(self.n_nodes, -1, 2)

    def _amounts(
        self, codes: Sequence[np.ndarray], counts: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        """Convert ``counts`` to residuals and weights in place. Also overwrites ``log_odds``."""
        odds_against = np.negative(
            _add_leaf_values(self.leaves, self.leaf_amounts, codes, log_odds),
            out=log_odds,
        )
        with np.errstate(over="ignore"):
            np.exp(odds_against, out=odds_against)
        expected_positives = counts.imag / (1 + odds_against)
        np.subtract(counts.real, expected_positives, out=counts.real)
        if self.second_order:
            counts.imag = expected_positives * (1 - 1 / (1 + odds_against))
        return counts

    def _scatter(self, indices: Iterable[np.ndarray], amounts: np.ndarray) -> None:
        for sums, group_indices in zip(self.sums, indices):
            np.add.at(sums, group_indices, amounts)


def sum_histograms(
    blocks: Iterable[CellBlock],
    requests: Mapping[ModelKey, HistogramRequest],
    joints: Sequence[FieldGroups],
) -> Iterator[Histograms]:
    """Compute one partition's partial histogram for each request. ``joints`` holds each table's field groups."""
    histograms: dict[ModelKey, _Histogram] = {}
    for table_no, slots, counts, log_odds in blocks:
        # Pack each cell's two counts into a complex number so both are gathered and scattered in one operation.
        codes = _codes(slots, joints[table_no])
        count_pairs = np.empty(slots.shape[1], complex)
        count_pairs.real, count_pairs.imag = counts
        for key, request in requests.items():
            if key[0] != table_no:
                continue
            if key not in histograms:
                histograms[key] = _Histogram(request, joints[table_no])
            histograms[key].add(codes, count_pairs, log_odds[key[1]])
    yield {key: histogram.by_slot() for key, histogram in histograms.items()}


def add_histograms(left: Histograms, right: Histograms) -> Histograms:
    """Merge two sets of partial histograms, summing by model key."""
    return left | {
        key: left[key] + sums if key in left else sums for key, sums in right.items()
    }


def add_leaves(
    blocks: Iterable[CellBlock],
    new_leaves: Mapping[ModelKey, LeafTables],
    finished_models: Collection[ModelKey],
    joints: Sequence[FieldGroups],
) -> Iterator[CellBlock]:
    """Add completed trees to each block's log-odds and drop the log-odds of ``finished_models``."""
    lookups = {
        key: (_build_mask_tables(masks, joints[key[0]]), values)
        for key, (masks, values) in new_leaves.items()
    }
    for table_no, slots, counts, log_odds in blocks:
        codes = _codes(slots, joints[table_no])
        updated = [
            np.zeros(0) if (table_no, i) in finished_models else scores.copy()
            for i, scores in enumerate(log_odds)
        ]
        for key, lookup in lookups.items():
            if key[0] == table_no:
                _add_leaf_values(*lookup, codes, updated[key[1]])
        yield table_no, slots, counts, updated


def add_tree(
    block: CellBlock,
    splits: Mapping[int, tuple[int, int, int]],
    amounts: Mapping[int, float],
) -> CellBlock:
    """Return the block with one tree's leaf values added to its log-odds.

    ``splits`` maps each internal node to its field and matching slot range; ``amounts`` maps each leaf to its value.
    """
    table_no, slots, counts, log_odds = block
    updated = log_odds.copy()
    stack = [(1, np.arange(slots.shape[1]))]
    while stack:
        node_id, cells = stack.pop()
        if node_id in amounts:
            updated[:, cells] += amounts[node_id]
        else:
            field_no, low, high = splits[node_id]
            matches = (slots[field_no, cells] >= low) & (slots[field_no, cells] < high)
            stack += [(2 * node_id, cells[matches]), (2 * node_id + 1, cells[~matches])]
    return table_no, slots, counts, updated


def sum_losses(blocks: Iterable[CellBlock]) -> Iterator[float]:
    """Yield the total logistic loss of the first model in each block."""
    for _, _, (n_positive, n_rows), (log_odds, *_) in blocks:
        yield float(np.sum(n_rows * np.logaddexp(0, log_odds) - n_positive * log_odds))


def _count_joint_codes(group: Sequence[range]) -> int:
    return math.prod(map(len, group))


def _codes(slots: np.ndarray, joints: FieldGroups) -> list[np.ndarray]:
    """Compute every cell's joint code for each field group."""
    field_slots, codes = iter(slots), []
    for group in joints:
        code = 0
        for field in group:
            code = code * len(field) + (
                next(field_slots).astype(np.uint32) - field.start
            )
        codes.append(code.astype(np.intp))
    return codes


def _build_mask_tables(
    masks: np.ndarray, joints: FieldGroups
) -> list[list[np.ndarray]]:
    """Build a lookup table from joint code to node bitmask for each mask word and field group."""
    outer_and = np.bitwise_and.outer
    return [
        [
            reduce(
                outer_and, (word[field.start : field.stop] for field in group)
            ).ravel()
            for group in joints
        ]
        for word in masks.T
    ]


def _take_in_range(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range, using ``wrap`` as NumPy's cheapest bounds-handling mode."""
    return values.take(indices, mode="wrap")


def _lookup_node_masks(
    tables: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    words = _take_in_range(tables[0], codes[0])
    for table, group_codes in zip(tables[1:], codes[1:]):
        words &= _take_in_range(table, group_codes)
    return words


def _add_leaf_values(
    leaves: Sequence[Sequence[np.ndarray]],
    amounts: np.ndarray,
    codes: Sequence[np.ndarray],
    log_odds: np.ndarray,
) -> np.ndarray:
    for tables, leaf_values in zip(leaves, amounts):
        words = _lookup_node_masks(tables, codes)
        words -= 1
        log_odds += _take_in_range(leaf_values, np.bitwise_count(words).astype(np.intp))
    return log_odds
