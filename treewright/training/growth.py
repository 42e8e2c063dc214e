"""Level-wise tree growth from histograms. Memory use here scales with model size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

from treewright.model.ensemble import Tree
from treewright.training.binning import Binning, SplitCandidate
from treewright.training.block_tasks import WORD_BITS, LeafTables, HistogramRequest
from treewright.training.learners import GAIN_TOLERANCE, ROUNDING_NOISE, Learner

# Early-stopping callback: takes each completed tree's splits and leaf log-odds by node id, and returns True to stop.
StopRule = Callable[[Mapping[int, SplitCandidate], Mapping[int, float]], bool]


def best_splits(
    histograms: np.ndarray, binning: Binning, learner: Learner
) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate index (-1 if none), left-child (passing) sums and total sums."""
    prefix_sums = np.cumsum(np.pad(histograms, ((0, 0), (1, 0), (0, 0))), axis=1)
    totals = prefix_sums[:, binning.bounds[1]]
    _, lows, highs = binning.candidates.T
    if not len(lows):
        return np.full(len(totals), -1), totals, totals
    left = prefix_sums.take(highs, axis=1) - prefix_sums.take(lows, axis=1)
    right = totals[:, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        split_quality = learner.quality(left[..., 0], left[..., 1]) + learner.quality(
            right[..., 0], right[..., 1]
        )
        gains = split_quality - learner.quality(totals[:, :1], totals[:, 1:])
    gains[np.abs(gains) <= ROUNDING_NOISE * split_quality] = 0.0
    meets_min_weight = (
        np.minimum(left[..., 1], right[..., 1]) >= learner.min_child_weight
    )
    gains = np.where(meets_min_weight & (gains > learner.min_gain), gains, -np.inf)
    best_gain = gains.max(axis=1, keepdims=True)
    best_idx = (gains >= best_gain - GAIN_TOLERANCE * np.abs(best_gain)).argmax(axis=1)
    return (
        np.where(best_gain[:, 0] > -np.inf, best_idx, -1),
        left[np.arange(len(best_idx)), best_idx],
        totals,
    )


def _subtract_histograms(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Subtract a child's histogram from its parent's, zeroing differences that are within rounding error."""
    sibling = parent - child
    sibling[np.abs(sibling) <= ROUNDING_NOISE * parent[..., 1:]] = 0.0
    return sibling


def _get_child_slots(candidates: np.ndarray, binning: Binning) -> np.ndarray:
    """Return masks of the slots that cells in each candidate's left and right children can occupy."""
    field_indexes, lows, highs = candidates.T[..., None]
    slots = np.arange(binning.n_slots)
    bounds = np.array(binning.bounds)
    goes_left = (lows <= slots) & (slots < highs)
    is_other_field = (slots < bounds[field_indexes]) | (
        slots >= bounds[field_indexes + 1]
    )
    return np.stack([goes_left | is_other_field, ~goes_left])


def _pack_node_masks(slot_masks: np.ndarray) -> np.ndarray:
    """Pack a boolean node-by-slot matrix into one row of words per slot, with one bit per node."""
    bits = np.zeros(
        (slot_masks.shape[1], -(-len(slot_masks) // WORD_BITS) * WORD_BITS), bool
    )
    bits[:, : len(slot_masks)] = slot_masks.T
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


class TreeGrower:
    """Training state for one model: its completed trees and the active nodes of the current tree.

    The root is node 1. Rows that pass node n's split go left to node 2n, and the rest go right to 2n + 1. Only
    the sibling with the smaller weight is aggregated; the other's histogram is derived by subtraction from the
    parent's. Tasks need only a node's *slot mask*, which marks the slots that its cells can occupy.
    """

    def __init__(
        self, binning: Binning, learner: Learner, should_stop: StopRule | None = None
    ) -> None:
        self.binning = binning
        self.learner = learner
        self._should_stop = should_stop
        self.trees: list[Tree] = []
        self.is_done = False
        self.n_unstored = 0
        self._unstored = self._no_leaves()
        self._open_root()

    def request(self) -> HistogramRequest:
        """Build this model's histogram request for the next pass."""
        n_histograms = 1 if self._parents is None else len(self._parents)
        return (
            _pack_node_masks(self._admits[:n_histograms]),
            n_histograms,
            self._unstored,
            self.learner.second_order,
        )

    def hand_over_leaves(self) -> LeafTables:
        """Return and clear pending leaf updates. The caller must add them to the stored log-odds before the next pass."""
        leaves, self._unstored, self.n_unstored = self._unstored, self._no_leaves(), 0
        return leaves

    def advance(self, aggregated: np.ndarray) -> None:
        """Split each active node or make it a leaf, using the histograms specified by ``request``."""
        histograms = (
            aggregated
            if self._parents is None
            else np.concatenate(
                [aggregated, _subtract_histograms(self._parents, aggregated)]
            )
        )
        best_idx, left, totals = best_splits(histograms, self.binning, self.learner)
        has_split = best_idx >= 0
        self._closed.append(
            (self._ids[~has_split], self._admits[~has_split], totals[~has_split])
        )
        best_candidates = self.binning.candidates[best_idx[has_split]]
        self._splits.update(
            zip(
                self._ids[has_split].tolist(),
                map(SplitCandidate._make, best_candidates.tolist()),
            )
        )

        # The children become the active nodes: each split's lower-weight child first, then all their siblings.
        sums = np.stack([left[has_split], (totals - left)[has_split]])
        smaller_side = sums[..., 1].argmin(axis=0)
        side = np.concatenate([smaller_side, 1 - smaller_side])
        parent = np.tile(np.arange(len(smaller_side)), 2)
        self._ids = 2 * self._ids[has_split][parent] + side
        self._admits = (
            self._admits[has_split] & _get_child_slots(best_candidates, self.binning)
        )[side, parent]
        self._parents = histograms[has_split]
        if not has_split.any() or self._ids[0] >= 2**self.learner.max_depth:
            self._closed.append((self._ids, self._admits, sums[side, parent]))
            self._finish_tree()

    def _no_leaves(self) -> LeafTables:
        return np.zeros((self.binning.n_slots, 0), np.uint64), np.zeros(
            (0, WORD_BITS + 1)
        )

    def _open_root(self) -> None:
        self._ids = np.array([1])
        self._admits = np.ones((1, self.binning.n_slots), bool)
        self._parents: np.ndarray | None = None
        self._splits: dict[int, SplitCandidate] = {}
        self._closed: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _finish_tree(self) -> None:
        learner, tree_idx = self.learner, len(self.trees)
        leaf_ids, slot_masks, sums = map(np.concatenate, zip(*self._closed))
        scores = learner.leaf_score(*sums.T, tree_idx)
        weight = learner.tree_weight(tree_idx)
        is_noop = len(leaf_ids) == 1 and abs(scores[0]) < ROUNDING_NOISE
        if not (is_noop and self.trees):
            self.trees.append(
                Tree(
                    self.binning.tree(
                        self._splits, dict(zip(leaf_ids.tolist(), scores.tolist()))
                    ),
                    weight,
                )
            )
        self.is_done = is_noop or len(self.trees) == learner.n_trees
        log_odds_updates = learner.coefficient * weight * scores
        if self._should_stop and not is_noop:
            self.is_done |= self._should_stop(
                self._splits, dict(zip(leaf_ids.tolist(), log_odds_updates.tolist()))
            )

        packed_masks = _pack_node_masks(slot_masks)
        leaf_values = np.zeros((packed_masks.shape[1], WORD_BITS + 1))
        leaf_values[np.divmod(np.arange(len(leaf_ids)), WORD_BITS)] = log_odds_updates
        self._unstored = np.hstack([self._unstored[0], packed_masks]), np.vstack(
            [self._unstored[1], leaf_values]
        )
        self.n_unstored += packed_masks.shape[1]
        self._open_root()
