"""Summarize second-order trees as a table with each node's training row count and split gain."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from treewright.functions.values import column
from treewright.model.ensemble import Ensemble, Node
from treewright.operators.scoring import Scorer
from treewright.sources.tables import create_small_dataframe
from treewright.training.learners import NewtonBoosting

_NODE_SCHEMA = (
    "struct<node_id:int,n_rows:bigint,field_name:string,threshold:float,category:string,gain:double,"
    "leaf_value:double,default_child:int>"
)
_SUM_COLUMNS = ("n_rows", "residual", "weight")


def describe_trees(
    df: DataFrame, model: Ensemble, learner: NewtonBoosting
) -> DataFrame:
    """Return one row per boosting round, with ``tree_no`` and the tree's ``nodes`` sorted by ascending id.

    ``model`` must be the portable form of the model that ``learner`` trained on ``df``. The root is node 1. Rows that
    match node n's condition go to 2n and the rest to 2n + 1; rows with a missing value go to ``default_child``.
    Each round after boosting has converged is reported as a single leaf with value 0.
    """
    leaf_stats = iter(_compute_leaf_stats(df, model, learner))

    def flatten_subtree(node: Node, node_id: int, node_rows: list[tuple]) -> np.ndarray:
        if not node.children:
            node_stats = next(leaf_stats)
            node_rows.append(
                (node_id, int(node_stats[0]), None, None, None, None, node.score, None)
            )
            return node_stats
        child_stats = [
            flatten_subtree(child, child_id, node_rows)
            for child, child_id in zip(node.children, count(2 * node_id))
        ]
        node_stats = sum(child_stats)
        left_child = node.children[0]
        gain = sum(
            learner.quality(*stats[1:]) for stats in child_stats
        ) - learner.quality(*node_stats[1:])
        field, _, value, _ = left_child.condition
        split_values = (None, value) if isinstance(value, str) else (value, None)
        node_rows.append(
            (
                node_id,
                int(node_stats[0]),
                field,
                *split_values,
                gain,
                None,
                2 * node_id + (not left_child.is_default),
            )
        )
        return node_stats

    nodes_by_tree: list[list[tuple]] = [[] for _ in model.trees]
    for tree, nodes in zip(model.trees, nodes_by_tree):
        n_rows = int(flatten_subtree(tree.root, 1, nodes)[0])
    nodes_by_tree += [[(1, n_rows, None, None, None, None, 0.0, None)]] * (
        learner.n_trees - len(nodes_by_tree)
    )
    return create_small_dataframe(
        df.sparkSession,
        enumerate(map(sorted, nodes_by_tree), start=1),
        f"tree_no int, nodes array<{_NODE_SCHEMA}>",
    )


def _compute_leaf_stats(
    df: DataFrame, model: Ensemble, learner: NewtonBoosting
) -> np.ndarray:
    """Return each leaf's row count, residual sum and Hessian sum, in document order.

    Residuals and Hessians are weighted, and computed from the predictions of the preceding trees.
    """
    scorer = Scorer(model)
    masks = scorer.masks
    intercept = model.intercept
    scores = np.array([leaf.score for leaf in scorer.exits])
    leaf_by_position = masks.by_place(np.arange(len(scores)))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), len(scores)))
        for batch in batches:
            offset = 0
            for positions, _ in masks.places(batch.columns[2:]):
                leaves = masks.per_tree(leaf_by_position[positions])
                label, weight = (
                    batch.column(i)[offset : offset + len(leaves)].to_numpy()[:, None]
                    for i in (0, 1)
                )
                probability = 1 / (
                    1
                    + np.exp(scores[leaves] - scores[leaves].cumsum(axis=1) - intercept)
                )
                residual = label - probability
                hessian = probability * (1 - probability)
                row_stats = np.ones(leaves.shape), weight * residual, weight * hessian
                sums += [
                    np.bincount(leaves.ravel(), values.ravel(), len(scores))
                    for values in row_stats
                ]
                offset += len(leaves)
        yield pa.record_batch(
            {"leaf_no": np.arange(len(scores)), **dict(zip(_SUM_COLUMNS, sums))}
        )

    weight_col = learner.row_weight(model.target)
    input_cols = [
        column(model.target).cast("double"),
        lit(1.0) if weight_col is None else weight_col,
        *scorer.operands(),
    ]
    input_df = df.select(*(col.alias(f"input_{i}") for i, col in enumerate(input_cols)))
    partial_sums_df = input_df.mapInArrow(
        aggregate_partition,
        "leaf_no bigint, n_rows double, residual double, weight double",
    )
    return np.array(
        sorted(partial_sums_df.groupBy("leaf_no").sum(*_SUM_COLUMNS).collect())
    )[:, 1:]
