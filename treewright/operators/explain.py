"""Model explainability: per-tree contributions, leaf assignments and node visit counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    lit,
    size,
    when,
)

from treewright.functions.values import evaluate_once
from treewright.model.ensemble import Ensemble
from treewright.operators.leaf_masks import to_arrow_lists
from treewright.operators.scoring import Scorer, apply_link
from treewright.operators.treatment import round_to_float32, require_inputs, treated
from treewright.sources.tables import create_small_dataframe


def _exit_values_per_tree(
    scorer: Scorer, values: np.ndarray, element_type: str
) -> Column:
    """Return an array column with the value of the exit that the row reaches in each tree."""
    masks = scorer.masks
    lookup = masks.by_place(values)
    return scorer.over_places(
        lambda slots, _: to_arrow_lists(masks.per_tree(lookup[slots])),
        f"array<{element_type}>",
    )


def _exit_indexes(scorer: Scorer) -> Column:
    return _exit_values_per_tree(
        scorer, np.arange(len(scorer.exits), dtype=np.int32), "int"
    )


def with_tree_scores(df: DataFrame, model: Ensemble) -> DataFrame:
    """Append ``tree_scores`` (each tree's unweighted score or null) and their weighted sum, ``margin``."""
    require_inputs(df, model)
    scorer = Scorer(model)
    scores = np.array([tree_exit.score for tree_exit in scorer.exits])
    return df.withColumns(
        {
            "tree_scores": _exit_values_per_tree(scorer, scores, "double"),
            "margin": scorer.margin(),
        }
    )


def with_leaves(df: DataFrame, model: Ensemble) -> DataFrame:
    """Append ``leaf_ids``, ``n_defaults`` and ``margin`` for binary trees with numeric node IDs.

    ``n_defaults`` counts the splits, across all trees, where a missing value sent the row to the default child.
    """
    require_inputs(df, model)
    scorer = Scorer(model)
    masks, exits = scorer.masks, scorer.exits
    leaf_ids = np.array(
        [int(tree_exit.node.node_id or tree_exit.path[-1]) for tree_exit in exits],
        np.int32,
    )
    operand_indexes = {name: index for index, (name, _) in enumerate(masks.operands)}
    split_counts_by_operand = {
        index: masks.by_place(
            np.array([tree_exit.tested.count(name) for tree_exit in exits], np.int32)
        )
        for name, index in operand_indexes.items()
    }

    def count_defaults(slots: np.ndarray, operands: np.ndarray) -> pa.Array:
        counts = np.zeros(len(slots), np.int32)
        for operand_index, split_counts in split_counts_by_operand.items():
            is_missing = np.isnan(operands[operand_index])
            counts[is_missing] += split_counts[slots[is_missing]].sum(axis=1)
        return pa.array(counts)

    return df.withColumns(
        {
            "leaf_ids": _exit_values_per_tree(scorer, leaf_ids, "int"),
            "n_defaults": scorer.over_places(count_defaults, "int"),
            "margin": apply_link(model, scorer.margin())["margin"],
        }
    )


def with_last_leaf(df: DataFrame, model: Ensemble) -> DataFrame:
    """Append the last tree's 0-based leaf index, ``last_leaf``, and its weighted score, ``last_value``."""
    require_inputs(df, model)
    scorer = Scorer(model._replace(trees=model.trees[-1:]))
    leaf_values = lit(
        [model.trees[-1].weight * tree_exit.score for tree_exit in scorer.exits]
    )
    leaf_df = df.withColumn("last_leaf", evaluate_once(_exit_indexes(scorer)[0]))
    return leaf_df.withColumn("last_value", leaf_values[col("last_leaf")])


def find_float32_differences(df: DataFrame, model: Ensemble) -> DataFrame:
    """Return rows that reach a different leaf when the model's float32 comparisons use double precision.

    Appends ``n_trees_differing``, ``prediction_float`` and ``prediction_double``.
    """
    require_inputs(df, model)
    float_scorer = Scorer(model)
    double_scorer = Scorer(
        model.map_conditions(lambda condition: condition._replace(narrow=False))
    )
    n_differing = size(
        array_except(_exit_indexes(float_scorer), _exit_indexes(double_scorer))
    )
    return (
        df.filter(_is_near_threshold(model))
        .withColumn("n_trees_differing", evaluate_once(n_differing))
        .filter(col("n_trees_differing") > 0)
        .withColumn(
            "_margins",
            evaluate_once(array(float_scorer.margin(), double_scorer.margin())),
        )
        .withColumn(
            "prediction_float", apply_link(model, col("_margins")[0])["prediction"]
        )
        .withColumn(
            "prediction_double", apply_link(model, col("_margins")[1])["prediction"]
        )
        .drop("_margins")
    )


def _is_near_threshold(model: Ensemble) -> Column:
    """Return a predicate for rows where float32 rounding could change a comparison.

    Rounding is monotonic, so it can change the result only if both sides round to the same float32.
    """
    is_near = lit(False)
    for field in model.inputs:
        # Compare absolute values so that -0.0 matches 0.0.
        if thresholds := {
            abs(cond.operand)
            for cond in model.conditions()
            if cond.narrow and cond.field == field.name
        }:
            is_near |= F.abs(round_to_float32(treated(field))).isin(sorted(thresholds))
    return is_near


def count_node_visits(df: DataFrame, model: Ensemble) -> DataFrame:
    """For each node, count the rows that visit it, terminate with its score, and terminate there with null.

    Tasks count only tree exits. Internal node counts are derived by joining to a table of decision paths,
    whose size depends only on the model.
    """
    require_inputs(df, model)
    scorer = Scorer(model)
    masks, exits = scorer.masks, scorer.exits
    exit_lookup = masks.by_place(np.arange(1, len(exits) + 1))

    def count_exits(batches):
        counts = np.zeros(len(exit_lookup), np.int64)
        for batch in batches:
            for slots, _ in masks.places(batch.columns):
                counts += np.bincount(slots.ravel(), minlength=len(counts))
        yield pa.record_batch(
            {"exit_no": exit_lookup[exit_lookup > 0], "n_rows": counts[exit_lookup > 0]}
        )

    operands = [
        operand.alias(f"operand_{index}")
        for index, operand in enumerate(scorer.operands())
    ]
    partial_counts = df.select(*operands).mapInArrow(
        count_exits, "exit_no bigint, n_rows bigint"
    )
    counts = partial_counts.groupBy("exit_no").agg(F.sum("n_rows").alias("n_rows"))
    scores = [[node.score for node in tree.root.walk()] for tree in model.trees]
    paths_df = create_small_dataframe(
        df.sparkSession,
        (
            (
                exit_no,
                tree_no,
                node_no,
                scores[tree_no - 1][node_no - 1],
                node_no == path[-1],
                is_null,
            )
            for exit_no, (tree_no, _, is_null, path, _) in enumerate(exits, start=1)
            for node_no in path
        ),
        "exit_no bigint, tree_no int, node_no int, score double, is_last boolean, is_null boolean",
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))

    return (
        paths_df.join(broadcast(counts), "exit_no", "left")
        .groupBy("tree_no", "node_no", "score")
        .agg(
            count_rows_where(lit(True)).alias("n_entered"),
            count_rows_where(col("is_last") & ~col("is_null")).alias("n_ended"),
            count_rows_where(col("is_last") & col("is_null")).alias("n_null"),
        )
    )
