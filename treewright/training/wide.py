"""Gradient boosting for high-cardinality features, where a node's histogram is too large for one task.

Produces the same trees as the standard training loop, but keeps histograms in a DataFrame: they are aggregated
with a shuffle, and only each node's best split is collected. Each tree level takes several Spark jobs instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from treewright.functions.values import sigmoid
from treewright.model.ensemble import Tree
from treewright.sources.tables import create_small_dataframe
from treewright.training.binning import Binning, SplitCandidate
from treewright.training.blocks import CellTable
from treewright.training.growth import StopRule
from treewright.training.learners import GAIN_TOLERANCE, ROUNDING_NOISE, Learner
from treewright.workspace import checkpoint

# Between checkpoints the cells are only cached, so a lost partition is recomputed from the last checkpoint.
TREES_PER_CHECKPOINT = 4


def boost_wide(
    table: CellTable,
    binning: Binning,
    learner: Learner,
    initial_log_odds: float,
    should_stop: StopRule | None = None,
) -> list[Tree]:
    """Train boosted trees on the cell table, starting from ``initial_log_odds``."""
    spark = table.cells.sparkSession
    count_cols = ["n_positive", "n_rows"]
    slots = array(*table.cells.drop(*count_cols).columns)
    cells_df = previous_df = table.cells.select(
        slots.alias("slots"), *count_cols, lit(initial_log_odds).alias("log_odds")
    )
    trees: list[Tree] = []
    for tree_index in range(learner.n_trees):
        assigned_df, splits, leaf_sums = _grow_tree(cells_df, binning, learner)
        previous_df.unpersist()
        scores = {
            node_id: float(learner.leaf_score(*sums, tree_index))
            for node_id, sums in leaf_sums.items()
        }
        if trees and not splits and abs(scores[1]) < ROUNDING_NOISE:
            break
        trees.append(
            Tree(binning.tree(splits, scores), learner.tree_weight(tree_index))
        )
        deltas = {
            node_id: learner.coefficient * trees[-1].weight * score
            for node_id, score in scores.items()
        }
        if should_stop and should_stop(splits, deltas) or len(trees) == learner.n_trees:
            break
        scored_df = assigned_df.join(
            broadcast(
                create_small_dataframe(
                    spark, deltas.items(), "node_id int, added double"
                )
            ),
            "node_id",
        )
        updated_df = scored_df.select(
            "slots", *count_cols, (col("log_odds") + col("added")).alias("log_odds")
        )
        previous_df = cells_df
        cells_df = (
            updated_df.persist()
            if len(trees) % TREES_PER_CHECKPOINT
            else checkpoint(updated_df)
        )
    cells_df.unpersist()
    return trees


def _grow_tree(
    cells_df: DataFrame, binning: Binning, learner: Learner
) -> tuple[DataFrame, dict, dict]:
    """Grow one tree. Return the cells with their leaf ``node_id``, the splits, and per-leaf residual and weight sums."""
    probability = sigmoid(col("log_odds"))
    n_rows = col("n_rows").cast("double")
    weight = (
        n_rows * probability * (1 - probability) if learner.second_order else n_rows
    )
    residual = col("n_positive") - n_rows * probability
    assigned_df = cells_df.withColumns(
        {"node_id": lit(1), "residual": residual, "weight": weight}
    )
    splits: dict[int, SplitCandidate] = {}
    leaf_sums = {
        1: tuple(assigned_df.agg(F.sum("residual"), F.sum("weight")).collect()[0])
    }
    for depth in range(learner.max_depth):
        active_nodes = [
            (node_id, *sums)
            for node_id, sums in leaf_sums.items()
            if node_id >= 2**depth
        ]
        totals_df = create_small_dataframe(
            cells_df.sparkSession,
            active_nodes,
            "node_id int, all_residual double, all_weight double",
        )
        best_splits = _find_best_splits(
            _compute_candidate_splits(
                assigned_df.join(broadcast(totals_df), "node_id"), binning
            ),
            learner,
        )
        if not best_splits:
            break
        for split in best_splits:
            total_residual, total_weight = leaf_sums.pop(split.node_id)
            splits[split.node_id] = SplitCandidate(
                split.field_no, split.low, split.high
            )
            leaf_sums[2 * split.node_id] = split.residual, split.weight
            leaf_sums[2 * split.node_id + 1] = (
                total_residual - split.residual,
                total_weight - split.weight,
            )
        assigned_df = _route_to_child_nodes(
            assigned_df, {split.node_id: splits[split.node_id] for split in best_splits}
        )
    return assigned_df, splits, leaf_sums


def _route_to_child_nodes(
    assigned_df: DataFrame, splits: dict[int, SplitCandidate]
) -> DataFrame:
    split_rows = [(node_id, *split) for node_id, split in splits.items()]
    splits_df = create_small_dataframe(
        assigned_df.sparkSession,
        split_rows,
        "node_id int, field_no int, low int, high int",
    )
    slot = get("slots", "field_no")
    child_id = 2 * col("node_id") + ((slot < col("low")) | (slot >= col("high"))).cast(
        "int"
    )
    joined_df = assigned_df.join(broadcast(splits_df), "node_id", "left")
    return joined_df.withColumn("node_id", coalesce(child_id, "node_id")).select(
        assigned_df.columns
    )


def _compute_candidate_splits(
    active_cells_df: DataFrame, binning: Binning
) -> DataFrame:
    """Return each active node's candidate splits, with the left child's ``residual`` and ``weight`` sums."""
    spec = binning.spec
    node_cols = ["node_id", "all_residual", "all_weight"]
    exploded_df = active_cells_df.select(
        *node_cols, "residual", "weight", posexplode("slots").alias("field_no", "slot")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("residual", "weight")]
    histograms_df = exploded_df.groupBy(*node_cols, "field_no", "slot").agg(*sum_exprs)

    def is_field_in(names: tuple[str, ...]) -> Column:
        return col("field_no").isin([spec.fields.index(name) for name in names])

    slot = col("slot")
    is_categorical = is_field_in(spec.categorical)
    first_slot, end_slot = (
        lit(binning.bounds)[col("field_no") + offset] for offset in (0, 1)
    )
    lower_bounds = (
        when(is_categorical, array(slot))
        .when(is_field_in(spec.unimputed), array(first_slot + 1, first_slot))
        .otherwise(array(first_slot + 1))
    )
    upper_bound = (
        when(is_categorical, slot).otherwise(greatest(slot, first_slot + 1)) + 1
    )
    # Window partitions stay small: one row for a category, and at most one row per bin for a numeric feature.
    cumulative_window = Window.partitionBy("node_id", "field_no", "low").orderBy("high")
    left_sums = {
        name: F.sum(when(slot >= col("low"), col(name))).over(cumulative_window)
        for name in ("residual", "weight")
    }
    ranges_df = histograms_df.withColumn("low", explode(lower_bounds)).withColumn(
        "high", upper_bound
    )
    return ranges_df.filter(
        (col("high") < end_slot) | is_field_in(binning.split_on_unknown)
    ).withColumns(left_sums)


def _find_best_splits(candidates_df: DataFrame, learner: Learner) -> list[Row]:
    """Return the highest-gain split for each splittable node, breaking ties by lowest ``high``, then highest ``low``."""
    residual, weight, total_residual, total_weight = map(
        col, ("residual", "weight", "all_residual", "all_weight")
    )
    split_quality = learner.quality(residual, weight) + learner.quality(
        total_residual - residual, total_weight - weight
    )
    gain = split_quality - learner.quality(total_residual, total_weight)
    is_below_min_weight = (
        least(weight, total_weight - weight) < learner.min_child_weight
    )
    gain = (
        when(is_below_min_weight, None)
        .when(F.abs(gain) <= ROUNDING_NOISE * split_quality, 0.0)
        .otherwise(gain)
    )
    valid_df = (
        candidates_df.withColumn("gain", gain)
        .filter(col("gain") > learner.min_gain)
        .persist()
    )
    max_gain_df = valid_df.groupBy("node_id").agg(F.max("gain").alias("best"))
    is_tied = col("gain") >= col("best") - GAIN_TOLERANCE * F.abs("best")
    first_split = min_by(
        struct(*SplitCandidate._fields, "residual", "weight"),
        struct("high", -col("low")),
    )
    tied_df = valid_df.join(broadcast(max_gain_df), "node_id").filter(is_tied)
    try:
        return (
            tied_df.groupBy("node_id")
            .agg(first_split.alias("split"))
            .select("node_id", "split.*")
            .collect()
        )
    finally:
        valid_df.unpersist()
