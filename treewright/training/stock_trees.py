"""Convert first-order trees to a native ``GBTClassificationModel`` that Spark ML can use without this library."""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from treewright.functions.values import column
from treewright.model.ensemble import Node
from treewright.operators.scoring import Scorer
from treewright.sources import files
from treewright.sources.tables import create_small_dataframe
from treewright.training.fitted import BoostedModel
from treewright.workspace import make_unique_path

# One feature vector slot: a raw column name and its one-hot category, or None for a numeric feature.
Feature = tuple[str, str | None]

_SUM_COLUMNS = ("n_rows", "total", "squares")
_TREES_SCHEMA = "_1 int, _2 string, _3 double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def to_spark_gbt_model(
    df: DataFrame,
    model: BoostedModel,
    features: Sequence[Feature],
    classifier: GBTClassifier,
) -> GBTClassificationModel:
    """Convert a model trained on ``df`` to a fitted ``classifier`` over a vector of the given ``features``.

    The saved model format is the only public way to load pretrained trees into Spark ML.
    """
    spark = df.sparkSession
    trees = model.portable().trees
    model_dir = make_unique_path(spark, "gbt")
    feature_indices = {feature: i for i, feature in enumerate(features)}
    leaf_stats = iter(_compute_leaf_stats(df, model))
    nodes = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _rules_to_nodes(tree.root, 0, feature_indices, leaf_stats)
    ]
    create_small_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(
        f"{model_dir}/data"
    )
    trees_metadata = (
        (
            i,
            _build_metadata_json(
                spark, "regression.DecisionTreeRegressionModel", f"{classifier.uid}_{i}"
            ),
            tree.weight,
        )
        for i, tree in enumerate(trees)
    )
    create_small_dataframe(spark, trees_metadata, _TREES_SCHEMA).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    extra_metadata = {
        "paramMap": params,
        "numFeatures": len(features),
        "numTrees": len(trees),
    }
    metadata = _build_metadata_json(
        spark, "classification.GBTClassificationModel", classifier.uid, **extra_metadata
    )
    files.write_text(spark, f"{model_dir}/metadata/part-00000", metadata)
    return GBTClassificationModel.load(model_dir)


def _build_metadata_json(
    spark: SparkSession, kind: str, uid: str, **extra_metadata: object
) -> str:
    base_metadata = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        base_metadata
        | {"timestamp": int(1e3 * time.time()), "paramMap": {}, "defaultParamMap": {}}
        | extra_metadata
    )


def _compute_leaf_stats(df: DataFrame, model: BoostedModel) -> list[list[float]]:
    """Return each leaf's row count, sum of targets and sum of squared targets, with matching branches first."""
    scorer = Scorer(model.ensemble)
    masks = scorer.masks
    leaf_ids = np.arange(len(scorer.exits))
    leaf_by_position = masks.by_place(leaf_ids)
    weighted_scores = np.array(
        [
            model.ensemble.trees[leaf.tree_no - 1].weight * leaf.score
            for leaf in scorer.exits
        ]
    )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), len(leaf_ids)))
        for batch in batches:
            remaining_labels = 2.0 * batch.column(0).to_numpy()[:, None] - 1
            for positions, _ in masks.places(batch.columns[1:]):
                signed_labels = remaining_labels[: len(positions)]
                remaining_labels = remaining_labels[len(positions) :]
                leaves = masks.per_tree(leaf_by_position[positions])
                margins = weighted_scores[leaves[:, :-1]].cumsum(axis=1)
                targets = np.hstack(
                    [signed_labels, 2 * (signed_labels - np.tanh(margins))]
                ).ravel()
                for total, values in zip(sums, (1.0, targets, targets * targets)):
                    np.add.at(total, leaves.ravel(), values)
        yield pa.record_batch({"leaf_no": leaf_ids} | dict(zip(_SUM_COLUMNS, sums)))

    operands = (
        operand.alias(f"operand_{i}") for i, operand in enumerate(scorer.operands())
    )
    encoded_df = model.encoding.transform(df).select(
        column(model.ensemble.target).cast("int").alias("label"), *operands
    )
    partial_sums_df = encoded_df.mapInArrow(
        aggregate_partition,
        "leaf_no bigint, n_rows double, total double, squares double",
    )
    return [
        sums
        for _, *sums in sorted(
            partial_sums_df.groupBy("leaf_no").sum(*_SUM_COLUMNS).collect()
        )
    ]


def _rules_to_nodes(
    rules: Node,
    node_id: int,
    feature_indices: Mapping[Feature, int],
    leaf_stats: Iterator[list[float]],
) -> list[dict]:
    """Convert first-match rules to binary tree nodes, numbered in pre-order from ``node_id``."""
    if not rules.children:
        return [
            _build_node_data(node_id, *next(leaf_stats)) | {"prediction": rules.score}
        ]
    first_rule = rules.children[0]
    left = _rules_to_nodes(first_rule, node_id + 1, feature_indices, leaf_stats)
    right = _rules_to_nodes(
        rules._replace(children=rules.children[1:]),
        node_id + 1 + len(left),
        feature_indices,
        leaf_stats,
    )
    children = (left[0], right[0])
    condition = first_rule.condition
    node = _build_node_data(
        node_id, *map(sum, zip(*(child["impurityStats"] for child in children)))
    )
    gain = (
        node["impurity"]
        - sum(child["impurity"] * child["rawCount"] for child in children)
        / node["rawCount"]
    )
    if condition.operator == "equal":
        split = _build_split_data(
            feature_indices[condition.field, condition.value], [1.0], 2
        )
    else:
        split = _build_split_data(
            feature_indices[condition.field, None], [condition.value], -1
        )
    node |= {
        "gain": gain,
        "leftChild": left[0]["id"],
        "rightChild": right[0]["id"],
        "split": split,
    }
    return [node, *left, *right]


def _build_node_data(
    node_id: int, n_rows: float, target_sum: float, sum_of_squares: float
) -> dict:
    return {
        "id": node_id,
        "prediction": target_sum / n_rows,
        "impurity": (sum_of_squares - target_sum * target_sum / n_rows) / n_rows,
        "impurityStats": [n_rows, target_sum, sum_of_squares],
        "rawCount": int(n_rows),
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": _build_split_data(-1, [], -1),
    }


def _build_split_data(
    feature_index: int, split_values: list[float], n_categories: int
) -> dict:
    return {
        "featureIndex": feature_index,
        "leftCategoriesOrThreshold": split_values,
        "numCategories": n_categories,
    }
