"""Train boosted decision stumps and return the additive model as a table, with the log loss after each round."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col

from treewright.functions.values import column, nan_to_null
from treewright.model.ensemble import Tree
from treewright.operators.diagnostics import staged_margins
from treewright.operators.encoding import FeatureSpec, fit_encoding
from treewright.operators.quantiles import exact_quantile_splits
from treewright.sources import files
from treewright.sources.tables import create_small_dataframe
from treewright.training.boosting import boost, prepare_problem
from treewright.training.exact import ExactSplitFinder, NodeStats, Split
from treewright.training.fitted import BoostedModel
from treewright.training.learners import GradientBoosting, NewtonBoosting

_GRADIENT_SCHEMA = "round_no int, field_name string, threshold double, left_value double, right_value double"
_NEWTON_SCHEMA = (
    "round_no int, field_name string, threshold float, category string, gain double, "
    "left_value double, right_value double"
)


def train_gradient_stumps(
    df: DataFrame, spec: FeatureSpec, n_trees: int = 20
) -> DataFrame:
    """Train first-order stumps on the numeric features, splitting at exact quantiles of their non-missing values.

    Rows at or below the threshold get ``left_value`` and the rest get ``right_value``. Both values are unweighted.
    """
    learner = GradientBoosting(n_trees=n_trees, max_depth=1, min_gain=-math.inf)
    encoding = fit_encoding(df, spec.only(*spec.numeric))
    thresholds = exact_quantile_splits(
        df, {name: nan_to_null(column(name)) for name in spec.numeric}, learner.max_bins
    )
    model = boost([prepare_problem(df, encoding, [learner], thresholds)])[0][0]
    stump_rows = [
        (
            round_no,
            left_child.condition.field,
            left_child.condition.value,
            left_child.score,
            tree.root.score,
        )
        for round_no, tree in enumerate(model.portable().trees, start=1)
        for left_child in tree.root.children
    ]
    return _with_log_loss(
        create_small_dataframe(df.sparkSession, stump_rows, _GRADIENT_SCHEMA), model, df
    )


def train_newton_stumps(
    df: DataFrame, spec: FeatureSpec, checkpoint_dir: str, n_trees: int = 20
) -> DataFrame:
    """Train second-order stumps with exact splits, stopping early when no split yields a gain.

    The result is empty unless both classes are present. Each completed stump is saved to ``checkpoint_dir``,
    so a rerun on the same data resumes from the last one.
    """
    spark = df.sparkSession
    learner = NewtonBoosting(n_trees=n_trees, max_depth=1)
    empty_df = create_small_dataframe(spark, [], f"{_NEWTON_SCHEMA}, log_loss double")
    if any(df.filter(column(spec.label) == value).isEmpty() for value in (0, 1)):
        return empty_df
    with ExactSplitFinder(df, spec, learner) as finder:
        fingerprint = [
            list(spec.fields),
            finder.table.n_cells,
            finder.table.n_positive,
            finder.table.n_rows,
        ]
        splits = _load_completed_splits(spark, checkpoint_dir, fingerprint)[:n_trees]
        while len(splits) < n_trees and (
            split := finder.best_splits([1], {}, splits).get(1)
        ):
            splits.append(split)
            checkpoint = json.dumps({"origin": fingerprint, "split": split})
            files.write_text(
                spark, f"{checkpoint_dir}/stump-{len(splits):06d}.json", checkpoint
            )
    if not splits:
        return empty_df
    stump_rows = [
        (round_no, *condition, split.gain, *finder.leaf_scores(split))
        for round_no, (split, condition) in enumerate(
            zip(splits, finder.describe(splits)), start=1
        )
    ]
    model = BoostedModel.of(
        finder.encoding,
        learner,
        [Tree(finder.as_stump(split)) for split in splits],
        finder.start,
    )
    return _with_log_loss(
        create_small_dataframe(spark, stump_rows, _NEWTON_SCHEMA), model, df
    )


def _load_completed_splits(
    spark: SparkSession, checkpoint_dir: str, fingerprint: list
) -> list[Split]:
    splits = []
    for name in files.list_names(spark, checkpoint_dir):
        checkpoint = json.loads(files.read_text(spark, f"{checkpoint_dir}/{name}"))
        if checkpoint["origin"] != fingerprint:
            raise ValueError(
                f"{checkpoint_dir} holds the progress of training on other rows or fields"
            )
        *split_fields, left_stats, right_stats = checkpoint["split"]
        splits.append(
            Split(*split_fields, NodeStats(*left_stats), NodeStats(*right_stats))
        )
    return splits


def _with_log_loss(
    stumps_df: DataFrame, model: BoostedModel, train_df: DataFrame
) -> DataFrame:
    """Append ``log_loss``, the mean training loss after each round. All rounds are evaluated in a single pass."""
    margins_df = staged_margins(
        model.encoding.transform(train_df), model.ensemble, model.encoding.spec.label
    )
    losses_df = margins_df.groupBy(col("n_trees").alias("round_no")).agg(
        avg("loss").alias("log_loss")
    )
    return stumps_df.join(broadcast(losses_df), "round_no")
