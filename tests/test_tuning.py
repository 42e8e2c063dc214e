"""Cross-validation tests: shared passes give the same AUCs as separate fits, with no leakage between folds."""

import pytest
from pyspark.sql.functions import col, when

from tests.support import pairwise_auc
from treewright import (
    GradientBoosting,
    NewtonBoosting,
    cross_validate,
    grid,
    train,
    with_fold,
)
from treewright.plans import datasets
from treewright.plans.datasets import SAMPLE_FEATURES
from treewright.training.tuning import (
    DEFAULT_GRID,
    Trial,
    predict_out_of_fold,
    build_trial_table,
)


@pytest.fixture(scope="module")
def folded(spark, awkward_dir):
    return with_fold(
        datasets.labelled_samples(spark, awkward_dir), "sample_id", n_folds=2
    )


def test_default_grid_is_sorted_ascending():
    params = [
        (learner.max_depth, learner.n_trees, learner.step_size)
        for learner in DEFAULT_GRID
    ]
    assert len(set(params)) == 12 and params == sorted(params)


def test_grid_rejects_unknown_parameter():
    with pytest.raises(ValueError, match="unknown training parameters: height"):
        grid(GradientBoosting(), height=[1, 2])


def test_trial_aucs_match_separate_fits(folded):
    candidates = [
        *grid(GradientBoosting(max_depth=2), n_trees=[2, 6]),
        NewtonBoosting(n_trees=2, max_depth=3),
    ]
    for candidate, trial in zip(
        candidates, cross_validate(folded, SAMPLE_FEATURES, candidates, n_folds=2)
    ):
        for fold in range(2):
            model = train(folded.where(col("fold") != fold), SAMPLE_FEATURES, candidate)
            held_out = model.transform(folded.where(col("fold") == fold)).toPandas()
            assert trial.fold_aucs[fold] == pytest.approx(
                pairwise_auc(held_out.label, held_out.margin)
            )


def test_out_of_fold_predictions_have_no_label_leakage(folded):
    flipped_df = folded.withColumn(
        "label", when(col("fold") == 0, 1 - col("label")).otherwise(col("label"))
    )
    learner = GradientBoosting(n_trees=2, max_depth=2)
    before, after = (
        predict_out_of_fold(df, SAMPLE_FEATURES, learner, 2)
        .orderBy("sample_id")
        .toPandas()
        for df in (folded, flipped_df)
    )
    is_unchanged = (before.probability_1 - after.probability_1).abs() < 1e-12
    assert (
        is_unchanged[before.fold == 0].all()
        and not is_unchanged[before.fold == 1].any()
    )


def test_rejects_single_class_fold(folded):
    with pytest.raises(ValueError, match="lack one of the two classes: 1"):
        cross_validate(
            folded.where("fold = 0 OR label = 0"), SAMPLE_FEATURES, n_folds=2
        )


def test_auc_tie_selects_first_candidate(spark):
    trials = [
        Trial(learner, aucs)
        for learner, aucs in zip(DEFAULT_GRID, [[0.5, 0.5], [0.5, 1.0], [1.0, 0.5]])
    ]
    assert [row.is_best for row in build_trial_table(spark, trials).collect()] == [
        False,
        True,
        False,
    ]
