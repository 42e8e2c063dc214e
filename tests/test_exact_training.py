"""Tests that exact tree and stump training match brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from tests import plain
from tests.support import assert_same_rows
from treewright.plans import datasets, training
from treewright.plans.datasets import PURCHASE_FEATURES, SAMPLE_FEATURES
from treewright.sources.tables import create_small_dataframe
from treewright.training import exact
from treewright.training.exact import ExactSplitFinder, grow_exact_tree
from treewright.training.learners import NewtonBoosting
from treewright.training.stumps import train_gradient_stumps, train_newton_stumps

SAMPLE_SCHEMA = "f1 double, f2 string, f3 double, label int"


def reference_newton_stumps(samples_pdf, n_trees):
    signs = 2 * samples_pdf.label.to_numpy() - 1
    return [
        (
            round_no,
            *nodes[0][2:6],
            nodes[1][6],
            nodes[2][6],
            float(np.log1p(np.exp(-signs * margins)).mean()),
        )
        for round_no, (nodes, margins) in enumerate(
            plain.newton_boost(samples_pdf, n_trees, 1), start=1
        )
        if len(nodes) > 1
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_first_tree_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ((expected, _),) = plain.newton_boost(
        datasets.labelled_samples(spark, folder).toPandas(), 1, 6
    )
    assert_same_rows(
        sorted(training.newton_first_tree(spark, folder).collect()), expected
    )


def test_split_search_is_exact_with_limited_ranges_per_pass(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(exact, "MAX_RANGES_PER_PASS", 3)
    monkeypatch.setattr(exact, "MAX_CELLS_TO_FINISH", 0)
    high_cardinality_col = concat("f2", (col("sample_id") % 23).cast("string"))
    feature_cols = {
        "f1": 1_000 + col("f1") / 50,
        "f2": high_cardinality_col,
        "f3": -1_000 + col("f3") / 50,
    }
    df = datasets.labelled_samples(spark, small_dir).withColumns(feature_cols)
    ((expected, _),) = plain.newton_boost(df.toPandas(), 1, 2)
    assert_same_rows(
        grow_exact_tree(df, SAMPLE_FEATURES, NewtonBoosting(max_depth=2)).collect(),
        expected,
    )


def test_split_search_finds_rare_category_within_index_range(spark):
    balanced_rows = [
        (1.0, f"c{category_no:03d}", 1.0, i % 2)
        for category_no in range(400)
        for i in range(8)
    ]
    predictive_rows = [(1.0, "c300+", 1.0, 1)] * 8
    df = create_small_dataframe(spark, balanced_rows + predictive_rows, SAMPLE_SCHEMA)
    assert (
        grow_exact_tree(df, SAMPLE_FEATURES, NewtonBoosting(max_depth=1))
        .first()
        .category
        == "c300+"
    )


def test_newton_stumps_match_brute_force(spark, awkward_dir):
    expected = reference_newton_stumps(
        datasets.labelled_samples(spark, awkward_dir).toPandas(), 20
    )
    assert_same_rows(
        sorted(training.newton_stump_rounds(spark, awkward_dir).collect()), expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_gradient_stumps_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = list(
        plain.gradient_stumps(datasets.labelled_purchases(spark, folder).toPandas(), 20)
    )
    assert_same_rows(
        sorted(training.gbt_stump_rounds(spark, folder).collect()), expected
    )


def test_gradient_stumps_use_first_candidate_when_no_split_has_gain(spark, small_dir):
    single_class_df = datasets.labelled_purchases(spark, small_dir).withColumn(
        "label", lit(1)
    )
    stumps = train_gradient_stumps(
        single_class_df, PURCHASE_FEATURES, n_trees=3
    ).collect()
    (_, field, threshold, *_), *_ = plain.gradient_stumps(single_class_df.toPandas(), 1)
    assert [(stump.field_name, stump.threshold) for stump in stumps] == [
        (field, threshold)
    ] * 3


def test_interrupted_stump_training_resumes_with_same_result(
    spark, small_dir, tmp_path, monkeypatch
):
    df = datasets.labelled_samples(spark, small_dir)
    original_best_splits = ExactSplitFinder.best_splits
    calls = []

    def fail_on_third_call(*args):
        calls.append(len(calls))
        if len(calls) == 3:
            raise InterruptedError
        return original_best_splits(*args)

    monkeypatch.setattr(ExactSplitFinder, "best_splits", fail_on_third_call)
    with pytest.raises(InterruptedError):
        train_newton_stumps(df, SAMPLE_FEATURES, str(tmp_path), n_trees=4)
    resumed_df = train_newton_stumps(df, SAMPLE_FEATURES, str(tmp_path), n_trees=4)
    assert len(calls) == 5
    assert_same_rows(
        sorted(resumed_df.collect()), reference_newton_stumps(df.toPandas(), 4)
    )
    with pytest.raises(ValueError, match="other rows"):
        train_newton_stumps(
            df.where("f1 > 10"), SAMPLE_FEATURES, str(tmp_path), n_trees=4
        )


def test_gain_ties_pick_lowest_slot_and_stump_training_stops_early(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [(5.0, "b", -1.0, 1)] * 4 + [(5.0, "a", 0.0, 0), (5.0, "a", -0.0, 0)] * 2,
        SAMPLE_SCHEMA,
    )
    (stump,) = train_newton_stumps(df, SAMPLE_FEATURES, str(tmp_path)).collect()
    assert_same_rows([stump[:7]], [(1, "f2", None, "a", 4.0, -0.3, 0.3)])


def test_null_category_is_not_a_split_candidate(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, None, 1.0, 1)] * 8 + [(1.0, name, 1.0, 0) for name in "abcdefgh"],
        SAMPLE_SCHEMA,
    )
    assert grow_exact_tree(df, SAMPLE_FEATURES).collect() == [
        (1, 16, None, None, None, None, 0.0)
    ]


def test_single_class_yields_single_leaf_and_no_stumps(spark, small_dir, tmp_path):
    df = datasets.labelled_samples(spark, small_dir).where("label = 0")
    assert grow_exact_tree(df, SAMPLE_FEATURES).collect() == [
        (1, df.count(), None, None, None, None, 0.0)
    ]
    assert train_newton_stumps(df, SAMPLE_FEATURES, str(tmp_path)).isEmpty()
