"""Tests that ROC AUC, ROC curves and quantiles match their definitions on adversarial score distributions."""

import math
import sys

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit, signum, when

from tests.support import pairwise_auc, physical_plan
from treewright import roc_auc
from treewright.functions.ranges import (
    COARSE_BUCKETS_PER_OCTAVE,
    FINE_BUCKETS_PER_OCTAVE,
    log_bucket,
)
from treewright.operators.evaluation import binned_roc_auc, roc_points
from treewright.operators.quantiles import (
    approximate_quantile_splits,
    exact_quantile_splits,
)
from treewright.plans import datasets, evaluation, features, monitoring, scoring
from treewright.sources.tables import create_small_dataframe

RNG = np.random.default_rng(3)
EXTREMES = [
    -math.inf,
    -sys.float_info.max,
    -1.0,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    1.0,
    sys.float_info.max,
    math.inf,
]
SCORES = {
    "spread": RNG.normal(size=600),
    "one hot value": np.where(
        RNG.random(600) < 1 / 3, 0.25, RNG.normal(size=600).round(1)
    ),
    "neighbouring doubles": 1 + RNG.integers(0, 200, 600) * sys.float_info.epsilon,
    "narrow band": -1e9 + RNG.random(600) * 100,
    "extremes": RNG.choice(EXTREMES, 600),
}
LABELS = RNG.integers(0, 2, 600)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (name, int(label), float(score))
        for name in SCORES
        for label, score in zip(LABELS, SCORES[name])
    ]
    return create_small_dataframe(spark, rows, "name string, label int, score double")


def assert_rank(values, actual, quantile, tolerance):
    assert actual in values
    assert (
        np.mean(values < actual) <= quantile + tolerance
        and np.mean(values <= actual) >= quantile - tolerance
    )


@pytest.mark.parametrize(
    "per_octave", [COARSE_BUCKETS_PER_OCTAVE, FINE_BUCKETS_PER_OCTAVE]
)
def test_log_bucket_is_monotonic(scored, per_octave):
    buckets = [
        row[0]
        for row in scored.orderBy("score")
        .select(log_bucket(col("score"), per_octave))
        .collect()
    ]
    assert buckets == sorted(buckets)


def test_exact_auc_matches_pairwise_auc(scored):
    actual = dict(roc_auc(scored, "score", by=["name"]).select("name", "auc").collect())
    assert actual == {
        name: pairwise_auc(LABELS, scores) for name, scores in SCORES.items()
    }


def test_exact_auc_matches_spark_ml(scored):
    df = scored.where("name = 'spread'")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(df)
    assert roc_auc(df, "score").first().auc == pytest.approx(expected)


def test_auc_is_null_without_both_classes_and_missing_scores_are_counted_separately(
    spark,
):
    df = create_small_dataframe(
        spark, [(1, 0.5), (0, None), (0, math.nan), (1, 0.7)], "label int, score double"
    )
    assert roc_auc(df, "score").collect() == [(2, 0, 2, None)]
    assert binned_roc_auc(df, "score").collect() == [(2, 0, None, None)]
    assert roc_auc(df.limit(0), "score").collect() == [(0, 0, 0, None)]
    assert binned_roc_auc(df.limit(0), "score").collect() == [(0, 0, None, None)]


@pytest.mark.parametrize("name", SCORES)
def test_binned_auc_is_within_reported_error_bound(scored, name):
    result = binned_roc_auc(
        scored.where(col("name") == name), "score", n_bins=20
    ).first()
    assert abs(result.auc - pairwise_auc(LABELS, SCORES[name])) <= result.max_error


def test_binned_auc_error_bound_holds_when_labels_correlate_with_scores(spark):
    def sample_labels_by_rank(scores):
        return (
            RNG.random(len(scores)) < scores.argsort().argsort() / len(scores)
        ).astype(int)

    labels = {name: sample_labels_by_rank(scores) for name, scores in SCORES.items()}
    rows = [
        (name, int(label), float(score))
        for name in SCORES
        for label, score in zip(labels[name], SCORES[name])
    ]
    df = create_small_dataframe(
        spark, rows * 10, "name string, label int, score double"
    )
    for n_bins in (20, 1_000):
        results = binned_roc_auc(df, "score", n_bins=n_bins, by=["name"]).collect()
        assert len(results) == len(SCORES)
        for result in results:
            error = abs(
                result.auc - pairwise_auc(labels[result.name], SCORES[result.name])
            )
            assert error - 1e-12 <= result.max_error <= 2 / n_bins


def test_tied_scores_do_not_increase_error_bound(scored):
    tied_df = scored.where("name = 'spread'").withColumn("score", signum("score"))
    assert binned_roc_auc(tied_df, "score").first()[2:] == (
        roc_auc(tied_df, "score").first().auc,
        0,
    )


def test_approximate_auc_of_stored_model_is_close_to_exact(spark, data_dir):
    exact = evaluation.roc_auc_exact(spark, data_dir).first()
    approximate = evaluation.roc_auc_approximate(spark, data_dir).first()
    assert approximate[:2] == exact[:2]
    assert approximate.auc == pytest.approx(exact.auc, abs=0.002)


def test_roc_thresholds_are_exclusive(spark):
    thresholds = [step / 1_000 for step in range(1_001)]
    rows = [(1, value) for value in thresholds] + [
        (0, math.nextafter(value, 2)) for value in thresholds
    ]
    curve = sorted(
        roc_points(
            create_small_dataframe(spark, rows, "label int, p double"), "p"
        ).collect()
    )
    assert [row[:3] for row in curve] == [
        (step, 1_000 - step, 1_001 - step) for step in range(1_001)
    ]


@pytest.mark.parametrize("max_window_rows", [1, 1_000])
@pytest.mark.parametrize("n_bins", [32, 1_000])
def test_exact_quantile_splits_match_sorted_values(scored, n_bins, max_window_rows):
    numeric_cols = {
        name: when(col("name") == name, col("score")) for name in [*SCORES, "absent"]
    }
    ranks = [-(-split_no * len(LABELS) // n_bins) - 1 for split_no in range(1, n_bins)]
    expected = {
        name: np.sort(scores)[ranks].tolist() for name, scores in SCORES.items()
    }
    assert exact_quantile_splits(scored, numeric_cols, n_bins, max_window_rows) == {
        **expected,
        "absent": [],
    }


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_split_candidates_are_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    purchases_pdf = datasets.labelled_purchases(spark, folder).toPandas()
    splits = features.split_candidates(spark, folder).collect()
    assert len(splits) == 3 * 31
    for name, split_no, threshold in splits:
        assert_rank(
            purchases_pdf[name].dropna().to_numpy(), threshold, split_no / 32, 0.002
        )


def test_all_null_column_has_no_quantile_splits(scored):
    assert approximate_quantile_splits(
        scored, {"nothing": lit(None).cast("double")}
    ).isEmpty()


def test_score_quantiles_are_within_rank_tolerance(spark, data_dir):
    scored_pdf = (
        scoring.score_requests_gbt(spark, data_dir)
        .toPandas()
        .dropna(subset=["channel", "probability_1"])
    )
    quantiles = monitoring.score_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * scored_pdf.channel.nunique()
    for channel, percent, n_rows, probability in quantiles:
        scores = scored_pdf.probability_1[scored_pdf.channel == channel].to_numpy()
        assert n_rows == len(scores)
        assert_rank(scores, probability, percent / 100, 0.001)


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    plan = physical_plan(monitoring.top_requests_per_merchant(spark, small_dir), capsys)
    assert "row_number(), 10, Partial" in plan
