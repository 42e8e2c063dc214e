"""End-to-end tests of the training jobs, covering held-out accuracy and PMML round trips.

Each job runs with a few trees on the edge-case tables and, under ``-m slow``, with its defaults on the full dataset.
"""

import numpy as np
import pytest

from tests import plain
from tests.support import pairwise_auc
from treewright import GradientBoosting, NewtonBoosting, grid, read_document, score
from treewright.plans import datasets, preparation, scoring, training
from treewright.streaming import jobs

SMALL_GRADIENT_LEARNER = GradientBoosting(n_trees=4, max_depth=3)
SMALL_NEWTON_LEARNER = NewtonBoosting(n_trees=4, max_depth=3)
SMALL_GRID = grid(SMALL_GRADIENT_LEARNER, max_depth=[1, 3], n_trees=[2, 4])


class JobScenario:
    """Runs jobs on a data directory. Full runs use the job's defaults and must meet stricter quality thresholds."""

    def __init__(self, spark, folder, is_full):
        self.spark = spark
        self.folder = folder
        self.is_full = is_full

    def run(self, job, *args, **fast_overrides):
        return job(
            self.spark, self.folder, *args, **({} if self.is_full else fast_overrides)
        ).toPandas()

    def with_features(self, result, loader=datasets.labelled_purchases):
        features = self.run(loader)
        assert len(result) == len(features) and result.notna().all(axis=None)
        return result.merge(features.drop_duplicates(features.columns[0]))

    def assert_beats(self, pdf, feature, min_auc_gain):
        baseline = pairwise_auc(
            pdf.label, plain.impute_mean(pdf[feature], pdf[feature])
        )
        assert pairwise_auc(pdf.label, pdf.probability_1) > (
            baseline + min_auc_gain if self.is_full else 0.6
        )

    def assert_tracks(self, pdf, scoring_job, min_correlation):
        joined = pdf.merge(self.run(scoring_job), on=pdf.columns[0], validate="1:1")
        assert len(joined) == len(pdf)
        assert joined.fitted_probability.corr(joined.probability_1) >= (
            min_correlation if self.is_full else 0.4
        )


@pytest.fixture(
    params=["awkward_dir", pytest.param("data_dir", marks=pytest.mark.slow)]
)
def setting(spark, request):
    return JobScenario(
        spark, request.getfixturevalue(request.param), request.param == "data_dir"
    )


def assert_probes_match_reference(scenario, pdf):
    """Check probe predictions. Edge-case data has fewer distinct values than bins, so brute force matches exactly."""
    if scenario.is_full:
        scenario.assert_tracks(pdf, scoring.score_probes_newton, 0.75)
        return
    samples = scenario.run(datasets.labelled_samples)
    assert len(pdf) == len(scenario.run(datasets.probes))
    expected = plain.newton_probabilities(
        samples, pdf, SMALL_NEWTON_LEARNER.n_trees, SMALL_NEWTON_LEARNER.max_depth
    )
    np.testing.assert_allclose(pdf.fitted_probability, expected, rtol=1e-9)


def assert_document_reproduces(scenario, pdf, folder, loader, tolerance):
    document = read_document(scenario.spark, f"{folder}/{training.PMML_FILE_NAME}")
    scored = score(loader(scenario.spark, scenario.folder), document).toPandas()
    key = pdf.columns[0]
    fitted, published = (
        frame.sort_values(key).probability_1.to_numpy() for frame in (pdf, scored)
    )
    assert np.abs(fitted - published).max() <= tolerance
    return document


def test_heldout_summary_counts_all_test_rows_and_beats_majority_baseline(
    spark, data_dir
):
    summary = training.heldout_summary(spark, data_dir).toPandas()
    counts = (
        preparation.train_test_split(spark, data_dir)
        .where("subset = 'test'")
        .toPandas()
        .label.value_counts()
    )
    assert len(summary) == 4
    assert summary.groupby("label").n_rows.sum().to_dict() == counts.to_dict()
    assert (
        summary.n_rows[summary.label == summary.prediction].sum()
        >= counts.max() + 0.05 * counts.sum()
    )


def test_gradient_boosting_training(setting):
    pdf = setting.with_features(
        setting.run(training.gbt_train, learner=SMALL_GRADIENT_LEARNER)
    )
    np.testing.assert_allclose(pdf.probability_1, plain.sigmoid(2 * pdf.margin))
    assert (pdf.prediction == (pdf.margin > 0)).all()
    setting.assert_beats(pdf[pdf.subset == "test"], "amount", 0.05)


def test_newton_boosting_training(setting):
    pdf = setting.with_features(
        setting.run(training.newton_train_transactions, learner=SMALL_NEWTON_LEARNER)
    )
    test_pdf = pdf[pdf.subset == "test"]
    np.testing.assert_allclose(
        pdf.test_auc, pairwise_auc(test_pdf.label, test_pdf.probability_1)
    )
    setting.assert_beats(test_pdf, "amount", 0.05)


def test_request_predictions(setting):
    pdf = setting.run(training.gbt_predict_requests, learner=SMALL_GRADIENT_LEARNER)
    raw = np.stack(pdf.raw_prediction)
    probability = np.stack(pdf.probability)
    np.testing.assert_allclose(probability, plain.sigmoid(2 * raw))
    assert (pdf.prediction == (raw[:, 1] > 0)).all()
    setting.assert_tracks(
        pdf.assign(fitted_probability=probability[:, 1]),
        scoring.score_requests_gbt,
        0.9,
    )


def test_out_of_fold_predictions(setting):
    pdf = setting.with_features(
        setting.run(
            training.gbt_out_of_fold_predictions, learner=SMALL_GRADIENT_LEARNER
        )
    )
    for _, fold in pdf.groupby("fold"):
        np.testing.assert_allclose(
            fold.fold_auc, pairwise_auc(fold.label, fold.probability_1)
        )
        setting.assert_beats(fold, "amount", 0.05)


def test_grid_search(setting):
    trials = setting.run(training.gbt_grid_search, candidates=SMALL_GRID)
    pdf = setting.run(datasets.labelled_purchases)
    np.testing.assert_allclose(trials.mean_auc, np.stack(trials.fold_aucs).mean(axis=1))
    assert list(trials.candidate_no[trials.is_best]) == [trials.mean_auc.argmax() + 1]
    baseline = pairwise_auc(pdf.label, plain.impute_mean(pdf.amount, pdf.amount))
    assert trials.mean_auc.min() > (baseline + 0.05 if setting.is_full else 0.6)


def test_tuning_and_publishing(setting, tmp_path):
    pdf = setting.with_features(
        setting.run(training.tune_and_publish_gbt, str(tmp_path), candidates=SMALL_GRID)
    )
    test_pdf = pdf[pdf.subset == "test"]
    np.testing.assert_allclose(
        pdf.test_auc, pairwise_auc(test_pdf.label, test_pdf.probability_1)
    )
    setting.assert_beats(test_pdf, "amount", 0.05)
    document = assert_document_reproduces(
        setting, pdf, tmp_path, datasets.labelled_purchases, 1e-9
    )
    assert [tree.weight for tree in document.trees] == [1.0] + [pdf.step_size[0]] * (
        pdf.n_trees[0] - 1
    )


def test_training_and_publishing_newton_model(setting, tmp_path):
    result = setting.run(
        training.train_and_publish_newton, str(tmp_path), learner=SMALL_NEWTON_LEARNER
    )
    pdf = setting.with_features(result, datasets.labelled_samples)
    np.testing.assert_allclose(pdf.probability_1, plain.sigmoid(pdf.margin))
    setting.assert_beats(pdf, "f1", 0.08)
    assert assert_document_reproduces(
        setting, pdf, tmp_path, datasets.labelled_samples, 1e-5
    ).float32


def test_scoring_in_new_session(setting):
    pdf = setting.run(
        training.publish_restart_score_newton, learner=SMALL_NEWTON_LEARNER
    )
    np.testing.assert_allclose(
        pdf.document_probability, pdf.fitted_probability, atol=1e-5, equal_nan=False
    )
    assert (pdf.document_prediction == (pdf.document_probability > 0.5)).all()
    assert_probes_match_reference(setting, pdf)


def test_streaming_predictions(setting):
    pdf = setting.run(jobs.stream_predict_probes, learner=SMALL_NEWTON_LEARNER).merge(
        setting.run(datasets.probes)
    )
    np.testing.assert_allclose(
        pdf.f3_imp, plain.impute_mean(pdf.f3, setting.run(datasets.labelled_samples).f3)
    )
    assert_probes_match_reference(
        setting, pdf.rename(columns={"probability_1": "fitted_probability"})
    )


@pytest.mark.parametrize(
    "job", [training.gbt_publish_parity, training.spark_ml_publish_parity]
)
def test_parity_of_fitted_and_published_models(setting, job):
    report = setting.run(job, learner=SMALL_GRADIENT_LEARNER)
    assert set(report.input_case) == {
        "null_category",
        "unseen_category",
        "missing_number",
        "plain",
    }
    assert report.n_rows.sum() == len(setting.run(datasets.requests))
    assert not report.n_mismatches.any() and report.max_difference.max() <= 1e-9
