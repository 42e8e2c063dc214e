"""End-to-end training workflows, from raw labelled data to a published PMML file."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from treewright.functions.draws import DEFAULT_SEED
from treewright.functions.values import column, require_columns
from treewright.operators.encoding import Encoding, FeatureSpec, fit_encoding
from treewright.operators.evaluation import roc_auc
from treewright.operators.labels import count_labels, keep_binary_labels
from treewright.operators.sampling import (
    heldout_rows,
    train_rows,
    with_fold,
    with_subset,
)
from treewright.sources import files
from treewright.sources.documents import publish
from treewright.training.boosting import train_encoded
from treewright.training.early_stopping import (
    EarlyStoppingResult,
    train_with_early_stopping,
)
from treewright.training.fitted import BoostedModel
from treewright.training.learners import Learner
from treewright.training.tuning import (
    DEFAULT_GRID,
    SEARCH_BINS,
    Trial,
    select_best_trial,
    cross_validate,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


class TuningResult(NamedTuple):
    """The best model and its learner, every candidate's trial, the model's predictions for all rows, and its test AUC."""

    model: BoostedModel
    winner: Learner
    trials: list[Trial]
    predictions: DataFrame
    test_auc: float | None


def log_class_counts(df: DataFrame, label: str) -> None:
    """Log the row count per class in the cleaned data."""
    log.info("rows per label: %s", dict(count_labels(df, label).collect()))


def compute_test_auc(predictions_df: DataFrame, label: str) -> float | None:
    """Return the exact ROC AUC of ``probability_1`` on the test set, or ``None`` if either class is missing."""
    return (
        roc_auc(heldout_rows(predictions_df), "probability_1", label).collect()[0].auc
    )


def fit_publishable_encoding(df: DataFrame, spec: FeatureSpec, path: str) -> Encoding:
    """Fit the feature encoding. Fail before training if ``path`` exists or the categories cannot be published."""
    files.require_path_absent(df.sparkSession, path)
    encoding = fit_encoding(df, spec)
    encoding.require_publishable(*spec.categorical)
    return encoding


def train_and_publish(
    df: DataFrame, spec: FeatureSpec, learner: Learner, path: str
) -> BoostedModel:
    """Train on all rows with a valid binary label, and publish the preprocessing and trees as a new PMML file."""
    require_columns(df, [spec.label], "training")
    cleaned_df = keep_binary_labels(df, spec.label)
    return _publish_model(
        train_encoded(
            cleaned_df, fit_publishable_encoding(cleaned_df, spec, path), learner
        ),
        path,
    )


def stop_early_and_publish(
    train_df: DataFrame,
    validation_df: DataFrame,
    spec: FeatureSpec,
    learner: Learner,
    path: str,
    patience: int = 10,
) -> EarlyStoppingResult:
    """Train on cleaned data with early stopping on validation loss, and publish the model from the best iteration."""
    result = train_with_early_stopping(
        train_df,
        validation_df,
        fit_publishable_encoding(train_df, spec, path),
        learner,
        patience,
    )
    _publish_model(result.best_model, path)
    return result


def _publish_model(model: BoostedModel, path: str) -> BoostedModel:
    publish(model.encoding.vocabulary.table.sparkSession, model.portable(), path)
    log.info("published %d trees at %s", len(model.ensemble.trees), path)
    return model


def tune_and_publish(
    df: DataFrame,
    spec: FeatureSpec,
    path: str,
    key: str | None = None,
    candidates: Sequence[Learner] = DEFAULT_GRID,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Split by ``key``, cross-validate on the training set, then refit, publish and test the best model."""
    require_columns(df, filter(None, [key, spec.label]), "tuning")
    spec.check(df)
    cleaned_df = with_subset(keep_binary_labels(df, spec.label), key, seed=seed)
    encoding = fit_publishable_encoding(train_rows(cleaned_df), spec, path)
    log_class_counts(cleaned_df, spec.label)

    trials = cross_validate(
        with_fold(train_rows(cleaned_df), key, n_folds, seed),
        spec,
        candidates,
        n_folds,
        SEARCH_BINS,
    )
    best_trial = select_best_trial(trials)
    log.info(
        "best of %d candidates, with mean AUC %.4f: %s",
        len(trials),
        best_trial.mean_auc,
        best_trial.learner,
    )
    model = _publish_model(
        train_encoded(train_rows(cleaned_df), encoding, best_trial.learner), path
    )

    predictions_df = model.transform(cleaned_df)
    id_cols = [column(name) for name in ([key] if key else spec.fields)]
    preview_df = heldout_rows(predictions_df).select(
        *id_cols, column(spec.label), "probability", "prediction"
    )
    for row in preview_df.orderBy(*id_cols).take(PREVIEW_ROWS):
        log.info("test prediction: %s", row.asDict())
    test_auc = compute_test_auc(predictions_df, spec.label)
    log.info("test AUC: %s", test_auc)
    return TuningResult(model, best_trial.learner, trials, predictions_df, test_auc)
