"""Jobs that evaluate published models on labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from treewright.operators import diagnostics
from treewright.operators.evaluation import (
    binned_roc_auc,
    confusion_counts,
    roc_auc,
    roc_points,
)
from treewright.operators.scoring import score
from treewright.plans import datasets
from treewright.plans.datasets import (
    CURRENT_MODEL,
    PURCHASE_FEATURES,
    PURCHASE_MODELS,
    SAMPLE_MODEL,
)
from treewright.sources.documents import load_stored_model, load_releases
from treewright.workspace import repartition_small_scan


def _scored_purchases(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    model = load_stored_model(spark, data_dir, CURRENT_MODEL)
    return score(datasets.labelled_purchases(spark, data_dir), model, [output])


def prediction_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 10
) -> DataFrame:
    """Return class probabilities and predictions for the first ``n_rows`` cleaned transactions by ID."""
    preview_df = (
        datasets.labelled_purchases(spark, data_dir).orderBy("txn_id").limit(n_rows)
    )
    scored_df = score(preview_df, load_stored_model(spark, data_dir, CURRENT_MODEL))
    probabilities = when(
        col("prediction").isNotNull(), array("probability_0", "probability_1")
    )
    return scored_df.select(
        "txn_id", "label", probabilities.alias("probability"), "prediction"
    ).orderBy("txn_id")


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's exact ROC AUC on the cleaned transactions, with the underlying row counts."""
    return roc_auc(_scored_purchases(spark, data_dir, "margin"), "margin")


def roc_auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the current model's ROC AUC with about 1,000 bins, shuffling counts instead of scores."""
    return binned_roc_auc(_scored_purchases(spark, data_dir, "margin"), "margin").drop(
        "max_error"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's true and false positives at probability thresholds in steps of 0.001."""
    return roc_points(
        _scored_purchases(spark, data_dir, "probability_1"), "probability_1"
    )


def auc_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's exact ROC AUC per merchant, to show where it ranks well or poorly."""
    scored_df = _scored_purchases(spark, data_dir, "margin")
    valid_df = scored_df.filter(col("merchant").isNotNull() & col("margin").isNotNull())
    return roc_auc(valid_df, "margin", by=["merchant"]).drop("n_unscored")


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measurement model's confusion matrix on the labelled measurements."""
    model = load_stored_model(spark, data_dir, SAMPLE_MODEL)
    return confusion_counts(score(datasets.labelled_samples(spark, data_dir), model))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each raw numeric transaction feature, as a baseline for models."""
    purchases_df = repartition_small_scan(datasets.labelled_purchases(spark, data_dir))
    return diagnostics.single_feature_aucs(purchases_df, PURCHASE_FEATURES.numeric)


def auc_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's ROC AUC and log loss after each tree, to choose a tree count without retraining."""
    purchases_df = repartition_small_scan(datasets.labelled_purchases(spark, data_dir))
    return diagnostics.learning_curve(
        purchases_df, load_stored_model(spark, data_dir, CURRENT_MODEL)
    )


def missing_field_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation: compute the current model's ROC AUC with each input treated as missing in turn."""
    purchases_df = repartition_small_scan(datasets.labelled_purchases(spark, data_dir))
    return diagnostics.input_ablation_aucs(
        purchases_df, load_stored_model(spark, data_dir, CURRENT_MODEL)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three published model versions by ROC AUC on the transactions that all of them can score."""
    models = {
        release.name: release.model
        for release in load_releases(spark, data_dir, PURCHASE_MODELS)
    }
    return diagnostics.leaderboard(
        repartition_small_scan(datasets.labelled_purchases(spark, data_dir)), models
    )
