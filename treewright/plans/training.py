"""Jobs that train, tune and publish boosted trees. Most accept hyperparameters via ``learner`` or ``candidates``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from treewright.operators.evaluation import (
    confusion_counts,
    fill_missing_groups,
    roc_auc,
)
from treewright.operators.explain import with_last_leaf
from treewright.operators.labels import balancing_weight, with_cost_weight
from treewright.operators.parity import input_case, parity_report, with_pmml_outputs
from treewright.operators.sampling import (
    TEST,
    heldout_rows,
    train_rows,
    with_fold,
    with_subset,
)
from treewright.plans import datasets
from treewright.plans.datasets import N_FOLDS, PURCHASE_FEATURES, SAMPLE_FEATURES
from treewright.plans.scoring import score_probes_from_document
from treewright.sources.documents import publish, read_document
from treewright.sources.tables import (
    SCHEMAS,
    load_table,
    read_table,
    create_small_dataframe,
    write_table,
)
from treewright.training.boosting import train
from treewright.training.exact import grow_exact_tree
from treewright.training.learners import GradientBoosting, Learner, NewtonBoosting
from treewright.training.searches import publish_search, cross_validate_and_save
from treewright.training.spark_ml import (
    build_feature_stages,
    fit_and_publish,
    fit_pipeline,
    build_gbt_pipeline,
    pipeline_to_ensemble,
    drop_empty_categorical_fields,
)
from treewright.training.stumps import train_gradient_stumps, train_newton_stumps
from treewright.training.tree_tables import describe_trees
from treewright.training.tuning import (
    DEFAULT_GRID,
    SEARCH_BINS,
    cross_validate,
    predict_out_of_fold,
    build_trial_table,
)
from treewright.training.vector_stage import NewtonClassifier
from treewright.training.workflows import (
    compute_test_auc,
    stop_early_and_publish,
    train_and_publish,
    tune_and_publish,
)
from treewright.workspace import checkpoint, make_unique_path

QUICK_GBT = GradientBoosting(n_trees=5, max_depth=3)
SERVING_GBT = GradientBoosting(n_trees=50, max_depth=4, step_size=0.05)
PMML_FILE_NAME = "model.pmml"


def _pmml_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or make_unique_path(spark, 'published')}/{PMML_FILE_NAME}"


def _train_and_predict(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    """Split the cleaned transactions 80/20, fit on the training set only, and score both subsets."""
    df = with_subset(datasets.labelled_purchases(spark, data_dir), "txn_id")
    return train(train_rows(df), PURCHASE_FEATURES, learner).transform(df)


def heldout_summary(
    spark: SparkSession, data_dir: str, learner: Learner = QUICK_GBT
) -> DataFrame:
    """Return the confusion matrix of five shallow trees on held-out transactions, one row per label and prediction."""
    test_predictions = heldout_rows(_train_and_predict(spark, data_dir, learner))
    outcomes = create_small_dataframe(
        spark, product((0, 1), (0.0, 1.0)), "label int, prediction double"
    )
    return fill_missing_groups(outcomes, confusion_counts(test_predictions), ["n_rows"])


def gbt_train(
    spark: SparkSession, data_dir: str, learner: Learner = GradientBoosting()
) -> DataFrame:
    """Train 120 first-order trees of depth 6 on the training transactions, and score the train and test sets."""
    predictions = _train_and_predict(spark, data_dir, learner)
    return predictions.select(
        "txn_id", "label", "subset", "margin", "probability_1", "prediction"
    )


def newton_train_transactions(
    spark: SparkSession, data_dir: str, learner: Learner = NewtonBoosting()
) -> DataFrame:
    """Train second-order trees on the same split as ``gbt_train``, score all rows and report the test AUC."""
    predictions = _train_and_predict(spark, data_dir, learner)
    test_auc = lit(compute_test_auc(predictions, "label")).cast("double")
    return predictions.select(
        "txn_id",
        "label",
        "subset",
        "probability_1",
        "prediction",
        test_auc.alias("test_auc"),
    )


def gbt_predict_requests(
    spark: SparkSession, data_dir: str, learner: Learner = SERVING_GBT
) -> DataFrame:
    """Train on all cleaned transactions, and return each request's raw scores, probabilities and predicted class."""
    model = train(
        datasets.labelled_purchases(spark, data_dir), PURCHASE_FEATURES, learner
    )
    predictions = model.transform(datasets.requests(spark, data_dir))
    return predictions.select(
        "request_id", "raw_prediction", "probability", "prediction"
    )


def gbt_out_of_fold_predictions(
    spark: SparkSession, data_dir: str, learner: Learner = SERVING_GBT
) -> DataFrame:
    """Return each cleaned transaction's out-of-fold probability and the ROC AUC of its fold."""
    df = with_fold(datasets.labelled_purchases(spark, data_dir), "txn_id", N_FOLDS)
    predictions = predict_out_of_fold(df, PURCHASE_FEATURES, learner, N_FOLDS)
    predictions = checkpoint(
        predictions.select("txn_id", "label", "fold", "probability_1")
    )
    auc_by_fold = dict(
        roc_auc(predictions, "probability_1", by=["fold"])
        .select("fold", "auc")
        .collect()
    )
    fold_aucs = lit([auc_by_fold.get(fold) for fold in range(N_FOLDS)]).cast(
        "array<double>"
    )
    return predictions.withColumn("fold_auc", fold_aucs[col("fold")])


def gbt_grid_search(
    spark: SparkSession, data_dir: str, candidates: Sequence[Learner] = DEFAULT_GRID
) -> DataFrame:
    """Compare twelve combinations of depth, tree count and step size by three-fold cross-validated ROC AUC."""
    df = with_fold(datasets.labelled_purchases(spark, data_dir), "txn_id", N_FOLDS)
    return build_trial_table(
        spark, cross_validate(df, PURCHASE_FEATURES, candidates, N_FOLDS, SEARCH_BINS)
    )


def tune_and_publish_gbt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Learner] = DEFAULT_GRID,
) -> DataFrame:
    """Tune on the training set and publish the best model. Returns its predictions, hyperparameters and test AUC."""
    df = read_table(spark, data_dir, "transactions")
    pmml_path = _pmml_path(spark, output_dir)
    result = tune_and_publish(
        df, PURCHASE_FEATURES, pmml_path, "txn_id", candidates, N_FOLDS
    )
    return result.predictions.select(
        "txn_id",
        "label",
        "subset",
        "probability_1",
        "prediction",
        lit(result.winner.max_depth).alias("max_depth"),
        lit(result.winner.n_trees).alias("n_trees"),
        lit(result.winner.step_size).alias("step_size"),
        lit(result.test_auc).cast("double").alias("test_auc"),
    )


def train_and_publish_newton(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = NewtonBoosting(),
) -> DataFrame:
    """Train second-order trees on the labelled samples, publish the model, and score the training set."""
    df = datasets.labelled_samples(spark, data_dir)
    model = train_and_publish(
        df, SAMPLE_FEATURES, learner, _pmml_path(spark, output_dir)
    )
    return model.transform(df).select(
        "sample_id", "label", "margin", "probability_1", "prediction"
    )


def publish_restart_score_newton(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = NewtonBoosting(),
) -> DataFrame:
    """Score each probe with both a newly fitted model and its published PMML document.

    PMML scoring runs the ``score_probes_from_document`` job in a new session that receives only paths.
    A job must not stop its caller's session; for a real restart, run that job in a later process.
    """
    base_dir = output_dir or make_unique_path(spark, "published")
    pmml_path = _pmml_path(spark, base_dir)
    model = train_and_publish(
        datasets.labelled_samples(spark, data_dir), SAMPLE_FEATURES, learner, pmml_path
    )
    fitted_scores = model.transform(datasets.probes(spark, data_dir)).select(
        "probe_id",
        col("probability_1").alias("fitted_probability"),
        col("prediction").alias("fitted_prediction"),
    )
    fitted_scores = write_table(fitted_scores, f"{base_dir}/fitted")
    score_probes_from_document(spark.newSession(), data_dir, pmml_path).write.parquet(
        f"{base_dir}/scored"
    )
    joined_df = load_table(spark, f"{base_dir}/scored").join(fitted_scores, "probe_id")
    result_cols = [
        f"{source}_{name}"
        for source in ("fitted", "document")
        for name in ("probability", "prediction")
    ]
    return joined_df.select("probe_id", *SAMPLE_FEATURES.fields, *result_cols)


def save_reload_publish_newton(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: NewtonBoosting = NewtonBoosting(),
) -> DataFrame:
    """Fit preprocessing and second-order boosting as one Spark ML pipeline, then save, reload and publish it.

    Returns each probe's feature vector and outputs from the reloaded pipeline, along with its probabilities from
    the original pipeline and the published PMML document.
    """
    df = datasets.labelled_samples(spark, data_dir)
    base_dir = output_dir or make_unique_path(spark, "published")
    stages = [
        *build_feature_stages(drop_empty_categorical_fields(SAMPLE_FEATURES, df)),
        NewtonClassifier(**asdict(learner)),
    ]
    fitted_model = fit_pipeline(df, Pipeline(stages=stages))
    fitted_model.save(f"{base_dir}/pipeline")
    loaded_model = PipelineModel.load(f"{base_dir}/pipeline")
    pmml_path = _pmml_path(spark, base_dir)
    publish(spark, pipeline_to_ensemble(spark, loaded_model), pmml_path)

    probes = datasets.probes(spark, data_dir).select(
        "probe_id", *SAMPLE_FEATURES.fields
    )
    fitted_probability = vector_to_array("probability")[1].alias("fitted_probability")
    fitted_scores = fitted_model.transform(probes).select(
        *probes.columns, fitted_probability
    )
    return with_pmml_outputs(
        loaded_model.transform(fitted_scores), read_document(spark, pmml_path)
    ).select(
        "probe_id",
        vector_to_array("features").alias("features"),
        vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"),
        "prediction",
        "fitted_probability",
        "document_probability",
    )


def newton_default_branches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: NewtonBoosting = NewtonBoosting(),
) -> DataFrame:
    """Train and publish second-order trees without imputation. Returns their nodes and missing-value branches."""
    df = datasets.labelled_samples(spark, data_dir)
    spec = replace(SAMPLE_FEATURES, unimputed=SAMPLE_FEATURES.numeric)
    model = train_and_publish(df, spec, learner, _pmml_path(spark, output_dir))
    return describe_trees(df, model.portable(), learner)


def newton_weighted_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = NewtonBoosting(l1_penalty=1.0),
) -> DataFrame:
    """Train and publish second-order trees on transactions weighted by amount, with balanced class weights.

    Returns each row's ``weight`` and scores, with its leaf in the last tree and that leaf's contribution.
    """
    df = with_cost_weight(
        datasets.labelled_purchases(spark, data_dir), "amount", "cost"
    )
    cost_learner = replace(
        learner, weight_column="cost", positive_weight=balancing_weight(df)
    )
    model = train_and_publish(
        df, PURCHASE_FEATURES, cost_learner, _pmml_path(spark, output_dir)
    )
    scores = with_last_leaf(model.transform(df), model.ensemble).withColumn(
        "weight", cost_learner.row_weight("label")
    )
    return scores.select(
        "txn_id",
        "label",
        "weight",
        "margin",
        "probability_1",
        "last_leaf",
        "last_value",
    )


def newton_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = NewtonBoosting(),
) -> DataFrame:
    """Boost until the loss on a 20% validation split has not improved for ten rounds, and publish the best model.

    Returns each row's probability after the best and last rounds, both round numbers and the best validation loss.
    """
    df = with_subset(datasets.labelled_samples(spark, data_dir), "sample_id")
    pmml_path = _pmml_path(spark, output_dir)
    result = stop_early_and_publish(
        train_rows(df), heldout_rows(df), SAMPLE_FEATURES, learner, pmml_path
    )
    last_scores = result.last_model.transform(df).select(
        *df.columns, col("probability_1").alias("last_probability")
    )
    return result.best_model.transform(
        last_scores.replace(TEST, "validation", "subset")
    ).select(
        "sample_id",
        "label",
        "subset",
        "probability_1",
        "last_probability",
        lit(result.best_round).alias("best_round"),
        lit(len(result.losses)).alias("n_rounds"),
        lit(min(result.losses)).alias("validation_loss"),
    )


def publish_stored_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[GradientBoosting] = DEFAULT_GRID,
) -> DataFrame:
    """Save a completed grid search in Spark ML format, then publish its best model from the saved files alone.

    Returns each request's probability from the saved best model and the PMML document, with the search results.
    """
    base_dir = output_dir or make_unique_path(spark, "published")
    search_path = f"{base_dir}/search"
    pmml_path = _pmml_path(spark, base_dir)
    df = with_fold(datasets.labelled_purchases(spark, data_dir), "txn_id", N_FOLDS)
    cross_validate_and_save(df, PURCHASE_FEATURES, search_path, candidates, N_FOLDS)
    cv_model = publish_search(spark, search_path, SCHEMAS["transactions"], pmml_path)

    best_model = cv_model.bestModel.stages[-1]
    predictions = cv_model.transform(datasets.requests(spark, data_dir))
    return with_pmml_outputs(predictions, read_document(spark, pmml_path)).select(
        "request_id",
        lit(list(cv_model.avgMetrics)).alias("mean_aucs"),
        lit(best_model.getMaxDepth()).alias("max_depth"),
        lit(best_model.getMaxIter()).alias("n_trees"),
        lit(best_model.getStepSize()).alias("step_size"),
        vector_to_array("probability")[1].alias("stored_probability"),
        "document_probability",
    )


def gbt_publish_parity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = SERVING_GBT,
) -> DataFrame:
    """Check scoring parity between a fitted model and its published PMML on regular and edge-case requests."""
    df = datasets.labelled_purchases(spark, data_dir)
    pmml_path = _pmml_path(spark, output_dir)
    model = train_and_publish(df, PURCHASE_FEATURES, learner, pmml_path)
    predictions = model.transform(datasets.requests(spark, data_dir))
    case = input_case(PURCHASE_FEATURES, model.encoding.sizes)
    return parity_report(predictions, read_document(spark, pmml_path), case)


def spark_ml_publish_parity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: GradientBoosting = QUICK_GBT,
) -> DataFrame:
    """Check scoring parity between a Spark ML ``GBTClassifier`` pipeline and its published PMML."""
    df = datasets.labelled_purchases(spark, data_dir)
    pmml_path = _pmml_path(spark, output_dir)
    pipeline = fit_and_publish(
        df, build_gbt_pipeline(PURCHASE_FEATURES, learner), pmml_path
    )
    predictions = pipeline.transform(datasets.requests(spark, data_dir))
    predictions = predictions.withColumn(
        "probability_1", vector_to_array("probability")[1]
    )
    cardinalities = dict(
        zip(PURCHASE_FEATURES.categorical, map(len, pipeline.stages[0].labelsArray))
    )
    return parity_report(
        predictions,
        read_document(spark, pmml_path),
        input_case(PURCHASE_FEATURES, cardinalities),
    )


def gbt_stump_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train twenty first-order stumps on the numeric transaction features, and report the log loss per round."""
    return train_gradient_stumps(
        datasets.labelled_purchases(spark, data_dir), PURCHASE_FEATURES
    )


def newton_first_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the first second-order tree on the labelled samples with exact splits, and return one row per node."""
    return grow_exact_tree(datasets.labelled_samples(spark, data_dir), SAMPLE_FEATURES)


def newton_stump_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train twenty exact second-order stumps on the labelled samples. Rerun with the same ``output_dir`` to resume."""
    progress_dir = output_dir or make_unique_path(spark, "stumps")
    return train_newton_stumps(
        datasets.labelled_samples(spark, data_dir), SAMPLE_FEATURES, progress_dir
    )
