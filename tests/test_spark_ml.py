"""Test PMML export of standard Spark ML pipelines and integration of this library's estimators with Spark ML."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from treewright import (
    FeatureSpec,
    GradientBoosting,
    NewtonBoosting,
    NewtonClassifier,
    publish_search,
    read_document,
    score,
    train,
    with_fold,
)
from treewright.model.pmml_reader import parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.operators import vocabulary
from treewright.operators.synthetic import generate_training_table
from treewright.plans import datasets
from treewright.plans.datasets import PURCHASE_FEATURES
from treewright.training import spark_ml
from treewright.training.searches import cross_validate_and_save
from treewright.training.spark_ml import (
    BoostedTreesClassifier,
    fit_pipeline,
    build_gbt_pipeline,
    pipeline_to_ensemble,
    train_pipeline,
)


@pytest.fixture(scope="module")
def generated(spark):
    return generate_training_table(spark.range(0, 3_000, 1, 2), "id")


def max_prediction_diff(spark, pipeline_model, df):
    pmml_model = parse_document(
        render_pmml(pipeline_to_ensemble(spark, pipeline_model))
    )
    scored_df = score(pipeline_model.transform(df), pmml_model, ["probability_1"])
    abs_diff = coalesce(
        F.abs(vector_to_array("probability")[1] - col("probability_1")), lit(1.0)
    )
    return scored_df.agg(F.max(abs_diff)).first()[0]


@pytest.mark.parametrize("unknown_slot", [True, False])
def test_pmml_export_matches_fitted_pipeline(spark, awkward_dir, unknown_slot):
    spec = replace(PURCHASE_FEATURES, unknown_slot=unknown_slot)
    pipeline = build_gbt_pipeline(spec, GradientBoosting(n_trees=4, max_depth=5))
    pipeline_model = pipeline.fit(datasets.labelled_purchases(spark, awkward_dir))
    assert (
        max_prediction_diff(
            spark, pipeline_model, datasets.requests(spark, awkward_dir)
        )
        < 1e-9
    )


def test_export_supports_single_column_stages_and_raw_numeric_features(
    spark, generated
):
    stages = [
        StringIndexer(inputCol="channel", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="flags"),
        VectorAssembler(inputCols=["amount", "flags"], outputCol="features"),
        GBTClassifier(maxIter=2),
    ]
    assert (
        max_prediction_diff(spark, Pipeline(stages=stages).fit(generated), generated)
        < 1e-9
    )


def test_export_error_names_unsupported_stage(spark, generated):
    stages = [
        VectorAssembler(inputCols=["amount", "days"], outputCol="numbers"),
        Normalizer(inputCol="numbers", outputCol="features"),
        GBTClassifier(maxIter=1),
    ]
    with pytest.raises(ValueError, match="Normalizer"):
        pipeline_to_ensemble(spark, Pipeline(stages=stages).fit(generated))


def test_newton_boosting_can_be_tuned_with_cross_validator(generated):
    classifier = BoostedTreesClassifier(PURCHASE_FEATURES, NewtonBoosting(n_trees=2))
    param_grid = ParamGridBuilder().addGrid(classifier.max_depth, [1, 3]).build()
    cv = CrossValidator(
        estimator=Pipeline(stages=[classifier]),
        estimatorParamMaps=param_grid,
        evaluator=BinaryClassificationEvaluator(),
        numFolds=2,
        foldCol="fold",
        parallelism=2,
    )
    cv_model = cv.fit(with_fold(generated, "id", n_folds=2))
    assert 0.7 < cv_model.avgMetrics[0] < cv_model.avgMetrics[1]
    assert cv_model.avgMetrics[1] > 0.9
    assert cv_model.bestModel.stages[0].model.ensemble.n_nodes > 6


def test_newton_classifier_persists_params_and_matches_direct_training(
    spark, generated, tmp_path
):
    stage = NewtonClassifier(
        featuresCol="numbers",
        labelCol="is_good",
        n_trees=3,
        max_depth=2,
        positive_weight=2.0,
    )
    stage.save(str(tmp_path / "stage"))
    loaded = NewtonClassifier.load(str(tmp_path / "stage"))
    assert (loaded.learner, loaded.getFeaturesCol()) == (stage.learner, "numbers")

    df = generated.withColumnRenamed("label", "is_good")
    numeric_cols = ("amount", "age", "days")
    assembler = VectorAssembler(
        inputCols=numeric_cols, outputCol="numbers", handleInvalid="keep"
    )
    pipeline_model = Pipeline(stages=[assembler, loaded]).fit(df)
    direct_model = train(
        df,
        FeatureSpec(numeric_cols, label="is_good", unimputed=numeric_cols),
        stage.learner,
    )
    assert render_pmml(pipeline_to_ensemble(spark, pipeline_model)) == render_pmml(
        direct_model.portable()
    )
    assert max_prediction_diff(spark, pipeline_model, df) < 1e-6
    with pytest.raises(ValueError, match="threads"):
        NewtonClassifier(threads=1)


def test_publishes_best_model_from_saved_cross_validator(spark, generated, tmp_path):
    pipeline = build_gbt_pipeline(
        PURCHASE_FEATURES.only("channel", "amount"), GradientBoosting(n_trees=2)
    )
    grid = ParamGridBuilder().addGrid(pipeline.getStages()[-1].maxDepth, [1, 3]).build()
    evaluator = BinaryClassificationEvaluator()
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
        parallelism=2,
    )
    cv_dir = str(tmp_path / "search")
    pmml_path = str(tmp_path / "new" / "model.pmml")
    cv.fit(generated).save(cv_dir)
    with pytest.raises(ValueError, match="needs: channel, amount"):
        publish_search(spark, cv_dir, "amount string", pmml_path)
    saved_model = publish_search(spark, cv_dir, generated.schema, pmml_path)
    rows = score(
        saved_model.transform(generated),
        read_document(spark, pmml_path),
        ["probability_1"],
    ).collect()
    assert [row.probability_1 for row in rows] == pytest.approx(
        [row.probability[1] for row in rows], abs=1e-9
    )


def test_oversized_string_indexer_vocabulary_error_names_column(generated, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 240)
    with pytest.raises(ValueError, match="StringIndexer in merchant;"):
        fit_pipeline(generated, build_gbt_pipeline(PURCHASE_FEATURES))


def test_saved_best_model_matches_directly_trained_candidate(
    spark, generated, tmp_path
):
    merchant = when(col("id") % 7 > 1, col("merchant")).when(col("label") == 1, "")
    df = generated.withColumns(
        {"merchant": merchant, "amount": when(col("id") % 5 > 0, col("amount"))}
    )
    learner = GradientBoosting(n_trees=3, max_depth=4)
    cv_dir = str(tmp_path / "search")
    cross_validate_and_save(
        with_fold(df, "id", n_folds=2), PURCHASE_FEATURES, cv_dir, [learner], n_folds=2
    )
    actual_df = (
        CrossValidatorModel.load(cv_dir)
        .transform(df)
        .select("id", vector_to_array("probability")[1])
    )
    expected_df = (
        train(df, PURCHASE_FEATURES, learner)
        .transform(df)
        .select("id", "probability_1")
    )
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-9
    )


def test_converted_trees_match_native_spark_ml_feature_importances(generated):
    df = generated.withColumn("amount", F.round(col("amount") / 40))
    spec = PURCHASE_FEATURES.only("channel", "amount")
    learner = GradientBoosting(n_trees=3, max_depth=2)
    pipeline = build_gbt_pipeline(spec, learner)
    converted = train_pipeline(df, spec, learner, pipeline).stages[-1]
    native = pipeline.fit(df).stages[-1]
    assert (converted.treeWeights, converted.totalNumNodes) == (
        native.treeWeights,
        native.totalNumNodes,
    )
    assert converted.featureImportances.toArray() == pytest.approx(
        native.featureImportances.toArray(), abs=1e-9
    )


def test_gbt_classifier_receives_all_rows_in_bounded_partitions(generated, monkeypatch):
    monkeypatch.setattr(spark_ml, "MAX_POINT_BYTES_PER_TASK", 100_000)
    original_fit = GBTClassifier.fit
    partition_sizes = []

    def spy_fit(classifier, df):
        partition_sizes.extend(
            n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    model = fit_pipeline(
        generated,
        build_gbt_pipeline(PURCHASE_FEATURES, GradientBoosting(n_trees=1, max_depth=1)),
    )
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 700
    assert isinstance(model.stages[-1], GBTClassificationModel)
