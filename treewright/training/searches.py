"""Save cross-validation results in Spark ML's native format and export the best model to PMML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from treewright.operators.encoding import FeatureSpec
from treewright.sources import files
from treewright.sources.documents import publish
from treewright.training.learners import GradientBoosting
from treewright.training.spark_ml import (
    get_classifier_params,
    build_gbt_pipeline,
    pipeline_to_ensemble,
    train_pipeline,
)
from treewright.training.tuning import (
    DEFAULT_GRID,
    SEARCH_BINS,
    select_best_trial,
    cross_validate,
)


def cross_validate_and_save(
    df: DataFrame,
    spec: FeatureSpec,
    path: str,
    candidates: Sequence[GradientBoosting] = DEFAULT_GRID,
    n_folds: int = 3,
) -> None:
    """Cross-validate the candidates using the ``fold`` column and save a ``CrossValidatorModel`` of built-in stages.

    Candidates share passes over the data, as in ``cross_validate``. The best candidate is refitted on all rows
    the same way it was fitted on the folds. The saved model can be loaded and used with PySpark alone.
    """
    files.require_path_absent(df.sparkSession, path)
    trials = cross_validate(df, spec, candidates, n_folds, SEARCH_BINS)
    best_learner = select_best_trial(trials).learner
    pipeline = build_gbt_pipeline(spec, best_learner)
    classifier = pipeline.getStages()[-1]
    cv_model = CrossValidatorModel(
        train_pipeline(df, spec, best_learner, pipeline),
        [trial.mean_auc for trial in trials],
    )
    cv_params = {
        cv_model.estimator: pipeline,
        cv_model.estimatorParamMaps: [
            {
                classifier.getParam(name): value
                for name, value in get_classifier_params(candidate).items()
            }
            for candidate in candidates
        ],
        cv_model.evaluator: BinaryClassificationEvaluator(
            labelCol=spec.label, numBins=SEARCH_BINS
        ),
        cv_model.numFolds: n_folds,
        cv_model.foldCol: "fold",
    }
    for param, value in cv_params.items():
        cv_model.set(param, value)
    cv_model.save(path)


def publish_search(
    spark: SparkSession, cv_model_path: str, schema: str | StructType, path: str
) -> CrossValidatorModel:
    """Load and return a saved ``CrossValidatorModel``, exporting its best model to a new PMML file.

    Does not read training data or refit the model. ``schema`` describes the raw input columns. Raises ValueError
    listing any required columns that are missing, or non-numeric where the model expects a number.
    """
    files.require_path_absent(spark, path)
    cv_model = CrossValidatorModel.load(cv_model_path)
    model = pipeline_to_ensemble(spark, cv_model.bestModel)
    input_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.dataType for field in input_schema}
    type_checks = {
        field.name: field.is_text or isinstance(types.get(field.name), NumericType)
        for field in model.inputs
    }
    if invalid := [
        name
        for name, is_compatible in type_checks.items()
        if name not in types or not is_compatible
    ]:
        raise ValueError(
            f"the input schema lacks, or mistypes, columns that the winner needs: {', '.join(invalid)}"
        )
    publish(spark, model, path)
    return cv_model
