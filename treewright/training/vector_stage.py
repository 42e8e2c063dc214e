"""Spark ML estimator and model for second-order boosting on a feature vector. Both can be saved and loaded."""

from __future__ import annotations

from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, raise_error, size, when

from treewright.functions.values import column, evaluate_once, require_columns, sigmoid
from treewright.model.ensemble import Ensemble
from treewright.model.pmml_reader import parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.operators.encoding import FeatureSpec
from treewright.operators.scoring import log_odds, with_margin
from treewright.training.boosting import train
from treewright.training.learners import NewtonBoosting

# Each vector slot is expanded into a column. For wider one-hot vectors, use ``train`` on the raw columns instead.
MAX_SLOTS = 1_000


class _ClassifierStage(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Shared classifier column params, persisted in Spark ML's native format."""


class NewtonClassifier(Estimator, _ClassifierStage):
    """Classifier that accepts the standard column params, such as ``featuresCol``, and all ``NewtonBoosting`` params.

    Each is a ``Param``, so it can be tuned by grid search. In the feature vector, NaN is treated as missing and
    zero as a regular value.
    """

    def __init__(self, **params: object) -> None:
        super().__init__()
        defaults = asdict(NewtonBoosting())
        for name in defaults:
            setattr(self, name, Param(self, name, f"the learner's {name}"))
        if unknown_params := sorted(name for name in params if not self.hasParam(name)):
            raise ValueError(
                f"unknown training parameters: {', '.join(unknown_params)}"
            )
        self._setDefault(**defaults)._set(**params)

    @property
    def learner(self) -> NewtonBoosting:
        """The learner configured with this stage's current param values."""
        return NewtonBoosting(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(NewtonBoosting)
            }
        )

    def _fit(self, dataset: DataFrame) -> NewtonClassificationModel:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        learner = self.learner
        non_feature_cols = list(filter(None, [label_col, learner.weight_column]))
        require_columns(dataset, [features_col, *non_feature_cols], "training")
        first_row = dataset.select(column(features_col)).dropna().first()
        if first_row is None:
            raise ValueError("there are no rows to train on")
        if (n_slots := len(first_row[0])) > MAX_SLOTS:
            raise ValueError(
                f"{features_col} has {n_slots} slots, over {MAX_SLOTS}; train on its raw columns instead"
            )

        slot_cols = tuple(map(slot_name, range(n_slots)))
        train_df = _expand_feature_vector(
            dataset, features_col, n_slots, slot_cols
        ).select(*slot_cols, *map(column, non_feature_cols))
        boosted_model = train(
            train_df,
            FeatureSpec(slot_cols, label=label_col, unimputed=slot_cols),
            learner,
        )
        model = NewtonClassificationModel()
        model._set(
            document=render_pmml(boosted_model.portable()._replace(float32=False)),
            numFeatures=n_slots,
        )
        return self._copyValues(model)


class NewtonClassificationModel(Model, _ClassifierStage):
    """Appends the predicted class and the ``rawPrediction`` ([-m, m] for margin m) and ``probability`` vectors."""

    def __init__(self) -> None:
        super().__init__()
        self.document = Param(
            self, "document", "the trees over the slots of the vector, as PMML"
        )
        self.numFeatures = Param(self, "numFeatures", "the length of the vector")

    def trees(self) -> Ensemble:
        """Parse the ensemble from the stored PMML document. Its inputs are named by ``slot_name``."""
        return parse_document(self.getOrDefault(self.document))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.trees()
        slot_cols = tuple(field.name for field in model.inputs)
        margin = log_odds(model, col("_trees"))
        expanded_df = _expand_feature_vector(
            dataset,
            self.getFeaturesCol(),
            self.getOrDefault(self.numFeatures),
            slot_cols,
        )
        output_cols = {
            self.getRawPredictionCol(): array_to_vector(array(-margin, margin)),
            self.getProbabilityCol(): array_to_vector(
                array(1 - sigmoid(margin), sigmoid(margin))
            ),
            self.getPredictionCol(): (margin > 0).cast("double"),
        }
        return (
            with_margin(expanded_df, model, "_trees")
            .withColumns(output_cols)
            .drop("_trees", *slot_cols)
        )


def slot_name(slot: int) -> str:
    """Return the column name that the trees use for a feature vector slot."""
    return f"_slot_{slot}"


def _expand_feature_vector(
    df: DataFrame, features_col: str, n_slots: int, slot_cols: tuple[str, ...]
) -> DataFrame:
    def extract_slot(slot: int) -> Column:
        size_error = raise_error(
            lit(f"every vector in {features_col} must have {n_slots} slots")
        )
        return when(size("_vector") == n_slots, col("_vector")[slot]).otherwise(
            size_error
        )

    slot_exprs = {
        slot_name(slot): extract_slot(slot)
        for slot in range(n_slots)
        if slot_name(slot) in slot_cols
    }
    return (
        df.withColumn("_vector", evaluate_once(vector_to_array(column(features_col))))
        .withColumns(slot_exprs)
        .drop("_vector")
    )
