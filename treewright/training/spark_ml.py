"""Spark ML integration: export fitted pipelines to PMML and use this library's boosting with Spark ML APIs."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import (
    Imputer,
    ImputerModel,
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64

from treewright.functions.values import column
from treewright.model.ensemble import (
    Condition,
    Ensemble,
    InputField,
    Node,
    Tree,
    category_input,
    rule_split,
)
from treewright.operators import vocabulary
from treewright.operators.encoding import FeatureSpec
from treewright.operators.vectors import nominal_metadata
from treewright.sources import files
from treewright.sources.documents import publish
from treewright.training.boosting import train
from treewright.training.fitted import BoostedModel
from treewright.training.learners import GradientBoosting, Learner, NewtonBoosting
from treewright.training.stock_trees import to_spark_gbt_model
from treewright.training.vector_stage import NewtonClassificationModel, slot_name
from treewright.workspace import make_unique_path, get_shared_dir

# One feature vector slot: an input's numeric value, or a one-hot indicator for the given category.
_Slot = tuple[InputField, str | None]
# The only SQL stage supported for export. It copies an index column without its category name metadata.
_COPY_STATEMENT = "SELECT *, `{}` + 0 AS `{}` FROM __THIS__"
_COPY_PATTERN = re.escape(_COPY_STATEMENT).replace(r"\{\}", "([^`]+)")
# Approximate per-row overhead in GBTClassifier's cache, on top of four bytes per vector slot.
_BYTES_PER_POINT = 96
MAX_POINT_BYTES_PER_TASK = 64 * 2**20


class BoostedTreesClassifier(Estimator):
    """Spark ML estimator that runs preprocessing and boosting on raw columns.

    Each learner hyperparameter is exposed as a ``Param`` of the same name, so the estimator works with
    ``ParamGridBuilder``, ``CrossValidator`` and ``Pipeline``.
    """

    def __init__(self, spec: FeatureSpec, learner: Learner = NewtonBoosting()) -> None:
        super().__init__()
        self.spec, self.learner = spec, learner
        for field in fields(learner):
            setattr(
                self, field.name, Param(self, field.name, f"the learner's {field.name}")
            )

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        params = {param.name: value for param, value in self.extractParamMap().items()}
        return BoostedTreesModel(
            train(dataset, self.spec, replace(self.learner, **params))
        )


class BoostedTreesModel(Model):
    """Wraps a ``BoostedModel`` to output ``rawPrediction`` and ``probability`` as vectors for Spark ML evaluators."""

    def __init__(self, model: BoostedModel) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector_cols = {
            "rawPrediction": array_to_vector("raw_prediction"),
            "probability": array_to_vector("probability"),
        }
        return (
            self.model.transform(dataset)
            .withColumns(vector_cols)
            .drop("raw_prediction")
        )


class DropCategoryNames(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Removes category names from index column metadata, keeping only the category count.

    ``OneHotEncoder`` names its slots after the categories, and fails if one of them is the empty string.
    """

    def __init__(self, columns: Sequence[str] = ()) -> None:
        super().__init__()
        self.set(self.inputCols, list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name in self.getInputCols():
            n_categories = len(dataset.schema[name].metadata["ml_attr"]["vals"])
            dataset = dataset.withMetadata(name, nominal_metadata(n_categories))
        return dataset


def build_feature_stages(spec: FeatureSpec) -> list[Estimator | Transformer]:
    """Build the Spark ML stages that index, one-hot encode, impute and assemble the inputs into ``features``.

    With ``spec.unknown_slot``, only built-in stages are used, so a saved pipeline loads without this library.
    """
    suffixes = "index", "slot", "one_hot"
    index_cols, slot_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in spec.categorical] for suffix in suffixes
    )
    stages = []
    if spec.categorical:
        stages.append(
            StringIndexer(
                inputCols=list(spec.categorical),
                outputCols=index_cols,
                handleInvalid="keep",
            )
        )
        if spec.unknown_slot:
            stages += [
                SQLTransformer(statement=_COPY_STATEMENT.format(*pair))
                for pair in zip(index_cols, slot_cols)
            ]
            stages.append(
                OneHotEncoder(
                    inputCols=slot_cols, outputCols=one_hot_cols, handleInvalid="keep"
                )
            )
        else:
            stages += [
                DropCategoryNames(index_cols),
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            ]
    if spec.numeric:
        stages.append(
            Imputer(
                inputCols=list(spec.numeric),
                outputCols=list(map(spec.encoded_name, spec.numeric)),
            )
        )
    feature_cols = [
        f"{name}_one_hot" if name in spec.categorical else spec.encoded_name(name)
        for name in spec.fields
    ]
    return [*stages, VectorAssembler(inputCols=feature_cols, outputCol="features")]


def drop_empty_categorical_fields(spec: FeatureSpec, df: DataFrame) -> FeatureSpec:
    """Return the spec without fields whose one-hot encoding would be empty, which ``OneHotEncoder`` rejects.

    These are the all-null categorical columns when there is no unknown slot. The feature vector is unchanged.
    """
    empty_fields = [
        name
        for name in spec.categorical
        if not spec.unknown_slot and df.dropna(subset=[name]).isEmpty()
    ]
    return spec.only(*(name for name in spec.fields if name not in empty_fields))


def get_classifier_params(learner: GradientBoosting) -> dict[str, float]:
    """Return the learner's main hyperparameters, keyed by their ``GBTClassifier`` param names."""
    return {
        "maxDepth": learner.max_depth,
        "maxIter": learner.n_trees,
        "stepSize": learner.step_size,
        "maxBins": learner.max_bins,
    }


def build_gbt_pipeline(
    spec: FeatureSpec, learner: GradientBoosting = GradientBoosting(), seed: int = 42
) -> Pipeline:
    """Build a pipeline of the stages from ``build_feature_stages`` followed by a ``GBTClassifier``."""
    classifier = GBTClassifier(
        labelCol=spec.label, seed=seed, **get_classifier_params(learner)
    )
    return Pipeline(stages=[*build_feature_stages(spec), classifier])


def fit_pipeline(df: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit a pipeline after checking that its string indexer vocabularies are small enough to collect and broadcast."""
    if df.isEmpty():
        raise ValueError("there are no rows to train on")
    indexers = [
        stage for stage in pipeline.getStages() if isinstance(stage, StringIndexer)
    ]
    if indexed_cols := [
        name
        for stage in indexers
        for name, _ in _get_column_pairs(stage)
        if name in df.columns
    ]:
        sizes_df = (
            vocabulary.column_statistics(df, indexed_cols, [])
            .groupBy("field_name")
            .agg(vocabulary.estimate_broadcast_bytes())
        )
        if oversized_cols := [
            name
            for name, n_bytes in sizes_df.collect()
            if n_bytes > vocabulary.MAX_BROADCAST_BYTES
        ]:
            raise ValueError(
                f"too many categories for StringIndexer in {', '.join(oversized_cols)}; train() takes any number"
            )
    # GBTClassifier only truncates its lineage if the SparkContext has a checkpoint directory.
    get_shared_dir(df.sparkSession)
    *stages, last_stage = pipeline.getStages()
    if not isinstance(last_stage, GBTClassifier):
        return pipeline.fit(df)
    preprocessor = Pipeline(stages=stages).fit(df)
    return PipelineModel(
        [
            *preprocessor.stages,
            last_stage.fit(
                _repartition_for_cache(preprocessor.transform(df), last_stage)
            ),
        ]
    )


def _repartition_for_cache(df: DataFrame, classifier: GBTClassifier) -> DataFrame:
    """Repartition the classifier's input, if needed, to limit the amount of data cached per task.

    One-hot encoded rows are many times larger than the source rows on disk, so scan partitions would be oversized.
    """
    first_row = df.select(column(classifier.getFeaturesCol())).first()
    n_bytes = (
        df.count() * (4 * len(first_row[0]) + _BYTES_PER_POINT) if first_row else 0
    )
    n_partitions = math.ceil(n_bytes / MAX_POINT_BYTES_PER_TASK)
    if n_partitions <= 1 or n_partitions <= df.rdd.getNumPartitions():
        return df
    col_params = filter(
        classifier.isDefined,
        ("labelCol", "featuresCol", "weightCol", "validationIndicatorCol"),
    )
    required_cols = [
        column(name)
        for name in dict.fromkeys(map(classifier.getOrDefault, col_params))
        if name
    ]
    # The classifier zips its cached datasets by position, so a recomputed partition must have the same row order.
    return (
        df.select(*required_cols)
        .repartition(n_partitions)
        .sortWithinPartitions(xxhash64(*required_cols))
    )


def train_pipeline(
    df: DataFrame, spec: FeatureSpec, learner: GradientBoosting, pipeline: Pipeline
) -> PipelineModel:
    """Fit the ``build_gbt_pipeline`` pipeline for this spec and learner, using ``train`` to grow the trees.

    The fitted stages keep their usual Spark ML types. ``GBTClassifier`` scans every one-hot slot of every row for
    each level of each tree, and derives its thresholds from a sample. ``train`` scans each field of each distinct
    cell, and splits at exact quantiles.
    """
    *stages, classifier = pipeline.getStages()
    preprocessor = fit_pipeline(df, Pipeline(stages=stages))
    # A split threshold can equal the imputed mean, so train on the exact values produced by Spark's Imputer.
    imputed_cols = {name: column(spec.encoded_name(name)) for name in spec.numeric}
    imputed_df = (
        preprocessor.transform(df)
        .withColumns(imputed_cols)
        .select(*map(column, df.columns))
    )
    slots = [
        (field.name, category)
        for field, category in _resolve_vector_slots(
            preprocessor.stages, classifier.getFeaturesCol()
        )
    ]
    gbt_model = to_spark_gbt_model(
        imputed_df, train(imputed_df, spec, learner), slots, classifier
    )
    return PipelineModel([*preprocessor.stages, gbt_model])


def fit_and_publish(df: DataFrame, pipeline: Pipeline, path: str) -> PipelineModel:
    """Fit a pipeline that ends in boosted trees, and publish all its stages as one new PMML file."""
    spark = df.sparkSession
    files.require_path_absent(spark, path)
    pipeline_model = fit_pipeline(df, pipeline)
    publish(spark, pipeline_to_ensemble(spark, pipeline_model), path)
    return pipeline_model


def pipeline_to_ensemble(spark: SparkSession, pipeline: PipelineModel) -> Ensemble:
    """Convert a fitted pipeline that ends in boosted trees to a publishable ensemble over its raw input columns.

    The preceding stages may be string indexers, one-hot encoders, imputers and vector assemblers.
    """
    *stages, classifier = (
        pipeline.stages if isinstance(pipeline, PipelineModel) else [pipeline]
    )
    is_second_order = isinstance(classifier, NewtonClassificationModel)
    if not is_second_order and (
        not isinstance(classifier, GBTClassificationModel)
        or classifier.isSet("thresholds")
    ):
        raise ValueError(
            "the last stage must be a fitted NewtonClassifier, or GBTClassifier without class thresholds"
        )
    slots = _resolve_vector_slots(stages, classifier.getFeaturesCol())
    inputs = {field.name: field for field, _ in slots}
    if conflicting_cols := {
        field.name for field, _ in slots if field != inputs[field.name]
    }:
        raise ValueError(
            f"a document cannot treat a column in two ways: {', '.join(sorted(conflicting_cols))}"
        )
    ensemble = (
        _convert_binary_trees(classifier, slots)
        if is_second_order
        else _convert_to_rule_trees(spark, classifier, slots)
    )
    return ensemble._replace(
        inputs=tuple(inputs.values()), target=classifier.getLabelCol()
    ).without_unused_inputs()


def _resolve_vector_slots(
    stages: Sequence[Transformer], features_col: str
) -> list[_Slot]:
    indexed_fields: dict[str, InputField] = {}
    slots_by_col: dict[str, list[_Slot]] = {}
    for stage in stages:
        _trace_column_lineage(stage, indexed_fields, slots_by_col)
    if features_col not in slots_by_col:
        raise ValueError(
            "the pipeline must itself assemble the features of its classifier"
        )
    return slots_by_col[features_col]


def _convert_binary_trees(
    classifier: NewtonClassificationModel, slots: list[_Slot]
) -> Ensemble:
    slots_by_name = {slot_name(i): slot for i, slot in enumerate(slots)}

    def map_to_raw_column(condition: Condition) -> Condition:
        field, category = slots_by_name[condition.field]
        if category is None:
            return condition._replace(field=field.name)
        return Condition(
            field.name,
            "notEqual" if condition.operator == "lessThan" else "equal",
            category,
        )

    return classifier.trees().map_conditions(map_to_raw_column)._replace(float32=True)


def _convert_to_rule_trees(
    spark: SparkSession, classifier: GBTClassificationModel, slots: list[_Slot]
) -> Ensemble:
    # The saved model format is the only public way to access the tree nodes.
    model_dir = make_unique_path(spark, "gbt")
    classifier.write().save(model_dir)
    nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        nodes_by_tree[tree_id][node.id] = node
    trees = tuple(
        Tree(_node_to_rules(nodes_by_tree[i], 0, slots), weight)
        for i, weight in enumerate(classifier.treeWeights)
    )
    return Ensemble((), trees, GradientBoosting.coefficient)


def _get_column_pairs(stage: Transformer) -> list[tuple[str, str]]:
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]


def _trace_column_lineage(
    stage: Transformer,
    indexed_fields: dict[str, InputField],
    slots_by_col: dict[str, list[_Slot]],
) -> None:
    """Map the stage's output columns to their raw inputs, updating ``indexed_fields`` and ``slots_by_col`` in place."""
    if isinstance(stage, StringIndexerModel):
        for (input_col, output_col), labels in zip(
            _get_column_pairs(stage), stage.labelsArray
        ):
            strict_field = InputField(
                input_col, "string", tuple(labels), invalid_treatment="returnInvalid"
            )
            indexed_fields[output_col] = (
                category_input(input_col, tuple(labels))
                if stage.getHandleInvalid() == "keep"
                else strict_field
            )
    elif isinstance(stage, SQLTransformer) and (
        copy_match := re.fullmatch(_COPY_PATTERN, stage.getStatement())
    ):
        if copy_match[1] not in indexed_fields:
            raise ValueError(
                f"{copy_match[1]} must come from a StringIndexer for its copy to be published"
            )
        indexed_fields[copy_match[2]] = indexed_fields[copy_match[1]]
    elif isinstance(stage, OneHotEncoderModel):
        for (input_col, output_col), n_categories in zip(
            _get_column_pairs(stage), stage.categorySizes
        ):
            if input_col not in indexed_fields:
                raise ValueError(
                    f"{input_col} must come from a StringIndexer to be published one-hot encoded"
                )
            n_slots = (
                n_categories
                + (stage.getHandleInvalid() == "keep")
                - stage.getDropLast()
            )
            slots_by_col[output_col] = [
                (indexed_fields[input_col], indexed_fields[input_col].category(i))
                for i in range(n_slots)
            ]
    elif isinstance(stage, ImputerModel) and math.isnan(stage.getMissingValue()):
        fill_values = stage.surrogateDF.first()
        for input_col, output_col in _get_column_pairs(stage):
            slots_by_col[output_col] = [
                (
                    InputField(input_col, missing_replacement=fill_values[input_col]),
                    None,
                )
            ]
    elif isinstance(stage, VectorAssembler):
        if unencoded_cols := [
            name for name in stage.getInputCols() if name in indexed_fields
        ]:
            raise ValueError(
                f"indexes must be one-hot encoded to be published: {', '.join(unencoded_cols)}"
            )
        slot_groups = (
            slots_by_col.get(name, [(InputField(name), None)])
            for name in stage.getInputCols()
        )
        slots_by_col[stage.getOutputCol()] = [
            slot for group in slot_groups for slot in group
        ]
    elif not isinstance(stage, DropCategoryNames):
        raise ValueError(f"cannot publish the pipeline stage {stage}")


def _node_to_rules(nodes: dict[int, Row], node_id: int, slots: list[_Slot]) -> Node:
    node = nodes[node_id]
    if node.leftChild < 0:
        return Node(score=node.prediction)
    left = _node_to_rules(nodes, node.leftChild, slots)
    right = _node_to_rules(nodes, node.rightChild, slots)
    (field, category), split_values = (
        slots[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    if category is None:
        return rule_split(
            Condition(field.name, "lessOrEqual", split_values[0]), left, right
        )
    ones_go_left = node.split.numCategories > 0 and 1.0 in split_values
    return rule_split(
        Condition(field.name, "equal", category),
        *((left, right) if ones_go_left else (right, left)),
    )
