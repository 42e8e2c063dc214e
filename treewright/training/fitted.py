"""A trained model that combines fitted preprocessing with a tree ensemble over the encoded columns."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from treewright.model.ensemble import (
    Condition,
    Ensemble,
    InputField,
    Tree,
    category_input,
)
from treewright.operators.encoding import Encoding
from treewright.operators.scoring import apply_link, with_margin
from treewright.sources import files
from treewright.sources.documents import publish, read_document
from treewright.training.learners import Learner


@dataclass(frozen=True)
class BoostedModel:
    """An ``ensemble`` that splits on the columns appended by ``encoding``. ``float32`` sets the export precision."""

    encoding: Encoding
    ensemble: Ensemble
    float32: bool

    @classmethod
    def of(
        cls,
        encoding: Encoding,
        learner: Learner,
        trees: Sequence[Tree],
        intercept: float,
    ) -> BoostedModel:
        """Build a model from a learner's trees and the initial log-odds, ``intercept``."""
        spec = encoding.spec
        fill_values = {**encoding.sizes, **encoding.means}
        inputs = tuple(
            InputField(
                spec.encoded_name(name), missing_replacement=fill_values.get(name)
            )
            for name in spec.fields
        )
        ensemble = Ensemble(
            inputs, tuple(trees), learner.coefficient, intercept, target=spec.label
        )
        return cls(encoding, ensemble, learner.float32)

    def transform(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame of raw features. No label column is required.

        Appends the encoded columns, ``margin``, ``probability_1`` and ``prediction``, plus ``raw_prediction``
        and ``probability`` as two-element arrays for classes 0 and 1.
        """
        model = self.ensemble
        outputs = apply_link(model, col("_trees"))
        margin = col("_trees") + model.intercept / model.coefficient
        score_columns = {
            "margin": margin,
            "probability_1": outputs["probability_1"],
            "prediction": outputs["prediction"],
            "raw_prediction": array(-margin, margin),
            "probability": array(outputs["probability_0"], outputs["probability_1"]),
        }
        return (
            with_margin(self.encoding.transform(df), model, "_trees")
            .withColumns(score_columns)
            .drop("_trees")
        )

    def first(self, n_trees: int) -> BoostedModel:
        """Return a copy of the model truncated to its first ``n_trees`` trees."""
        return replace(
            self, ensemble=self.ensemble._replace(trees=self.ensemble.trees[:n_trees])
        )

    def portable(self) -> Ensemble:
        """Return an equivalent ensemble for export, defined over the raw columns that its trees use.

        Means become missing-value replacements, and conditions on category indexes become conditions on category
        strings. Every category of a field used in a split is listed, regardless of cardinality.
        """
        encoding, spec = self.encoding, self.encoding.spec
        raw_names = {spec.encoded_name(name): name for name in spec.fields}
        inputs = {
            name: InputField(name, missing_replacement=encoding.means.get(name))
            for name in spec.fields
        }
        vocabs = {}
        used_fields = {
            raw_names[condition.field] for condition in self.ensemble.conditions()
        }
        for name in used_fields.intersection(spec.categorical):
            categories = encoding.categories(name)
            inputs[name] = category_input(name, tuple(categories.values()))
            vocabs[name] = categories | {
                encoding.sizes[name]: inputs[name].invalid_replacement
            }

        def decode_condition(condition: Condition) -> Condition:
            name = raw_names[condition.field]
            value = condition.value
            return condition._replace(
                field=name, value=vocabs[name][value] if name in vocabs else value
            )

        raw_ensemble = self.ensemble.map_conditions(decode_condition)
        return raw_ensemble._replace(
            inputs=tuple(inputs.values()), float32=self.float32
        ).without_unused_inputs()

    def save(self, path: str) -> None:
        """Save the model to a directory. An interrupted save can be retried; a completed one cannot be overwritten."""
        spark = self.encoding.vocabulary.table.sparkSession
        attempt_id = uuid.uuid4().hex
        files.require_path_absent(spark, _get_manifest_path(path))
        self.encoding.save(f"{path}/{attempt_id}/encoding")
        publish(spark, self.ensemble, f"{path}/{attempt_id}/trees.pmml")
        files.write_text(
            spark,
            _get_manifest_path(path),
            json.dumps({"folder": attempt_id, "float32": self.float32}),
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully saved model."""
        return files.exists(spark, _get_manifest_path(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a model written by ``save``."""
        manifest = json.loads(files.read_text(spark, _get_manifest_path(path)))
        model_dir = f"{path}/{manifest['folder']}"
        encoding = Encoding.load(spark, f"{model_dir}/encoding")
        return cls(
            encoding,
            read_document(spark, f"{model_dir}/trees.pmml"),
            manifest["float32"],
        )


def _get_manifest_path(path: str) -> str:
    return f"{path}/model.json"
