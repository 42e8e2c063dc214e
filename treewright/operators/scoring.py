"""Model scoring for batch and streaming DataFrames. Scoring is row-wise and needs no shuffle, state or label.

Input preprocessing and the link function are column expressions. Small models are also inlined, as nested
CASE WHEN expressions. Beyond a few dozen nodes the generated method exceeds the JVM's JIT size limit and runs
many times slower, so larger ensembles are evaluated in an Arrow UDF; only the model inputs are sent to Python.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from treewright.functions.values import evaluate_once, sigmoid
from treewright.model.ensemble import COMPARISONS, Ensemble, InputField, Node
from treewright.operators.leaf_masks import LeafMasks, to_arrow_lists
from treewright.operators.treatment import (
    is_invalid,
    round_to_float32,
    require_inputs,
    treated,
)

MAX_INLINE_NODES = 32

OUTPUTS = ("prediction", "probability_0", "probability_1")
DOCUMENT_OUTPUTS = ("prediction", "probability(0)", "probability(1)")


def score(
    df: DataFrame, model: Ensemble, outputs: Sequence[str] = OUTPUTS
) -> DataFrame:
    """Add the model's output columns to raw input rows. Other columns pass through unchanged.

    ``outputs`` selects from the columns returned by ``apply_link``. All are null where the model yields no result.
    """
    if conflicting_cols := [name for name in df.columns if name.lower() in outputs]:
        raise ValueError(
            f"scoring would overwrite the columns {', '.join(conflicting_cols)}"
        )
    results = apply_link(model, col("_margin"))
    return (
        with_margin(df, model, "_margin")
        .withColumns({name: results[name] for name in outputs})
        .drop("_margin")
    )


def with_margin(
    df: DataFrame,
    model: Ensemble,
    output_col: str,
    max_inline_nodes: int = MAX_INLINE_NODES,
) -> DataFrame:
    """Add the weighted sum of the tree scores as a double column. It is null if any tree yields null."""
    require_inputs(df, model)
    if model.n_nodes > max_inline_nodes:
        return df.withColumn(output_col, evaluate_once(Scorer(model).margin()))
    temp_cols = {field.name: f"_input_{i}" for i, field in enumerate(model.inputs)}
    values = {name: col(temp_col) for name, temp_col in temp_cols.items()}
    precision = "float" if model.float32 else "double"
    terms = (
        lit(tree.weight).cast(precision)
        * _tree_to_case_when(tree.root, values, model.nullable).cast(precision)
        for tree in model.trees
    )
    margin = _null_if_invalid(model.inputs, reduce(add, terms).cast("double"))
    preprocessed_df = df.withColumns(
        {temp_cols[field.name]: treated(field) for field in model.inputs}
    )
    return preprocessed_df.withColumn(output_col, evaluate_once(margin)).drop(
        *temp_cols.values()
    )


def log_odds(model: Ensemble, margin: Column) -> Column:
    """Convert a margin to the log-odds of class 1."""
    return model.coefficient * margin + model.intercept


def apply_link(model: Ensemble, margin: Column) -> dict[str, Column]:
    """Derive all output columns from a margin. Class 1 is predicted only if it is strictly more likely.

    ``probability(0)`` and ``probability(1)`` are the PMML names of the two class probabilities.
    """
    precision = "float" if model.float32 else "double"
    z = log_odds(model, margin)
    is_positive, probability = z > 0, sigmoid(z)
    class_probabilities = (1.0 - probability).cast(precision), probability.cast(
        precision
    )
    negative_code, positive_code = map(float, model.class_codes)
    return {
        "margin": margin.cast(precision),
        "class_index": is_positive.cast("int"),
        "prediction": when(is_positive, positive_code).when(
            ~is_positive, negative_code
        ),
        "probability_0": class_probabilities[0],
        "probability_1": class_probabilities[1],
        "probability(0)": class_probabilities[0],
        "probability(1)": class_probabilities[1],
    }


def _tree_to_case_when(
    node: Node, values: Mapping[str, Column], nullable: frozenset[str]
) -> Column:
    """Compile a tree to a CASE WHEN expression. ``nullable`` names the inputs that may still be null at this node."""
    branches = []
    for child in node.children:
        split = child.condition
        value = values[child.condition.field]
        predicate = COMPARISONS[split.operator](
            round_to_float32(value) if split.narrow else value, split.operand
        )
        if split.field in nullable and not node.has_default:
            branches.append((value.isNull(), None))
            nullable -= {split.field}
        elif split.field in nullable and child.is_default:
            predicate |= value.isNull()
        branches.append((predicate, _tree_to_case_when(child, values, nullable)))
    if not branches:
        return lit(node.score)
    return reduce(
        lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
    ).otherwise(node.score)


def _null_if_invalid(inputs: Sequence[InputField], result: Column) -> Column:
    """Return ``result``, or null where any input with ``returnInvalid`` treatment has an invalid value."""
    invalid_flags = [
        is_invalid(field)
        for field in inputs
        if field.invalid_treatment == "returnInvalid"
    ]
    return when(~reduce(or_, invalid_flags), result) if invalid_flags else result


class Scorer:
    """Builds Arrow UDF columns that evaluate one model's trees on the raw input columns."""

    def __init__(self, model: Ensemble) -> None:
        self.model = model
        self.masks, self.exits = LeafMasks.compile(model)
        self._fed = model.inputs
        self._treated = {field.name: treated(field) for field in model.inputs}
        dtype = np.float32 if model.float32 else np.float64
        scores = np.array([exit_node.score for exit_node in self.exits], dtype)
        weights = np.array(
            [model.trees[exit_node.tree_no - 1].weight for exit_node in self.exits],
            dtype,
        )
        self._terms = self.masks.by_place(weights * scores)

    def without(self, field: InputField) -> Scorer:
        """Return a copy of this scorer that treats ``field`` as missing in every row."""
        ablated = copy.copy(self)
        replacement = lit(field.missing_replacement).cast(
            "string" if field.is_text else "double"
        )
        ablated._treated = self._treated | {field.name: replacement}
        ablated._fed = tuple(
            input_field for input_field in self._fed if input_field != field
        )
        return ablated

    def operands(self) -> list[Column]:
        """Return the input columns for ``LeafMasks.places``, or one constant column if the model has no splits."""
        values = [
            (self._treated[name], is_float32)
            for name, is_float32 in self.masks.operands
        ]
        return [
            round_to_float32(value) if is_float32 else value
            for value, is_float32 in values
        ] or [lit(0.0)]

    def margin(self) -> Column:
        """Return the weighted sum of the tree scores as a double. It is null if any tree yields null."""
        terms = self._terms

        def compute_margin(positions: np.ndarray, _: np.ndarray) -> pa.Array:
            # cumsum adds the trees in PMML order. Summation order affects rounding, and therefore ties.
            return pa.array(
                terms[positions].cumsum(axis=1)[:, -1].astype(float), from_pandas=True
            )

        return self.over_places(compute_margin, "double")

    def staged_margins(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column with the margin of the first n trees, for each n in ``tree_counts``."""
        terms = self._terms
        last_word_indexes = (
            self.masks.word_bounds[np.minimum(tree_counts, len(self.model.trees))] - 1
        )

        def compute_staged_margins(positions: np.ndarray, _: np.ndarray) -> pa.Array:
            return to_arrow_lists(
                terms[positions].cumsum(axis=1)[:, last_word_indexes].astype(float)
            )

        return self.over_places(compute_staged_margins, "array<double>")

    def over_places(
        self, chunk_fn: Callable[[np.ndarray, np.ndarray], pa.Array], return_type: str
    ) -> Column:
        """Build an Arrow UDF column that applies ``chunk_fn`` to each chunk yielded by ``LeafMasks.places``."""
        masks = self.masks

        def evaluate_trees(*columns: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [chunk_fn(*chunk) for chunk in masks.places(columns)]
            )

        return _null_if_invalid(
            self._fed, arrow_udf(evaluate_trees, return_type)(*self.operands())
        )
