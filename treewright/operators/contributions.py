"""Feature contributions as exact Shapley values in log-odds space (Lundberg et al., 2020).

A coalition's value is the model output when every split on a feature outside the coalition averages its children,
weighted by cover (the number of background rows reaching each child). Covers are counted in a single pass over the
background data, and computing the contributions requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, map_from_arrays

from treewright.functions.values import evaluate_once
from treewright.model.ensemble import COMPARISONS, Ensemble, Node
from treewright.operators.explain import count_node_visits
from treewright.operators.leaf_masks import to_arrow_lists
from treewright.operators.treatment import require_inputs, treated
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

# Every subset of the inputs is evaluated, so rows are batched to limit the number of coalition values in memory.
MAX_INPUTS = 12
MAX_COALITION_VALUES_PER_BATCH = 2**17


def with_contributions(
    df: DataFrame, model: Ensemble, background_df: DataFrame
) -> DataFrame:
    """Append ``contributions`` (a map of input name to Shapley value) and ``base_value``, which sum to the log-odds.

    The model must have binary trees. Children are weighted equally when no background row reaches either one.
    """
    require_inputs(df, model)
    if (
        not all(node.has_default for node in model.nodes() if node.children)
        or len(model.inputs) > MAX_INPUTS
    ):
        raise ValueError(
            f"contributions need binary trees over at most {MAX_INPUTS} inputs"
        )
    node_visits_df = count_node_visits(background_df, model).select(
        "tree_no", "node_no", "n_entered"
    )
    covers = [n_entered for _, _, n_entered in sorted(node_visits_df.collect())]
    categories = sorted(
        {cond.value for cond in model.conditions() if isinstance(cond.value, str)}
    )
    category_codes = {
        category: float(index) for index, category in enumerate(categories)
    }
    encoded_model = model.map_conditions(
        lambda cond: cond._replace(value=category_codes.get(cond.value, cond.operand))
    )

    def explain(*columns: pa.Array) -> pa.Array:
        encoded_columns = (
            _coded(values, categories) if field.is_text else values
            for field, values in zip(encoded_model.inputs, columns)
        )
        inputs = np.array(
            [
                values.cast(pa.float64()).to_numpy(zero_copy_only=False)
                for values in encoded_columns
            ]
        )
        batches = np.array_split(
            inputs,
            math.ceil(
                inputs.shape[1] * 2 ** len(inputs) / MAX_COALITION_VALUES_PER_BATCH
            ),
            axis=1,
        )
        return to_arrow_lists(
            np.concatenate(
                [
                    _shapley_values(_coalition_values(encoded_model, covers, batch))
                    for batch in batches
                ]
            )
        )

    field_names = lit([field.name for field in model.inputs]).cast("array<string>")
    shap_values = (
        arrow_udf(explain, "array<double>")(*map(treated, model.inputs))
        if model.inputs
        else array()
    )
    base_value = _coalition_values(
        encoded_model, covers, np.zeros((len(model.inputs), 1))
    ).flat[0]
    contributions = evaluate_once(
        map_from_arrays(field_names, shap_values.cast("array<double>"))
    )
    return df.withColumn("contributions", contributions).withColumn(
        "base_value", lit(float(base_value))
    )


def _coded(values: pa.Array, categories: Sequence[str]) -> pa.Array:
    """Encode each value as its index in ``categories``. Unknown values map to -1 and are not treated as missing."""
    return pc.if_else(
        values.is_valid(),
        pc.index_in(values, pa.array(categories, values.type)).fill_null(-1),
        None,
    )


def _coalition_values(
    model: Ensemble, covers: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """Compute every coalition's value for each row. Index 1 on axis i includes input i; the last axis indexes rows."""
    operands = {
        (field.name, narrow): (
            axis,
            values.astype(np.float32).astype(float) if narrow else values,
            np.isnan(values),
        )
        for axis, (field, values) in enumerate(zip(model.inputs, inputs))
        for narrow in (False, True)
    }
    margins = np.zeros((*[2] * len(inputs), inputs.shape[1]))
    cover_iter = iter(covers)
    ones = np.ones([1] * margins.ndim, np.float32 if model.float32 else float)
    for tree in model.trees:
        margins += (
            tree.weight
            * _node_coalition_values(tree.root, cover_iter, operands, ones)[1]
        )
    return model.coefficient * margins + model.intercept


def _node_coalition_values(
    node: Node, covers: Iterator[int], operands: Mapping, ones: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the node's cover and coalition values. Axes that the subtree does not depend on have length 1."""
    cover = next(covers)
    if not node.children:
        return cover, (ones * node.score).astype(float)
    child_results = [
        _node_coalition_values(child, covers, operands, ones) for child in node.children
    ]
    (left_cover, left_values), (right_cover, right_values) = child_results
    condition = node.children[0].condition
    is_default = node.children[0].is_default
    axis, values, is_missing = operands[condition.field, condition.narrow]
    goes_left = np.where(
        is_missing, is_default, COMPARISONS[condition.operator](values, condition.value)
    )
    left_weight = (
        left_cover / (left_cover + right_cover) if left_cover + right_cover else 0.5
    )
    without_feature = left_weight * left_values.take([0], axis) + (
        1 - left_weight
    ) * right_values.take([0], axis)
    with_feature = np.where(
        goes_left, left_values.take([-1], axis), right_values.take([-1], axis)
    )
    return cover, np.concatenate(
        np.broadcast_arrays(without_feature, with_feature), axis
    )


def _shapley_values(coalition_values: np.ndarray) -> np.ndarray:
    """Average each input's marginal contribution over all permutations. The result has shape (n_rows, n_inputs)."""
    n_inputs = coalition_values.ndim - 1
    weights = [
        1 / (n_inputs * math.comb(n_inputs - 1, mask.bit_count()))
        for mask in range(2 ** (n_inputs - 1))
    ]
    gains_by_input = (
        np.diff(coalition_values, axis=axis).reshape(len(weights), -1)
        for axis in range(n_inputs)
    )
    return np.column_stack(
        [
            sum(weight * gain for weight, gain in zip(weights, gains))
            for gains in gains_by_input
        ]
    )
