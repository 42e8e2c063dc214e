"""Scoring parity checks between a fitted model and its PMML export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from treewright.functions.values import column, nan_to_null, sigmoid
from treewright.model.ensemble import Ensemble
from treewright.operators.encoding import FeatureSpec
from treewright.operators.scoring import apply_link, log_odds, with_margin


def with_pmml_outputs(df: DataFrame, pmml_model: Ensemble) -> DataFrame:
    """Append ``document_probability`` (the class 1 probability as a double) and ``document_prediction``."""
    margin = col("_margin")
    outputs = {
        "document_probability": sigmoid(log_odds(pmml_model, margin)),
        "document_prediction": apply_link(pmml_model, margin)["prediction"],
    }
    return with_margin(df, pmml_model, "_margin").withColumns(outputs).drop("_margin")


def parity_report(
    predictions: DataFrame, pmml_model: Ensemble, case: Column, tolerance: float = 1e-9
) -> DataFrame:
    """Compare a fitted model's ``probability_1`` and ``prediction`` with the PMML model's, per ``input_case``.

    A row is a mismatch if either result is null, the classes differ or the probabilities differ by more than
    ``tolerance``.
    """
    abs_diff = F.abs(col("probability_1") - col("document_probability"))
    is_match = (abs_diff <= tolerance) & (
        col("prediction") == col("document_prediction")
    )
    return (
        with_pmml_outputs(predictions, pmml_model)
        .groupBy(case.alias("input_case"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_match.eqNullSafe(True)).alias("n_mismatches"),
            F.max(abs_diff).alias("max_difference"),
            avg("probability_1").alias("fitted_mean"),
            avg("document_probability").alias("document_mean"),
        )
    )


def input_case(spec: FeatureSpec, cardinalities: Mapping[str, int]) -> Column:
    """Classify an encoded row by its first matching case: null_category, unseen_category, missing_number or plain.

    ``cardinalities`` maps each categorical field to its number of known categories, which is also the index
    assigned to unseen categories.
    """
    rules = [("null_category", column(name).isNull()) for name in spec.categorical]
    rules += [
        ("unseen_category", column(spec.encoded_name(name)) == cardinalities[name])
        for name in spec.categorical
    ]
    rules += [
        ("missing_number", nan_to_null(column(name)).isNull()) for name in spec.numeric
    ]
    return coalesce(*(when(condition, case) for case, condition in rules), lit("plain"))
