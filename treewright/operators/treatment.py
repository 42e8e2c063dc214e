"""Column expressions that preprocess raw model inputs: casting, value replacement and float32 rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from treewright.functions.values import (
    column,
    isin_strings,
    nan_to_null,
    require_columns,
)
from treewright.model.ensemble import Ensemble, InputField


def require_inputs(df: DataFrame, model: Ensemble) -> None:
    """Raise an error listing any model inputs missing from the DataFrame. Column names must match exactly."""
    require_columns(df, (field.name for field in model.inputs), "the model")


def cast_input(field: InputField) -> Column:
    """Cast the input column to string or double. Missing values become null."""
    return (
        column(field.name).cast("string")
        if field.is_text
        else nan_to_null(column(field.name))
    )


def is_invalid(field: InputField) -> Column:
    """Check whether the input is present but not among the valid values that the model declares."""
    if not field.listed:
        return lit(False)
    is_valid = (
        isin_strings(field.name, field.listed)
        if field.is_text
        else cast_input(field).isin(*field.listed)
    )
    return is_valid.eqNullSafe(False)


def treated(field: InputField) -> Column:
    """Cast the input column and apply the model's replacements for invalid and missing values."""
    value = cast_input(field)
    if field.listed and field.invalid_treatment in ("asValue", "asMissing"):
        value = when(is_invalid(field), lit(field.invalid_replacement)).otherwise(value)
    return (
        value
        if field.missing_replacement is None
        else coalesce(value, lit(field.missing_replacement))
    )


def round_to_float32(value: Column) -> Column:
    """Round a value to float32 precision and return it as a double."""
    return value.cast("float").cast("double")


def preprocess_inputs(df: DataFrame, model: Ensemble) -> DataFrame:
    """Replace each model input column with its preprocessed value. Other columns are unchanged."""
    require_inputs(df, model)
    return df.withColumns({field.name: treated(field) for field in model.inputs})
