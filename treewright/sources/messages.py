"""Parse raw JSON records into model inputs, and infer a schema when none is declared.

Payloads are parsed once into Spark's variant type, which preserves whether a value was a JSON number or a
string. ``from_json`` would lose that distinction and coerce a number in a categorical field to a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    lower,
    md5,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    try_parse_json,
    when,
)

from treewright.functions.values import parse_decimal, evaluate_once
from treewright.model.ensemble import InputField

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"


def _with_json_members(df: DataFrame, payload_col: str) -> DataFrame:
    """Append ``_members``: a map of top-level keys to values, or null unless the payload is exactly one object."""
    # The parser ignores trailing content after the first value. To verify that the whole payload was consumed,
    # wrap it in an array followed by a sentinel that it cannot contain (its own MD5 hash).
    wrapped_json = concat(
        lit("["), col(payload_col), lit(',"'), col("_seal"), lit('"]')
    )
    is_complete = (size("_parts") == 2) & (
        get("_parts", 1).try_cast("string") == col("_seal")
    )
    return (
        df.withColumn("_seal", md5(payload_col))
        .withColumn(
            "_parts",
            evaluate_once(try_parse_json(wrapped_json).try_cast("array<variant>")),
        )
        .withColumn(
            "_members",
            evaluate_once(
                when(is_complete, get("_parts", 0).try_cast("map<string, variant>"))
            ),
        )
        .drop("_seal", "_parts")
    )


def _json_type(value: Column) -> Column:
    """Return the variant's type (void, bigint, double, boolean, string, struct or array), or null if it is missing."""
    type_name = lower(
        substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
    )
    return replace(
        replace(type_name, lit("decimal"), lit("double")), lit("object"), lit("struct")
    )


def parse_messages(
    df: DataFrame, inputs: Sequence[InputField], payload_col: str = "payload"
) -> DataFrame:
    """Append ``status`` and one typed column per input, read from the top-level key that exactly matches its name.

    The status is ``malformed`` unless the payload is exactly one JSON object, then ``bad_value`` if a text
    input is not a string or a numeric input is neither a number nor a quoted decimal, and otherwise ``ok``.
    Null values and missing keys are valid and yield null. Values are null unless the status is ``ok``.
    """
    raw_array = array(
        *(try_element_at("_members", lit(field.name)) for field in inputs)
    )
    raw_values = [col("_raw")[i] for i in range(len(inputs))]
    dtypes = [col("_types")[i] for i in range(len(inputs))]
    cast_exprs = [
        _cast_to_input_type(field, value, dtype)
        for field, value, dtype in zip(inputs, raw_values, dtypes)
    ]
    parsed_values = [col("_values")[field.name] for field in inputs]
    cast_failures = [
        (dtype != "void") & value.isNull()
        for dtype, value in zip(dtypes, parsed_values)
    ]
    status = (
        when(col("_members").isNull(), MALFORMED)
        .when(reduce(or_, cast_failures, lit(False)), BAD_VALUE)
        .otherwise(OK)
    )
    return (
        _with_json_members(df, payload_col)
        .withColumn("_raw", evaluate_once(raw_array))
        .withColumn("_types", evaluate_once(array(*map(_json_type, raw_values))))
        .withColumn("_values", evaluate_once(struct(*cast_exprs)))
        .withColumn("status", status)
        .withColumns(
            {
                field.name: when(col("status") == OK, value)
                for field, value in zip(inputs, parsed_values)
            }
        )
        .drop("_members", "_raw", "_types", "_values")
    )


def _cast_to_input_type(field: InputField, value: Column, dtype: Column) -> Column:
    """Cast the value to the input's type and alias it to the input's name. Incompatible values become null."""
    text = value.try_cast("string")
    if field.is_text:
        return when(dtype == "string", text).alias(field.name)
    number = when(dtype.isin("bigint", "double"), value.try_cast("double"))
    return number.when(dtype == "string", parse_decimal(text)).alias(field.name)


def infer_schema(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Return the inferred type, occurrence count and null count of each top-level key in the well-formed payloads.

    A mix of integers and fractional numbers widens to double. Any other mix of types falls back to string.
    """
    members_df = _with_json_members(df, payload_col).select(
        explode("_members").alias("field_name", "value")
    )
    type_counts_df = members_df.groupBy(
        "field_name", _json_type(col("value")).alias("kind")
    ).count()
    is_null = col("kind") == "void"
    distinct_types = sort_array(collect_set(when(~is_null, col("kind"))))
    inferred_type = (
        when(size(distinct_types) == 0, "void")
        .when(size(distinct_types) == 1, distinct_types[0])
        .when(distinct_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy("field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("n_present"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("n_null"),
    )
