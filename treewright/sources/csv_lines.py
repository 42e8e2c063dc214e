"""Strict CSV line parsing, so that malformed records can be quarantined instead of partially parsed.

Spark's built-in CSV reader repairs stray quotes, accepts ``Infinity`` and ``1d`` as numbers, and cannot tell a
structurally malformed line from one with an invalid number. These expressions distinguish those cases.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from treewright.functions.values import parse_decimal, evaluate_once

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Matches one field: either quoted, with inner quotes escaped by doubling, or unquoted up to the next comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def parse_lines(df: DataFrame, schema: str, text_col: str = "line_text") -> DataFrame:
    """Parse CSV lines, appending ``status`` and the columns of ``schema``, which must be strings or doubles.

    Null lines, empty lines and headers are dropped. The status is ``bad_shape`` unless the line has exactly
    the declared fields, then ``bad_number`` if a numeric field is not empty, ``NaN`` or a finite decimal, and
    otherwise ``ok``. Values are null unless the status is ``ok``; empty fields are parsed as null.
    """
    struct_type = StructType.fromDDL(schema)
    unsupported = [
        field.name
        for field in struct_type
        if field.dataType not in (StringType(), DoubleType())
    ]
    if unsupported:
        raise ValueError(
            f"CSV fields must be strings or doubles: {', '.join(unsupported)}"
        )

    line = col(text_col)
    unquoted_fields = [_unquote(get("_fields", i)) for i in range(len(struct_type))]
    numeric_indices = [
        i for i, field in enumerate(struct_type) if field.dataType == DoubleType()
    ]
    string_values = [col("_texts")[i] for i in range(len(struct_type))]
    cast_exprs = [
        _number(value) if i in numeric_indices else value
        for i, value in enumerate(string_values)
    ]
    parsed_values = [col("_values")[name] for name in struct_type.names]
    cast_failures = [
        string_values[i].isNotNull() & parsed_values[i].isNull()
        for i in numeric_indices
    ]
    status = (
        when(col("_fields").isNull(), BAD_SHAPE)
        .when(reduce(or_, cast_failures, lit(False)), BAD_NUMBER)
        .otherwise(OK)
    )
    return (
        df.filter(~line.isin("", ",".join(struct_type.names)))
        .withColumn("_fields", evaluate_once(_split_fields(line, len(struct_type))))
        .withColumn("_texts", evaluate_once(array(*unquoted_fields)))
        .withColumn("_values", evaluate_once(struct(*cast_exprs).cast(struct_type)))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == OK, value)
                for name, value in zip(struct_type.names, parsed_values)
            }
        )
        .drop("_fields", "_texts", "_values")
    )


def _split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into fields, keeping quotes. Returns null unless it has exactly ``n_fields`` well-formed fields."""
    prefixed_line = concat(lit(","), line)
    is_well_formed = prefixed_line.rlike(
        rf"\A(?:,(?:{_FIELD_PATTERN})){{{n_fields}}}\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(prefixed_line, lit(f",({_FIELD_PATTERN})"), 1),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _number(text: Column) -> Column:
    return when(text == "NaN", float("nan")).otherwise(parse_decimal(trim(text)))
