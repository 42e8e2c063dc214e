"""Feature vector assembly for encoded rows: dense arrays, sparse arrays or Spark ML vectors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    raise_error,
    when,
)

from treewright.functions.values import column, nan_to_null
from treewright.operators.encoding import Encoding
from treewright.sources.tables import create_small_dataframe


def one_hot(index: Column, n_categories: int, unknown_slot: bool) -> Column:
    """One-hot encode a category index. The unknown index sets an extra last slot if enabled, else gives all zeros."""
    zero = lit(0.0)
    vector = concat(
        array_repeat(zero, index),
        array(lit(1.0)),
        array_repeat(zero, n_categories - index),
    )
    return vector if unknown_slot else F.slice(vector, 1, n_categories)


def assemble_features(col_names: Sequence[str], strict: bool = False) -> Column:
    """Assemble numeric columns into an array. Missing values become NaN, or fail the job if ``strict`` is set."""

    def handle_missing(name: str) -> Column:
        return (
            raise_error(lit(f"missing value in column {name}"))
            if strict
            else lit(float("nan"))
        )

    return array(
        *(
            coalesce(nan_to_null(column(name)), handle_missing(name))
            for name in col_names
        )
    )


def slot_bounds(encoding: Encoding) -> list[int]:
    """Return each field's start offset in the feature vector, followed by the vector's length."""
    spec = encoding.spec
    widths = (
        encoding.sizes[name] + spec.unknown_slot if name in spec.categorical else 1
        for name in spec.fields
    )
    return list(accumulate(widths, initial=0))


def dense_features(encoding: Encoding) -> Column:
    """Build the dense feature array for rows already transformed by ``encoding``."""
    spec = encoding.spec
    field_vectors = [
        (
            one_hot(
                column(spec.encoded_name(name)), encoding.sizes[name], spec.unknown_slot
            )
            if name in spec.categorical
            else assemble_features([spec.encoded_name(name)])
        )
        for name in spec.fields
    ]
    return concat(*field_vectors)


def sparse_features(encoding: Encoding) -> dict[str, Column]:
    """Return ``n_slots`` and the non-zero entries' ``slots`` and ``slot_values``, without building a dense vector."""
    spec = encoding.spec
    bounds = slot_bounds(encoding)
    slots, values = [], []
    for name, start, end in zip(spec.fields, bounds, bounds[1:]):
        if name in spec.categorical:
            slot = start + column(spec.encoded_name(name))
            value = (slot < end).cast("double")
        else:
            slot = lit(start)
            value = assemble_features([spec.encoded_name(name)])[0]
        slots.append(when(value != 0, slot).otherwise(-1))
        values.append(value)
    return {
        "n_slots": lit(bounds[-1]),
        "slots": array_remove(array(*slots), -1),
        "slot_values": array_remove(array(*values), 0.0),
    }


def nominal_metadata(n_values: int) -> dict:
    """Build metadata declaring an index column's cardinality, so Spark ML does not scan the data to find it."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def with_ml_vector(
    df: DataFrame, encoding: Encoding, output_col: str = "features"
) -> DataFrame:
    """Add a Spark ML feature vector column to an encoded DataFrame."""
    spec = encoding.spec
    bounds = slot_bounds(encoding)
    temp_cols = []
    for i, (name, start, end) in enumerate(zip(spec.fields, bounds, bounds[1:])):
        temp_col = f"_part_{i}"
        value = column(spec.encoded_name(name)).cast("double")
        if start == end:
            continue
        if name in spec.numeric:
            df = df.withColumn(temp_col, value)
        elif encoding.sizes[name] == 0:
            df = df.withColumn(temp_col, lit(1.0))
        else:
            indexed_df = df.select(
                "*",
                value.alias(
                    "_index", metadata=nominal_metadata(encoding.sizes[name] + 1)
                ),
            )
            encoder = OneHotEncoder(
                inputCol="_index", outputCol=temp_col, dropLast=not spec.unknown_slot
            )
            df = encoder.fit(indexed_df).transform(indexed_df).drop("_index")
        temp_cols.append(temp_col)
    return (
        VectorAssembler(inputCols=temp_cols, outputCol=output_col, handleInvalid="keep")
        .transform(df)
        .drop(*temp_cols)
    )


def describe_slots(encoding: Encoding) -> DataFrame:
    """Return one row per ``slot`` with its ``field_name``, ``kind`` and any ``category`` or ``fill_value``."""
    spec = encoding.spec
    offsets = dict(zip(spec.fields, slot_bounds(encoding)))
    field_offset = map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))[
        col("field_name")
    ]
    categories_df = encoding.entries().select(
        field_offset + col("category_index"),
        "field_name",
        lit("category"),
        "category",
        lit(None),
    )
    slot_rows = [
        (offsets[name], name, "number", None, encoding.means.get(name))
        for name in spec.numeric
    ]
    if spec.unknown_slot:
        slot_rows += [
            (offsets[name] + encoding.sizes[name], name, "unknown", None, None)
            for name in spec.categorical
        ]
    schema = (
        "slot int, field_name string, kind string, category string, fill_value double"
    )
    return create_small_dataframe(categories_df.sparkSession, slot_rows, schema).union(
        categories_df
    )
