"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log2,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(*cols: Column | str) -> Column:
    """Return a non-null 64-bit hash of the columns that is sensitive to which of them are null."""
    return xxhash64(*cols, *map(isnull, cols))


def document_key() -> Column:
    """Return the document's ``doc_id``, falling back to the fingerprint of its text if the ID is null."""
    return coalesce(col("doc_id").cast("bigint"), fingerprint("text"))


def row_key(*names: str) -> Column:
    """Build a composite key that distinguishes rows that share a ``doc_id`` but differ in the named columns."""
    return struct(col("doc_id").alias("doc_id"), fingerprint(*names).alias("content"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined into a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan (e.g. cumulative sum or max) in O(log n) passes, each doubling the stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    return bind(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, overwriting existing columns of the same name."""
    name = temp_column_name()
    tmp_df = df.withColumn(name, struct_col)
    return tmp_df.withColumns(
        {field: col(name)[field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))
