"""Helper expressions for referencing columns and handling missing numeric values."""

from __future__ import annotations

from collections.abc import Collection, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    exp,
    explode_outer,
    greatest,
    lit,
    log1p,
    nanvl,
    when,
)

MAX_INLINE_STRINGS = 1_000

# A decimal number with optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(_quote_identifier(name))


def isin_strings(name: str, strings: Collection[str]) -> Column:
    """Build an ``isin`` filter with bounded query plan size, even for the longest string lists in a PMML document.

    Short lists are inlined as hex literals to prevent SQL injection. Longer lists are broadcast once, and only
    the distinct values of each Arrow batch are looked up.
    """
    if len(strings) <= MAX_INLINE_STRINGS:
        literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in strings)
        return F.expr(f"string({_quote_identifier(name)}) IN ({literals})")
    broadcast_strings = SparkSession.active().sparkContext.broadcast(frozenset(strings))

    @arrow_udf("boolean")
    def isin_broadcast(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        is_member = pa.array(
            [
                text in broadcast_strings.value
                for text in encoded.dictionary.to_pylist()
            ],
            pa.bool_(),
        )
        return is_member.take(encoded.indices)

    return isin_broadcast(column(name).cast("string"))


def require_columns(df: DataFrame, names: Iterable[str], required_by: str) -> None:
    """Raise ``ValueError`` listing any missing columns. Names are case-sensitive."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{required_by} needs columns that the table lacks: {', '.join(missing)}"
        )


def nan_to_null(col: Column) -> Column:
    """Cast to double and replace NaN with null so that both count as missing."""
    return nanvl(col.cast("double"), lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, returning null unless the entire string is a finite decimal number."""
    parsed = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < float("inf")), parsed)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute the negative log-likelihood of the true label without overflowing on extreme log-odds."""
    negative_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters and projections use it.

    Spark inlines a plain projection into each filter that it pushes down. It never inlines a generator, but
    still pushes filters on other columns past one. Use the result directly in ``select`` or ``withColumn``.
    """
    return explode_outer(array(expr))
