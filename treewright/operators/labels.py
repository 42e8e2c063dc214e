"""Label cleaning and sample weighting for binary classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, try_divide

from treewright.functions.values import column, nan_to_null, require_columns


def cast_label(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Cast the label to a 32-bit integer, truncating toward zero. Uncastable values, such as NaN, become null."""
    return df.withColumn(
        label_col, column(label_col).try_cast("double").try_cast("int")
    )


def keep_binary_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Filter to rows whose label truncates to 0 or 1, and cast the label to an integer."""
    require_columns(df, [label_col], "label cleaning")
    # Filter on the raw value rather than its integer cast to allow predicate pushdown.
    raw_label = column(label_col).try_cast("double")
    return cast_label(df.filter((raw_label > -1) & (raw_label < 2)), label_col)


def count_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return the row count ``n_rows`` for each label, in ascending label order."""
    return (
        df.groupBy(column(label_col))
        .agg(count("*").alias("n_rows"))
        .orderBy(column(label_col))
    )


def with_cost_weight(
    df: DataFrame, amount_col: str, output_col: str = "cost"
) -> DataFrame:
    """Append the absolute amount divided by its mean over non-missing rows, or 1 if missing or undefined."""
    abs_amount = F.abs(nan_to_null(column(amount_col)))
    mean = df.agg(avg(abs_amount)).collect()[0][0]
    return df.withColumn(
        output_col, coalesce(try_divide(abs_amount, lit(mean)), lit(1.0))
    )


def balancing_weight(df: DataFrame, label_col: str = "label") -> float:
    """Return the positive class weight that balances the classes. Raises ``ValueError`` if either is absent."""
    counts = dict(count_labels(df, label_col).collect())
    if not {0, 1} <= counts.keys():
        raise ValueError("these rows lack one of the two classes")
    return counts[0] / counts[1]
