"""Quantiles of numeric columns: approximate in one pass, or exact in a few passes without a global sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from treewright.functions.ranges import (
    COARSE_BUCKETS_PER_OCTAVE,
    FINE_BUCKETS_PER_OCTAVE,
    log_bucket,
    exclusive_cumsum,
)
from treewright.sources.tables import create_small_dataframe

# A bucket with more rows than this is subdivided before its values are processed in a single window partition.
MAX_WINDOW_ROWS = 4_000_000


def unpivot_numeric_columns(
    df: DataFrame, numeric_cols: Mapping[str, Column], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``numeric_cols`` into ``field_name`` and ``value`` columns, retaining ``id_cols``."""
    pairs = [
        struct(lit(name).alias("field_name"), value.alias("value"))
        for name, value in numeric_cols.items()
    ]
    return df.select(*id_cols, inline(array(*pairs)))


def approximate_quantile_splits(
    df: DataFrame,
    numeric_cols: Mapping[str, Column],
    n_bins: int = 32,
    rank_error: float = 1e-3,
) -> DataFrame:
    """Return the splits (``field_name``, ``cut_no``, ``threshold``) for ``n_bins`` roughly equal-frequency bins.

    Nulls are ignored, and an all-null column produces no splits.
    """
    probabilities = [split_no / n_bins for split_no in range(1, n_bins)]
    accuracy = round(1 / rank_error)
    sketches = [
        struct(
            lit(name).alias("field_name"),
            percentile_approx(value, probabilities, accuracy).alias("cuts"),
        )
        for name, value in numeric_cols.items()
    ]
    quantiles_df = df.agg(array(*sketches).alias("fields")).select(inline("fields"))
    splits_df = quantiles_df.select(
        "field_name", posexplode("cuts").alias("place", "threshold")
    )
    return splits_df.select(
        "field_name", (col("place") + 1).alias("cut_no"), "threshold"
    )


def exact_quantile_splits(
    df: DataFrame,
    numeric_cols: Mapping[str, Column],
    n_bins: int,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> dict[str, list[float]]:
    """Compute each column's exact quantile splits, ignoring nulls.

    Split j, for j from 1 to ``n_bins - 1``, is the smallest value with at least j/n_bins of the values at or below it.

    The first pass counts rows per bucket to find the few buckets that contain a split. Later passes aggregate only
    those buckets, so only counts and a small fraction of the values are shuffled.
    """
    values_df = unpivot_numeric_columns(df, numeric_cols).filter(
        col("value").isNotNull()
    )
    buckets, outer_key = None, None
    for per_octave in (COARSE_BUCKETS_PER_OCTAVE, FINE_BUCKETS_PER_OCTAVE):
        inner_key = log_bucket(col("value"), per_octave)
        buckets, outer_key = (
            _find_split_ranges(values_df, buckets, outer_key, inner_key, n_bins),
            inner_key,
        )
        if all(bucket.n_rows <= max_window_rows for bucket in buckets):
            break
    splits: dict[str, list[float]] = {name: [] for name in numeric_cols}
    for bucket in sorted(
        _find_split_ranges(values_df, buckets, outer_key, col("value"), n_bins)
    ):
        splits[bucket.field_name] += [bucket.key] * bucket.n_cuts
    return splits


def _find_split_ranges(
    values_df: DataFrame,
    buckets: list[Row] | None,
    outer_key: Column | None,
    inner_key: Column,
    n_bins: int,
) -> list[Row]:
    """Subdivide ``buckets`` by ``inner_key`` and return those containing a split (fewer than ``n_bins`` per field)."""
    if buckets is None:
        window = Window.partitionBy("field_name")
        counts = values_df.groupBy("field_name", inner_key.alias("key")).agg(
            count("*").alias("n_rows")
        )
        counts = counts.withColumns(
            {"n_below": lit(0), "n_values": F.sum("n_rows").over(window)}
        )
    else:
        window = Window.partitionBy("field_name", "outer_key")
        buckets_df = create_small_dataframe(
            values_df.sparkSession,
            [
                (bucket.field_name, bucket.key, bucket.n_below, bucket.n_values)
                for bucket in buckets
            ],
            "field_name string, outer_key bigint, n_below bigint, n_values bigint",
        )
        matched_df = values_df.withColumn("outer_key", outer_key).join(
            broadcast(buckets_df), ["field_name", "outer_key"]
        )
        counts = matched_df.groupBy(*buckets_df.columns, inner_key.alias("key")).agg(
            count("*").alias("n_rows")
        )
    ranked_df = counts.withColumn(
        "n_below", col("n_below") + exclusive_cumsum("n_rows", window.orderBy("key"))
    )
    cumulative_splits = least(
        expr(f"(n_below + n_rows) * {n_bins:d} div n_values"), lit(n_bins - 1)
    )
    n_splits = cumulative_splits - expr(f"n_below * {n_bins:d} div n_values")
    sub_buckets_df = ranked_df.select(
        "field_name", "key", "n_rows", "n_below", "n_values", n_splits.alias("n_cuts")
    )
    return sub_buckets_df.filter(col("n_cuts") > 0).collect()
