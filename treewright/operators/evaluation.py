"""Binary classification metrics: ROC AUC, the ROC curve and confusion matrix counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    isnull,
    lit,
    positive,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
)

from treewright.functions.ranges import log_bucket, exclusive_cumsum
from treewright.functions.values import column, nan_to_null
from treewright.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

# Score buckets per octave for each pass of the approximate AUC. The buckets are then merged into bins.
_APPROXIMATE_RANGES = (2**12, 2**22, 2**32)


def _count_classes(
    rows: DataFrame, label: str, keys: Sequence[Column], *extra_aggs: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count_if(column(label) == 1).alias("n_positive"),
        count_if(column(label) == 0).alias("n_negative"),
        *extra_aggs,
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _pair_count(
    positives: Column | str = "n_positive", negatives: Column | str = "n_negative"
) -> Column:
    """Count positive-negative pairs as a double, since a 64-bit integer overflows at a few billion rows."""
    return lit(1.0) * positive(positives) * positive(negatives)


def roc_auc(
    rows: DataFrame,
    score: str,
    label: str = "label",
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ROC ``auc`` per ``by`` group: the fraction of correctly ranked positive-negative pairs.

    Ties count as half, and the AUC is null unless both classes are present. Rows with a missing score are counted
    only in ``n_unscored``; the rest in ``n_positive`` and ``n_negative``. ``sums`` maps output names to additional
    expressions to sum per group in the same pass.

    Tied scores are aggregated before the first shuffle, and the distinct scores are range-partitioned once. Pairs
    are counted within each sorted slice and then across slice totals, so no task sorts an entire group.
    """
    group_cols = [column(name) for name in by]
    sum_names = list(sums or {})
    extra_sums = [
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in (sums or {}).items()
    ]
    score_counts = _count_classes(
        rows,
        label,
        [*group_cols, nan_to_null(column(score)).alias("_low")],
        *extra_sums,
    )
    is_scored = col("_low").isNotNull().cast("long")
    amounts = ("n_positive", "n_negative", "n_unscored", *sum_names, "_right")
    sorted_df = score_counts.orderBy(*group_cols, "_low").withColumns(
        {
            "n_unscored": (1 - is_scored) * (col("n_positive") + col("n_negative")),
            "n_positive": is_scored * col("n_positive"),
            "n_negative": is_scored * col("n_negative"),
            "_right": is_scored * _pair_count() / 2,
            "_group": xxhash64(lit(0), *group_cols, *map(isnull, group_cols)),
        }
    )
    slice_totals = sorted_df.mapInArrow(
        partial(_merge_slices, amounts=amounts), sorted_df.schema
    )
    negatives_below = exclusive_cumsum(
        "n_negative", Window.partitionBy(*group_cols).orderBy("_low")
    )
    pair_counts = slice_totals.withColumn(
        "_right", col("_right") + _pair_count(negatives=negatives_below)
    )
    totals = pair_counts.groupBy(*group_cols).agg(*map(_sum_or_zero, amounts))
    return totals.withColumn("auc", try_divide("_right", _pair_count())).drop("_right")


def _merge_slices(
    batches: Iterable[pa.RecordBatch], amounts: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each sorted batch to one row per group, adding that slice's concordant pairs to ``_right``."""
    for batch in filter(len, batches):
        group_ids, values = batch["_group"].to_numpy(), {
            name: batch[name].to_numpy() for name in amounts
        }
        starts = np.flatnonzero(np.append(True, group_ids[1:] != group_ids[:-1]))
        negatives_below = np.cumsum(values["n_negative"]) - values["n_negative"]
        negatives_below -= np.repeat(
            negatives_below[starts], np.diff(starts, append=len(batch))
        )
        values["_right"] = values["_right"] + values[
            "n_positive"
        ] * negatives_below.astype(float)
        merged = dict(zip(batch.column_names, batch.take(starts).columns))
        yield pa.record_batch(
            merged
            | {name: np.add.reduceat(array, starts) for name, array in values.items()}
        )


def binned_roc_auc(
    rows: DataFrame,
    score: str,
    label: str = "label",
    n_bins: int = 1_000,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate the ROC ``auc`` per ``by`` group using about ``n_bins`` bins. Only counts are shuffled.

    Bins are roughly equal-frequency, and pairs within a bin count as ties. Only bins with multiple distinct scores
    introduce error. The absolute error is bounded by ``max_error``, which is at most ``2 / n_bins``.
    One pass is usually enough; for skewed scores, further passes split only the oversized buckets, down to single
    values if needed. Rows with a missing score are excluded from ``n_positive`` and ``n_negative``.
    """
    group_cols = [column(name) for name in by]
    row_count = col("n_positive") + col("n_negative")
    window = Window.partitionBy(*group_cols).orderBy("_low")
    mid_rank = exclusive_cumsum(row_count, window) + row_count / 2
    # A score with more rows than the bin size gets its own bin.
    bin_key = struct(
        floor(mid_rank / col("_bin_size")),
        when(row_count > col("_bin_size"), col("_low")),
    )
    class_sums = _sum_or_zero("n_positive"), _sum_or_zero("n_negative")
    bins = (
        _count_by_score_range(rows, score, label, n_bins, group_cols)
        .withColumn("_bin", bin_key)
        .groupBy(*group_cols, "_bin")
        .agg(*class_sums, F.min("_low").alias("_low"), F.max("_high").alias("_high"))
        .withColumn("_beaten", exclusive_cumsum("n_negative", window))
    )
    tie_credit = _pair_count() / 2
    total_pairs = _pair_count(F.sum("n_positive"), F.sum("n_negative"))
    return bins.groupBy(*group_cols).agg(
        *class_sums,
        try_divide(
            F.sum(_pair_count(negatives="_beaten") + tie_credit), total_pairs
        ).alias("auc"),
        try_divide(
            F.sum(tie_credit * (col("_low") < col("_high")).cast("int")), total_pairs
        ).alias("max_error"),
    )


def _count_by_score_range(
    rows: DataFrame, score: str, label: str, n_bins: int, group_cols: Sequence[Column]
) -> DataFrame:
    """Count each class per score bucket, and include the group's target rows per bin as ``_bin_size``.

    A bucket is oversized if it has multiple distinct scores and more rows than a bin. A group's oversized buckets
    are split until none remain, unless their combined AUC error is at most ``1 / n_bins``.
    """
    value = col("_value")
    row_count = col("n_positive") + col("n_negative")
    window = Window.partitionBy(*group_cols)
    scored_df = rows.select(
        *group_cols, column(label), nan_to_null(column(score)).alias("_value")
    ).filter(value.isNotNull())
    bounds = (F.min(value).alias("_low"), F.max(value).alias("_high"))
    final_counts = []
    for bucket in (
        *(log_bucket(value, per_octave) for per_octave in _APPROXIMATE_RANGES),
        value,
    ):
        # The first pass counts every row, so it groups by flat keys, which are much cheaper than a struct.
        keys, parent = (
            (["_range", "_bin_size"], col("_range"))
            if final_counts
            else ([], struct(lit(0), *group_cols))
        )
        counts = _count_classes(
            scored_df, label, [*group_cols, *keys, bucket.alias("_part")], *bounds
        )
        scored_df = scored_df.withColumn(
            "_range", struct(parent.alias("_range"), bucket.alias("_part"))
        )
        counts = counts.withColumn(
            "_range", struct(parent.alias("_range"), "_part")
        ).drop("_part")
        needs_split = (row_count > col("_bin_size")) & (col("_low") < col("_high"))
        if not final_counts:
            counts = counts.withColumn(
                "_bin_size", F.sum(row_count).over(window) / n_bins
            )
            total_pairs = _pair_count(
                F.sum("n_positive").over(window), F.sum("n_negative").over(window)
            )
            needs_split &= (
                F.sum(when(needs_split, _pair_count() / 2)).over(window)
                > total_pairs / n_bins
            )
        counts = checkpoint(counts.withColumn("_is_divided", needs_split))
        final_counts.append(counts.filter(~col("_is_divided")).drop("_range"))
        # Each group has fewer than n_bins oversized buckets, which bounds the broadcast size.
        oversized_df = counts.filter("_is_divided").select("_range", "_bin_size")
        if oversized_df.count() == 0:
            break
        scored_df = scored_df.drop("_bin_size").join(broadcast(oversized_df), "_range")
    return reduce(DataFrame.unionByName, final_counts)


def roc_points(
    rows: DataFrame, probability_col: str, label: str = "label", n_steps: int = 1_000
) -> DataFrame:
    """Compute the ROC curve at thresholds ``threshold_no / n_steps``, for ``threshold_no`` from 0 to ``n_steps``.

    ``true_positives`` and ``false_positives`` count rows above the threshold; ``tpr`` and ``fpr`` are their rates.
    """
    value = nan_to_null(column(probability_col))
    nearest_step = rint(value * n_steps).cast("int")
    highest_exceeded = when(value > nearest_step / n_steps, nearest_step).otherwise(
        nearest_step - 1
    )
    counts = _count_classes(
        rows.filter(value.isNotNull()), label, [highest_exceeded.alias("threshold_no")]
    )
    zero_counts = rows.sparkSession.range(0, n_steps + 1, 1, 1).select(
        col("id").cast("int"), lit(0), lit(0)
    )
    steps = (
        counts.union(zero_counts)
        .groupBy("threshold_no")
        .agg(_sum_or_zero("n_positive"), _sum_or_zero("n_negative"))
    )
    desc_window = Window.orderBy(desc("threshold_no"))
    global_window = Window.partitionBy()
    true_positives, false_positives = (
        F.sum(name).over(desc_window) for name in ("n_positive", "n_negative")
    )
    return steps.select(
        "threshold_no",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, F.sum("n_positive").over(global_window)).alias(
            "tpr"
        ),
        try_divide(false_positives, F.sum("n_negative").over(global_window)).alias(
            "fpr"
        ),
    ).filter(col("threshold_no").between(0, n_steps))


def confusion_counts(scored_df: DataFrame, label: str = "label") -> DataFrame:
    """Return ``n_rows`` and the ``mean_probability`` of class 1 for each observed (label, prediction) pair."""
    return scored_df.groupBy(column(label), "prediction").agg(
        count("*").alias("n_rows"), avg("probability_1").alias("mean_probability")
    )


def fill_missing_groups(
    keys_df: DataFrame, summary_df: DataFrame, counts: Sequence[str] = ()
) -> DataFrame:
    """Left join the small ``keys_df`` to a summary with at most one row per key, filling missing counts with 0."""
    return keys_df.join(broadcast(summary_df), keys_df.columns, "left").fillna(
        0, list(counts)
    )
