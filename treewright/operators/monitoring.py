"""Model monitoring on unlabelled data: input quality, score distributions and champion/challenger comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    when,
)

from treewright.functions.values import column, evaluate_once
from treewright.model.ensemble import Ensemble
from treewright.operators.scoring import Scorer, apply_link
from treewright.operators.treatment import cast_input, is_invalid, require_inputs


def find_unseen_categories(df: DataFrame, model: Ensemble, time_col: str) -> DataFrame:
    """Return each category unknown to the model, with ``n_rows``, ``first_seen`` and ``last_seen``."""
    require_inputs(df, model)
    text_fields = [field for field in model.inputs if field.is_text]
    unseen_by_field = map_from_arrays(
        array(*(lit(field.name) for field in text_fields)),
        array(*(when(is_invalid(field), cast_input(field)) for field in text_fields)),
    ).cast("map<string, string>")
    return (
        df.select(
            column(time_col).alias("time"),
            explode(unseen_by_field).alias("field_name", "category"),
        )
        .filter(col("category").isNotNull())
        .groupBy("field_name", "category")
        .agg(
            count("*").alias("n_rows"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )


def input_health(df: DataFrame, model: Ensemble, by: str) -> DataFrame:
    """Report missing and invalid counts, and the observed and stored means, per ``by`` group and input field."""
    require_inputs(df, model)
    null_mean = lit(None).cast("double")
    field_stats = [
        struct(
            lit(field.name).alias("field_name"),
            count("*").alias("n_rows"),
            count_if(cast_input(field).isNull()).alias("n_missing"),
            count_if(is_invalid(field)).alias("n_invalid"),
            (null_mean if field.is_text else avg(cast_input(field))).alias(
                "observed_mean"
            ),
            (
                null_mean
                if field.is_text
                else lit(field.missing_replacement).cast("double")
            ).alias("stored_mean"),
        )
        for field in model.inputs
    ]
    return (
        df.groupBy(column(by))
        .agg(array(*field_stats).alias("_reports"))
        .select(column(by), inline("_reports"))
    )


def summarise_scores(scored_df: DataFrame, by: Column) -> DataFrame:
    """Return total, per-class and unscored row counts, and the mean ``probability_1``, for each group."""
    return scored_df.groupBy(by).agg(
        count("*").alias("n_rows"),
        count_if(col("class_index") == 1).alias("n_positive"),
        count_if(col("class_index") == 0).alias("n_negative"),
        count_if(col("class_index").isNull()).alias("n_unscored"),
        avg("probability_1").alias("mean_probability"),
    )


def compare_predictions(
    df: DataFrame, champion: Ensemble, challenger: Ensemble
) -> DataFrame:
    """Count rows by both models' predictions, with the mean and maximum absolute probability difference."""
    require_inputs(df, champion)
    require_inputs(df, challenger)
    scored_df = df.select(
        evaluate_once(
            array(Scorer(champion).margin(), Scorer(challenger).margin())
        ).alias("margins")
    )
    old = apply_link(champion, col("margins")[0])
    new = apply_link(challenger, col("margins")[1])
    prediction_cols = [
        when(index == 1, "positive")
        .when(index == 0, "negative")
        .otherwise("unscored")
        .alias(name)
        for name, index in (
            ("champion", old["class_index"]),
            ("challenger", new["class_index"]),
        )
    ]
    abs_diff = F.abs(old["probability_1"].cast("double") - new["probability_1"])
    return scored_df.groupBy(*prediction_cols).agg(
        count("*").alias("n_rows"),
        avg(abs_diff).alias("mean_difference"),
        F.max(abs_diff).alias("max_difference"),
    )


def top_n_per_group(
    df: DataFrame, by: str, score_col: str, key_col: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows per group by score, with a 1-based ``rank_no``. Ties break by ascending key.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    window = Window.partitionBy(column(by)).orderBy(
        column(score_col).desc(), column(key_col)
    )
    return df.withColumn("rank_no", row_number().over(window)).filter(
        col("rank_no") <= n
    )


def group_percentiles(
    df: DataFrame,
    by: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 5e-4,
) -> DataFrame:
    """Return ``n_rows`` and the approximate value at each ``pct`` per group, using sketches merged across tasks."""
    sketch = percentile_approx(
        column(value_col), [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    grouped_df = df.groupBy(column(by)).agg(
        count("*").alias("n_rows"), sketch.alias("_values")
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "_values")).alias(
        "pct", value_col
    )
    return grouped_df.select(column(by), "n_rows", exploded).select(
        column(by), "pct", "n_rows", column(value_col)
    )
