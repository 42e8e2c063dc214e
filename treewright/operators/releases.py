"""Point-in-time scoring across model releases, with restartable upserts and backfills."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, struct, timestamp_micros, when

from treewright.functions.times import UNDATED, format_utc_date, within_days
from treewright.functions.values import column
from treewright.model.ensemble import Ensemble
from treewright.operators.scoring import OUTPUTS, score
from treewright.sources.documents import Release
from treewright.sources.stored import KeyedTable, PartitionedTable


def published_at(release: Release) -> Column:
    """Return the timestamp at which a release takes effect."""
    return timestamp_micros(lit(release.published_micros))


def score_with_release(
    df: DataFrame, release: Release, outputs: Sequence[str] = OUTPUTS
) -> DataFrame:
    """Append the release's ``model_name`` and its outputs."""
    return score(df.withColumn("model_name", lit(release.name)), release.model, outputs)


def score_point_in_time(
    df: DataFrame, releases: Sequence[Release], time_col: str
) -> DataFrame:
    """Score each row with the latest release as of its timestamp, breaking ties by descending release name.

    Rows that have a null timestamp or predate all releases get null outputs. Each release scans only its own
    time range, so every row is scored once and no shuffle is needed.
    """
    sorted_releases = sorted(
        releases, key=lambda release: (release.published_micros, release.name)
    )
    timestamp = column(time_col)
    dfs = [
        df.filter(timestamp.isNull() | (timestamp < published_at(sorted_releases[0])))
    ]
    for release, successor in zip(sorted_releases, [*sorted_releases[1:], None]):
        release_df = df.filter(timestamp >= published_at(release))
        dfs.append(
            score_with_release(
                (
                    release_df.filter(timestamp < published_at(successor))
                    if successor
                    else release_df
                ),
                release,
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order``, treating nulls as earliest.

    Spark keeps only the top row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*map(column, key_cols)).orderBy(
        *(column(name).desc() for name in order)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def merge_scores(table: KeyedTable, scores_df: DataFrame, is_first_load: bool) -> None:
    """Upsert one of two score loads, each with one row per key. The second takes precedence in any arrival order.

    ``merge_action`` records which loads contain a key: ``kept`` for the first only, ``inserted`` for the second only
    and ``updated`` for both. Only changed rows are written, so a load can be merged again with late-arriving rows.
    """
    default_action = "kept" if is_first_load else "inserted"
    if table.last_version() < 0:
        table.upsert(scores_df.withColumn("merge_action", lit(default_action)))
        return
    value_struct = struct(
        *(column(name) for name in scores_df.columns if name not in table.key)
    )
    existing_df = table.read().select(
        *table.key, value_struct.alias("_stored"), col("merge_action").alias("_action")
    )
    is_in_both = col("_action") != default_action
    merged_df = scores_df.join(existing_df, table.key, "left").withColumns(
        {
            "_merged": when(is_in_both & lit(is_first_load), col("_stored")).otherwise(
                value_struct
            ),
            "merge_action": when(is_in_both, "updated").otherwise(default_action),
        }
    )
    is_unchanged = col("_merged").eqNullSafe(col("_stored")) & col(
        "merge_action"
    ).eqNullSafe(col("_action"))
    table.upsert(
        merged_df.filter(~is_unchanged).select(*table.key, "_merged.*", "merge_action")
    )


def rescore_days(
    table: PartitionedTable,
    df: DataFrame,
    model: Ensemble,
    time_col: str,
    days: Sequence[str],
) -> None:
    """Rescore the given UTC days and overwrite their partitions."""
    counts = _count_rows_by_day(df, time_col)
    _score_days(table, df, model, time_col, {day: counts.get(day, 0) for day in days})


def backfill(
    table: PartitionedTable,
    df: DataFrame,
    model: Ensemble,
    time_col: str,
    days_per_write: int = 50,
) -> None:
    """Score every UTC day whose partition is missing or whose source row count has changed since it was written.

    An interrupted job loses at most ``days_per_write`` days of work.
    """
    stored_counts = table.row_counts()
    source_counts = dict.fromkeys(stored_counts, 0) | _count_rows_by_day(df, time_col)
    pending_days = sorted(source_counts.items() - stored_counts.items())
    for start in range(0, len(pending_days), days_per_write):
        _score_days(
            table,
            df,
            model,
            time_col,
            dict(pending_days[start : start + days_per_write]),
        )
    if table.last_version() < 0:
        _score_days(table, df, model, time_col, {})


def _count_rows_by_day(df: DataFrame, time_col: str) -> dict[str, int]:
    return dict(df.groupBy(format_utc_date(column(time_col))).count().collect())


def _score_days(
    table: PartitionedTable,
    df: DataFrame,
    model: Ensemble,
    time_col: str,
    day_counts: Mapping[str, int],
) -> None:
    timestamp = column(time_col)
    dates = [day for day in day_counts if day != UNDATED]
    time_filter = timestamp.isNull() & lit(UNDATED in day_counts)
    if dates:
        time_filter |= within_days(timestamp, min(dates), max(dates))
    candidates_df = df.filter(time_filter).withColumn(
        table.partition_by, format_utc_date(timestamp)
    )
    selected_df = candidates_df.filter(col(table.partition_by).isin(list(day_counts)))
    table.replace(score(selected_df, model, (*OUTPUTS, "class_index")), day_counts)
