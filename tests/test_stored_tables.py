"""Test stored tables and the batch jobs that write them, including recovery from commit failures and reruns."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, timestamp_micros

from tests.support import add_file, assert_same_table, read_arrow, run_sql
from treewright.operators import releases
from treewright.plans import datasets, scoring, scoring_sql
from treewright.sources.documents import load_stored_model, load_releases
from treewright.sources.stored import AppendTable, KeyedTable, PartitionedTable
from treewright.sources.tables import create_small_dataframe


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_append_is_atomic_and_idempotent(spark, tmp_path, stop_at_commit):
    table = AppendTable(spark, str(tmp_path))
    assert table.append(spark.range(2), version=0)
    with stop_at_commit(1):
        table.append(spark.range(2, 4), version=1)
    assert table.read().count() == 2
    assert table.append(spark.range(2, 4), version=1)
    assert not table.append(spark.range(2, 4), version=1)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], max_deltas=2)
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"a": None}, {}, {"c": 3, "b": 3}, {"": 4}):
        table.upsert(
            create_small_dataframe(spark, updates.items(), "name string, size int")
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert any("snapshot" in path.name for path in tmp_path.iterdir())


def test_merge_resumes_after_failure_and_is_idempotent(
    spark, small_dir, tmp_path, stop_at_commit
):
    with stop_at_commit(2):
        scoring.merge_new_scores(spark, small_dir, str(tmp_path))
    expected = run_sql(scoring_sql.MERGED_SCORES, small_dir)
    for _ in range(2):
        assert_same_table(
            scoring.merge_new_scores(spark, small_dir, str(tmp_path)), expected
        )


def test_resumed_backfill_skips_committed_partitions(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    with stop_at_commit(2):
        scoring.backfill_daily_scores(spark, awkward_dir, str(tmp_path))
    committed_days = PartitionedTable(spark, str(tmp_path), "request_day").finished()
    mtimes_before = {
        day: get_parquet_mtimes(tmp_path / f"request_day={day}")
        for day in committed_days
    }
    summary_df = scoring.backfill_daily_scores(spark, awkward_dir, str(tmp_path))
    assert_same_table(summary_df, run_sql(scoring_sql.DAILY_SCORE_SUMMARY, awkward_dir))
    assert 0 < len(committed_days) < summary_df.count()
    assert mtimes_before == {
        day: get_parquet_mtimes(tmp_path / f"request_day={day}")
        for day in committed_days
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (scoring.merge_new_scores, scoring_sql.MERGED_SCORES),
        (scoring.backfill_daily_scores, scoring_sql.DAILY_SCORE_SUMMARY),
    ],
    ids=["merge", "backfill"],
)
def test_rerun_with_late_arriving_rows_matches_full_run(
    spark, small_dir, tmp_path, job, statement
):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "store"
    requests = read_arrow(small_dir, "score_requests")
    # Reduce purchase_id cardinality so that many keys appear in both loads.
    requests = requests.set_column(
        1, "purchase_id", pa.array(np.arange(len(requests)) % 251)
    )
    add_file(input_dir, "model_documents", read_arrow(small_dir, "model_documents"))
    add_file(input_dir, "score_requests", requests[60:])
    job(spark, str(input_dir), str(output_dir))
    mtimes_before = get_parquet_mtimes(output_dir)
    add_file(input_dir, "score_requests", requests[:60])
    assert_same_table(
        job(spark, str(input_dir), str(output_dir)), run_sql(statement, input_dir)
    )
    late_days = {
        f"{ts:%Y-%m-%d}" if ts else "undated"
        for ts in requests[:60]["requested_at"].to_pylist()
    }
    rewritten = {
        path.parents[1].name
        for path in get_parquet_mtimes(output_dir).keys() - mtimes_before
    }
    assert mtimes_before.items() <= get_parquet_mtimes(output_dir).items()
    assert rewritten <= {"store", *(f"request_day={day}" for day in late_days)}


def test_rescoring_one_day_leaves_other_partitions_unchanged(
    spark, small_dir, tmp_path
):
    df = datasets.requests(spark, small_dir).filter(
        "requested_at < timestamp '2025-01-05 00:00:00Z'"
    )
    table = PartitionedTable(spark, str(tmp_path), "day")
    releases.backfill(
        table,
        df,
        load_stored_model(spark, small_dir, datasets.CURRENT_MODEL),
        "requested_at",
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    coded_model = load_stored_model(spark, small_dir, datasets.CODED_MODEL)
    releases.rescore_days(table, df, coded_model, "requested_at", ["2025-01-02"])
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert table.read().count() == df.count()
    assert table.read().filter("prediction > 1").select("day").distinct().collect() == [
        ("2025-01-02",)
    ]


def test_release_start_is_inclusive_and_ties_break_by_name_descending(spark, small_dir):
    stored_releases = load_releases(
        spark, small_dir, [datasets.CURRENT_MODEL, datasets.PREVIOUS_MODEL]
    )
    versions = [release._replace(published_micros=10) for release in stored_releases]
    df = (
        datasets.requests(spark, small_dir)
        .limit(1)
        .withColumn("micros", explode(lit([None, 9, 10])))
    )
    scored_df = releases.score_point_in_time(
        df.withColumn("at", timestamp_micros("micros")), versions, "at"
    )
    assert dict(scored_df.select("micros", "model_name").collect()) == {
        None: None,
        9: None,
        10: datasets.CURRENT_MODEL,
    }
