"""Test that streaming jobs match their batch results regardless of arrival order, batch boundaries and restarts."""

import numpy as np
import pytest

from tests.support import add_file, assert_same_table, read_arrow, run_sql
from treewright import BoostedModel, NewtonBoosting
from treewright.plans import datasets
from treewright.sources.stored import AppendTable
from treewright.streaming import jobs, jobs_sql


def split_into_batches(data_dir, table_name):
    table = read_arrow(data_dir, table_name)
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(5).permutation(len(table)), 3
        )
    ]


@pytest.fixture
def inbox(small_dir, tmp_path):
    add_file(
        tmp_path / "inbox", "model_documents", read_arrow(small_dir, "model_documents")
    )
    return str(tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job", "name", "statement", "commits_per_batch"),
    [
        (
            jobs.stream_hourly_predictions,
            "score_requests",
            jobs_sql.HOURLY_PREDICTIONS,
            1,
        ),
        (jobs.stream_latest_scores, "score_requests", jobs_sql.LATEST_SCORES, 1),
        (
            jobs.stream_feature_statistics,
            "transactions",
            jobs_sql.FEATURE_STATISTICS,
            1,
        ),
        (
            jobs.stream_score_messages,
            "request_messages",
            jobs_sql.DAILY_MESSAGE_COUNTS,
            3,
        ),
    ],
    ids=["hourly", "latest", "statistics", "messages"],
)
def test_stateful_streams_process_exactly_once_across_restarts(
    spark,
    awkward_dir,
    inbox,
    tmp_path,
    stop_at_commit,
    job,
    name,
    statement,
    commits_per_batch,
):
    output_dir, (first_batch, second_batch, third_batch) = str(
        tmp_path / "out"
    ), split_into_batches(awkward_dir, name)
    add_file(inbox, name, first_batch)
    with stop_at_commit(2 * commits_per_batch):
        job(spark, inbox, output_dir)
    add_file(inbox, name, second_batch)
    with stop_at_commit(1 + commits_per_batch, after=True):
        job(spark, inbox, output_dir)
    add_file(inbox, name, third_batch)
    assert_same_table(job(spark, inbox, output_dir), run_sql(statement, awkward_dir))


def test_requests_are_appended_exactly_once_across_runs(
    spark, awkward_dir, inbox, tmp_path
):
    for batch in split_into_batches(awkward_dir, "score_requests"):
        add_file(inbox, "score_requests", batch)
        jobs.stream_score_requests(spark, inbox, f"{tmp_path}/out")
    result_df = jobs.stream_score_requests(spark, inbox, f"{tmp_path}/out")
    assert_same_table(result_df, run_sql(jobs_sql.TIMED_REQUEST_SCORES, awkward_dir))


def test_redelivered_messages_are_deduplicated_in_scored_and_quarantine_tables(
    spark, small_dir, inbox, tmp_path
):
    messages = read_arrow(small_dir, "request_messages")
    for _ in range(2):
        add_file(inbox, "request_messages", messages)
        jobs.stream_score_messages(spark, inbox, f"{tmp_path}/out")
    scored = AppendTable(spark, f"{tmp_path}/out/scored").read().toPandas()
    quarantine = AppendTable(spark, f"{tmp_path}/out/quarantine").read().toPandas()
    assert sorted([*scored.message_id, *quarantine.message_id]) == sorted(
        set(messages["message_id"].to_pylist())
    )
    assert (
        set(quarantine.status) <= {"malformed", "bad_value"}
        and quarantine.payload.notna().any()
    )


def test_missing_input_column_raises_before_stream_starts(
    spark, small_dir, inbox, tmp_path
):
    add_file(
        inbox,
        "score_requests",
        read_arrow(small_dir, "score_requests").drop_columns("age"),
    )
    with pytest.raises(ValueError, match="lacks: age"):
        jobs.stream_score_requests(spark, inbox, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [jobs.stream_score_requests, jobs.stream_latest_scores])
def test_empty_source_returns_empty_table(spark, inbox, tmp_path, job):
    (tmp_path / "inbox" / "score_requests.parquet").mkdir()
    assert job(spark, inbox).collect() == []


def test_restarted_prediction_stream_reuses_saved_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    add_file(input_dir, "labelled_samples", read_arrow(awkward_dir, "labelled_samples"))
    for batch in split_into_batches(awkward_dir, "probe_samples"):
        add_file(input_dir, "probe_samples", batch)
        streamed_df = jobs.stream_predict_probes(
            spark, input_dir, output_dir, NewtonBoosting(n_trees=4)
        )
        monkeypatch.setattr(jobs, "train", None)
    expected_df = BoostedModel.load(spark, f"{output_dir}/model").transform(
        datasets.probes(spark, awkward_dir)
    )
    assert_same_table(streamed_df, expected_df.select(streamed_df.columns).toArrow())
