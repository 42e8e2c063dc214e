"""Structured Streaming jobs for scoring and feature statistics over file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from treewright.functions.times import format_utc_date, utc_hour
from treewright.operators.labels import keep_binary_labels
from treewright.operators.message_scoring import is_quarantined, score_messages
from treewright.operators.monitoring import summarise_scores
from treewright.operators.scoring import OUTPUTS, score
from treewright.operators.vocabulary import column_statistics, describe_statistics
from treewright.plans import datasets
from treewright.plans.datasets import CURRENT_MODEL, PURCHASE_FEATURES, SAMPLE_FEATURES
from treewright.sources.documents import load_stored_model
from treewright.sources.stored import AppendTable
from treewright.sources.tables import stream_table
from treewright.streaming.sinks import append_stream, store_batches, upsert_stream
from treewright.streaming.state import deduplicate_stream, state_on_disk
from treewright.training.boosting import train
from treewright.training.fitted import BoostedModel
from treewright.training.learners import Learner, NewtonBoosting
from treewright.workspace import make_unique_path


def _scored_request_stream(
    spark: SparkSession, data_dir: str, *outputs: str
) -> DataFrame:
    """Score the request stream with the current model, validating its inputs before the stream starts."""
    model = load_stored_model(spark, data_dir, CURRENT_MODEL)
    return score(stream_table(spark, data_dir, "score_requests"), model, outputs)


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests, append each to the output table exactly once, and return that table."""
    scored_df = _scored_request_stream(spark, data_dir, *OUTPUTS).select(
        "request_id", "requested_at", *OUTPUTS
    )
    return append_stream(
        scored_df, output_dir or make_unique_path(spark, "request-scores")
    )


def stream_hourly_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert predicted class counts and the mean probability by UTC request hour."""
    scored_df = _scored_request_stream(spark, data_dir, "class_index", "probability_1")
    timestamped_df = scored_df.filter(col("requested_at").isNotNull())
    hourly_df = summarise_scores(
        timestamped_df, utc_hour(col("requested_at")).alias("hour_start")
    )
    return upsert_stream(
        hourly_df,
        output_dir or make_unique_path(spark, "hourly-predictions"),
        ["hour_start"],
    )


def stream_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest scored request and the request count for each purchase, regardless of arrival order.

    Using a ``max`` aggregate lets Spark partially aggregate a skewed purchase ID before the shuffle.
    """
    scored_df = _scored_request_stream(spark, data_dir, "prediction", "probability_1")
    latest_request = F.max(
        struct("requested_at", "request_id", "prediction", "probability_1")
    )
    latest_df = (
        scored_df.filter(col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(latest_request.alias("newest"), count("*").alias("n_requests"))
        .select("purchase_id", "newest.*", "n_requests")
        .select(
            "purchase_id",
            "request_id",
            "requested_at",
            "prediction",
            "probability_1",
            "n_requests",
        )
    )
    with state_on_disk(spark):
        return upsert_stream(
            latest_df,
            output_dir or make_unique_path(spark, "latest-scores"),
            ["purchase_id"],
        )


def stream_score_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, parse and score queued JSON messages, and return counts by UTC day and status.

    Each micro-batch appends to three tables: ``scored``, ``quarantine`` for payloads that could not be mapped
    to the model inputs, and ``daily`` for per-batch counts, so the summary never rescans the messages.
    """
    base_dir = output_dir or make_unique_path(spark, "message-scores")
    scored, quarantine, daily = (
        AppendTable(spark, f"{base_dir}/{name}")
        for name in ("scored", "quarantine", "daily")
    )

    def write_batch(batch_df: DataFrame, version: int) -> bool:
        counts_df = batch_df.groupBy(
            format_utc_date(col("sent_at")).alias("sent_day"), "status"
        ).agg(
            count("*").alias("n_messages"),
            count_if(col("class_index") == 1).alias("n_positive"),
            F.sum("probability_1").alias("total_probability"),
        )
        rejected_df = batch_df.filter(is_quarantined()).select(
            "message_id", "sent_at", "payload", "status"
        )
        batch_df.persist()
        try:
            scored.append(batch_df.filter(~is_quarantined()).drop("payload"), version)
            quarantine.append(rejected_df, version)
            return daily.append(counts_df, version)
        finally:
            batch_df.unpersist()

    messages_df = deduplicate_stream(
        stream_table(spark, data_dir, "request_messages"), "message_id"
    )
    results_df = score_messages(
        messages_df, load_stored_model(spark, data_dir, CURRENT_MODEL)
    )
    with state_on_disk(spark):
        store_batches(results_df, base_dir, "append", write_batch)
    by_day = daily.read().groupBy("sent_day", "status")
    return by_day.agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_positive").alias("n_positive"),
        (F.sum("total_probability") / F.sum("n_messages")).alias("mean_probability"),
    )


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update class counts, category vocabularies and imputation means from labelled transactions.

    Labels and categories get ``n_rows`` and ``category_index``. Each numeric feature gets one row, with an empty
    ``category``, its non-missing count in ``n_rows`` and its ``mean_value``.
    """
    spec = PURCHASE_FEATURES
    labelled_df = keep_binary_labels(stream_table(spark, data_dir, "transactions"))
    updates = column_statistics(
        labelled_df, [spec.label, *spec.categorical], spec.numeric
    )
    with state_on_disk(spark):
        stats = upsert_stream(
            updates,
            output_dir or make_unique_path(spark, "statistics"),
            ["field_name", "category"],
        )
    return describe_statistics(stats, spec.numeric)


def stream_predict_probes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = NewtonBoosting(),
) -> DataFrame:
    """Train once on the labelled samples, save the model, and append a prediction for each incoming probe.

    On restart, the saved model is loaded instead of retrained.
    """
    base_dir = output_dir or make_unique_path(spark, "probe-predictions")
    if not BoostedModel.is_saved(spark, f"{base_dir}/model"):
        train(
            datasets.labelled_samples(spark, data_dir), SAMPLE_FEATURES, learner
        ).save(f"{base_dir}/model")
    model = BoostedModel.load(spark, f"{base_dir}/model")
    scored_df = model.transform(stream_table(spark, data_dir, "probe_samples"))
    return append_stream(
        scored_df.select("probe_id", "f1_imp", "f3_imp", "probability_1", "prediction"),
        base_dir,
    )
