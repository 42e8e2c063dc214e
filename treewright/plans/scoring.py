"""Jobs that score unlabelled data with published PMML models and explain the predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, try_element_at, when

from treewright.operators import explain, releases
from treewright.operators.contributions import with_contributions
from treewright.operators.message_scoring import is_quarantined, score_messages
from treewright.operators.monitoring import summarise_scores
from treewright.operators.parity import with_pmml_outputs
from treewright.operators.scoring import OUTPUTS, score
from treewright.operators.treatment import preprocess_inputs
from treewright.plans import datasets
from treewright.plans.datasets import (
    CODED_MODEL,
    CURRENT_MODEL,
    FIRST_SAMPLE_MODEL,
    NEXT_MODEL,
    PREVIOUS_MODEL,
    PURCHASE_FEATURES,
    PURCHASE_MODELS,
    SAMPLE_FEATURES,
    SAMPLE_MODEL,
)
from treewright.sources.documents import (
    Release,
    validate_pmml_documents,
    read_document,
    load_stored_model,
    load_releases,
)
from treewright.sources.stored import KeyedTable, PartitionedTable
from treewright.sources.tables import read_table, write_with_quarantine
from treewright.workspace import make_unique_path, repartition_small_scan


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored PMML document and report required inputs missing from the request table."""
    documents_df = read_table(spark, data_dir, "model_documents").select(
        "model_name", "pmml"
    )
    return validate_pmml_documents(
        repartition_small_scan(documents_df), datasets.requests(spark, data_dir).columns
    )


def score_requests_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its prediction and class probabilities from the current model."""
    scored_df = datasets.scored_requests(spark, data_dir, CURRENT_MODEL, OUTPUTS)
    return scored_df.select("request_id", *PURCHASE_FEATURES.fields, *OUTPUTS)


def score_probes_newton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unlabelled sample with an ensemble of float32 binary trees."""
    scored_df = score(
        datasets.probes(spark, data_dir),
        load_stored_model(spark, data_dir, SAMPLE_MODEL),
    )
    return scored_df.select("probe_id", *SAMPLE_FEATURES.fields, *OUTPUTS)


def score_probes_from_document(
    spark: SparkSession, data_dir: str, document: str
) -> DataFrame:
    """Score each unlabelled sample using only the PMML file at ``document``."""
    return with_pmml_outputs(
        datasets.probes(spark, data_dir), read_document(spark, document)
    )


def score_large_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's margin, probability and prediction from the largest model (100 trees of depth 8)."""
    outputs = ("margin", "probability_1", "prediction")
    return datasets.scored_requests(spark, data_dir, NEXT_MODEL, outputs).select(
        "request_id", *outputs
    )


def score_with_class_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's probabilities, predicted class and the business code the model maps that class to."""
    outputs = ("probability_0", "probability_1", "class_index", "prediction")
    return datasets.scored_requests(spark, data_dir, CODED_MODEL, outputs).select(
        "request_id", *outputs
    )


def score_raw_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each distinct JSON message and return its status and outputs.

    Results are written to ``part=accepted``. Messages that cannot be parsed into the model's inputs are written,
    with their payload, to ``part=quarantine``.
    """
    model = load_stored_model(spark, data_dir, CURRENT_MODEL)
    scored_df = score_messages(read_table(spark, data_dir, "request_messages"), model)
    # Deduplicate redelivered messages after parsing, so only quarantined rows carry a payload through the shuffle.
    deduped_df = scored_df.withColumn(
        "payload", when(is_quarantined(), col("payload"))
    ).dropDuplicates(["message_id"])
    stored_df = write_with_quarantine(
        deduped_df,
        is_quarantined(),
        "payload",
        output_dir or make_unique_path(spark, "messages"),
    )
    return stored_df.select("message_id", "status", "prediction", "probability_1")


def score_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run point-in-time scoring, using the model version that was active when each request was made."""
    versions = load_releases(spark, data_dir, PURCHASE_MODELS)
    scored_df = releases.score_point_in_time(
        datasets.requests(spark, data_dir), versions, "requested_at"
    )
    return scored_df.select("request_id", "model_name", "prediction", "probability_1")


def merge_new_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest score per purchase across a model release and return the stored table.

    Requests before the release are scored with the previous model for the initial load. Later ones are scored
    with the current model and upserted. Rerunning with the same ``output_dir`` completes an interrupted merge
    and picks up late-arriving rows.
    """
    previous, current = load_releases(spark, data_dir, [PREVIOUS_MODEL, CURRENT_MODEL])
    table = KeyedTable(
        spark, output_dir or make_unique_path(spark, "purchase-scores"), ["purchase_id"]
    )
    requests_df = datasets.requests(spark, data_dir).filter(
        col("purchase_id").isNotNull()
    )
    is_before_release = col("requested_at") < releases.published_at(current)

    def score_and_upsert(df: DataFrame, release: Release) -> None:
        latest_df = releases.latest_per_key(
            df, table.key, ["requested_at", "request_id"]
        )
        scored_df = releases.score_with_release(latest_df, release)
        columns = (
            "purchase_id",
            "request_id",
            "model_name",
            "prediction",
            "probability_1",
        )
        releases.merge_scores(
            table, scored_df.select(*columns), is_first_load=release is previous
        )

    score_and_upsert(requests_df.filter(is_before_release), previous)
    score_and_upsert(requests_df.filter(~is_before_release), current)
    return table.read()


def backfill_daily_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill request scores into a table partitioned by UTC day and return its daily summary.

    Rerunning with the same ``output_dir`` scores only incomplete partitions and those with late-arriving rows.
    """
    table = PartitionedTable(
        spark, output_dir or make_unique_path(spark, "daily-scores"), "request_day"
    )
    model = load_stored_model(spark, data_dir, CURRENT_MODEL)
    releases.backfill(table, datasets.requests(spark, data_dir), model, "requested_at")
    summary_df = summarise_scores(table.read(), col("request_day"))
    return summary_df.select(
        "request_day", "n_rows", "n_unscored", "n_positive", "mean_probability"
    )


def treated_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's inputs after the current model's missing and invalid value replacement."""
    preprocessed_df = preprocess_inputs(
        datasets.requests(spark, data_dir),
        load_stored_model(spark, data_dir, CURRENT_MODEL),
    )
    return preprocessed_df.select("request_id", *PURCHASE_FEATURES.fields)


def rule_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's score from every rule tree in the previous model, and their weighted sum."""
    model = load_stored_model(spark, data_dir, PREVIOUS_MODEL)
    tree_scores_df = explain.with_tree_scores(datasets.requests(spark, data_dir), model)
    return tree_scores_df.select("request_id", "tree_scores", "margin")


def binary_tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's leaf ID per binary tree, number of default branches taken and float32 margin."""
    leaves_df = explain.with_leaves(
        datasets.probes(spark, data_dir),
        load_stored_model(spark, data_dir, SAMPLE_MODEL),
    )
    return leaves_df.select("probe_id", "leaf_ids", "n_defaults", "margin")


def float_narrowing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that reach different leaves when a consumer evaluates splits in double instead of float32."""
    probes_df = datasets.probes(spark, data_dir)
    diff_dfs = (
        explain.find_float32_differences(probes_df, release.model).withColumn(
            "model_name", lit(release.name)
        )
        for release in load_releases(
            spark, data_dir, [FIRST_SAMPLE_MODEL, SAMPLE_MODEL]
        )
    )
    columns = (
        "model_name",
        "probe_id",
        "n_trees_differing",
        "prediction_float",
        "prediction_double",
    )
    return reduce(DataFrame.union, diff_dfs).select(*columns)


def field_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's contribution to each sample's log-odds, using the labelled samples as background data."""
    model = load_stored_model(spark, data_dir, SAMPLE_MODEL)
    background_df = read_table(spark, data_dir, "labelled_samples")
    explained_df = with_contributions(
        repartition_small_scan(datasets.probes(spark, data_dir)), model, background_df
    )
    field_name = col("field_name")
    contribution = coalesce(
        try_element_at("contributions", field_name), lit(0.0)
    ).alias("contribution")
    exploded_df = explained_df.withColumn(
        "field_name", explode(lit(list(SAMPLE_FEATURES.fields)))
    )
    return exploded_df.select("probe_id", field_name, contribution, "base_value")


def node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that visit and terminate at each node of the current model; unvisited nodes report zero."""
    model = load_stored_model(spark, data_dir, CURRENT_MODEL)
    return explain.count_node_visits(datasets.requests(spark, data_dir), model)
