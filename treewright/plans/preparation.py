"""Data preparation jobs: raw export and message ingestion, label cleaning, splitting and synthetic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treewright.operators.encoding import fit_encoding
from treewright.operators.labels import count_labels, keep_binary_labels
from treewright.operators.sampling import (
    mask_column,
    train_rows,
    with_fold,
    with_subset,
)
from treewright.operators.synthetic import LabelRule, generate_purchases, label_by_rule
from treewright.operators.vectors import with_ml_vector
from treewright.plans import datasets
from treewright.plans.datasets import CURRENT_MODEL, N_FOLDS, PURCHASE_FEATURES
from treewright.sources import csv_lines
from treewright.sources.documents import load_stored_model
from treewright.sources.messages import parse_messages, infer_schema
from treewright.sources.tables import read_table, write_table, write_with_quarantine
from treewright.training.workflows import log_class_counts
from treewright.workspace import make_unique_path

EXPORT_SCHEMA = "label double, merchant string, channel string, amount double, age double, days double"
FAVOURED_MERCHANTS = ("Quivantu Books", "Plimith Outlet")


def load_labelled_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV export lines into typed columns and return every record with its status and values.

    In a single pass, valid records are written to ``part=accepted`` and invalid records, with their raw text, to
    ``part=quarantine``.
    """
    parsed_df = csv_lines.parse_lines(
        read_table(spark, data_dir, "transaction_lines"), EXPORT_SCHEMA
    )
    output_path = output_dir or make_unique_path(spark, "exports")
    return write_with_quarantine(
        parsed_df, col("status") != csv_lines.OK, "line_text", output_path
    )


def prepare_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test sets from CSV exports, fitting preprocessing on the training rows only.

    ``sets/subset=train`` and ``sets/subset=test`` hold the label and a Spark ML ``features`` vector, and
    ``encoding`` holds the vocabularies and means. Returns each stored row's category indexes and imputed values.
    """
    spec = PURCHASE_FEATURES
    output_path = output_dir or make_unique_path(spark, "training-sets")
    valid_df = load_labelled_files(spark, data_dir, f"{output_path}/lines").filter(
        col("status") == csv_lines.OK
    )
    split_df = with_subset(keep_binary_labels(valid_df), "line_id")
    log_class_counts(split_df, spec.label)
    encoding = fit_encoding(train_rows(split_df), spec)
    encoding.save(f"{output_path}/encoding")
    columns = ["line_id", "label", "subset", *map(spec.encoded_name, spec.fields)]
    assembled_df = with_ml_vector(encoding.transform(split_df), encoding).select(
        *columns, "features"
    )
    return write_table(assembled_df, f"{output_path}/sets", "subset").select(*columns)


def bind_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct JSON message into a status and the current model's input fields."""
    inputs = load_stored_model(spark, data_dir, CURRENT_MODEL).inputs
    parsed_df = parse_messages(datasets.distinct_messages(spark, data_dir), inputs)
    return parsed_df.select("message_id", "status", *(field.name for field in inputs))


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each top-level key in the distinct JSON messages, with presence and null counts."""
    return infer_schema(datasets.distinct_messages(spark, data_dir))


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic purchase for each distinct transaction ID."""
    return generate_purchases(
        read_table(spark, data_dir, "transactions").select("txn_id").distinct(),
        "txn_id",
    )


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request using a noisy rule based on its amount, channel and merchant."""
    labelled_df = label_by_rule(
        datasets.requests(spark, data_dir), "request_id", LabelRule(FAVOURED_MERCHANTS)
    )
    return labelled_df.select("request_id", "base_score", "noise", "label")


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the age in a deterministic 2% sample of transactions to exercise missing-value handling."""
    masked_df = mask_column(
        read_table(spark, data_dir, "transactions"), "age", "txn_id"
    )
    return masked_df.select("txn_id", "age", "masked", "age_masked")


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a valid binary label, cast to the integer 0 or 1."""
    return datasets.labelled_purchases(spark, data_dir)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned transactions in each class."""
    return count_labels(datasets.labelled_purchases(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned transactions into about 80% ``train`` and 20% ``test``, based only on transaction ID."""
    return with_subset(datasets.labelled_purchases(spark, data_dir), "txn_id").select(
        "txn_id", "label", "subset"
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned transaction to one of three cross-validation folds, based only on its ID."""
    folds_df = with_fold(
        datasets.labelled_purchases(spark, data_dir), "txn_id", N_FOLDS
    )
    return folds_df.select("txn_id", "label", "fold")
