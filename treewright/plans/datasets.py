"""Feature specs, model names and dataset loaders shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treewright.operators.encoding import FeatureSpec
from treewright.operators.labels import keep_binary_labels
from treewright.operators.scoring import score
from treewright.sources.documents import load_stored_model
from treewright.sources.tables import load_table, read_table, table_path

PURCHASE_FEATURES = FeatureSpec(
    fields=("merchant", "channel", "amount", "age", "days"),
    categorical=("merchant", "channel"),
)
SAMPLE_FEATURES = FeatureSpec(
    fields=("f1", "f2", "f3"), categorical=("f2",), unknown_slot=False
)
N_FOLDS = 3

# Model names in the model_documents table.
PREVIOUS_MODEL = "txn_gbt_v1"
CURRENT_MODEL = "txn_gbt_v2"
NEXT_MODEL = "txn_gbt_v3"
CODED_MODEL = "txn_gbt_coded"
FIRST_SAMPLE_MODEL = "sample_newton_v1"
SAMPLE_MODEL = "sample_newton_v2"
PURCHASE_MODELS = (PREVIOUS_MODEL, CURRENT_MODEL, NEXT_MODEL)


def labelled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions whose label truncates to 0 or 1. Duplicates are kept."""
    return keep_binary_labels(read_table(spark, data_dir, "transactions"))


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the measurements labelled 0 or 1. Duplicates are kept."""
    return keep_binary_labels(read_table(spark, data_dir, "labelled_samples"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase scoring requests as stored. Each model validates its own required columns."""
    return load_table(spark, table_path(data_dir, "score_requests"))


def scored_requests(
    spark: SparkSession, data_dir: str, model_name: str, outputs: Sequence[str]
) -> DataFrame:
    """Score the requests with a stored model, adding the columns named in ``outputs``."""
    return score(
        requests(spark, data_dir),
        load_stored_model(spark, data_dir, model_name),
        outputs,
    )


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled measurements as stored. Each model validates its own required columns."""
    return load_table(spark, table_path(data_dir, "probe_samples"))


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON requests, deduplicated by ``message_id`` to drop redeliveries."""
    return read_table(spark, data_dir, "request_messages").dropDuplicates(
        ["message_id"]
    )
