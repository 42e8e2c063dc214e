"""Jobs that monitor the current model on live requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treewright.functions.times import utc_date
from treewright.operators import monitoring
from treewright.plans import datasets
from treewright.plans.datasets import CURRENT_MODEL, NEXT_MODEL
from treewright.sources.documents import load_stored_model, load_releases


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request merchants and channels unknown to the model, with counts and first/last seen timestamps."""
    model = load_stored_model(spark, data_dir, CURRENT_MODEL)
    return monitoring.find_unseen_categories(
        datasets.requests(spark, data_dir), model, "requested_at"
    )


def daily_input_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid counts per input and UTC day, with observed means and the model's stored means."""
    requests_df = datasets.requests(spark, data_dir).filter(
        col("requested_at").isNotNull()
    )
    dated_df = requests_df.withColumn("request_date", utc_date(col("requested_at")))
    return monitoring.input_health(
        dated_df, load_stored_model(spark, data_dir, CURRENT_MODEL), "request_date"
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prediction agreement between the current and next models before a release."""
    champion, challenger = load_releases(spark, data_dir, [CURRENT_MODEL, NEXT_MODEL])
    return monitoring.compare_predictions(
        datasets.requests(spark, data_dir), champion.model, challenger.model
    )


def top_requests_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ten highest-scoring requests for review."""
    scored_df = datasets.scored_requests(
        spark, data_dir, CURRENT_MODEL, ["margin", "probability_1"]
    )
    valid_df = scored_df.filter(col("merchant").isNotNull() & col("margin").isNotNull())
    top_df = monitoring.top_n_per_group(valid_df, "merchant", "margin", "request_id")
    return top_df.select("merchant", "rank_no", "request_id", "probability_1")


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and upper score percentiles per channel, to estimate the share a threshold would flag."""
    scored_df = datasets.scored_requests(
        spark, data_dir, CURRENT_MODEL, ["probability_1"]
    )
    valid_df = scored_df.filter(
        col("channel").isNotNull() & col("probability_1").isNotNull()
    )
    return monitoring.group_percentiles(
        valid_df, "channel", "probability_1", (50, 90, 95, 99)
    )
