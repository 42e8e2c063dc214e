"""Synthetic purchases and labels for running the training jobs before real data is available."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from treewright.functions import draws
from treewright.functions.draws import DEFAULT_SEED
from treewright.functions.values import column, nan_to_null
from treewright.operators.sampling import mask_column

# Category values used in synthetic purchases.
MERCHANTS = ("m1", "m2", "m3", "m4")
CHANNELS = ("web", "till", "app")


class LabelRule(NamedTuple):
    """Labels a purchase 1 if the sum of its weighted amount, bonuses and Gaussian noise exceeds a threshold."""

    favoured_merchants: Sequence[str] = MERCHANTS[2:]
    online_channel: str = "web"
    amount_weight: float = 0.02
    online_bonus: float = 1.2
    offline_bonus: float = 0.2
    merchant_bonus: float = 0.5
    noise_deviation: float = 0.5
    threshold: float = 2.6


def generate_purchases(
    keys_df: DataFrame, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one purchase per row of ``keys_df`` (e.g. ``spark.range(n)``), determined only by key and seed."""
    key = column(key_col)
    return keys_df.select(
        key,
        draws.choice(key, "merchant", MERCHANTS, seed).alias("merchant"),
        draws.choice(key, "channel", CHANNELS, seed).alias("channel"),
        greatest(draws.normal(key, "amount", 80.0, 50.0, seed), lit(0.0)).alias(
            "amount"
        ),
        (18.0 + (80.0 - 18.0) * draws.uniform(key, "age", seed)).alias("age"),
        (365.0 * draws.uniform(key, "days", seed)).alias("days"),
    )


def label_by_rule(
    df: DataFrame, key_col: str, rule: LabelRule = LabelRule(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``base_score``, ``noise`` and ``label`` columns. Score and label are null where the amount is missing."""
    base_score = (
        rule.amount_weight * nan_to_null(col("amount"))
        + when(col("channel") == rule.online_channel, rule.online_bonus).otherwise(
            rule.offline_bonus
        )
        + when(
            col("merchant").isin(*rule.favoured_merchants), rule.merchant_bonus
        ).otherwise(0.0)
    )
    noise = draws.normal(column(key_col), "label", 0.0, rule.noise_deviation, seed)
    scored_df = df.withColumns({"base_score": base_score, "noise": noise})
    return scored_df.withColumn(
        "label", (col("base_score") + col("noise") > rule.threshold).cast("int")
    )


def generate_training_table(
    keys_df: DataFrame, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic purchases labelled by the default rule, with about 2% of ages set to null."""
    labelled_df = label_by_rule(
        generate_purchases(keys_df, key_col, seed), key_col, seed=seed
    )
    masked_df = mask_column(labelled_df, "age", key_col, seed=seed).withColumn(
        "age", col("age_masked")
    )
    return masked_df.select(
        column(key_col), "label", "merchant", "channel", "amount", "age", "days"
    )
