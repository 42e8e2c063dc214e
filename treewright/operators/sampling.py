"""Deterministic random splits of a DataFrame. Rows with the same key are always assigned to the same split.

If no key column is given, all columns are used as the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from treewright.functions import draws
from treewright.functions.draws import DEFAULT_SEED
from treewright.functions.values import column

TRAIN = "train"
TEST = "test"


def _sampling_key(df: DataFrame, key_col: str | None) -> Column:
    return struct(*map(column, df.columns)) if key_col is None else column(key_col)


def with_subset(
    df: DataFrame,
    key_col: str | None = None,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column: ``train`` with probability ``train_share``, otherwise ``test``. Not stratified."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    is_train = draws.uniform(_sampling_key(df, key_col), "subset", seed) < train_share
    return df.withColumn("subset", when(is_train, TRAIN).otherwise(TEST))


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``with_subset`` assigned to the training set."""
    return df.filter(col("subset") == TRAIN)


def heldout_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``with_subset`` assigned to the test set."""
    return df.filter(col("subset") == TEST)


def with_fold(
    df: DataFrame,
    key_col: str | None = None,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column, drawn uniformly from 0 to ``n_folds - 1`` and independently of ``subset``."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    return df.withColumn(
        "fold", draws.uniform_int(_sampling_key(df, key_col), "fold", n_folds, seed)
    )


def mask_column(
    df: DataFrame,
    col_name: str,
    key_col: str | None = None,
    rate: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``masked`` flag, true with probability ``rate``, and a ``<col_name>_masked`` copy, null where flagged."""
    is_masked = (
        draws.uniform(_sampling_key(df, key_col), f"mask:{col_name}", seed) < rate
    )
    return df.withColumns(
        {"masked": is_masked, f"{col_name}_masked": when(~is_masked, column(col_name))}
    )
