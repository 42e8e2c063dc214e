"""Feature engineering jobs that fit preprocessing on labelled data and apply it to new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from treewright.functions.values import nan_to_null
from treewright.operators import vectors
from treewright.operators.encoding import (
    Encoding,
    encode_out_of_fold,
    fit_encoding,
    fit_fold_encodings,
)
from treewright.operators.quantiles import approximate_quantile_splits
from treewright.operators.sampling import with_fold
from treewright.plans import datasets
from treewright.plans.datasets import N_FOLDS, PURCHASE_FEATURES, SAMPLE_FEATURES
from treewright.workspace import make_unique_path


def _fit_on_purchases(spark: SparkSession, data_dir: str, *fields: str) -> Encoding:
    return fit_encoding(
        datasets.labelled_purchases(spark, data_dir), PURCHASE_FEATURES.only(*fields)
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency-ordered index of each merchant and channel in the cleaned transactions."""
    return _fit_on_purchases(spark, data_dir, *PURCHASE_FEATURES.categorical).entries()


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request's merchant and channel to fitted indexes. Null and unseen values share one extra index."""
    encoding = _fit_on_purchases(spark, data_dir, *PURCHASE_FEATURES.categorical)
    indexed_df = encoding.transform(datasets.requests(spark, data_dir))
    return indexed_df.select(
        "request_id", "merchant", "channel", "merchant_index", "channel_index"
    )


def one_hot_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's channel, both with and without a slot for unknown values."""
    encoding = _fit_on_purchases(spark, data_dir, "channel")
    index = col("channel_index")
    size = encoding.sizes["channel"]
    return encoding.transform(datasets.requests(spark, data_dir)).select(
        "request_id",
        vectors.one_hot(index, size, unknown_slot=True).alias("channel_keep"),
        vectors.one_hot(index, size, unknown_slot=False).alias("channel_drop"),
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null and NaN values in each request's numeric features with the training mean."""
    encoding = _fit_on_purchases(spark, data_dir, *PURCHASE_FEATURES.numeric)
    imputed_df = encoding.transform(datasets.requests(spark, data_dir))
    return imputed_df.select("request_id", "amount_imp", "age_imp", "days_imp")


def assemble_numbers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Assemble each request's raw numeric features into an array. Missing values become NaN, or fail if ``strict``."""
    features = vectors.assemble_features(PURCHASE_FEATURES.numeric, strict)
    assembled_df = datasets.requests(spark, data_dir).select(
        "request_id", features.alias("features")
    )
    return assembled_df.withColumn(
        "is_complete", ~array_contains("features", float("nan"))
    )


def feature_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the purchase preprocessing, save it for ``Encoding.load``, and describe each feature vector slot."""
    encoding = _fit_on_purchases(spark, data_dir, *PURCHASE_FEATURES.fields)
    encoding.save(output_dir or make_unique_path(spark, "encoding"))
    return vectors.describe_slots(encoding)


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse feature vector per request: one-hot merchant and channel, then imputed numeric features."""
    encoding = _fit_on_purchases(spark, data_dir, *PURCHASE_FEATURES.fields)
    sparse = vectors.sparse_features(encoding)
    return (
        encoding.transform(datasets.requests(spark, data_dir))
        .withColumns(sparse)
        .select("request_id", *sparse)
    )


def probe_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense feature vector per unlabelled sample, encoding unknown categories as all zeros."""
    encoding = fit_encoding(datasets.labelled_samples(spark, data_dir), SAMPLE_FEATURES)
    encoded_df = encoding.transform(datasets.probes(spark, data_dir))
    return encoded_df.select(
        "probe_id", vectors.dense_features(encoding).alias("features")
    )


def fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned transaction using only out-of-fold vocabularies and means."""
    spec = PURCHASE_FEATURES
    folds_df = with_fold(
        datasets.labelled_purchases(spark, data_dir), "txn_id", N_FOLDS
    )
    encoded_df = encode_out_of_fold(
        folds_df, fit_fold_encodings(folds_df, spec, N_FOLDS)
    )
    return encoded_df.select(
        "txn_id", "label", "fold", *map(spec.encoded_name, spec.fields)
    )


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 31 approximate quantiles that split each numeric feature of the cleaned transactions into 32 bins."""
    numeric_cols = {name: nan_to_null(col(name)) for name in PURCHASE_FEATURES.numeric}
    return approximate_quantile_splits(
        datasets.labelled_purchases(spark, data_dir), numeric_cols
    )
