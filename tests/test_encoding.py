"""Tests for category indexing, mean imputation and feature vectors, with both broadcast and large vocabularies."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests import plain
from tests.support import assert_same_table, physical_plan, run_sql
from treewright import Encoding, FeatureSpec, fit_encoding
from treewright.operators import vectors, vocabulary
from treewright.plans import (
    datasets,
    features,
    features_sql,
    preparation,
    preparation_sql,
)
from treewright.plans.datasets import PURCHASE_FEATURES
from treewright.sources.tables import create_small_dataframe, stream_table
from treewright.streaming.sinks import append_stream

SPEC = FeatureSpec(("size", "shop"), ("shop",))
SCHEMA = "size double, shop string"


@pytest.fixture(params=["broadcast", "joined"])
def either_path(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(vocabulary, "HOT_CATEGORIES", 3)


@pytest.fixture
def large_vocabulary_session(spark, monkeypatch):
    """Force the large-vocabulary path and return a session with auto-broadcast and partition coalescing disabled."""
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "HOT_CATEGORIES", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def assert_encoded_with(encoded_pdf, train_pdf):
    for name in PURCHASE_FEATURES.categorical:
        assert list(encoded_pdf[f"{name}_index"]) == plain.index_categories(
            encoded_pdf[name], train_pdf[name]
        )
    for name in PURCHASE_FEATURES.numeric:
        assert encoded_pdf[f"{name}_imp"].to_numpy() == pytest.approx(
            plain.impute_mean(encoded_pdf[name], train_pdf[name])
        )


def test_indexing_breaks_ties_by_code_point_and_matches_strings_exactly(
    spark, either_path
):
    categories = ["common", "", "A", "__unknown", "a", "a ", chr(0xFF21), chr(0x1F34B)]
    train_df = create_small_dataframe(
        spark,
        [(1.0, shop) for shop in [None, None, None, *reversed(categories), "common"]],
        SCHEMA,
    )
    test_df = create_small_dataframe(
        spark, [(None, shop) for shop in [*categories, "unseen", None]], SCHEMA
    )
    actual = dict(
        fit_encoding(train_df, SPEC)
        .transform(test_df)
        .select("shop", "shop_index")
        .collect()
    )
    assert actual == {
        **{shop: index for index, shop in enumerate(categories)},
        "unseen": 8,
        None: 8,
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.category_vocabulary, features_sql.CATEGORY_VOCABULARY),
        (features.feature_layout, features_sql.FEATURE_LAYOUT),
        (features.request_feature_vectors, features_sql.REQUEST_FEATURE_VECTORS),
    ],
    ids=["vocabulary", "layout", "vectors"],
)
def test_large_vocabulary_path_matches_reference_sql(
    large_vocabulary_session, awkward_dir, job, statement
):
    assert_same_table(
        job(large_vocabulary_session, awkward_dir), run_sql(statement, awkward_dir)
    )


def test_small_vocabularies_are_broadcast(spark, small_dir, capsys):
    plan = physical_plan(features.index_categories(spark, small_dir), capsys)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.parametrize("hot", ["7", "unseen", None])
def test_large_vocabulary_join_spreads_hot_key_across_partitions(
    large_vocabulary_session, hot
):
    ids_df = large_vocabulary_session.range(0, 9_000, 1, 48)
    size = lit(1.0).alias("size")
    shop = col("id").cast("string")
    encoding = fit_encoding(ids_df.select(size, shop.alias("shop")), SPEC)
    skewed_df = ids_df.select(
        size, when(col("id") % 3 == 0, hot).otherwise(shop).alias("shop")
    )
    encoded_pdf = (
        encoding.transform(skewed_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(encoded_pdf) == 9_000 and encoded_pdf.shop_index.nunique() == 6_000 + (
        hot != "7"
    )
    assert encoded_pdf.task.value_counts(normalize=True).max() < 1 / 4


def test_streaming_encoding_matches_batch(spark, awkward_dir, tmp_path, either_path):
    encoding = fit_encoding(
        datasets.labelled_samples(spark, awkward_dir), datasets.SAMPLE_FEATURES
    )
    streamed_df = append_stream(
        encoding.transform(stream_table(spark, awkward_dir, "probe_samples")),
        str(tmp_path),
    )
    assert_same_table(
        streamed_df, encoding.transform(datasets.probes(spark, awkward_dir)).toArrow()
    )


def test_each_fold_uses_encoding_fitted_on_other_folds(spark, awkward_dir, either_path):
    raw_pdf = datasets.labelled_purchases(spark, awkward_dir).toPandas()
    encoded_pdf = (
        features.fold_features(spark, awkward_dir)
        .toPandas()
        .merge(raw_pdf.drop_duplicates("txn_id"))
    )
    assert len(encoded_pdf) == len(raw_pdf)
    for fold in range(3):
        assert_encoded_with(
            encoded_pdf[encoded_pdf.fold == fold], encoded_pdf[encoded_pdf.fold != fold]
        )


def test_training_sets_are_partitioned_by_subset_and_fitted_on_train_only(
    spark, awkward_dir, tmp_path
):
    lines_pdf = run_sql(
        f"FROM ({preparation_sql.PARSED_CSV_LINES}) WHERE trunc(label) IN (0, 1)",
        awkward_dir,
    ).to_pandas()
    encoded_pdf = (
        preparation.prepare_training_sets(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .merge(lines_pdf, on="line_id")
    )
    assert len(encoded_pdf) == len(lines_pdf)
    assert_encoded_with(encoded_pdf, encoded_pdf[encoded_pdf.subset == "train"])
    dense = vectors.dense_features(Encoding.load(spark, f"{tmp_path}/encoding"))
    for subset, group in encoded_pdf.groupby("subset"):
        stored_df = spark.read.parquet(f"{tmp_path}/sets/subset={subset}")
        assert stored_df.where(vector_to_array("features") == dense).count() == len(
            group
        )


def test_saved_encoding_works_without_training_data(spark, small_dir, tmp_path):
    features.feature_layout(spark, small_dir, str(tmp_path))
    new_session = spark.newSession()
    encoding = Encoding.load(new_session, str(tmp_path))
    encoded_df = encoding.transform(
        datasets.requests(new_session, small_dir)
    ).withColumns(vectors.sparse_features(encoding))
    expected_df = features.request_feature_vectors(spark, small_dir)
    assert encoded_df.select(expected_df.columns).collect() == expected_df.collect()


@pytest.mark.parametrize(
    ("shops", "unknown_slot", "expected"),
    [
        (["a", "b"], True, [[0, 1, 0, 0], [2, 0, 0, 1]]),
        (["a", "b"], False, [[0, 1, 0], [2, 0, 0]]),
        (["a", "a"], False, [[0, 1], [2, 0]]),
        ([None, None], True, [[0, 1], [2, 1]]),
        ([None, None], False, [[0], [2]]),
    ],
)
def test_dense_sparse_and_ml_vectors_agree(spark, shops, unknown_slot, expected):
    train_df = create_small_dataframe(spark, zip([1.0, 3.0], shops), SCHEMA)
    encoding = fit_encoding(train_df, replace(SPEC, unknown_slot=unknown_slot))
    encoded_df = encoding.transform(
        create_small_dataframe(spark, [(-0.0, "a"), (math.nan, "unseen")], SCHEMA)
    )
    vector_cols = {
        "dense": vectors.dense_features(encoding),
        **vectors.sparse_features(encoding),
    }
    for row, vector in zip(
        vectors.with_ml_vector(encoded_df, encoding).withColumns(vector_cols).collect(),
        expected,
    ):
        assert row.dense == list(row.features.toArray()) == vector
        assert row.n_slots == len(vector) == vectors.describe_slots(encoding).count()
        assert list(zip(row.slots, row.slot_values, strict=True)) == [
            pair for pair in enumerate(vector) if pair[1]
        ]


def test_strict_assembly_rejects_missing_values(spark, small_dir):
    with pytest.raises(Exception, match="missing value in column"):
        features.assemble_numbers(spark, small_dir, strict=True).collect()
    assert spark.range(1).select(
        vectors.assemble_features(["id"], strict=True)
    ).collect() == [([0.0],)]


def test_all_missing_numeric_column_raises_with_column_name(spark):
    with pytest.raises(ValueError, match="mean of in: size"):
        fit_encoding(
            create_small_dataframe(spark, [(None, "a"), (math.nan, "b")], SCHEMA), SPEC
        )


def test_columns_are_validated_against_feature_spec(spark):
    df = create_small_dataframe(spark, [(1.0, "a")], SCHEMA)
    with pytest.raises(ValueError, match="lacks: shop"):
        fit_encoding(df.drop("shop"), SPEC)
    with pytest.raises(ValueError, match="numeric columns: size"):
        fit_encoding(df.withColumn("size", lit("large")), SPEC)
    with pytest.raises(ValueError, match="distinct fields"):
        FeatureSpec(("size", "label"))
    with pytest.raises(ValueError, match="colour"):
        FeatureSpec(("size",), ("colour",))
