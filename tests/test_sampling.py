"""Tests for label cleaning and for the distributions and per-key determinism of randomised jobs."""

import math

import numpy as np
import pytest

from tests.support import add_file, physical_plan, read_arrow
from treewright import keep_binary_labels, with_subset
from treewright.operators.labels import cast_label
from treewright.operators.synthetic import generate_training_table
from treewright.plans import preparation
from treewright.sources.tables import create_small_dataframe


def assert_proportion(flags, expected):
    assert abs(np.mean(flags) - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(flags)
    )


def assert_moments(values, mean, stddev):
    assert abs(values.mean() - mean) <= 5 * stddev / math.sqrt(len(values))
    assert abs(values.std() - stddev) <= 5 * stddev / math.sqrt(2 * len(values))


def test_labels_are_truncated_and_invalid_labels_dropped(spark):
    df = create_small_dataframe(
        spark,
        zip([0.7, -0.4, 1.9, 1.0, None, math.nan, -1.0, 2.0, 2.0**32]),
        "label double",
    )
    assert [row.label for row in cast_label(df).collect()] == [
        0,
        0,
        1,
        1,
        None,
        None,
        -1,
        2,
        None,
    ]
    assert [
        row.label for row in keep_binary_labels(keep_binary_labels(df)).collect()
    ] == [0, 0, 1, 1]
    assert keep_binary_labels(
        create_small_dataframe(spark, zip(["1", "0.0", "yes"]), "label string")
    ).collect() == [(1,), (0,)]


def test_label_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    plan = physical_plan(preparation.label_distribution(spark, small_dir), capsys)
    assert "GreaterThan(label,-1.0), LessThan(label,2.0)" in plan
    assert "ReadSchema: struct<label:double>" in plan


def test_subsets_folds_and_masks_are_unbiased_and_independent(spark, data_dir):
    split_pdf = (
        preparation.train_test_split(spark, data_dir).toPandas().drop_duplicates()
    )
    folds_pdf = preparation.assign_folds(spark, data_dir).toPandas().drop_duplicates()
    masks_pdf = preparation.mask_values(spark, data_dir).toPandas().drop_duplicates()
    merged_pdf = split_pdf.merge(folds_pdf, validate="1:1").merge(
        masks_pdf, validate="1:1"
    )
    for _, group in (
        *merged_pdf.groupby("label"),
        *merged_pdf.groupby(merged_pdf.txn_id > merged_pdf.txn_id.median()),
    ):
        assert_proportion(group.subset == "train", 0.8)
    for _, group in (*merged_pdf.groupby("label"), *merged_pdf.groupby("subset")):
        assert_proportion(group.masked, 0.02)
        for fold in range(3):
            assert_proportion(group.fold == fold, 1 / 3)
    assert masks_pdf.age_masked.equals(masks_pdf.age.mask(masks_pdf.masked))


def test_split_uses_all_columns_when_no_key_is_given(spark):
    df = generate_training_table(spark.range(3_000), "id").drop("id")
    split_df = with_subset(df)
    assert_proportion(split_df.toPandas().subset == "train", 0.8)
    assert with_subset(df.repartition(5)).exceptAll(split_df).isEmpty()


def test_different_seeds_produce_independent_splits(spark):
    first, second = (
        with_subset(spark.range(5_000), "id", seed=seed).toPandas().subset
        for seed in (1, 2)
    )
    assert_proportion(first == second, 0.8**2 + 0.2**2)


@pytest.mark.parametrize(
    "job",
    [
        preparation.train_test_split,
        preparation.assign_folds,
        preparation.mask_values,
        preparation.generate_transactions,
        preparation.derive_label,
    ],
)
def test_random_values_are_independent_of_row_order_and_other_rows(
    spark, small_dir, tmp_path, job
):
    for name in ("transactions", "score_requests"):
        table = read_arrow(small_dir, name)
        add_file(tmp_path, name, table.take(np.arange(len(table))[::-3]))
    assert job(spark, str(tmp_path)).exceptAll(job(spark, small_dir)).isEmpty()


def test_generated_transactions_match_expected_distributions(spark, data_dir):
    pdf = preparation.generate_transactions(spark, data_dir).toPandas()
    assert pdf.txn_id.is_unique and pdf.notna().all(axis=None)
    for merchant in ("m1", "m2", "m3", "m4"):
        for channel in ("web", "till", "app"):
            assert_proportion(
                (pdf.merchant == merchant) & (pdf.channel == channel), 1 / 12
            )
    assert_proportion(pdf.amount == 0, 0.0548)
    assert_moments(pdf.amount, 81.162, 47.622)
    assert_moments(pdf.age, 49, 62 / math.sqrt(12))
    assert_moments(pdf.days, 182.5, 365 / math.sqrt(12))
    assert np.abs(
        np.triu(pdf[["amount", "age", "days"]].corr(), 1)
    ).max() < 5 / math.sqrt(len(pdf))


def test_derived_labels_match_scoring_formula(spark, data_dir):
    requests_pdf = read_arrow(data_dir, "score_requests").to_pandas()
    pdf = preparation.derive_label(spark, data_dir).toPandas().merge(requests_pdf)
    channel_effect = np.where(pdf.channel == "web", 1.2, 0.2)
    merchant_effect = np.where(
        pdf.merchant.isin(["Quivantu Books", "Plimith Outlet"]), 0.5, 0
    )
    np.testing.assert_array_equal(
        pdf.base_score, 0.02 * pdf.amount + channel_effect + merchant_effect
    )
    np.testing.assert_array_equal(
        pdf.label, np.where(pdf.amount.isna(), np.nan, pdf.base_score + pdf.noise > 2.6)
    )
    assert_moments(pdf.noise, 0, 0.5)


def test_generated_training_table_has_expected_class_balance_and_missing_age_rate(
    spark,
):
    pdf = generate_training_table(spark.range(3_000), "id").toPandas()
    assert_proportion(pdf.age.isna(), 0.02)
    assert_proportion(pdf.label, 0.43)
