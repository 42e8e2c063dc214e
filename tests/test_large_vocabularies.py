"""Tests that vocabulary size affects only query plans, not models, PMML documents or scores."""

import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from tests.support import physical_plan
from treewright import (
    FeatureSpec,
    GradientBoosting,
    fit_encoding,
    roc_auc,
    score,
    train,
    train_and_publish,
    with_fold,
)
from treewright.model.ensemble import (
    Condition,
    Ensemble,
    Node,
    Tree,
    category_input,
    rule_split,
)
from treewright.model.pmml_reader import parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.operators import vocabulary
from treewright.operators.bloom import BloomFilter
from treewright.operators.parity import parity_report
from treewright.sources import files
from treewright.sources.tables import create_small_dataframe
from treewright.training import boosting, workflows
from treewright.training.tuning import predict_out_of_fold

SPEC = FeatureSpec(("merchant",), ("merchant",))
STUMP = GradientBoosting(n_trees=1, max_depth=1)


@pytest.fixture(scope="module")
def null_decides(spark):
    merchant = when(col("id") % 3 > 0, format_string("shop %d", col("id") % 40))
    return spark.range(0, 600, 1, 2).withColumns(
        {"merchant": merchant, "label": merchant.isNull().cast("int")}
    )


@pytest.mark.parametrize("is_wide", [False, True])
def test_unknown_slot_and_full_vocabulary_are_preserved_at_any_size(
    null_decides, monkeypatch, is_wide
):
    def train_and_predict():
        model = train(null_decides, SPEC, STUMP)
        folds_df = with_fold(null_decides, "id", 2)
        assert roc_auc(model.transform(null_decides), "margin").first().auc == 1
        out_of_fold_df = predict_out_of_fold(folds_df, SPEC, STUMP, 2).select(
            "id", "margin"
        )
        return render_pmml(model.portable()), sorted(out_of_fold_df.collect())

    baseline = train_and_predict()
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
    if is_wide:
        monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", 0)
    assert train_and_predict() == baseline
    assert len(parse_document(baseline[0]).inputs[0].listed) == 40


def test_vocabulary_exceeding_document_size_limit_is_rejected_before_training(
    null_decides, monkeypatch, tmp_path
):
    monkeypatch.setattr(files, "MAX_TEXT_BYTES", 1_000)
    monkeypatch.setattr(workflows, "train_encoded", None)
    with pytest.raises(ValueError, match="categories of merchant do not fit"):
        train_and_publish(null_decides, SPEC, STUMP, str(tmp_path / "model.pmml"))


def test_control_characters_round_trip_in_split_and_unused_categories(spark):
    merchants = ["form\x0cfeed", "vertical\x0btab", "nul\x00", "plain", None]
    df = create_small_dataframe(
        spark,
        [(name, int(i == 0)) for i, name in enumerate(merchants)],
        "merchant string, label int",
    )
    model = train(df, SPEC, STUMP)
    parsed_model = parse_document(render_pmml(model.portable()))
    assert [condition.value for condition in parsed_model.conditions()] == merchants[:1]
    assert set(parsed_model.inputs[0].listed) == set(merchants[:4])
    assert (
        parity_report(model.transform(df), parsed_model, lit("all"))
        .first()
        .n_mismatches
        == 0
    )


def test_scoring_plan_does_not_grow_with_vocabulary_size(null_decides, capsys):
    def score_with_vocabulary(n_categories):
        field = category_input(
            "merchant", tuple(f"shop {2 * i}" for i in range(n_categories))
        )
        root = rule_split(
            Condition("merchant", "equal", field.invalid_replacement),
            Node(score=1.0),
            Node(score=-1.0),
        )
        return score(null_decides, Ensemble((field,), (Tree(root),)))

    small_plan, large_plan = (
        physical_plan(score_with_vocabulary(n_categories), capsys)
        for n_categories in (2_000, 200_000)
    )
    assert len(large_plan) < 1.1 * len(small_plan) < 5_000
    assert (
        score_with_vocabulary(200_000).collect() == score_with_vocabulary(20).collect()
    )


def test_streaming_encoding_spreads_unseen_hot_key_across_partitions(
    spark, null_decides, monkeypatch, tmp_path
):
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
    session, output_rows = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    encoding = fit_encoding(session.createDataFrame(null_decides.toArrow()), SPEC)
    session.range(0, 800, 1, 8).select(lit("new shop").alias("merchant")).write.parquet(
        str(tmp_path / "in")
    )
    encoded_df = encoding.transform(
        session.readStream.schema("merchant string").parquet(str(tmp_path / "in"))
    )
    writer = encoded_df.select(
        "merchant_index", spark_partition_id().alias("task")
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert [row.merchant_index for row in output_rows] == [40] * 800
    assert len({row.task for row in output_rows}) > 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(20_000), col("id"), 20_000)
    matched_df = bloom_filter.test(spark.range(40_000), col("id"), "passes").filter(
        "passes"
    )
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.count() < 20_200
