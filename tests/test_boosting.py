"""Test boosting against hand-computed values, a brute-force reference and Spark ML."""

from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from tests import plain
from tests.support import assert_same_rows
from treewright import (
    BoostedModel,
    FeatureSpec,
    GradientBoosting,
    NewtonBoosting,
    fit_encoding,
    score,
    train,
)
from treewright.model.pmml_reader import parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.operators import vocabulary
from treewright.operators.synthetic import generate_training_table
from treewright.plans import datasets
from treewright.plans.datasets import PURCHASE_FEATURES, SAMPLE_FEATURES
from treewright.sources.tables import create_small_dataframe
from treewright.training import block_tasks, blocks, boosting
from treewright.training.binning import find_thresholds
from treewright.training.spark_ml import build_gbt_pipeline

SAMPLE_SCHEMA = "f1 double, f2 string, f3 double, label int"


@pytest.fixture(scope="module")
def eight_rows(spark):
    low = [
        (1.0, "low", 2.0, 0),
        (1.4, "low", 5.0, 0),
        (2.0, "low", None, 0),
        (2.1, "low", 4.0, 0),
    ]
    high = [
        (None, "high", 6.0, 1),
        (4.4, "high", 9.0, 1),
        (5.0, "high", 8.0, 1),
        (6.0, "high", 8.0, 1),
    ]
    return create_small_dataframe(spark, low + high, SAMPLE_SCHEMA)


@pytest.fixture(scope="module")
def stump(eight_rows):
    return train(eight_rows, SAMPLE_FEATURES, NewtonBoosting())


@pytest.fixture(scope="module")
def coarse_samples(spark, awkward_dir):
    """Return samples with feature cardinality low enough for lossless binning."""
    rounded = {
        name: F.round(least(greatest(name, lit(-3.0)), lit(25.0)))
        for name in ("f1", "f3")
    }
    rounded_or_null = {
        name: when(~isnan(name) & isnotnull(name), value)
        for name, value in rounded.items()
    }
    return datasets.labelled_samples(spark, awkward_dir).withColumns(rounded_or_null)


@pytest.fixture(params=["blocks", "wide"])
def either_loop(request, monkeypatch):
    if request.param == "wide":
        monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", 0)


def predict_margins(model, df):
    return model.transform(df).orderBy(df.columns[0]).toPandas().margin.to_numpy()


def test_separable_data_produces_single_stump(stump):
    (tree,) = stump.portable().trees
    left, right = tree.root.children
    assert (left.condition.field, left.condition.operator) == ("f1", "lessThan")
    assert left.condition.value == float(np.float32(21.9 / 7))
    assert (left.score, right.score) == pytest.approx((-0.3, 0.3))
    assert [field.name for field in stump.portable().inputs] == ["f1"]


def test_fitted_model_matches_pmml_on_edge_case_rows(spark, stump):
    edge_cases = [
        (3.2, "low", 6.7),
        (4.5, "new", 7.0),
        (4.5, None, None),
        (None, "low", 1.0),
        (3.128571, "high", 9.0),
    ]
    df = create_small_dataframe(spark, edge_cases, "f1 double, f2 string, f3 double")
    expected = [(1.0, 0.5744425)] * 4 + [(0.0, 0.4255575)]
    pmml_model = parse_document(render_pmml(stump.portable()))
    for scored_df in (stump.transform(df), score(df.select("f1"), pmml_model)):
        assert_same_rows(
            scored_df.select("prediction", "probability_1").collect(), expected, 1e-6
        )


def test_saved_model_round_trips_and_cannot_be_overwritten(
    spark, stump, eight_rows, tmp_path
):
    assert not BoostedModel.is_saved(spark, str(tmp_path))
    stump.save(str(tmp_path))
    loaded = BoostedModel.load(spark, str(tmp_path))
    assert (
        loaded.transform(eight_rows).collect() == stump.transform(eight_rows).collect()
    )
    assert render_pmml(loaded.portable()) == render_pmml(stump.portable())
    with pytest.raises(FileExistsError):
        stump.save(str(tmp_path))


def test_second_order_boosting_matches_brute_force(coarse_samples):
    model = train(
        coarse_samples, SAMPLE_FEATURES, NewtonBoosting(n_trees=12, max_depth=4)
    )
    *_, (_, expected) = plain.newton_boost(
        coarse_samples.orderBy("sample_id").toPandas(), 12, 4
    )
    assert predict_margins(model, coarse_samples) == pytest.approx(expected, abs=1e-9)


def test_first_order_boosting_matches_spark_ml(coarse_samples):
    df = coarse_samples.where(~col("f2").eqNullSafe(""))
    learner = GradientBoosting(n_trees=7, max_depth=3)
    spark_ml_df = (
        build_gbt_pipeline(SAMPLE_FEATURES, learner)
        .fit(df)
        .transform(df)
        .orderBy("sample_id")
    )
    expected = [
        margin
        for (margin,) in spark_ml_df.select(
            vector_to_array("rawPrediction")[1]
        ).collect()
    ]
    assert predict_margins(train(df, SAMPLE_FEATURES, learner), df) == pytest.approx(
        expected, abs=1e-9
    )


def test_deep_tree_leaf_values_equal_target_means(spark, data_dir):
    df = datasets.labelled_purchases(spark, data_dir)
    model = train(
        df, PURCHASE_FEATURES, GradientBoosting(n_trees=2, max_depth=10)
    ).portable()
    assert all(sum(1 for _ in tree.root.walk()) > 256 for tree in model.trees)
    pdf = df.toPandas()
    preprocessed = [
        {
            field.name: plain.preprocess_value(field, row[field.name])
            for field in model.inputs
        }
        for row in pdf.to_dict("records")
    ]
    first, second = (
        np.array([plain.walk(tree.root, values) for values in preprocessed])
        for tree in model.trees
    )
    signs = 2.0 * pdf.label - 1
    for scores, targets in (
        (first, signs),
        (second, 4 * signs / (1 + np.exp(2 * signs * first))),
    ):
        assert targets.groupby(scores).transform("mean").to_numpy() == pytest.approx(
            scores, abs=1e-9
        )


def test_model_is_invariant_to_row_order_and_partitioning(
    spark, small_dir, monkeypatch
):
    df = datasets.labelled_purchases(spark, small_dir)
    learner = GradientBoosting(n_trees=4, max_depth=3)
    expected = predict_margins(train(df, PURCHASE_FEATURES, learner), df)
    monkeypatch.setattr(blocks, "MAX_BYTES_PER_TASK", 4_000)
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 3)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    shuffled_df = df.repartition(7, xxhash64("txn_id"))
    assert predict_margins(
        train(shuffled_df, PURCHASE_FEATURES, learner), df
    ) == pytest.approx(expected, abs=1e-9)


def test_training_recovers_from_cache_eviction(spark, coarse_samples, monkeypatch):
    learner = NewtonBoosting(n_trees=8, max_depth=2)
    expected = predict_margins(
        train(coarse_samples, SAMPLE_FEATURES, learner), coarse_samples
    )
    original_aggregate = blocks.BlockCache.aggregate

    def unpersist_then_aggregate(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_aggregate(*args)

    monkeypatch.setattr(blocks.BlockCache, "aggregate", unpersist_then_aggregate)
    assert predict_margins(
        train(coarse_samples, SAMPLE_FEATURES, learner), coarse_samples
    ) == pytest.approx(expected)


def test_training_leaves_no_persisted_rdds(spark, stump):
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_batched_and_queued_models_match_independently_trained_models(
    coarse_samples, monkeypatch
):
    learners = [
        NewtonBoosting(n_trees=7, max_depth=1),
        NewtonBoosting(n_trees=3, max_depth=3, step_size=0.1),
    ]
    baselines = [
        predict_margins(train(coarse_samples, SAMPLE_FEATURES, learner), coarse_samples)
        for learner in learners
    ]
    problem = boosting.prepare_problem(
        coarse_samples, fit_encoding(coarse_samples, SAMPLE_FEATURES), learners
    )
    for max_bytes in (boosting.MAX_HISTOGRAM_BYTES, 100 * problem.binning.n_slots):
        monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", max_bytes)
        for model, expected in zip(boosting.boost([problem])[0], baselines):
            assert predict_margins(model, coarse_samples) == pytest.approx(
                expected, abs=1e-9
            )


@pytest.mark.parametrize(
    ("learner", "unimputed"),
    [
        (GradientBoosting(n_trees=2, max_depth=3), ()),
        (NewtonBoosting(n_trees=2, max_depth=3), ("f3",)),
    ],
)
def test_vocabulary_too_large_to_collect_trains_and_exports_same_model(
    spark, awkward_dir, monkeypatch, learner, unimputed
):
    train_df = datasets.labelled_samples(spark, awkward_dir)
    test_df = datasets.probes(spark, awkward_dir)
    spec = replace(SAMPLE_FEATURES, unimputed=unimputed)
    baseline_model = train(train_df, spec, learner)
    monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", 0)
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
    wide_model = train(train_df, spec, learner)
    assert list(wide_model.portable().conditions()) == list(
        baseline_model.portable().conditions()
    )
    assert wide_model.portable().inputs == baseline_model.portable().inputs
    assert predict_margins(wide_model, test_df) == pytest.approx(
        predict_margins(baseline_model, test_df), abs=1e-9
    )
    assert_same_rows(
        *(
            score(test_df, model.portable()).collect()
            for model in (wide_model, baseline_model)
        ),
        1e-6,
    )


@pytest.mark.parametrize("label_of_missing", [0, 1])
def test_learns_default_branch_for_unimputed_features(
    spark, either_loop, label_of_missing
):
    complete_rows = [(float(value), int(value >= 10)) for value in range(20)]
    missing_rows = [(None, label_of_missing), (np.nan, label_of_missing)] * 4
    df = create_small_dataframe(
        spark, complete_rows + missing_rows, "x double, label int"
    )
    model = train(
        df,
        FeatureSpec(("x",), unimputed=("x",)),
        NewtonBoosting(n_trees=4, max_depth=1),
    )
    for scored_df in (
        model.transform(df),
        score(df, parse_document(render_pmml(model.portable()))),
    ):
        assert scored_df.where("prediction = label").count() == df.count()


def test_pmml_export_preserves_edge_case_column_names_and_categories(spark):
    categories = [
        "__unknown",
        "a<b & \"c\" 'd'",
        "tab\there",
        "line\r\nbreak",
        " padded ",
        "",
        "\U0001f34b",
        None,
    ]
    rows = [(category, 1.0, i % 2) for i, category in enumerate(categories)]
    df = create_small_dataframe(
        spark, rows, "`shop.name` string, `the ``size``` double, `is.good` int"
    )
    spec = FeatureSpec(("shop.name", "the `size`"), ("shop.name",), "is.good")
    model = train(df, spec, GradientBoosting(n_trees=1, max_depth=8))
    unseen_df = create_small_dataframe(
        spark, [("never seen", 1.0, 1)], "a string, b double, c int"
    )
    scored_df = score(
        df.union(unseen_df), parse_document(render_pmml(model.portable()))
    )
    assert [row.prediction for row in scored_df.collect()] == [
        0,
        1,
        0,
        1,
        0,
        1,
        0,
        1,
        1,
    ]


def test_thresholds_isolate_rare_value_of_low_cardinality_feature(spark):
    df = spark.range(1_000).select((col("id") > 2).cast("int").alias("flag"))
    encoding = fit_encoding(df, FeatureSpec(("flag",)))
    assert find_thresholds(df, encoding, GradientBoosting()) == {"flag": [0.0]}
    assert find_thresholds(df, encoding, NewtonBoosting()) == {"flag": [1.0]}


def test_constant_features_predict_mean_label(spark, either_loop):
    df = create_small_dataframe(
        spark, [(1.0, 0), (1.0, 1), (1.0, 1), (1.0, 1)], "x double, label int"
    )
    model = train(df, FeatureSpec(("x",)), NewtonBoosting())
    pmml_model = parse_document(render_pmml(model.portable()))
    assert pmml_model.inputs == ()
    assert [
        row.probability_1 for row in score(df, pmml_model).collect()
    ] == pytest.approx([0.75] * 4)


def test_second_order_boosting_requires_both_classes(eight_rows):
    with pytest.raises(ValueError, match="both classes"):
        train(eight_rows.where("label = 1"), SAMPLE_FEATURES, NewtonBoosting())


def test_rejects_non_binary_labels(eight_rows):
    with pytest.raises(Exception, match="label must be 0 or 1"):
        train(
            eight_rows.withColumn("label", col("label") * 2),
            SAMPLE_FEATURES,
            NewtonBoosting(),
        )


def test_first_order_boosting_rejects_unimputed_features(eight_rows):
    with pytest.raises(ValueError, match="impute"):
        train(
            eight_rows, replace(SAMPLE_FEATURES, unimputed=("f1",)), GradientBoosting()
        )


def test_errors_list_unknown_and_invalid_parameters():
    with pytest.raises(ValueError, match="unknown training parameters: depth, workers"):
        NewtonBoosting.from_parameters({"workers": 1, "depth": 3, "n_trees": 5})
    with pytest.raises(ValueError, match="max_depth=0, objective='rank:pairwise'"):
        NewtonBoosting(max_depth=0, objective="rank:pairwise")


@pytest.mark.parametrize(
    "learner",
    [GradientBoosting(n_trees=3, max_depth=9), NewtonBoosting(n_trees=2, max_bins=16)],
)
def test_grouped_and_ungrouped_fields_train_same_model(spark, monkeypatch, learner):
    df = generate_training_table(spark.range(0, 5_000, 1, 2), "id")
    problem = boosting.prepare_problem(
        df, fit_encoding(df, PURCHASE_FEATURES), [learner]
    )
    ((ungrouped_model,),) = boosting.boost([problem])
    monkeypatch.setattr(boosting, "CELLS_PER_CODE", 1)
    ((grouped_model,),) = boosting.boost([problem])
    assert (
        len(block_tasks.group_fields(problem.binning.bounds, boosting.MAX_JOINT_CODES))
        == 2
    )
    assert predict_margins(grouped_model, df) == pytest.approx(
        predict_margins(ungrouped_model, df), abs=1e-9
    )


def test_add_leaves_drops_finished_models_and_keeps_pending_models():
    block = 0, np.array([[0, 1, 1]], np.uint8), np.ones((2, 3)), np.ones((3, 3))
    leaves = np.array([[1], [2]], np.uint64), np.array([[0.5, -2.0, *[0.0] * 63]])
    ((*_, log_odds),) = block_tasks.add_leaves(
        [block], {(0, 1): leaves}, {(0, 0)}, [[[range(2)]]]
    )
    assert [model_log_odds.tolist() for model_log_odds in log_odds] == [
        [],
        [1.5, -1.0, -1.0],
        [1.0, 1.0, 1.0],
    ]


def test_batched_tables_are_evenly_partitioned_into_multiple_of_core_count(
    spark, monkeypatch
):
    sizes = [30_000, 20_000, 10_000]
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(max(sizes)).withColumn("label", col("id") % 2)
    tables = [
        blocks.CellTable.of(df.where(col("id") < size), [col("id")], "label")
        for size in sizes
    ]
    monkeypatch.setattr(blocks, "MAX_BYTES_PER_TASK", 19 * sum(sizes) // n_cores)

    def count_cells(partition):
        yield [
            sum(
                np.bincount([table_index], [slots.shape[1]], 3)
                for table_index, slots, *_ in partition
            )
        ]

    with closing(blocks.BlockCache(tables, [[0.0]] * 3)) as block_cache:
        counts = np.array(
            block_cache.aggregate(count_cells, lambda left, right: left + right, 1)
        )
    assert counts.sum(axis=0).tolist() == sizes
    assert counts.sum(axis=1) == pytest.approx(
        [sum(sizes) / (2 * n_cores)] * 2 * n_cores, rel=0.2
    )
