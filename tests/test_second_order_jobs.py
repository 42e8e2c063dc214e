"""Test default branches, weights, early stopping, saved pipelines and contributions against brute-force references."""

import json
import logging
import math
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests import plain
from tests.support import add_file, assert_same_rows, pairwise_auc, read_arrow
from treewright import (
    GradientBoosting,
    NewtonBoosting,
    grid,
    read_document,
    score,
    stop_early_and_publish,
    train,
)
from treewright.plans import datasets, features, scoring, training
from treewright.sources.documents import load_stored_model
from treewright.sources.tables import read_table
from treewright.training import boosting

SMALL_LEARNER = NewtonBoosting(n_trees=3, max_depth=3)


def assert_document_predictions(spark, output_dir, df, expected):
    """Check the published PMML model against ``expected`` (id, probability) pairs and return the model."""
    pmml_model = read_document(spark, f"{output_dir}/{training.PMML_FILE_NAME}")
    scored = score(df, pmml_model).toPandas()
    np.testing.assert_allclose(
        scored.probability_1, scored.iloc[:, 0].map(dict(expected)), atol=1e-5
    )
    return pmml_model


def grow_tree(tests, gradient, hessian, max_depth, l1_penalty=0):
    """Grow a tree by exhaustive search over ``tests``: (field, threshold, category, default_left, left_mask) tuples."""
    nodes, values = [], np.zeros(len(gradient))

    def soft_threshold(mask):
        return np.sign(gradient[mask].sum()) * max(
            abs(gradient[mask].sum()) - l1_penalty, 0
        )

    def node_score(mask):
        return soft_threshold(mask) ** 2 / (hessian[mask].sum() + 1)

    def grow_node(node_id, mask):
        child_masks = (
            [(mask & split[-1], mask & ~split[-1]) for split in tests]
            if node_id < 2**max_depth
            else []
        )
        gains = [
            (
                sum(map(node_score, pair)) - node_score(mask)
                if min(hessian[child].sum() for child in pair) >= 1
                else 0
            )
            for pair in child_masks
        ]
        if (best_gain := max(gains, default=0)) <= 1e-6:
            values[mask] = leaf_value = (
                -0.3 * soft_threshold(mask) / (hessian[mask].sum() + 1)
            )
            nodes.append(
                (node_id, mask.sum(), None, None, None, None, leaf_value, None)
            )
            return
        best_idx = next(
            i for i, gain in enumerate(gains) if gain >= best_gain * (1 - 1e-9)
        )
        nodes.append(
            (
                node_id,
                mask.sum(),
                *tests[best_idx][:3],
                best_gain,
                None,
                2 * node_id + (not tests[best_idx][3]),
            )
        )
        grow_node(2 * node_id, child_masks[best_idx][0])
        grow_node(2 * node_id + 1, child_masks[best_idx][1])

    grow_node(1, np.ones(len(gradient), bool))
    return sorted(nodes), values


def boost(tests, labels, weights, learner):
    """Yield the tree's nodes and the updated per-row margins for each boosting round."""
    margins = np.full(
        len(labels), math.log(weights[labels == 1].sum() / weights[labels == 0].sum())
    )
    for _ in range(learner.n_trees):
        p = plain.sigmoid(margins)
        gradient = weights * (p - labels)
        hessian = weights * p * (1 - p)
        nodes, values = grow_tree(
            tests, gradient, hessian, learner.max_depth, learner.l1_penalty
        )
        margins = margins + values
        yield nodes, margins


def candidate_splits(samples):
    def get_numeric_splits(name):
        values = samples[name].to_numpy(np.float32, na_value=np.nan)
        return [
            (
                name,
                threshold,
                None,
                default_left,
                np.where(np.isnan(values), default_left, values < threshold),
            )
            for threshold in np.unique(values[~np.isnan(values)])[1:].tolist()
            for default_left in (False, True)
        ]

    category_splits = [
        ("f2", None, cat, False, (samples.f2 == cat).to_numpy())
        for cat in plain.vocabulary(samples.f2)
    ]
    return [*get_numeric_splits("f1"), *category_splits, *get_numeric_splits("f3")]


def test_default_branches_and_pmml_export_match_brute_force(
    spark, awkward_dir, tmp_path
):
    trees = training.newton_default_branches(
        spark, awkward_dir, str(tmp_path), SMALL_LEARNER
    ).collect()
    df = datasets.labelled_samples(spark, awkward_dir)
    samples = df.toPandas()
    expected = list(
        boost(
            candidate_splits(samples),
            samples.label.to_numpy(),
            np.ones(len(samples)),
            SMALL_LEARNER,
        )
    )
    assert [tree.tree_no for tree in trees] == [1, 2, 3]
    for tree, (nodes, _) in zip(trees, expected):
        assert_same_rows(tree.nodes, nodes, 1e-7)
    assert any(
        node.default_child == 2 * node.node_id for tree in trees for node in tree.nodes
    )
    pmml_model = assert_document_predictions(
        spark, tmp_path, df, zip(samples.sample_id, plain.sigmoid(expected[-1][1]))
    )
    assert all(
        field.missing_replacement is None
        for field in pmml_model.inputs
        if not field.is_text
    )


@pytest.mark.parametrize(
    "histogram_bytes", [boosting.MAX_HISTOGRAM_BYTES, 0], ids=["blocks", "wide"]
)
def test_weights_and_l1_penalty_match_brute_force(
    spark, awkward_dir, monkeypatch, histogram_bytes
):
    monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", histogram_bytes)
    learner = NewtonBoosting(
        n_trees=2, max_depth=2, l1_penalty=1.5, weight_column="w", positive_weight=2.5
    )
    df = datasets.labelled_samples(spark, awkward_dir).selectExpr(
        "*", "pmod(hash(sample_id), 5) / 3 AS w"
    )
    samples = train(df, datasets.SAMPLE_FEATURES, learner).transform(df).toPandas()
    imputed = samples.assign(
        **{
            name: plain.impute_mean(samples[name], samples[name])
            for name in ("f1", "f3")
        }
    )
    weights = (samples.w * np.where(samples.label, 2.5, 1)).to_numpy()
    *_, (_, margins) = boost(
        candidate_splits(imputed), samples.label.to_numpy(), weights, learner
    )
    np.testing.assert_allclose(samples.margin, margins, atol=1e-9)


@pytest.mark.parametrize(
    ("weight", "named"),
    [("label", "both classes"), ("-1", "not negative"), ("f1", "finite")],
)
def test_rejects_invalid_weights(spark, awkward_dir, weight, named):
    df = datasets.labelled_samples(spark, awkward_dir).selectExpr("*", f"{weight} AS w")
    with pytest.raises(Exception, match=named):
        train(
            df, datasets.SAMPLE_FEATURES.only("f2"), NewtonBoosting(weight_column="w")
        )


def test_cost_weighted_training_reports_weights_and_last_tree_leaf_values(
    spark, awkward_dir, tmp_path
):
    learner = NewtonBoosting(n_trees=3, max_depth=3, l1_penalty=1.0)
    df = datasets.labelled_purchases(spark, awkward_dir)
    result = training.newton_weighted_training(
        spark, awkward_dir, str(tmp_path), learner
    ).toPandas()
    result = result.merge(df.toPandas().drop_duplicates("txn_id"))
    class_weight = np.where(
        result.label, (result.label == 0).sum() / result.label.sum(), 1
    )
    np.testing.assert_allclose(
        result.weight,
        (result.amount.abs() / result.amount.abs().mean()).fillna(1) * class_weight,
    )
    for _, leaf in result.assign(
        p=plain.sigmoid(result.margin - result.last_value)
    ).groupby("last_leaf"):
        g = (leaf.weight * (leaf.p - leaf.label)).sum()
        h = (leaf.weight * leaf.p * (1 - leaf.p)).sum()
        np.testing.assert_allclose(
            leaf.last_value, -0.3 * np.sign(g) * max(abs(g) - 1, 0) / (h + 1), atol=1e-9
        )
    assert_document_predictions(
        spark, tmp_path, df, zip(result.txn_id, result.probability_1)
    )


def test_early_stopping_with_default_params_publishes_best_round(
    spark, data_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "treewright"):
        result = training.newton_early_stopping(
            spark, data_dir, str(tmp_path)
        ).toPandas()
    losses = [
        record.args[1] for record in caplog.records if "validation loss" in record.msg
    ]
    ((best_round, n_rounds, best_loss),) = set(
        zip(result.best_round, result.n_rounds, result.validation_loss)
    )
    assert (best_round, n_rounds, best_loss) == (
        np.argmin(losses) + 1,
        len(losses),
        min(losses),
    )
    assert n_rounds == best_round + 10 < 100

    df = datasets.labelled_samples(spark, data_dir)
    validation = result[result.subset == "validation"].merge(
        df.toPandas().drop_duplicates("sample_id")
    )
    for name, loss in (("probability_1", best_loss), ("last_probability", losses[-1])):
        assert -np.log(
            abs(1 - validation.label - validation[name])
        ).mean() == pytest.approx(loss, abs=1e-9)
    baseline = pairwise_auc(
        validation.label, plain.impute_mean(validation.f1, validation.f1)
    )
    assert pairwise_auc(validation.label, validation.probability_1) > baseline + 0.05
    pmml_model = assert_document_predictions(
        spark, tmp_path, df, zip(result.sample_id, result.probability_1)
    )
    assert len(pmml_model.trees) == best_round


def test_validation_set_affects_only_number_of_rounds(spark, awkward_dir, tmp_path):
    df = datasets.labelled_samples(spark, awkward_dir)
    spec = datasets.SAMPLE_FEATURES
    flipped_df = df.withColumn("label", 1 - df.label)
    learner = NewtonBoosting(max_depth=3)
    result = stop_early_and_publish(
        df, flipped_df, spec, learner, str(tmp_path / "a.pmml"), patience=2
    )
    assert (result.best_round, len(result.losses)) == (1, 3)
    assert result.last_model.ensemble == train(df, spec, SMALL_LEARNER).ensemble
    with pytest.raises(ValueError, match="validation rows"):
        stop_early_and_publish(df, df.limit(0), spec, learner, str(tmp_path / "b.pmml"))


def test_gbt_with_default_params_beats_amount_baseline_on_test_set(spark, data_dir):
    purchases = (
        datasets.labelled_purchases(spark, data_dir)
        .toPandas()
        .drop_duplicates("txn_id")
    )
    test_set = (
        training.gbt_train(spark, data_dir)
        .where("subset = 'test'")
        .toPandas()
        .merge(purchases)
    )
    baseline = pairwise_auc(
        test_set.label, plain.impute_mean(test_set.amount, test_set.amount)
    )
    assert pairwise_auc(test_set.label, test_set.margin) > baseline + 0.05


def test_reloaded_pipeline_and_pmml_export_match_brute_force(
    spark, awkward_dir, tmp_path
):
    result = training.save_reload_publish_newton(
        spark, awkward_dir, str(tmp_path), SMALL_LEARNER
    ).toPandas()
    probes = (
        datasets.probes(spark, awkward_dir)
        .toPandas()
        .set_index("probe_id")
        .loc[result.probe_id]
        .reset_index()
    )
    expected = plain.newton_probabilities(
        datasets.labelled_samples(spark, awkward_dir).toPandas(), probes, 3, 3
    )
    np.testing.assert_allclose(result.fitted_probability, expected, atol=1e-9)
    np.testing.assert_allclose(
        np.stack(result.probability), np.c_[1 - expected, expected], atol=1e-9
    )
    np.testing.assert_allclose(
        plain.sigmoid(np.stack(result.raw_prediction)), np.stack(result.probability)
    )
    np.testing.assert_allclose(result.document_probability, expected, atol=1e-5)
    vectors = dict(features.probe_feature_vectors(spark, awkward_dir).collect())
    assert dict(zip(result.probe_id, map(list, result.features))) == vectors


def test_pipeline_reloads_and_publishes_with_all_null_categorical_column(
    spark, small_dir, tmp_path
):
    samples = read_arrow(small_dir, "labelled_samples")
    input_dir = str(tmp_path / "tables")
    nulls = pa.nulls(len(samples), pa.string())
    add_file(
        input_dir,
        "labelled_samples",
        samples.set_column(samples.column_names.index("f2"), "f2", nulls),
    )
    add_file(input_dir, "probe_samples", read_arrow(small_dir, "probe_samples"))
    result = training.save_reload_publish_newton(
        spark, input_dir, str(tmp_path / "out"), SMALL_LEARNER
    ).toPandas()
    np.testing.assert_allclose(
        result.document_probability,
        result.fitted_probability,
        atol=1e-5,
        equal_nan=False,
    )
    vectors = dict(features.probe_feature_vectors(spark, input_dir).collect())
    assert dict(zip(result.probe_id, map(list, result.features))) == vectors


def test_saved_search_uses_only_builtin_stages_and_publishes_best_model(
    spark, awkward_dir, tmp_path
):
    candidates = grid(GradientBoosting(), max_depth=[1, 3], n_trees=[1, 3])
    result = training.publish_stored_search(
        spark, awkward_dir, str(tmp_path), candidates
    ).toPandas()
    best = candidates[np.argmax(result.mean_aucs[0])]
    assert set(zip(result.max_depth, result.n_trees, result.step_size)) == {
        (best.max_depth, best.n_trees, 0.1)
    }
    np.testing.assert_allclose(
        result.document_probability,
        result.stored_probability,
        atol=1e-9,
        equal_nan=False,
    )
    classes = {
        json.loads(path.read_text())["class"]
        for path in tmp_path.rglob("metadata/part-*")
    }
    assert len(classes) > 5 and all(
        name.startswith(("pyspark.", "org.apache.spark.")) for name in classes
    )


def test_contributions_match_brute_force_shapley_values(spark, awkward_dir):
    model = load_stored_model(spark, awkward_dir, datasets.SAMPLE_MODEL)
    covers = Counter()

    def select_child(node, row):
        field = next(
            field
            for field in model.inputs
            if field.name == node.children[0].condition.field
        )
        value = plain.preprocess_value(field, row[field.name])
        left, right = node.children
        return (
            left
            if (
                left.is_default
                if value is None
                else plain.evaluate_condition(left.condition, value)
            )
            else right
        )

    def expected_score(node, row, subset):
        if not node.children:
            return float(np.float32(node.score))
        if node.children[0].condition.field in subset:
            return expected_score(select_child(node, row), row, subset)
        weights = [
            covers[id(child)] if covers[id(node)] else 1 for child in node.children
        ]
        return sum(
            w * expected_score(child, row, subset)
            for w, child in zip(weights, node.children)
        ) / sum(weights)

    def expected_margin(row, subset):
        return (
            model.coefficient
            * sum(expected_score(tree.root, row, subset) for tree in model.trees)
            + model.intercept
        )

    for row in read_table(spark, awkward_dir, "labelled_samples").collect():
        for node, _ in model.trees:
            covers[id(node)] += 1
            while node.children:
                covers[id(node := select_child(node, row))] += 1

    probes = datasets.probes(spark, awkward_dir).collect()
    result = {
        row[:2]: row[2:]
        for row in scoring.field_contributions(spark, awkward_dir).collect()
    }
    assert len(result) == 3 * len(probes)
    for probe in probes:
        contributions, (base_value, *_) = zip(
            *(result[probe.probe_id, field] for field in ("f1", "f2", "f3"))
        )
        assert base_value + sum(contributions) == pytest.approx(
            expected_margin(probe, ("f1", "f2", "f3")), abs=1e-9
        )
    for probe in {
        tuple(map(plain.is_missing, probe)): probe for probe in probes
    }.values():
        shapley = Counter()
        for order in permutations(["f1", "f2", "f3"]):
            shapley.update(
                dict(
                    zip(
                        order,
                        np.diff(
                            [expected_margin(probe, order[:size]) for size in range(4)]
                        )
                        / 6,
                    )
                )
            )
        for field, expected in shapley.items():
            assert result[probe.probe_id, field] == pytest.approx(
                (expected, expected_margin(probe, ())), abs=1e-9
            )
