"""Test both scoring backends against a row-by-row reference, using random models and hand-written edge cases."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import plain
from tests.support import physical_plan
from treewright import score
from treewright.model.ensemble import (
    Condition,
    Ensemble,
    InputField,
    Node,
    Tree,
    binary_split,
    rule_split,
)
from treewright.model.pmml_reader import parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.operators.scoring import DOCUMENT_OUTPUTS, with_margin
from treewright.operators.treatment import preprocess_inputs
from treewright.plans import datasets, scoring
from treewright.sources.documents import load_stored_model
from treewright.sources.tables import create_small_dataframe

THRESHOLDS = [-1.0, 0.0, 0.1, 2.5]
NUMBERS = [
    None,
    math.nan,
    -2.0,
    -0.0,
    math.nextafter(0.1, 0),
    float(np.float32(0.1)),
    7.0,
    *THRESHOLDS,
]
TEXTS = [None, "", "a", "b", "A", "unlisted", "__unknown"]
SCHEMA = "x double, y double, shop string"


def conditions(numeric_ops, string_ops, float32):
    return st.one_of(
        st.builds(
            Condition,
            st.sampled_from("xy"),
            st.sampled_from(numeric_ops),
            st.sampled_from(THRESHOLDS),
            float32,
        ),
        st.builds(
            Condition,
            st.just("shop"),
            st.sampled_from(string_ops),
            st.sampled_from(TEXTS[1:]),
            st.just(False),
        ),
    )


def only_a_score(score_value):
    return Node(score=score_value)


leaves = st.builds(only_a_score, st.floats(-2, 2, width=32))
rule_conditions = conditions(["lessOrEqual", "equal"], ["equal"], st.just(False))
binary_conditions = conditions(
    ["lessThan", "greaterOrEqual"], ["equal", "notEqual"], st.booleans()
)
rule_trees = st.recursive(
    leaves,
    lambda child: st.builds(rule_split, rule_conditions, child, child),
    max_leaves=6,
)
binary_trees = st.recursive(
    leaves,
    lambda child: st.builds(
        binary_split, binary_conditions, child, child, st.booleans()
    ),
    max_leaves=6,
)


@st.composite
def ensembles(draw):
    treatment = draw(st.sampled_from(["asValue", "asMissing", "asIs"]))
    invalid_replacement = "__unknown" if treatment == "asValue" else None
    missing_replacement = draw(st.sampled_from([None, "__unknown"]))
    shop = InputField(
        "shop",
        "string",
        ("a", "b", ""),
        missing_replacement,
        treatment,
        invalid_replacement,
    )
    inputs = InputField("x"), InputField("y", missing_replacement=0.1), shop
    roots = draw(st.lists(st.one_of(rule_trees, binary_trees), min_size=1, max_size=4))
    trees = tuple(Tree(root, draw(st.sampled_from([1.0, 0.05]))) for root in roots)
    return Ensemble(inputs, trees, float32=draw(st.booleans()))


@pytest.fixture(scope="module")
def every_combination(spark):
    return create_small_dataframe(
        spark,
        [(x, y, shop) for x in NUMBERS for y in NUMBERS for shop in TEXTS],
        SCHEMA,
    )


@settings(
    max_examples=30,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(ensembles())
def test_both_backends_and_pmml_round_trip_match_reference_margin(
    every_combination, model
):
    df = with_margin(every_combination, model, "by_case", max_inline_nodes=1_000)
    df = with_margin(df, model, "by_masks", max_inline_nodes=0)
    df = with_margin(
        df, parse_document(render_pmml(model)), "by_document", max_inline_nodes=0
    )
    for row in df.collect():
        assert (
            row.by_case == row.by_masks == row.by_document == plain.margin(model, row)
        )


def stump(**kwargs):
    root = rule_split(
        Condition("x", "lessOrEqual", 0.0), Node(score=-0.5), Node(score=1.0)
    )
    return Ensemble((InputField("x"),), (Tree(root),), **kwargs)


def test_probability_tie_predicts_class_zero_code(spark):
    df = create_small_dataframe(spark, [(0.0,), (1.0,), (None,)], "x double")
    model = stump(coefficient=2.0, intercept=1.0, class_codes=(40.0, 15.0))
    prob_1 = 1 / (1 + math.exp(-3))
    assert score(df, model).collect() == [
        (0.0, 40.0, 0.5, 0.5),
        (1.0, 15.0, 1 - prob_1, prob_1),
        (None,) * 4,
    ]


def test_return_invalid_gives_null_prediction_for_unknown_category(spark):
    strict_field = InputField(
        "shop", "string", ("a",), invalid_treatment="returnInvalid"
    )
    model = stump()._replace(inputs=(InputField("x"), strict_field))
    df = create_small_dataframe(
        spark, [(1.0, "a"), (1.0, "b"), (1.0, None)], "x double, shop string"
    )
    assert [row.prediction for row in score(df, model).collect()] == [1.0, None, 1.0]


def test_casts_inputs_and_preserves_other_columns(spark):
    scored_df = score(
        create_small_dataframe(spark, [("kept", 3)], "note string, x int"),
        stump(),
        DOCUMENT_OUTPUTS,
    )
    assert scored_df.columns == [
        "note",
        "x",
        "prediction",
        "probability(0)",
        "probability(1)",
    ]
    assert scored_df.first()[:3] == ("kept", 3, 1.0)


def test_missing_input_column_check_is_case_sensitive(spark):
    with pytest.raises(ValueError, match="lacks: x"):
        score(create_small_dataframe(spark, [(1.0,)], "X double"), stump())


def test_rejects_output_column_collision(spark):
    with pytest.raises(ValueError, match="overwrite the columns prediction"):
        score(
            create_small_dataframe(spark, [(1.0, 0.0)], "x double, prediction double"),
            stump(),
        )


def test_empty_input_returns_empty_result_with_output_columns(spark, small_dir):
    model = load_stored_model(spark, small_dir, datasets.CURRENT_MODEL)
    scored_df = score(
        datasets.requests(spark, small_dir).filter("request_id IS NULL"), model
    )
    assert scored_df.collect() == []
    assert scored_df.columns[-3:] == ["prediction", "probability_0", "probability_1"]


def test_preprocess_inputs_is_idempotent(spark, small_dir):
    model = load_stored_model(spark, small_dir, datasets.CURRENT_MODEL)
    preprocessed_df = preprocess_inputs(datasets.requests(spark, small_dir), model)
    assert (
        preprocess_inputs(preprocessed_df, model).collect() == preprocessed_df.collect()
    )


def test_scoring_avoids_shuffle_evaluates_udf_once_and_allows_predicate_pushdown(
    spark, small_dir, capsys
):
    filtered_df = scoring.score_requests_gbt(spark, small_dir).filter(
        "probability_1 > 0.9 AND request_id > 5"
    )
    plan = physical_plan(filtered_df, capsys)
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "GreaterThan(request_id,5)" in plan


def test_small_model_scores_without_python_udf(spark, small_dir, capsys):
    assert "Python" not in physical_plan(
        scoring.score_with_class_mapping(spark, small_dir), capsys
    )
