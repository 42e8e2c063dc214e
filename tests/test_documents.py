"""Tests for writing, reading and validating PMML documents. The malformed and malicious inputs are synthetic."""

import re
from xml.etree import ElementTree

import pytest

from tests.support import read_arrow
from treewright import DocumentError, publish, read_document
from treewright.model.ensemble import (
    Condition,
    Ensemble,
    InputField,
    Node,
    Tree,
    category_input,
    rule_split,
)
from treewright.model.pmml_reader import parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.plans import datasets, scoring
from treewright.sources import files
from treewright.sources.documents import validate_pmml_documents, load_stored_model
from treewright.sources.tables import create_small_dataframe

SHOP_SPLIT = rule_split(
    Condition("shop", "equal", "a"), Node(score=0.25), Node(score=-0.5)
)
ROOT = rule_split(Condition("x", "lessOrEqual", 1.5), SHOP_SPLIT, Node(score=1.0))
MODEL = Ensemble(
    (category_input("shop", ("a", "b")), InputField("x", missing_replacement=0.1)),
    (Tree(ROOT), Tree(Node(score=0.5), 0.05)),
    coefficient=2.0,
    intercept=-0.25,
    class_codes=(7.0, 3.0),
)
MODEL_XML = render_pmml(MODEL)
DEEPLY_NESTED_XML = (
    '<Node score="1"><SimplePredicate field="x" operator="equal" value="1"/>' * 5_000
    + "</Node>" * 5_000
)


def test_pmml_round_trip_preserves_model():
    model = parse_document(MODEL_XML)
    assert model._replace(trees=()) == MODEL._replace(trees=())
    assert [tree.weight for tree in model.trees] == [1.0, 0.05]
    assert [node[:2] for node in model.nodes()] == [node[:2] for node in MODEL.nodes()]


def test_document_declares_pmml_namespace_and_version():
    root = ElementTree.fromstring(MODEL_XML)
    assert (root.tag, root.get("version")) == (
        "{http://www.dmg.org/PMML-4_4}PMML",
        "4.4",
    )


@pytest.mark.parametrize(
    ("old", "new", "status", "named"),
    [
        (
            "<PMML",
            '<!DOCTYPE PMML [<!ENTITY e SYSTEM "file:///nowhere">]><PMML',
            "doctype",
            "DOCTYPE",
        ),
        ("</PMML>", "", "malformed", "no element found"),
        ('name="treewright"', 'name="&undefined;"', "malformed", "undefined entity"),
        ("weightedSum", "median", "unsupported", "median"),
        ("logit", "probit", "unsupported", "probit"),
        ("lessOrEqual", "isMissing", "unsupported", "isMissing"),
        ("nullPrediction", "weightedConfidence", "unsupported", "weightedConfidence"),
        ("SimplePredicate", "SimpleSetPredicate", "unsupported", "SimpleSetPredicate"),
        ("TreeModel", "NeuralNetwork", "unsupported", "NeuralNetwork"),
        ('score="0.25"', 'score="high"', "unsupported", "high"),
        ('field="x"', 'field="z"', "unsupported", "undeclared field z"),
        (
            'operator="equal"',
            'operator="lessOrEqual"',
            "unsupported",
            "text field shop",
        ),
        ("<Output>", "<Targets/><Output>", "unsupported", "Targets"),
        pytest.param(
            'value="1.5" />',
            f'value="1.5" />{DEEPLY_NESTED_XML}',
            "unsupported",
            "too deeply",
            id="nested",
        ),
    ],
)
def test_invalid_documents_raise_descriptive_errors(old, new, status, named):
    with pytest.raises(DocumentError, match=named) as exc_info:
        parse_document(MODEL_XML.replace(old, new))
    assert exc_info.value.status == status


def test_missing_element_or_attribute_raises_only_document_error():
    for index, original in enumerate(ElementTree.fromstring(MODEL_XML).iter()):
        for key_to_drop in [*original.attrib, *range(len(original))]:
            root = ElementTree.fromstring(MODEL_XML)
            element = list(root.iter())[index]
            del (element.attrib if isinstance(key_to_drop, str) else element)[
                key_to_drop
            ]
            try:
                parse_document(ElementTree.tostring(root, encoding="unicode"))
            except DocumentError as error:
                assert error.status == "unsupported"


def test_categories_with_invalid_xml_characters_round_trip():
    categories = ("a", "bell\x07", "100%\x00 <é>", "x-escaped:bell%07", "\uffff")
    model = MODEL._replace(inputs=(category_input("shop", categories), InputField("x")))
    assert parse_document(render_pmml(model)).inputs == model.inputs


@pytest.mark.parametrize(
    "setting", ['missingValueReplacement="7"', 'invalidValueTreatment="asMissing"']
)
def test_value_treatment_in_nested_mining_schema_is_rejected(setting):
    before, field, after = MODEL_XML.rpartition('<MiningField name="x"')
    with pytest.raises(DocumentError, match=setting.partition("=")[0]) as exc_info:
        parse_document(f"{before}{field} {setting}{after}")
    assert exc_info.value.status == "unsupported"


def test_publish_creates_directories_and_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "new" / "model.pmml")
    publish(spark, MODEL, path)
    with pytest.raises(FileExistsError):
        publish(spark, MODEL._replace(intercept=9.0), path)
    assert read_document(spark, path).intercept == -0.25


def test_loading_missing_or_oversized_document_raises(
    spark, small_dir, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        read_document(spark, str(tmp_path / "none.pmml"))
    monkeypatch.setattr(files, "MAX_TEXT_BYTES", 100)
    with pytest.raises(ValueError, match=datasets.CURRENT_MODEL):
        load_stored_model(spark, small_dir, datasets.CURRENT_MODEL)


def test_validation_continues_past_invalid_documents(spark):
    documents = [
        ("good", MODEL_XML),
        ("cut", MODEL_XML[:200]),
        ("empty", ""),
        ("null", None),
        ("other", "<html/>"),
    ]
    assert validate_pmml_documents(
        create_small_dataframe(spark, documents, "name string, pmml string"),
        ["x", "Shop"],
    ).collect() == [
        ("good", "ok", 2, 4, ["shop", "x"], ["shop"]),
        *(
            (name, "malformed", None, None, None, None)
            for name in ("cut", "empty", "null")
        ),
        ("other", "unsupported", None, None, None, None),
    ]


def test_validation_handles_well_formed_xml_edge_cases(spark):
    prefixed = re.sub("<(/?)([A-Z])", r"<\1p:\2", MODEL_XML).replace(
        "xmlns=", "xmlns:p="
    )
    commented = MODEL_XML.replace(
        "<Header>",
        "<Header><!-- <Node> --><Extension><TreeModel><Node/></TreeModel></Extension>",
    )
    oversized_header = "<Header " + " ".join(f'a{i}=">"' for i in range(11_000))
    valid = [
        "\ufeff" + MODEL_XML,
        MODEL_XML.replace('version="1.0"', 'version="1.7"'),
        prefixed,
        commented,
    ]
    documents = [
        *valid,
        MODEL_XML.replace("<Header", oversized_header),
        MODEL_XML.replace("<Header>", f"<Header><{'n' * 2_000}/>"),
    ]
    results = (
        validate_pmml_documents(
            create_small_dataframe(spark, enumerate(documents), "no int, pmml string"),
            [],
        )
        .drop("no")
        .collect()
    )
    assert (
        results
        == [("ok", 2, 4, ["shop", "x"], ["shop", "x"])] * 4
        + [("unsupported", None, None, None, None)] * 2
    )


def test_validation_reports_status_and_counts_for_stored_documents(spark, small_dir):
    documents = {
        row["model_name"]: row["pmml"]
        for row in read_arrow(small_dir, "model_documents").to_pylist()
    }
    results = {
        row.model_name: row
        for row in scoring.validate_documents(spark, small_dir).collect()
    }
    assert results.keys() == documents.keys()
    assert {result.status for result in results.values()} == {
        "ok",
        "doctype",
        "malformed",
        "unsupported",
    }
    for name in (*datasets.PURCHASE_MODELS, datasets.SAMPLE_MODEL):
        assert results[name][1:4] == (
            "ok",
            documents[name].count("<TreeModel"),
            documents[name].count("<Node"),
        )
    assert results[datasets.CURRENT_MODEL].absent_inputs == []
    assert results[datasets.SAMPLE_MODEL].absent_inputs == ["f1", "f2", "f3"]
