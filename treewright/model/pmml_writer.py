"""Serialize a model to a PMML 4.4 document with input treatments, a tree ensemble and a logit link."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count
from urllib.parse import quote
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from treewright.model.ensemble import Condition, Ensemble, InputField, Node
from treewright.model.pmml_reader import ESCAPE_PREFIX, ESCAPED_ATTRIBUTES

# The standard PMML 4.4 namespace, plus a library-specific namespace for the class table cells.
_NAMESPACES = {
    "xmlns": "http://www.dmg.org/PMML-4_4",
    "xmlns:data": "urn:treewright:inline-table",
}

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]"
)

_MARGIN_FIELD = "pmml(margin)"
_PREDICTION_FIELD = "pmml(prediction)"


def render_pmml(model: Ensemble) -> str:
    """Serialize the model to PMML text. Numbers are written at full precision, so a round trip preserves scores."""
    root = Element("PMML", _NAMESPACES, version="4.4")
    SubElement(SubElement(root, "Header"), "Application", name="treewright")
    data_dictionary = SubElement(root, "DataDictionary")
    for field in (*model.inputs, InputField(model.target, "integer", ("0", "1"))):
        _add_data_field(data_dictionary, field)

    precision_attrs = {"x-mathContext": "float"} if model.float32 else {}
    chain = SubElement(
        root, "MiningModel", precision_attrs, functionName="classification"
    )
    schema = _add_mining_schema(chain, [], model.target)
    for field in model.inputs:
        SubElement(
            schema, "MiningField", name=field.name, **_treatment_attributes(field)
        )
    _add_class_table(SubElement(chain, "Output"), model)
    stages = _add_segmentation(chain, "modelChain")
    _add_forest(_add_segment(stages), model, precision_attrs)
    _add_link(_add_segment(stages), model, precision_attrs)

    _escape_invalid_xml_chars(root)
    ElementTree.indent(root, space=" ")
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{ElementTree.tostring(root, encoding="unicode")}\n'


def _escape_invalid_xml_chars(root: Element) -> None:
    """Percent-encode attributes with invalid XML characters and record their names so the reader can decode them."""
    for element in root.iter():
        if names := [
            name for name, text in element.items() if _INVALID_XML_CHARS.search(text)
        ]:
            element.attrib |= {
                name: ESCAPE_PREFIX + quote(element.get(name), safe="")
                for name in names
            }
            element.set(ESCAPED_ATTRIBUTES, " ".join(names))


def _format_value(value: str | float, float32: bool = False) -> str:
    if isinstance(value, str):
        return value
    return str(np.float32(value)) if float32 else repr(float(value))


def _number_type(model: Ensemble) -> dict[str, str]:
    return {"optype": "continuous", "dataType": "float" if model.float32 else "double"}


def _add_data_field(data_dictionary: Element, field: InputField) -> None:
    optype = "categorical" if field.is_text or field.listed else "continuous"
    data_field = SubElement(
        data_dictionary,
        "DataField",
        name=field.name,
        optype=optype,
        dataType=field.data_type,
    )
    for value in field.listed:
        SubElement(data_field, "Value", value=_format_value(value))


def _treatment_attributes(field: InputField) -> dict[str, str]:
    attrs = {}
    if field.missing_replacement is not None:
        attrs["missingValueReplacement"] = _format_value(field.missing_replacement)
        attrs["missingValueTreatment"] = "asValue" if field.is_text else "asMean"
    if field.is_text or field.listed:
        attrs["invalidValueTreatment"] = field.invalid_treatment
    if field.invalid_replacement is not None:
        attrs["invalidValueReplacement"] = _format_value(field.invalid_replacement)
    return attrs


def _add_mining_schema(
    model: Element, field_names: Iterable[str], target: str | None = None
) -> Element:
    schema = SubElement(model, "MiningSchema")
    if target is not None:
        SubElement(schema, "MiningField", name=target, usageType="target")
    for name in field_names:
        SubElement(schema, "MiningField", name=name)
    return schema


def _add_segmentation(model: Element, method: str) -> Element:
    attrs = {
        "multipleModelMethod": method,
        "missingPredictionTreatment": "returnMissing",
    }
    return SubElement(model, "Segmentation", attrs)


def _add_segment(segmentation: Element, weight: float = 1.0) -> Element:
    segment = SubElement(segmentation, "Segment", id=str(len(segmentation) + 1))
    if weight != 1.0:
        segment.set("weight", _format_value(weight))
    SubElement(segment, "True")
    return segment


def _add_class_table(output: Element, model: Ensemble) -> None:
    class_attrs = {"optype": "categorical", "dataType": "integer"}
    SubElement(
        output,
        "OutputField",
        name=_PREDICTION_FIELD,
        isFinalResult="false",
        **class_attrs,
    )
    code_attrs = {"optype": "continuous", "dataType": "double"}
    prediction = SubElement(
        output,
        "OutputField",
        name="prediction",
        feature="transformedValue",
        **code_attrs,
    )
    mapping = SubElement(
        prediction, "MapValues", outputColumn="data:output", dataType="double"
    )
    SubElement(mapping, "FieldColumnPair", field=_PREDICTION_FIELD, column="data:input")
    table = SubElement(mapping, "InlineTable")
    for index, code in enumerate(model.class_codes):
        row = SubElement(table, "row")
        SubElement(row, "data:input").text = str(index)
        SubElement(row, "data:output").text = _format_value(code)


def _add_forest(
    segment: Element, model: Ensemble, precision_attrs: dict[str, str]
) -> None:
    forest = SubElement(
        segment, "MiningModel", precision_attrs, functionName="regression"
    )
    _add_mining_schema(forest, (field.name for field in model.inputs))
    output = SubElement(forest, "Output")
    SubElement(
        output,
        "OutputField",
        name=_MARGIN_FIELD,
        isFinalResult="false",
        **_number_type(model),
    )
    use_unweighted_sum = model.float32 and all(
        tree.weight == 1.0 for tree in model.trees
    )
    segmentation = _add_segmentation(
        forest, "sum" if use_unweighted_sum else "weightedSum"
    )
    for tree in model.trees:
        tree_segment = _add_segment(segmentation, tree.weight)
        _populate_tree_model(
            SubElement(
                tree_segment, "TreeModel", precision_attrs, functionName="regression"
            ),
            tree.root,
            model,
        )


def _operand_name(condition: Condition) -> str:
    return f"float({condition.field})" if condition.narrow else condition.field


def _populate_tree_model(tree: Element, root: Node, model: Ensemble) -> None:
    is_binary = root.has_default if root.children else model.float32
    if is_binary:
        tree.attrib.update(
            missingValueStrategy="defaultChild", splitCharacteristic="binarySplit"
        )
    else:
        tree.attrib.update(
            missingValueStrategy="nullPrediction",
            noTrueChildStrategy="returnLastPrediction",
        )
    conditions = [node.condition for node in root.walk() if node.condition]
    _add_mining_schema(tree, dict.fromkeys(condition.field for condition in conditions))
    if float32_fields := {
        _operand_name(condition): condition.field
        for condition in conditions
        if condition.narrow
    }:
        transformations = SubElement(tree, "LocalTransformations")
        for name, source in float32_fields.items():
            derived = SubElement(
                transformations,
                "DerivedField",
                name=name,
                optype="continuous",
                dataType="float",
            )
            SubElement(derived, "FieldRef", field=source)
    node_ids = count()

    def add_node(parent: Element, node: Node) -> None:
        element = SubElement(parent, "Node", id=node.node_id or str(next(node_ids)))
        if node.is_default:
            parent.set("defaultChild", element.get("id"))
        if node.score is not None:
            element.set("score", _format_value(node.score, model.float32))
        if condition := node.condition:
            attrs = {"field": _operand_name(condition), "operator": condition.operator}
            SubElement(
                element,
                "SimplePredicate",
                attrs,
                value=_format_value(condition.value, condition.narrow),
            )
        else:
            SubElement(element, "True")
        for child in node.children:
            add_node(element, child)

    add_node(tree, root)


def _add_link(
    segment: Element, model: Ensemble, precision_attrs: dict[str, str]
) -> None:
    model_attrs = {"functionName": "classification", "normalizationMethod": "logit"}
    link = SubElement(segment, "RegressionModel", precision_attrs, **model_attrs)
    _add_mining_schema(link, [_MARGIN_FIELD], model.target)
    output = SubElement(link, "Output")
    for index in ("0", "1"):
        output_attrs = {
            "name": f"probability({index})",
            "feature": "probability",
            "value": index,
        }
        SubElement(output, "OutputField", output_attrs, **_number_type(model))
    positive_table = SubElement(
        link,
        "RegressionTable",
        targetCategory="1",
        intercept=_format_value(model.intercept),
    )
    SubElement(
        positive_table,
        "NumericPredictor",
        name=_MARGIN_FIELD,
        coefficient=_format_value(model.coefficient),
    )
    SubElement(link, "RegressionTable", targetCategory="0", intercept="0.0")
