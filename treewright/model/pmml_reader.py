"""Parse the PMML subset that this library can score: a tree ensemble chained to a logit link.

Documents are untrusted. Any with a DOCTYPE is rejected before parsing to prevent entity expansion and external fetches.
Unsupported constructs that would affect a score raise an error naming the construct instead of being ignored.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from urllib.parse import unquote
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from treewright.model.ensemble import Condition, Ensemble, InputField, Node, Tree
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

MAX_NESTING = 100

# Attributes containing invalid XML characters are percent-encoded, prefixed, and listed by name on their element.
ESCAPED_ATTRIBUTES = "x-escaped"
ESCAPE_PREFIX = "x-escaped:"

# Supported predicate operators, keyed by the tree's missing value strategy.
_OPERATORS = {
    "nullPrediction": ("equal", "lessOrEqual"),
    "defaultChild": ("equal", "notEqual", "lessThan", "greaterOrEqual"),
}
_INPUT_TYPES = ("string", "integer", "float", "double")
_INVALID_TREATMENTS = ("asIs", "asMissing", "asValue", "returnInvalid")

# Maps each name a predicate can reference to its input field and whether it is cast to float32.
_Operands = Mapping[str, tuple[InputField, bool]]


class DocumentError(ValueError):
    """Raised when a document cannot be scored. ``status`` is ``doctype``, ``malformed`` or ``unsupported``."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(f"{status} document: {reason}")
        self.status = status


def parse_document(text: str) -> Ensemble:
    """Parse PMML text into an ensemble. Raises ``DocumentError`` if the document is invalid or unsupported."""
    if "<!DOCTYPE" in text:
        raise DocumentError("doctype", "a DOCTYPE is not allowed")
    try:
        root = ElementTree.fromstring(text)
    except (ElementTree.ParseError, ValueError) as error:
        raise DocumentError("malformed", str(error)) from None
    for element in root.iter():
        element.tag = _local_name(element.tag)
        for name in element.get(ESCAPED_ATTRIBUTES, "").split():
            element.set(
                name, unquote(element.get(name, "").removeprefix(ESCAPE_PREFIX))
            )
    _require(root.tag == "PMML", f"root element {root.tag}")
    for construct in ("Targets", "Interval", "VariableWeight"):
        _require(next(root.iter(construct), None) is None, construct)

    chain = _find_one(root, "MiningModel")
    _, stages = _parse_segments(chain, ["modelChain"])
    _require(len(stages) == 2, f"a chain of {len(stages)} models")
    forest = _find_one(stages[0], "MiningModel")
    link = _find_one(stages[1], "RegressionModel")
    for mining_field in (*forest.iter("MiningField"), *link.iter("MiningField")):
        _require_no_treatment(mining_field)
    target, inputs = _parse_inputs(root, chain)
    operands = {field.name: (field, field.data_type == "float") for field in inputs}
    for scope in (root, chain, forest):
        operands = _with_derived_fields(operands, scope)

    method, segments = _parse_segments(forest, ["sum", "weightedSum"])
    weights = [
        _number(segment.get("weight", "1")) if method == "weightedSum" else 1.0
        for segment in segments
    ]
    roots = [
        _parse_tree(_find_one(segment, "TreeModel"), operands) for segment in segments
    ]
    coefficient, intercept = _parse_link(link, forest)
    float32 = forest.get("x-mathContext") == "float"
    trees = tuple(map(Tree, roots, weights))
    return Ensemble(
        inputs,
        trees,
        coefficient,
        intercept,
        float32,
        _parse_class_codes(chain),
        target,
    )


def _require(condition: bool, construct: str) -> None:
    if not condition:
        raise DocumentError("unsupported", construct)


def _local_name(name: str) -> str:
    return name.rpartition("}")[2].rpartition(":")[2]


def _find_one(parent: Element, path: str) -> Element:
    matches = parent.findall(path)
    if len(matches) != 1:
        child_tags = ", ".join(sorted({child.tag for child in parent})) or "nothing"
        raise DocumentError(
            "unsupported",
            f"{parent.tag} needs exactly one {path} but holds {child_tags}",
        )
    return matches[0]


def _read_attribute(
    element: Element, name: str, allowed: Collection[str], default: str | None = None
) -> str:
    value = element.get(name, default)
    _require(value in allowed, f"{element.tag} with {name}={value}")
    return value


def _number(text: str | None) -> float:
    try:
        number = float(text)
    except (TypeError, ValueError):
        number = math.nan
    _require(math.isfinite(number), f"{text!r} in place of a number")
    return number


def _parse_segments(
    model: Element, allowed_methods: Collection[str]
) -> tuple[str, list[Element]]:
    segmentation = _find_one(model, "Segmentation")
    method = _read_attribute(segmentation, "multipleModelMethod", allowed_methods)
    _read_attribute(
        segmentation,
        "missingPredictionTreatment",
        ["returnMissing", "continue"],
        "continue",
    )
    segments = segmentation.findall("Segment")
    _require(bool(segments), "a Segmentation without segments")
    for segment in segments:
        _find_one(segment, "True")
    return method, segments


def _parse_inputs(root: Element, chain: Element) -> tuple[str, tuple[InputField, ...]]:
    data_fields = {
        field.get("name"): field
        for field in root.iterfind("DataDictionary/DataField[@name]")
    }
    target, inputs = "label", {}
    for mining_field in _find_one(chain, "MiningSchema").iterfind("MiningField"):
        name = mining_field.get("name")
        if mining_field.get("usageType") in ("target", "predicted"):
            target = name
        else:
            _require(
                name in data_fields and name not in inputs,
                f"undeclared or repeated input {name}",
            )
            inputs[name] = _parse_input_field(data_fields[name], mining_field)
    return target, tuple(inputs.values())


def _parse_input_field(data_field: Element, mining_field: Element) -> InputField:
    data_type = _read_attribute(data_field, "dataType", _INPUT_TYPES)
    _read_attribute(mining_field, "outliers", ["asIs"], "asIs")

    def cast(text: str | None) -> str | float | None:
        return text if text is None or data_type == "string" else _number(text)

    values = data_field.findall("Value[@value]")
    for value in values:
        _read_attribute(value, "property", ["valid"], "valid")
    valid_values = tuple(cast(value.get("value")) for value in values)
    missing_fill = cast(mining_field.get("missingValueReplacement"))
    invalid_fill = cast(mining_field.get("invalidValueReplacement"))
    treatment = _read_attribute(
        mining_field,
        "invalidValueTreatment",
        _INVALID_TREATMENTS,
        "returnInvalid" if valid_values else "asIs",
    )
    _require(
        treatment != "asValue" or invalid_fill is not None,
        "asValue without invalidValueReplacement",
    )
    treatment = treatment if invalid_fill is None else "asValue"
    return InputField(
        mining_field.get("name"),
        data_type,
        valid_values,
        missing_fill,
        treatment,
        invalid_fill,
    )


def _require_no_treatment(mining_field: Element) -> None:
    """Reject value treatments in a nested mining schema. They are applied once, by the top-level schema."""
    for name in ("missingValueReplacement", "invalidValueReplacement"):
        _require(name not in mining_field.attrib, f"{name} in an inner MiningSchema")
    _require(
        mining_field.get("missingValueTreatment") != "returnInvalid",
        "missingValueTreatment in an inner MiningSchema",
    )
    for name in ("invalidValueTreatment", "outliers"):
        _read_attribute(mining_field, name, ["asIs"], "asIs")


def _with_derived_fields(operands: _Operands, scope: Element) -> _Operands:
    """Return the operands plus the scope's derived fields. Only numeric casts to float or double are supported."""
    resolved = dict(operands)
    for container_tag in ("TransformationDictionary", "LocalTransformations"):
        for derived in scope.iterfind(f"{container_tag}/DerivedField"):
            field_ref = _find_one(derived, "FieldRef")
            name = field_ref.get("field")
            _require(
                name in resolved and not resolved[name][0].is_text,
                f"a field derived from {name}",
            )
            _require(
                field_ref.get("mapMissingTo") is None, "FieldRef with mapMissingTo"
            )
            casts_to_float32 = (
                _read_attribute(derived, "dataType", ["float", "double"]) == "float"
            )
            field, source_is_float32 = resolved[name]
            resolved[derived.get("name")] = (
                field,
                source_is_float32 or casts_to_float32,
            )
    return resolved


def _parse_tree(model: Element, operands: _Operands) -> Node:
    operands = _with_derived_fields(operands, model)
    _read_attribute(model, "functionName", ["regression"])
    strategy = _read_attribute(model, "missingValueStrategy", _OPERATORS)
    is_binary = strategy == "defaultChild"
    if not is_binary:
        _read_attribute(model, "noTrueChildStrategy", ["returnLastPrediction"])
    keep_internal_scores = model.get("noTrueChildStrategy") == "returnLastPrediction"

    def parse_node(
        element: Element, condition: Condition | None, is_default: bool, depth: int
    ) -> Node:
        _require(depth <= MAX_NESTING, "a tree that nests too deeply")
        default_child_id = element.get("defaultChild") if is_binary else None
        children = tuple(
            parse_node(
                child,
                _parse_condition(
                    _find_one(child, "SimplePredicate"), operands, _OPERATORS[strategy]
                ),
                default_child_id is not None and child.get("id") == default_child_id,
                depth + 1,
            )
            for child in element.findall("Node")
        )
        if is_binary and children:
            split_fields = {child.condition.field for child in children}
            _require(
                len(children) == 2 and len(split_fields) == 1,
                "a binary split that is not two-way on one field",
            )
            _require(
                sum(child.is_default for child in children) == 1,
                "a split without one default child",
            )
        has_score = (
            not children
            or not is_binary
            or (keep_internal_scores and "score" in element.attrib)
        )
        score = _number(element.get("score")) if has_score else None
        return Node(condition, score, children, element.get("id"), is_default)

    root = _find_one(model, "Node")
    _find_one(root, "True")
    return parse_node(root, None, False, 0)


def _parse_condition(
    predicate: Element, operands: _Operands, allowed_operators: Collection[str]
) -> Condition:
    name = predicate.get("field")
    value = predicate.get("value")
    comparison = _read_attribute(predicate, "operator", allowed_operators)
    _require(name in operands, f"a test of the undeclared field {name}")
    field, narrow = operands[name]
    if not field.is_text:
        return Condition(field.name, comparison, _number(value), narrow)
    _require(
        comparison in ("equal", "notEqual") and value is not None,
        f"{comparison} on the text field {name}",
    )
    return Condition(field.name, comparison, value)


def _parse_link(link: Element, forest: Element) -> tuple[float, float]:
    _read_attribute(link, "normalizationMethod", ["logit"])
    _require(
        len(link.findall("RegressionTable")) == 2, "a link for other than two classes"
    )
    table = _find_one(link, "RegressionTable[@targetCategory='1']")
    predictor = _find_one(table, "NumericPredictor")
    _require(
        len(table) == 1 and _number(predictor.get("exponent", "1")) == 1,
        "a link that is not linear",
    )
    output_fields = {
        output.get("name"): output for output in forest.iterfind("Output/OutputField")
    }
    _require(
        predictor.get("name") in output_fields,
        "a link that does not read the ensemble's output",
    )
    _read_attribute(
        output_fields[predictor.get("name")],
        "feature",
        ["predictedValue"],
        "predictedValue",
    )
    return _number(predictor.get("coefficient")), _number(table.get("intercept"))


def _parse_class_codes(chain: Element) -> tuple[float, float]:
    mapping = chain.find("Output/OutputField/MapValues")
    if mapping is None:
        return 0.0, 1.0
    input_col = _local_name(_find_one(mapping, "FieldColumnPair").get("column", ""))
    output_col = _local_name(mapping.get("outputColumn", ""))
    rows = [
        {cell.tag: cell.text for cell in row}
        for row in mapping.iterfind("InlineTable/row")
    ]
    codes = {_number(row.get(input_col)): _number(row.get(output_col)) for row in rows}
    _require(0 in codes and 1 in codes, "a class table without classes 0 and 1")
    return codes[0], codes[1]
