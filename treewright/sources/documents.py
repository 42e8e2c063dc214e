"""Publish models as PMML documents, and load them from files or from a table of documents."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    col,
    lit,
    octet_length,
    regexp_replace,
    unix_micros,
    when,
    xpath,
    xpath_int,
)

from treewright.functions.values import column, evaluate_once
from treewright.model.ensemble import Ensemble
from treewright.model.pmml_reader import DocumentError, parse_document
from treewright.model.pmml_writer import render_pmml
from treewright.sources import files
from treewright.sources.tables import SCHEMAS, table_path

# Matches the byte order mark and XML declaration, which are irrelevant once the text is decoded.
_XML_PROLOG_PATTERN = r"\A\x{FEFF}?(?:<\?xml\s[^>]*>)?"
# Guards against the JVM XML parser's name length and attribute count limits. Exceeding them would fail the whole job.
_XPATH_UNSUPPORTED_PATTERN = r"""<[^\s<>]{900}|\s[^\s<>"'=]{900,}+\s*=|<[^\s<>]++(?>\s++[^\s<>=]++\s*=\s*(?:"[^"]*"|'[^']*')){900}+"""


class Release(NamedTuple):
    """A stored model and its effective-from timestamp, in microseconds since the Unix epoch."""

    name: str
    published_micros: int
    model: Ensemble


def publish(spark: SparkSession, model: Ensemble, path: str) -> None:
    """Write the model to a new PMML file, creating parent directories, and verify that it can be read back."""
    files.write_text(spark, path, render_pmml(model))
    read_document(spark, path)


def read_document(spark: SparkSession, path: str) -> Ensemble:
    """Load a model from a PMML file."""
    return parse_document(files.read_text(spark, path))


def load_releases(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[Release]:
    """Load the named releases from the ``model_documents`` table, in the order of ``names``.

    Models are shipped to every task, so a document is collected only if it is within the size limit.
    """
    documents_df = spark.read.schema(SCHEMAS["model_documents"]).parquet(
        table_path(data_dir, "model_documents")
    )
    pmml_within_limit = when(octet_length("pmml") <= files.MAX_TEXT_BYTES, col("pmml"))
    requested_df = documents_df.filter(col("model_name").isin(*names))
    rows = requested_df.select(
        "model_name", unix_micros("published_at"), pmml_within_limit
    ).collect()
    releases = {
        name: Release(name, micros, parse_document(pmml))
        for name, micros, pmml in rows
        if pmml is not None
    }
    if missing_names := [name for name in names if name not in releases]:
        raise ValueError(
            f"no document of at most {files.MAX_TEXT_BYTES} bytes is named {', '.join(missing_names)}"
        )
    return [releases[name] for name in names]


def load_stored_model(spark: SparkSession, data_dir: str, name: str) -> Ensemble:
    """Load a model by name from the ``model_documents`` table."""
    return load_releases(spark, data_dir, [name])[0].model


def validate_pmml_documents(
    df: DataFrame, columns: Sequence[str], pmml_col: str = "pmml"
) -> DataFrame:
    """Validate each PMML document on the executors, replacing its text with the validation results.

    ``status`` is ``ok``, ``doctype``, ``malformed`` or ``unsupported``. A valid document also gets
    ``n_trees``, ``n_nodes``, its ``inputs``, and the ``absent_inputs`` that are missing from ``columns``.
    Everything is a native column expression, except for a UDF that checks the text with the parser used for scoring.
    """

    def get_parse_status(document: str | None) -> str:
        try:
            parse_document(document or "")
        except DocumentError as error:
            return error.status
        return "ok"

    @arrow_udf("string")
    def parse_status_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [get_parse_status(document.as_py()) for document in documents], pa.string()
        )

    pmml = column(pmml_col)
    has_doctype = pmml.contains("<!DOCTYPE")
    parsed_df = df.withColumn(
        "status", evaluate_once(parse_status_udf(when(~has_doctype, pmml)))
    )
    is_ok = col("status") == "ok"
    status = when(has_doctype, "doctype").when(
        is_ok & pmml.rlike(_XPATH_UNSUPPORTED_PATTERN), "unsupported"
    )
    validated_df = parsed_df.withColumn(
        "status", evaluate_once(status.otherwise(col("status")))
    )

    valid_xml = when(is_ok, regexp_replace(pmml, _XML_PROLOG_PATTERN, ""))
    tree_xpath = _build_xpath(
        "PMML", *["MiningModel", "Segmentation", "Segment"] * 2, "TreeModel"
    )
    input_xpath = _build_xpath("PMML", "MiningModel", "MiningSchema", "MiningField")
    summary_df = validated_df.withColumns(
        {
            "n_trees": xpath_int(valid_xml, lit(f"count({tree_xpath})")),
            "n_nodes": xpath_int(
                valid_xml,
                lit(f"count({tree_xpath}/descendant::*[local-name() = 'Node'])"),
            ),
            "inputs": xpath(
                valid_xml,
                lit(
                    f"{input_xpath}[not(@usageType = 'target' or @usageType = 'predicted')]/@name"
                ),
            ),
        }
    )
    available_cols = lit(list(columns)).cast("array<string>")
    return summary_df.withColumn(
        "absent_inputs", array_except("inputs", available_cols)
    ).drop(pmml_col)


def _build_xpath(*names: str) -> str:
    """Build an absolute, namespace-agnostic XPath from the given element names."""
    return "".join(f"/*[local-name() = '{name}']" for name in names)
