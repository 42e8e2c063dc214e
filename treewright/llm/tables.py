"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treewright.sources.tables import load_table, table_path
from treewright.workspace import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return load_table(spark, table_path(data_dir, name), SCHEMAS[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a small scan to use every core."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
