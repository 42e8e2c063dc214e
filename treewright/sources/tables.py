"""Table schemas, batch and streaming readers, and Parquet writers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, json_object_keys, lit, trim, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treewright.functions.values import require_columns
from treewright.sources import files

_PURCHASE_SCHEMA = (
    "merchant string, channel string, amount double, age double, days double"
)
_MEASUREMENT_SCHEMA = "f1 double, f2 string, f3 double"

# The declared schema of every table in a data directory. All columns are nullable.
SCHEMAS = {
    "transactions": f"txn_id bigint, label double, {_PURCHASE_SCHEMA}",
    "score_requests": f"request_id bigint, purchase_id bigint, requested_at timestamp, {_PURCHASE_SCHEMA}",
    "transaction_lines": "line_id bigint, file_name string, line_text string",
    "request_messages": "message_id bigint, sent_at timestamp, payload string",
    "labelled_samples": f"sample_id bigint, {_MEASUREMENT_SCHEMA}, label int",
    "probe_samples": f"probe_id bigint, {_MEASUREMENT_SCHEMA}",
    "model_documents": "model_name string, published_at timestamp, pmml string",
}


def load_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV with a header, using a declared or inferred schema.

    By default Spark reads corrupt records and missing columns as nulls, which a model would silently impute.
    Here a corrupt record fails the job, and a missing column or JSON key raises an error that names it.
    """
    reader = spark.read.format(file_format).option("mode", "FAILFAST")
    if file_format == "csv":
        reader = reader.options(
            header=True, escape='"', inferSchema=schema is None, enforceSchema=False
        )
    if schema is None:
        return reader.load(path)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if file_format == "json":
        _require_json_keys(spark, path, struct_type.names)
    if file_format in ("csv", "json"):
        return reader.schema(struct_type).load(path)
    df = reader.load(path)
    require_columns(df, struct_type.names, f"the schema declared for {path}")
    return df.to(struct_type)


def _require_json_keys(
    spark: SparkSession, path: str, required_keys: Sequence[str]
) -> None:
    """Raise if a required key is missing from every record of a non-empty input. Stops once all keys are found."""
    keys_df = (
        spark.read.text(path)
        .where(trim("value") != "")
        .select(json_object_keys("value").alias("keys"))
    )
    missing = list(required_keys)
    while missing and (
        matched_row := keys_df.where(arrays_overlap("keys", lit(missing))).first()
    ):
        missing = [key for key in missing if key not in matched_row["keys"]]
    if missing and not keys_df.isEmpty():
        raise ValueError(
            f"the schema declared for {path} needs keys that every record lacks: {', '.join(missing)}"
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``: a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return load_table(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a named table as a stream, first validating any existing files against its declared schema."""
    path = table_path(data_dir, name)
    if files.list_names(spark, path):
        read_table(spark, data_dir, name)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    path_glob = re.sub(r"(.)\Z", r"[\1]", path) if files.is_file(spark, path) else path
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, raw_col: str, path: str
) -> DataFrame:
    """Write the ``part=accepted`` and ``part=quarantine`` partitions in one pass, and return the rows of both.

    Only quarantined rows keep the raw record in ``raw_col``, for inspection or replay.
    """
    partition = when(is_rejected, "quarantine").otherwise("accepted")
    routed_df = df.withColumns(
        {"part": partition, raw_col: when(is_rejected, col(raw_col))}
    )
    return write_table(routed_df, path, "part").drop("part", raw_col)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Uses Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
