"""Shared test helpers for Parquet I/O, DuckDB queries, assertions and reference metrics."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from treewright.sources.tables import SCHEMAS


def read_arrow(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def add_file(data_dir, name, table):
    """Append a Parquet part file to the named table's directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (Path(data_dir) / f"{name}.parquet").exists():
                connection.from_arrow(read_arrow(data_dir, name)).create(name)
        return pa.table(connection.sql(statement))


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def _normalize_types(table):
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in order, comparing floats with a relative tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _values_match(
            tuple(left), tuple(right), tolerance
        ), f"{tuple(left)} is not {tuple(right)}"


def assert_same_table(df, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows, ignoring row order."""
    tables = [_normalize_types(df.toArrow()), _normalize_types(expected)]
    assert tables[0].column_names == tables[1].column_names
    dtypes = [
        [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]
        for table in tables
    ]
    assert dtypes[0] == dtypes[1]
    sort_keys = [
        (field.name, "ascending")
        for field in tables[0].schema
        if field.name == "prediction"
        or not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    assert_same_rows(
        *(
            [list(row.values()) for row in table.sort_by(sort_keys).to_pylist()]
            for table in tables
        )
    )


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing all positive-negative pairs. Return None if either class is absent."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    concordant_pairs = sum(
        np.sum(negatives < score) + np.sum(negatives == score) / 2
        for score in positives
    )
    return float(concordant_pairs / (len(positives) * len(negatives)))
