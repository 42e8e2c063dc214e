"""Distributed connected components, using edge contraction within partitions and pointer jumping across them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from treewright.llm.lookup import LookupTable
from treewright.sources.tables import write_table
from treewright.workspace import make_unique_path, register_module_by_value

register_module_by_value(__name__)

LINKS_PER_TASK = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return each node's root, the smallest node in its component."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``id`` and ``label``, return each ``id`` with its component's smallest ID as ``label``.

    The smallest ID of a component has no row. Each iteration partitions edges by their larger endpoint to avoid skew
    from high-degree roots, and is materialized as a table so that losing an executor recomputes only that iteration.
    """
    spark = edges.sparkSession
    edges = write_table(edges.select("id", "label"), make_unique_path(spark, "links"))
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    while True:
        contracted = edges.repartition(n_partitions, "id").mapInArrow(
            _contract_edges, "id bigint, label bigint"
        )
        forest = write_table(contracted, make_unique_path(spark, "links"))
        parent_endpoint = struct(
            col("label").alias("id"), lit(None).cast("bigint").alias("label")
        )
        endpoints = forest.select(inline(array(struct("id", "label"), parent_endpoint)))
        is_unconverged = (F.min("label") != F.max("label")) | count("label").between(
            1, count("*") - 1
        )
        nodes = endpoints.groupBy(col("id").alias("key")).agg(
            when(is_unconverged, F.min("label")).alias("above")
        )
        unconverged_nodes = LookupTable(nodes.dropna())
        if not unconverged_nodes.n_rows:
            return forest
        with_grandparents = unconverged_nodes.join(
            forest, col("label"), spread_by=col("id")
        )
        edges = with_grandparents.select(
            "id", coalesce("above", "label").alias("label")
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    if edge_arrays := [
        np.stack([values.to_numpy() for values in batch.columns]) for batch in batches
    ]:
        ids, node_indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        labels = ids[merge_roots(np.arange(len(ids)), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"id": ids[ids != labels], "label": labels[ids != labels]}
        )
