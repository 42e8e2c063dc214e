"""Distributed training state: all cells and their current log-odds under each model.

This is the only place the library uses an RDD. Training makes hundreds of passes over the same arrays, which
gain nothing from the query optimiser, and planning each pass as a DataFrame job doubles its latency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64

from treewright.functions.values import column
from treewright.training import block_tasks
from treewright.training.block_tasks import (
    CellBlock,
    FieldGroups,
    LeafTables,
    ModelKey,
    add_leaves,
)
from treewright.workspace import checkpoint

# Target (cell, model) pairs per task until all cores are in use. Smaller tasks are not worth the startup overhead.
CELLS_PER_TASK = 80_000
MAX_BYTES_PER_TASK = 256 * 2**20
# Limits on the number and total size of partial results that one process should receive per pass.
MAX_FAN_IN = 32
MAX_MERGED_BYTES = 512 * 2**20
UPDATES_PER_CHECKPOINT = 10

Sums = TypeVar("Sums")


class CellTable(NamedTuple):
    """A checkpointed table of cells, with its cell count and its (optionally weighted) source row counts."""

    cells: DataFrame
    n_cells: int
    n_positive: float
    n_rows: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[Column],
        label: str,
        weight: Column | None = None,
    ) -> CellTable:
        """Count positive and total rows grouped by ``keys``. A label other than 0 or 1 fails the job."""
        label_error = raise_error(lit(f"{label} must be 0 or 1 in every training row"))
        valid_label = (
            when(column(label) == 1, 1)
            .when(column(label) == 0, 0)
            .otherwise(label_error)
        )
        weight = lit(1) if weight is None else weight
        grouped = df.groupBy(*(key.alias(f"field_{i}") for i, key in enumerate(keys)))
        cells = checkpoint(
            grouped.agg(
                F.sum(valid_label * weight).alias("n_positive"),
                F.sum(weight).alias("n_rows"),
            )
        )
        table = cls(
            cells,
            *cells.agg(F.count("*"), F.sum("n_positive"), F.sum("n_rows")).collect()[0],
        )
        if not table.n_cells:
            raise ValueError("there are no rows to train on")
        return table


def _partition_cells(
    tables: Sequence[CellTable], n_models: Sequence[int], n_cores: int
) -> DataFrame:
    """Union all cells, tagged with ``table_no``, into balanced partitions that each span as few tables as possible.

    Each pass waits for its last task, so a task count above the core count is rounded up to a multiple of it.
    """
    costs = [table.n_cells * count for table, count in zip(tables, n_models)]
    n_bytes = 8 * sum(costs) + sum(
        4 * len(table.cells.columns) * table.n_cells for table in tables
    )
    n_tasks = max(
        min(math.ceil(sum(costs) / CELLS_PER_TASK), n_cores),
        math.ceil(n_bytes / MAX_BYTES_PER_TASK),
    )
    if n_tasks > n_cores:
        n_tasks += -n_tasks % n_cores
    cells = reduce(
        DataFrame.union,
        (table.cells.withColumn("table_no", lit(i)) for i, table in enumerate(tables)),
    )
    end, size = (
        lit(list(values)).cast("array<bigint>")[col("table_no")]
        for values in (accumulate(costs), costs)
    )
    offset = end - size + pmod(xxhash64(*tables[0].cells.columns), size)
    return cells.repartitionById(n_tasks, (offset / sum(costs) * n_tasks).cast("int"))


class BlockCache:
    """Cached blocks of cells. A lost block is recomputed from the last checkpoint and the trees added since.

    ``starts`` holds, for each table, the initial log-odds of every model trained on it. All tables must have
    the same columns.
    """

    def __init__(
        self, tables: Sequence[CellTable], starts: Sequence[Sequence[float]]
    ) -> None:
        self._context = tables[0].cells.sparkSession.sparkContext
        cells = _partition_cells(
            tables, list(map(len, starts)), self._context.defaultParallelism
        )
        packed_df = cells.mapInArrow(block_tasks.pack, block_tasks.PACKED_SCHEMA)
        self._cached: list[RDD] = []
        self._n_updates = 0
        self._move_to(
            packed_df.rdd.map(partial(block_tasks.start_block, starts=starts))
        )
        self._n_partitions = self._cached[-1].getNumPartitions()

    def aggregate(
        self,
        sum_partition: Callable[[Iterable[CellBlock]], Iterable[Sums]],
        merge: Callable[[Sums, Sums], Sums],
        n_bytes: int,
    ) -> Sums:
        """Run one aggregation pass, tree-reducing partial results of up to ``n_bytes`` each to limit driver load."""
        fan_in = min(MAX_FAN_IN, max(2, MAX_MERGED_BYTES // n_bytes))
        depth = max(1, math.ceil(math.log(self._n_partitions, fan_in)))
        total = self._cached[-1].mapPartitions(sum_partition).treeReduce(merge, depth)
        self._release(keep=1)
        return total

    def add_leaves(
        self,
        new_leaves: Mapping[ModelKey, LeafTables],
        finished_models: Collection[ModelKey],
        joints: Sequence[FieldGroups],
    ) -> None:
        """Add completed trees to the cached log-odds and drop finished models. Evaluated lazily on the next pass."""
        leaves_bc = self._context.broadcast(new_leaves)
        self._update_to(
            self._cached[-1].mapPartitions(
                lambda blocks: add_leaves(
                    blocks, leaves_bc.value, finished_models, joints
                )
            )
        )

    def update(self, transform: Callable[[CellBlock], CellBlock]) -> None:
        """Apply ``transform`` to every block. Evaluated lazily on the next pass."""
        self._update_to(self._cached[-1].map(transform))

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        self._release(keep=0)

    def _update_to(self, blocks: RDD) -> None:
        self._n_updates += 1
        self._move_to(blocks)
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def _move_to(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
