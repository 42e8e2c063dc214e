"""Parquet result tables that let an interrupted job resume without losing or duplicating rows.

Each write goes to its own ``write_id`` partition and is committed once a marker file of that name appears in
``_commits``. A partial write leaves no commit marker and stays invisible. Files are never overwritten or
deleted, so concurrent reads are safe. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, max_by
from pyspark.sql.types import StructType

from treewright.sources import files

_WRITE_ID = "write_id"


class _VersionedDirectory:
    """Base class that manages a table's commits. Write IDs are prefixed with the version, so they sort in write order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        write_ids = self._writes()
        return int(write_ids[-1].split("-")[0]) if write_ids else -1

    def _writes(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/_commits")

    def _marker(self, write_id: str) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_commits/{write_id}")
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str = "delta",
        folders: Sequence[str] = (),
        **metadata,
    ) -> None:
        write_id = f"{version:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        tagged_df = df.withColumn(_WRITE_ID, lit(write_id))
        tagged_df.write.mode("append").partitionBy(*folders, _WRITE_ID).parquet(
            self.path
        )
        marker = json.dumps({"schema": tagged_df.schema.jsonValue(), **metadata})
        files.write_text(self.spark, f"{self.path}/_commits/{write_id}", marker)

    def _write_once(self, df: DataFrame, version: int | None) -> bool:
        next_version = self.last_version() + 1
        if version is not None and version < next_version:
            return False
        self._write(df, next_version if version is None else version)
        return True

    def _scan(self, write_ids: Sequence[str]) -> DataFrame:
        if not write_ids:
            raise FileNotFoundError(f"no finished write in {self.path}")
        schema = StructType.fromJson(self._marker(write_ids[-1])["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self._folders(write_ids)).filter(
            col(_WRITE_ID).isin(*write_ids)
        )

    def _folders(self, write_ids: Sequence[str]) -> list[str]:
        """Return the directories to scan for the given writes."""
        return [self.path]


class AppendTable(_VersionedDirectory):
    """An append-only table."""

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append rows. Skips the write and returns False if this or a later version is already committed."""
        return self._write_once(df, version)

    def read(self) -> DataFrame:
        """Return the rows of all committed writes."""
        return self._scan(self._writes()).drop(_WRITE_ID)


class KeyedTable(_VersionedDirectory):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, so its cost scales with the delta rather than the table. Reads return
    the latest row per key. After ``max_deltas`` upserts a snapshot is written, and later reads start from it.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_deltas: int = 32
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.max_deltas = max_deltas

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert rows, one per key. Skips them and returns False if this or a later version is already committed."""
        is_new = self._write_once(df, version)
        if len(self._live_writes()) > self.max_deltas:
            self._write(self.read(), self.last_version(), kind="snapshot")
        return is_new

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        write_ids = self._live_writes()
        df = self._scan(write_ids)
        data_cols = [name for name in df.columns if name != _WRITE_ID]
        if len(write_ids) > 1:
            latest_values = [
                max_by(name, _WRITE_ID).alias(name)
                for name in data_cols
                if name not in self.key
            ]
            df = df.groupBy(*self.key).agg(*latest_values)
        return df.select(*data_cols)

    def _folders(self, write_ids: Sequence[str]) -> list[str]:
        """Return only the live writes' directories, to avoid listing superseded files. Empty writes have none."""
        write_dirs = (f"{self.path}/{_WRITE_ID}={write_id}" for write_id in write_ids)
        return [
            write_dir for write_dir in write_dirs if files.exists(self.spark, write_dir)
        ] or [self.path]

    def _live_writes(self) -> list[str]:
        write_ids = self._writes()
        snapshot_index = max(
            (i for i, write_id in enumerate(write_ids) if "-snapshot-" in write_id),
            default=0,
        )
        return write_ids[snapshot_index:]


class PartitionedTable(_VersionedDirectory):
    """A table partitioned by a string column. Each partition is written and replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str) -> None:
        super().__init__(spark, path)
        self.partition_by = partition_by

    def replace(self, df: DataFrame, row_counts: Mapping[str, int]) -> None:
        """Atomically replace the partitions listed in ``row_counts`` with ``df``. Other partitions are unchanged."""
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = df.hint("rebalance", self.partition_by)
        metadata = {"partitions": list(row_counts), "row_counts": dict(row_counts)}
        self._write(
            rebalanced_df,
            self.last_version() + 1,
            folders=[self.partition_by],
            **metadata,
        )

    def row_counts(self) -> dict[str, int]:
        """Return each partition's row count as recorded by its latest write."""
        markers = map(self._marker, self._writes())
        return {
            name: count
            for marker in markers
            for name, count in marker.get("row_counts", {}).items()
        }

    def finished(self) -> dict[str, str]:
        """Return the latest write ID for each committed partition."""
        return {
            name: write_id
            for write_id in self._writes()
            for name in self._marker(write_id)["partitions"]
        }

    def read(self) -> DataFrame:
        """Return the current rows of all committed partitions."""
        current_keys = [
            f"{name}/{write_id}" for name, write_id in self.finished().items()
        ]
        is_current = concat_ws("/", self.partition_by, _WRITE_ID).isin(current_keys)
        return self._scan(self._writes()).filter(is_current).drop(_WRITE_ID)
