"""Exactly-once streaming sinks that process all available data and then stop."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from treewright.sources.stored import KeyedTable
from treewright.sources.tables import create_small_dataframe


def _run_available_now(writer: DataStreamWriter, base_dir: str) -> None:
    writer.option("checkpointLocation", f"{base_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def append_stream(df: DataFrame, base_dir: str) -> DataFrame:
    """Append a stream to the Parquet table ``base_dir/table`` and return the full table."""
    _run_available_now(
        df.writeStream.format("parquet").option("path", f"{base_dir}/table"), base_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{base_dir}/table")


def store_batches(
    df: DataFrame,
    base_dir: str,
    mode: str,
    write_batch: Callable[[DataFrame, int], bool],
) -> None:
    """Call ``write_batch`` with each micro-batch and its version.

    The callback must return False if that version was already written. Version 0 is an empty batch, so the
    tables exist before any data arrives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id + 1):
            # Spark only commits a batch's state if the batch is evaluated, so a replayed batch cannot be skipped.
            batch_df.write.format("noop").mode("append").save()

    write_batch(
        create_small_dataframe(df.sparkSession, [], df.schema.toNullable().toDDL()), 0
    )
    _run_available_now(
        df.writeStream.outputMode(mode).foreachBatch(process_batch), base_dir
    )


def upsert_stream(
    aggregated_df: DataFrame, base_dir: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into ``base_dir/table`` and return the full table."""
    table = KeyedTable(aggregated_df.sparkSession, f"{base_dir}/table", key_columns)
    store_batches(aggregated_df, base_dir, "update", table.upsert)
    return table.read()
