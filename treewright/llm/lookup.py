"""Lookup joins against derived tables of any size, with handling for skewed join keys."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from treewright.llm.columns import temp_column_name, with_struct_fields
from treewright.operators.bloom import BloomFilter
from treewright.workspace import checkpoint

MAX_BROADCAST_BYTES = 16 * 2**20
ROW_OVERHEAD_BYTES = 48
# Number of hash buckets per shuffle partition used to measure key skew.
SLOTS_PER_PARTITION = 16


class LookupTable:
    """A table with a ``key`` column, checkpointed to shared storage and sized to choose a join strategy.

    Uses a broadcast join if the estimated size is within ``MAX_BROADCAST_BYTES``, and a shuffle join otherwise. Before
    an inner shuffle join, a size-bounded Bloom filter drops most unmatched rows. All strategies return the same rows.
    A ``per_document`` table grows with the corpus, so it is never broadcast.
    """

    def __init__(self, table: DataFrame, per_document: bool = False) -> None:
        self.table = checkpoint(table)
        row_bytes = ROW_OVERHEAD_BYTES + sum(
            _estimate_bytes(col(field.name), field.dataType) for field in table.schema
        )
        self.n_rows, n_bytes = self.table.agg(F.count("*"), F.sum(row_bytes)).collect()[
            0
        ]
        self.is_small = not per_document and (n_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(
        self,
        df: DataFrame,
        key: Column,
        how: str = "left",
        spread_by: Column | None = None,
        into: str | None = None,
    ) -> DataFrame:
        """Join the table's value columns to ``df`` on ``key``, replacing any columns with the same names.

        If the join key may be skewed, pass a column that varies within a key as ``spread_by``. A shuffle join then
        salts hot keys across tasks in proportion to their row counts. If ``into`` is set, the value columns are
        returned as a single struct column with that name.
        """
        key_name = temp_column_name()
        values_name = into or temp_column_name()
        salt_name = temp_column_name()
        values = struct(*self.table.drop("key").columns)
        left = df.withColumn(
            key_name, key.cast(self.table.schema["key"].dataType.simpleString())
        )
        right = self.table.select(col("key").alias(key_name), values.alias(values_name))
        if how == "inner" and not self.is_small:
            flag_name = temp_column_name()
            flagged = BloomFilter(self.table, col("key"), self.n_rows).test(
                left, col(key_name), flag_name
            )
            left = flagged.filter(col(flag_name)).drop(flag_name)
        if self.is_small:
            joined = left.join(broadcast(right), key_name, how)
        elif spread_by is None:
            joined = left.join(right.hint("merge"), key_name, how)
        else:
            left, right = _salt_skewed_keys(left, right, key_name, salt_name, spread_by)
            joined = left.join(right.hint("merge"), [key_name, salt_name], how)
        joined = joined.drop(key_name, salt_name)
        return (
            joined
            if into
            else with_struct_fields(joined, col(values_name)).drop(values_name)
        )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        return 16 + coalesce(
            octet_length(to_json(value)) + 16 * array_size(value).cast("bigint"), lit(0)
        )
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value).cast("bigint"), lit(0))
    return lit(8)


def _salt_skewed_keys(
    df: DataFrame, table: DataFrame, key_name: str, salt_name: str, spread_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with one salt per row, and ``table`` with each row replicated for every salt of its key.

    At most two buckets per shuffle partition can be hot, which bounds the size of the broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_name = temp_column_name()
    bucket = pmod(xxhash64(key_name), SLOTS_PER_PARTITION * n_partitions)
    bucket_counts = checkpoint(df.groupBy(bucket.alias(bucket_name)).count())
    threshold = (bucket_counts.agg(F.sum("count")).collect()[0][0] or 1) / (
        2 * n_partitions
    )
    hot_buckets = bucket_counts.filter(col("count") > threshold).select(
        bucket_name, ceil(col("count") / threshold).alias(salt_name)
    )
    n_salts = coalesce(col(salt_name), lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.withColumn(bucket_name, bucket).join(
            broadcast(hot_buckets), bucket_name, "left"
        )
        return with_salt_counts.withColumn(salt_name, salt).drop(bucket_name)

    all_salts = explode(sequence(lit(0), n_salts - 1))
    return add_salt(df, pmod(xxhash64(spread_by), n_salts)), add_salt(table, all_salts)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``. Tied rows are kept or dropped together.

    The cutoff is computed from a histogram of the counts, which has fewer than sqrt(2N) entries if they sum to N.
    """
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*").alias("n_rows")).collect(),
        reverse=True,
    )
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )
    return counts.filter(col("count") > cutoff)
