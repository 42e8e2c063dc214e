"""Category vocabularies: index each column's values by frequency and look up those indexes.

Vocabularies grow with the data, so each field's size is estimated first. Small ones are collected and broadcast.
Large ones stay distributed: they are indexed in parallel and looked up with a shuffle join that salts the hot keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from treewright.functions.ranges import exclusive_cumsum
from treewright.functions.values import column, evaluate_once, nan_to_null
from treewright.operators.bloom import BloomFilter
from treewright.sources.tables import create_small_dataframe
from treewright.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
# Number of most frequent categories to salt when a vocabulary needs a shuffle join.
HOT_CATEGORIES = 4_096
_BYTES_PER_ENTRY = 64

_SCHEMA = (
    "fit_no int, field_name string, category string, n_rows bigint, category_index int"
)
_KEYS = ["_fit_no", "_category"]


def column_statistics(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the statistics for vocabularies and means in a single aggregation that also supports streaming.

    Each category gets a row with its ``field_name``, ``category`` and ``n_rows``. Each numeric field gets a row
    with an empty ``category``, its non-missing count in ``n_rows`` and its sum in ``total``. The statistics are
    additive across tables.
    """

    def make_entry(name: str, category: Column, value: Column) -> Column:
        return struct(
            lit(name).alias("field_name"),
            category.alias("category"),
            value.alias("value"),
        )

    entries = [
        make_entry(name, column(name).cast("string"), lit(0.0)) for name in categorical
    ]
    entries += [
        make_entry(name, lit(""), nan_to_null(column(name))) for name in numeric
    ]
    unpivoted_df = df.select(*by, inline(array(*entries))).filter(
        col("category").isNotNull()
    )
    grouped = unpivoted_df.groupBy(*by, "field_name", "category")
    return grouped.agg(count("value").alias("n_rows"), F.sum("value").alias("total"))


def estimate_broadcast_bytes() -> Column:
    """Return an aggregate expression estimating the broadcast size of a group's categories, in bytes."""
    return F.sum(octet_length("category").cast("long") + _BYTES_PER_ENTRY)


@dataclass(frozen=True)
class Vocabulary:
    """The categories of one or more fits, indexed from 0 by descending count and then by code point.

    ``table`` has ``fit_no``, ``field_name``, ``category``, ``n_rows`` and ``category_index``. ``listed`` holds the
    same categories in index order, keyed by fit and field, excluding ``large_fields``. ``field_bytes`` is each
    field's estimated size. Whether a field is large affects only the join strategy, never the result.
    """

    table: DataFrame
    listed: Mapping[tuple[int, str], Sequence[str]]
    large_fields: Sequence[str]
    field_bytes: Mapping[str, int]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, field_bytes: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Build a vocabulary from materialized counts. Pass ``field_bytes`` to skip estimating each field's size."""
        counts = counts.select("fit_no", "field_name", "category", "n_rows")
        if field_bytes is None:
            field_bytes = dict(
                counts.groupBy("field_name").agg(estimate_broadcast_bytes()).collect()
            )
        large_fields = [
            name
            for name, n_bytes in field_bytes.items()
            if n_bytes > MAX_BROADCAST_BYTES
        ]
        is_large = col("field_name").isin(large_fields)
        category_lists = defaultdict(list)
        indexed_rows = []
        for row in sorted(
            counts.filter(~is_large).collect(),
            key=lambda row: (-row.n_rows, row.category),
        ):
            categories = category_lists[row.fit_no, row.field_name]
            indexed_rows.append((*row, len(categories)))
            categories.append(row.category)
        vocabulary_df = create_small_dataframe(
            counts.sparkSession, indexed_rows, _SCHEMA
        )
        if large_fields:
            vocabulary_df = vocabulary_df.union(
                checkpoint(_assign_category_indexes(counts.filter(is_large)))
            )
        return cls(vocabulary_df, dict(category_lists), large_fields, field_bytes)

    def look_up(
        self, df: DataFrame, name: str, fit_no: Column, output: str
    ) -> DataFrame:
        """Add the category index of field ``name`` for each row's fit, or null if the value is out of vocabulary."""
        field_df = self.table.filter(col("field_name") == name)
        entries = field_df.select("fit_no", "category", "category_index").toDF(
            *_KEYS, "_index"
        )
        keyed_df = df.withColumns(
            dict(zip(_KEYS, (fit_no, column(name).cast("string"))))
        )
        if name in self.large_fields:
            joined_df = _skew_join(keyed_df, entries)
        else:
            joined_df = keyed_df.join(broadcast(entries), _KEYS, "left")
        return joined_df.select(*map(column, df.columns), col("_index").alias(output))


def describe_statistics(stats_df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Derive each category's ``category_index`` and numeric field's ``mean_value`` from stored column statistics."""
    is_numeric = col("field_name").isin(list(numeric))
    categories_df = Vocabulary.from_counts(
        stats_df.filter(~is_numeric).withColumn("fit_no", lit(0))
    ).table
    zero_counts = [(name, "", 0) for name in numeric]
    numeric_df = (
        create_small_dataframe(
            stats_df.sparkSession,
            zero_counts,
            "field_name string, category string, n_rows bigint",
        )
        .unionByName(stats_df.filter(is_numeric), allowMissingColumns=True)
        .groupBy("field_name", "category")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            try_divide(F.sum("total"), F.sum("n_rows")).alias("mean_value"),
        )
    )
    return categories_df.drop("fit_no").unionByName(
        numeric_df, allowMissingColumns=True
    )


def _skew_join(keyed_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join the vocabulary, resolving hot keys by broadcast and salting them to avoid skew in the shuffle.

    The salt is the source partition ID, which spreads even exact duplicates and is stable across retries.
    A stream cannot be counted in advance, so it uses the most frequent training categories as hot keys, and a
    Bloom filter of the vocabulary identifies unseen categories so that they can be salted too.
    """
    is_resolved = col("_is_hot") | col("_category").isNull()
    if keyed_df.isStreaming:
        top_keys_df = entries.filter(col("_index") < HOT_CATEGORIES)
        join_key = struct(*_KEYS)
        keyed_df = BloomFilter(entries, join_key, entries.count()).test(
            keyed_df, join_key, "_may_be_known"
        )
        is_resolved |= ~col("_may_be_known")
    else:
        counts = keyed_df.groupBy(*_KEYS).count()
        top_keys_df = (
            counts.orderBy(desc("count"), *_KEYS)
            .limit(HOT_CATEGORIES)
            .join(entries, _KEYS, "left")
        )
    hot_lookup_df = top_keys_df.select(
        *_KEYS, col("_index").alias("_hot_index"), lit(True).alias("_is_hot")
    )
    # Without evaluate_once, Spark would turn the constant salt into a filter and drop it from the join keys.
    return (
        keyed_df.join(broadcast(hot_lookup_df), _KEYS, "left")
        .withColumn("_salt", when(is_resolved, spark_partition_id()).otherwise(0))
        .join(
            entries.withColumn("_salt", evaluate_once(lit(0))),
            [*_KEYS, "_salt"],
            "left",
        )
        .withColumn("_index", coalesce("_hot_index", "_index"))
    )


def _assign_category_indexes(counts: DataFrame) -> DataFrame:
    """Index categories within each range partition, then offset by the row counts of the preceding partitions."""
    keys = ["fit_no", "field_name"]
    order = [desc("n_rows"), col("category")]
    partitioned_df = checkpoint(
        counts.repartitionByRange(*keys, *order).withColumn(
            "slice", spark_partition_id()
        )
    )
    offset = exclusive_cumsum("count", Window.partitionBy(*keys).orderBy("slice"))
    # Safe to broadcast: one row per partition and field, regardless of the number of categories.
    offsets_df = (
        partitioned_df.groupBy(*keys, "slice")
        .count()
        .select(*keys, "slice", offset.alias("shift"))
    )
    local_rank = row_number().over(Window.partitionBy(*keys, "slice").orderBy(*order))
    joined_df = partitioned_df.join(broadcast(offsets_df), [*keys, "slice"])
    return joined_df.select(
        *counts.columns,
        (col("shift") + local_rank - 1).cast("int").alias("category_index"),
    )
