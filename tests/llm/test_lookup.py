"""Test that broadcast and shuffle lookups return the same rows, and that the shuffle join salts hot keys."""

from operator import add

from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, spark_partition_id, when

from tests.support import physical_plan
from treewright.llm import lookup
from treewright.llm.columns import prefix_scan
from treewright.llm.lookup import LookupTable, most_frequent
from treewright.sources.tables import create_small_dataframe


def test_table_over_broadcast_threshold_uses_salted_shuffle_join(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9_000).withColumn(
        "name", when(col("id") % 3 > 0, 7).otherwise(col("id") % 1_000)
    )
    lookup_df = session.range(500).select(
        col("id").alias("key"), (2 * col("id")).alias("double")
    )
    expected = sorted(LookupTable(lookup_df).join(skewed_df, col("name")).collect())
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1_000)
    joined_df = LookupTable(lookup_df).join(skewed_df, col("name"), spread_by=col("id"))
    assert "SortMergeJoin" in physical_plan(joined_df, capsys)
    assert sorted(joined_df.collect()) == expected
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_000
    )


def test_most_frequent_does_not_split_ties(spark):
    counts = create_small_dataframe(
        spark, zip("abcde", [9, 5, 5, 5, 1]), "word string, count bigint"
    )
    assert [most_frequent(counts, limit).count() for limit in (0, 3, 4, 9)] == [
        0,
        1,
        4,
        5,
    ]


def test_prefix_scan_computes_cumulative_sums_for_short_arrays(spark):
    arrays_df = spark.range(20).select(
        array_repeat(lit(1), col("id").cast("int")).alias("ones")
    )
    actual = sorted(
        row[0] for row in arrays_df.select(prefix_scan(col("ones"), add)).collect()
    )
    assert actual == [list(range(1, length + 1)) for length in range(20)]
