"""Linear-time pruning of candidates that have too many unshared shingles to match another member of their group.

Pages that share one long passage, and heavily edited copies of one text, fall into the same groups without being
duplicates. Sets of sizes m and n can reach Jaccard similarity t only if they share at least t / (1 + t) * (m + n)
shingles (Xiao et al., 2008). A set's number of shared shingles therefore bounds the size of any set it can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, floor

from treewright.llm.batches import blockwise_udf
from treewright.llm.lookup import LookupTable
from treewright.llm.minhash import MinHash
from treewright.workspace import checkpoint


def filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop ``members`` whose overlap bound rules out a match with any member of their ``group`` with a different owner.

    ``texts`` has one row per member ``id``, with ``text``, ``n_shingles`` and ``owner`` columns. Members with the
    same owner are already in the same component, so shingles shared only among them are not counted.
    """
    size = col("n_shingles")
    max_match_size = col("max_partner")
    with_bounds = checkpoint(members.join(_match_size_bounds(texts, minhash), "id"))
    # A set can be the smaller side of a matching pair only if its bound is at least its own size.
    eligible_by_group = with_bounds.filter(max_match_size >= size).groupBy(
        col("group").alias("key")
    )
    min_sizes = LookupTable(eligible_by_group.agg(F.min(size).alias("smallest")))
    with_min_size = min_sizes.join(with_bounds, col("group"), spread_by=col("id"))
    return with_min_size.filter(max_match_size >= col("smallest")).select(
        members.columns
    )


def _match_size_bounds(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the maximum size of a matching set for each ``id``, omitting sets whose bound is too low for any match."""
    shingles = blockwise_udf(minhash.shingle_lists, "array<bigint>")("text")
    entries = texts.select(
        "id", "owner", "n_shingles", explode(shingles).alias("shingle")
    )
    shingle_flags = entries.groupBy(col("shingle").alias("key")).agg(
        (F.min("owner") < F.max("owner")).alias("is_shared")
    )
    shared = LookupTable(shingle_flags.filter("is_shared")).join(
        entries, col("shingle"), "inner", spread_by=col("id")
    )
    max_match_size = ceil(count("*") * (1 + 1 / minhash.threshold)) - col("n_shingles")
    bounds = shared.groupBy("id", "n_shingles").agg(max_match_size.alias("max_partner"))
    return bounds.filter(
        col("max_partner") >= floor(minhash.threshold * col("n_shingles"))
    )
