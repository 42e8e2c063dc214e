"""Near-duplicate detection using b-bit MinHash, with every match verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. The distinct sets are then bucketed by LSH band and
grouped into candidate clusters by comparing their packed signatures. Only the texts in those clusters are
shuffled, once, for exact comparison.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from treewright.llm.batches import blockwise_udf
from treewright.llm.columns import row_key, temp_column_name
from treewright.llm.components import connected_components
from treewright.llm.linking import compute_chunk_count, link_members
from treewright.llm.lookup import LookupTable
from treewright.llm.minhash import SKETCH_TYPE, MinHash
from treewright.llm.overlap_bounds import filter_by_overlap_bound
from treewright.workspace import checkpoint


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near-duplicate documents, appending ``n_shingles``, ``component_id`` and ``kept`` columns.

    Each document is represented by its set of word shingles, with A to Z lowercased. Two documents are linked if
    their similarity is at or above the threshold. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and the document with that id is marked ``kept``. A text that is null or has no words has an empty
    set and no links. Each row is linked by its own text, so duplicate rows get identical results. A null
    ``doc_id`` is kept only if its component has no non-null id.
    """
    return LookupTable(_groups(docs, minhash).drop("n_rows"), per_document=True).join(
        docs, row_key("text")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with the input schema and no duplicate rows."""
    temp_col = temp_column_name()
    groups = _groups(docs, minhash)
    duplicate_lookup = LookupTable(
        groups.filter(~col("kept") | (col("n_rows") > 1)).select("key", "kept")
    )
    flagged = duplicate_lookup.join(docs, row_key("text"), into=temp_col)
    is_kept = col(temp_col).kept
    unique_rows = flagged.filter(is_kept.isNull()).drop(temp_col)
    if duplicate_lookup.table.filter("kept").count() == 0:
        return unique_rows
    duplicate_rows = flagged.filter(is_kept).withColumn(temp_col, row_key("text"))
    return unique_rows.union(duplicate_rows.dropDuplicates([temp_col]).drop(temp_col))


def _groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the deduplication result for each row ``key``, with the key's row count as ``n_rows``."""
    sketch = blockwise_udf(minhash.sketch, SKETCH_TYPE)("text").alias("sketch")
    sketches = docs.select(
        row_key("text").alias("row"), octet_length("text").alias("n_bytes"), sketch
    )
    sketches = checkpoint(sketches.select("row", "n_bytes", "sketch.*"))

    # Any row can represent its shingle set. Checkpointing keeps the generated ids stable; their values affect no result.
    details = struct("row", "n_bytes", "n_shingles", "signature", "bands")
    canonical = min_by(details, struct(isnull("row.doc_id"), "row"))
    sets = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(canonical.alias("first"), count("*").alias("n"))
    )
    sets = checkpoint(
        sets.select(monotonically_increasing_id().alias("id"), "digest", "n", "first.*")
    )

    shared_buckets = checkpoint(_shared_buckets(sets))
    prefilter = partial(_prefilter_members, docs=docs, sets=sets, minhash=minhash)
    clusters = connected_components(
        link_members(
            _band_members(sets, shared_buckets), minhash.match_signatures, prefilter
        )
    )
    candidates = _cluster_members(docs, sets, shared_buckets, clusters)
    components = connected_components(
        link_members(candidates, minhash.match_texts, prefilter)
    )

    labeled = sets.select("id", "digest", "n", "row.doc_id").join(
        _with_roots(components), "id", "left"
    )
    labeled = labeled.filter((col("n") > 1) | col("label").isNotNull())
    labeled = checkpoint(
        labeled.select("digest", "doc_id", coalesce("label", "id").alias("label"))
    )
    min_doc_ids = LookupTable(
        labeled.groupBy(col("label").alias("key")).agg(
            F.min("doc_id").alias("component_id")
        )
    )
    groups = min_doc_ids.join(labeled, col("label"), spread_by=col("digest"))
    groups = LookupTable(groups.select(col("digest").alias("key"), "component_id"))

    rows = groups.join(
        sketches.select("row", "digest", "n_shingles"),
        col("digest"),
        spread_by=col("row"),
    )
    component_id = coalesce("component_id", "row.doc_id")
    results = rows.select(
        col("row").alias("key"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row.doc_id")).alias("kept"),
    )
    return results.groupBy(results.columns).agg(count("*").alias("n_rows"))


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Return one row per set ``id`` and LSH bucket it shares with other sets, with the bucket's ``n_members``."""
    entries = sets.select("id", explode("bands").alias("group"))
    sizes = entries.groupBy(col("group").alias("key")).agg(
        count("*").alias("n_members")
    )
    return LookupTable(sizes.filter(col("n_members") > 1)).join(
        entries, col("group"), "inner", spread_by=col("id")
    )


def _band_members(sets: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    members = shared_buckets.join(
        sets.select("id", col("signature").alias("payload")), "id"
    )
    n_chunks = compute_chunk_count(
        col("n_members"), col("n_members") * length("payload")
    )
    return members.withColumns({"n_chunks": n_chunks, "is_central": lit(False)})


def _cluster_members(
    docs: DataFrame, sets: DataFrame, shared_buckets: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the sets that belong to a candidate cluster, joined to the text of their canonical rows.

    The member in the largest buckets is marked as central, since that is where the original of many edited copies falls.
    """
    centralities = shared_buckets.groupBy("id").agg(
        F.sum("n_members").alias("centrality")
    )
    members = (
        _with_roots(clusters)
        .join(centralities, "id")
        .join(sets.select("id", "row", "n_bytes"), "id")
    )
    members = LookupTable(members.withColumnsRenamed({"row": "key", "label": "group"}))
    n_members = count("*")
    cluster_stats = members.table.groupBy(col("group").alias("key")).agg(
        n_members.alias("n_members"),
        compute_chunk_count(n_members, F.sum("n_bytes")).alias("n_chunks"),
        max_by("id", "centrality").alias("center"),
    )
    texts = members.join(docs.select("doc_id", "text"), row_key("text"), "inner")
    texts = texts.select("group", "id", col("text").alias("payload")).dropDuplicates(
        ["id"]
    )
    texts_with_stats = LookupTable(cluster_stats).join(
        texts, col("group"), spread_by=col("id")
    )
    return texts_with_stats.withColumn("is_central", col("id") == col("center")).drop(
        "center"
    )


def _prefilter_members(
    members: DataFrame,
    links: DataFrame,
    docs: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Keep members whose full shingle set could match a group member not yet connected to them by ``links``."""
    member_sets = sets.join(members, "id", "semi").join(
        connected_components(links), "id", "left"
    )
    owner = coalesce("label", "id").alias("owner")
    owner_lookup = LookupTable(
        member_sets.select(col("row").alias("key"), "id", "n_shingles", owner)
    )
    texts = owner_lookup.join(
        docs.select("doc_id", "text"), row_key("text"), "inner"
    ).dropDuplicates(["id"])
    return filter_by_overlap_bound(members, checkpoint(texts), minhash)


def _with_roots(components: DataFrame) -> DataFrame:
    """Add a self-labeled row for the root of each component."""
    return components.union(
        components.select(col("label").alias("id"), "label").distinct()
    )
