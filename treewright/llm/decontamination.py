"""Detect short benchmark items inside long documents using only column expressions and joins.

Similarity is not useful here, since an item may be a thousandth the size of the document that contains it. The search
estimates *containment* instead: the fraction of an item's smallest shingle hashes (its MinHash sketch) found in a
document. Items are partitioned by size (Zhu et al., 2016). A partition's upper size bound determines its sketch length,
and the largest hash in its sketches determines how much of a document is sketched. Every candidate is then verified
against the actual shingles. Items shorter than one shingle get a partition per word count, which documents probe
with windows of that width.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from treewright.llm.columns import bind, document_key, text_or_empty
from treewright.llm.lookup import LookupTable

# Tokens are lowercased runs of letters, marks and digits, so matching ignores case and punctuation.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MATCHES_TYPE = "array<struct<item_id:bigint,containment:double>>"
# Sketch length beyond the number of shingles allowed to be missing, so a single chance hit does not yield a candidate.
EXTRA_MIN_HASHES = 2
_EPSILON = 1e-9


@dataclass(frozen=True, kw_only=True)
class ContainmentSearch:
    """Search settings. A document matches an item if it contains at least ``threshold`` of its distinct word shingles.

    There are no false negatives for sketches of up to ``max_sketch`` hashes. Items that would need a longer sketch are
    missed with a probability of at most ``(1 - threshold) ** max_sketch``, which is 4e-23 by default.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_sketch: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.max_sketch) < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words and max_sketch positive"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Append ``matches`` (the ``item_id`` and exact ``containment`` of each item found) and a ``contaminated`` flag.

    ``items`` must have ``item_id`` and ``text`` columns. Matches are deduplicated and sorted by ``item_id``.
    An item shorter than a shingle is treated as one shingle, and matches any document containing its words consecutively.
    Null texts and texts without words never match. The threshold is inclusive.
    Rows with the same ``doc_id`` are treated as one document and get the matches of all their texts.
    """
    feature_columns = {
        "shingles": _shingles([config.shingle_words]),
        "hashes": bind(
            _tokenize(),
            lambda words: _map_shingles(words, config.shingle_words, xxhash64),
        ),
        "width": least(F.size(_tokenize()), lit(config.shingle_words)),
    }
    distinct_items = (
        items.withColumns(feature_columns)
        .select("item_id", *feature_columns)
        .distinct()
    )
    shingle_sets = LookupTable(
        distinct_items.filter(F.size("shingles") > 0).select(
            xxhash64("shingles").alias("key"), "*"
        )
    )
    texts = docs.select(document_key().alias("doc_key"), "text")
    widths = sorted(
        row.width for row in shingle_sets.table.select("width").distinct().collect()
    ) or [config.shingle_words]

    pairs = shingle_sets.join(
        _find_candidate_pairs(texts, shingle_sets.table, widths, config),
        col("set_key"),
        spread_by=col("doc_key"),
    )
    candidate_items = collect_list(struct("item_id", "shingles")).alias("items")
    candidates = LookupTable(
        pairs.groupBy(col("doc_key").alias("key")).agg(candidate_items)
    )

    def verify_candidates(shingles: Column) -> Column:
        def score_item(item: Column) -> Column:
            containment = F.size(array_intersect(shingles, item.shingles)) / F.size(
                item.shingles
            )
            return struct(
                item.item_id.alias("item_id"), containment.alias("containment")
            )

        return F.filter(
            transform("items", score_item),
            lambda match: match.containment >= config.threshold - _EPSILON,
        )

    verified = candidates.join(texts, col("doc_key"), "inner").select(
        col("doc_key").alias("key"),
        explode(bind(_shingles(widths), verify_candidates)).alias("match"),
    )
    matches = LookupTable(
        verified.groupBy("key").agg(
            sort_array(collect_set("match")).cast(MATCHES_TYPE).alias("matches")
        )
    )
    output_columns = {
        "matches": coalesce("matches", array()),
        "contaminated": col("matches").isNotNull(),
    }
    return matches.join(docs, document_key()).withColumns(output_columns)


def _find_candidate_pairs(
    texts: DataFrame, sets: DataFrame, widths: Sequence[int], config: ContainmentSearch
) -> DataFrame:
    """Return the (``doc_key``, ``set_key``) pairs whose sketches share enough hashes to be a possible match."""

    def max_missing(n_shingles: Column) -> Column:
        return floor((1 - config.threshold) * n_shingles + _EPSILON)

    size = F.size("shingles")
    size_upper_bound = F.pow(2, ceil(log2(size)))
    sketch_length = least(
        max_missing(size_upper_bound) + EXTRA_MIN_HASHES, size, lit(config.max_sketch)
    ).cast("int")
    sketches = (
        sets.withColumnRenamed("key", "set_key")
        .dropDuplicates(["set_key"])
        .select(
            "set_key",
            "width",
            size_upper_bound.alias("partition"),
            (size - max_missing(size)).alias("min_shingles"),
            greatest(sketch_length - max_missing(size), lit(1)).alias("min_hits"),
            F.slice(sort_array(array_distinct("hashes")), 1, sketch_length).alias(
                "key"
            ),
        )
    )
    index = LookupTable(sketches.withColumn("key", explode("key")))
    # Safe to collect: size bounds double between partitions, so there are at most 32, plus one per shorter width.
    partitions = (
        index.table.groupBy("width", "partition")
        .agg(F.min("min_shingles"), F.max("key"))
        .collect()
    )

    def build_sketch(width: int, hashes: Column) -> Column:
        cutoffs = [
            when(F.size(hashes) >= min_size, max_hash)
            for item_width, _, min_size, max_hash in partitions
            if item_width == width
        ]
        cutoff = array_max(array(*cutoffs).cast("array<bigint>"))
        return bind(
            cutoff, lambda limit: F.filter(hashes, lambda value: value <= limit)
        )

    def compute_min_hashes(words: Column) -> Column:
        by_width = (
            bind(_map_shingles(words, width, xxhash64), partial(build_sketch, width))
            for width in widths
        )
        return array_distinct(concat(*by_width))

    probes = texts.select(
        "doc_key", explode(bind(_tokenize(), compute_min_hashes)).alias("minimum")
    )
    hits = index.join(probes, col("minimum"), "inner", spread_by=col("doc_key"))
    hit_counts = hits.groupBy("doc_key", "set_key", "min_hits").count()
    return hit_counts.filter(col("count") >= col("min_hits")).select(
        "doc_key", "set_key"
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)


def _shingles(widths: Sequence[int]) -> Column:
    def build_shingles(words: Column) -> Column:
        return concat(
            *(_map_shingles(words, width, partial(concat_ws, " ")) for width in widths)
        )

    return array_distinct(bind(_tokenize(), build_shingles))


def _map_shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to the words of each shingle. It must ignore the trailing nulls that pad a short text."""

    def shingle_at(word: Column, start: Column) -> Column:
        return combine(
            word, *(get(words, start + offset) for offset in range(1, width))
        )

    return F.slice(
        transform(words, shingle_at), 1, greatest(F.size(words) - width + 1, lit(1))
    )
