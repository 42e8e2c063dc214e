"""Perplexity-based quality filtering using language models trained on trusted text.

Each language has an interpolated modified Kneser-Ney model (Chen and Goodman, 1998). Its counts are stored in a
sharded table, and document n-grams are shuffled to the shards for scoring (Brants et al., 2007). Texts are hashed into
two folds and scored by the other fold's model, so neither a document nor its exact copies leak into its own score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    log10,
    octet_length,
    percentile,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from treewright.llm import ngram_tasks as tasks
from treewright.llm.columns import document_key, fingerprint, text_or_empty
from treewright.llm.lookup import LookupTable, most_frequent
from treewright.llm.word_counts import MAX_COMMON_WORD_BYTES
from treewright.workspace import checkpoint

# Maximum bytes of text whose n-grams are routed to one shard replica. Hot shards get more replicas.
MAX_BYTES_PER_REPLICA = 64 * 2**20
# Quantiles are exact over log10 perplexities rounded to this many decimals, which bounds their cardinality.
QUANTILE_DECIMALS = 3


@dataclass(frozen=True, kw_only=True)
class PerplexityFilter:
    """Settings for the language models and the perplexity threshold.

    Training uses all trusted text in each language. Counts are split into at least ``n_shards`` shards, and enough that
    each task aggregates at most about ``max_training_bytes`` of text; neither setting affects the results.
    Words outside a model's ``vocabulary_size`` most frequent share the unknown token's probability as if there were
    ``n_unknown_words`` of them. ``max_known_words`` caps the combined vocabulary size to bound the data sent to tasks;
    above it, the largest vocabularies are truncated to the same length. A language's threshold is ``tolerance`` times
    the ``quantile`` of the perplexities of all its trusted documents, and requires at least ``min_trusted`` of them.
    """

    order: int = 3
    vocabulary_size: int = 32_000
    max_known_words: int = 2_000_000
    n_unknown_words: int = 1_000_000
    n_shards: int = 8
    max_training_bytes: int = 64 * 2**20
    quantile: float = 0.99
    tolerance: float = 2.0
    min_trusted: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.order <= tasks.MAX_ORDER:
            raise ValueError(f"order must be from 2 to {tasks.MAX_ORDER}")
        if self.vocabulary_size > tasks.ID_MASK + 1 - tasks.FIRST_WORD:
            raise ValueError(
                f"vocabulary_size must be at most {tasks.ID_MASK + 1 - tasks.FIRST_WORD}"
            )


@dataclass(frozen=True)
class KneserNey:
    """Two Kneser-Ney models per language, one per fold, stored as a table with one row per shard."""

    shards: DataFrame
    layout: tasks.ShardLayout
    unknown_cost: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: PerplexityFilter = PerplexityFilter(),
        trusted: LookupTable | None = None,
    ) -> KneserNey:
        """Count n-grams per ``lang``, using only documents whose ``doc_id`` is a key of ``trusted`` if it is given.

        Words that occur only once are counted as the unknown token.
        """
        model_keys = fingerprint("lang").alias("language"), _fold_id().alias("fold")
        texts = docs.select(
            *model_keys,
            "text",
            _text_size_bytes().alias("n_bytes"),
            *(["doc_id"] if trusted else []),
        )
        if trusted:
            texts = trusted.join(texts, col("doc_id"), "inner")
        sizes = texts.groupBy(*tasks.MODEL_KEYS).agg(F.sum("n_bytes").alias("n_bytes"))
        max_corpus_bytes = sizes.agg(F.max("n_bytes")).collect()[0][0] or 0
        n_shards = max(
            settings.n_shards, math.ceil(max_corpus_bytes / settings.max_training_bytes)
        )
        texts = texts.select(*tasks.MODEL_KEYS, "text")
        layout = tasks.ShardLayout(
            _vocabularies(texts, settings, n_shards), settings.order, n_shards
        )
        partial_counts = texts.mapInArrow(
            partial(tasks.count_blocks, layout=layout), tasks.COUNTS_SCHEMA
        )
        merge = tasks.make_count_merger(layout.order, layout.n_spread)
        shards = partial_counts.groupBy(*tasks.SHARD_KEYS).applyInArrow(
            merge, tasks.SHARD_SCHEMA
        )
        return cls(checkpoint(shards), layout, math.log10(settings.n_unknown_words))

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (words plus the end token) and ``perplexity`` for each document ``key`` that has a model."""
        replicas = self._replicas(docs)
        texts = docs.select(
            document_key().alias("key"),
            fingerprint("lang").alias("language"),
            (1 - _fold_id()).alias("fold"),
            "text",
        )
        requests = replicas.join(
            texts, col("language"), spread_by=col("key")
        ).mapInArrow(
            partial(tasks.request_blocks, layout=self.layout), tasks.REQUEST_SCHEMA
        )
        by_model = self.shards.select(*tasks.MODEL_KEYS, "summary").groupBy(
            *tasks.MODEL_KEYS
        )
        summaries = by_model.applyInArrow(tasks.merge_summaries, tasks.SUMMARY_SCHEMA)
        model_key = struct(*tasks.MODEL_KEYS)
        with_summary = LookupTable(
            summaries.select(model_key.alias("key"), "summary")
        ).join(self.shards, model_key)
        shards = replicas.join(with_summary, col("language"))
        replicated = shards.withColumn(
            "replica", explode(sequence(lit(0), get("n_replicas", "shard") - 1))
        )
        cogrouped = requests.groupBy(*tasks.SHARD_KEYS, "replica").cogroup(
            replicated.groupBy(*tasks.SHARD_KEYS, "replica")
        )
        costs = cogrouped.applyInArrow(
            tasks.make_request_scorer(self.layout, self.unknown_cost), tasks.COST_SCHEMA
        )
        perplexity = F.pow(10.0, F.sum("cost") * tasks.COST_UNIT / F.sum("n_tokens"))
        return costs.groupBy("key").agg(
            F.sum("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
        )

    def _replicas(self, docs: DataFrame) -> LookupTable:
        """Compute each shard's replica count per language from its share of the text."""
        loads = dict(self.shards.groupBy("shard").agg(F.sum("n_tokens")).collect())
        shares = [
            loads.get(shard, 0) / (sum(loads.values()) or 1)
            for shard in range(self.layout.n_shards)
        ]
        sizes = checkpoint(
            docs.groupBy(fingerprint("lang").alias("key")).agg(
                F.sum(_text_size_bytes()).alias("n_bytes")
            )
        )
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        bytes_per_replica = min(
            MAX_BYTES_PER_REPLICA,
            (sizes.agg(F.sum("n_bytes")).collect()[0][0] or 1) / (2 * n_cores),
        )
        replica_counts = (
            floor(col("n_bytes") * share / bytes_per_replica).cast("int") + 1
            for share in shares
        )
        return LookupTable(
            sizes.select("key", array(*replica_counts).alias("n_replicas"))
        )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: PerplexityFilter = PerplexityFilter()
) -> DataFrame:
    """Append ``n_tokens``, ``perplexity``, the per-language ``max_perplexity`` and ``kept`` to every document.

    ``trusted`` lists the ``doc_id`` of known-good documents; nulls and duplicates in it are ignored. A null ``lang``
    is treated as a separate language, and null text is scored as empty. A document is rejected only if its
    perplexity is strictly above the threshold. If a language has too little trusted text for a model or threshold,
    the affected columns are null and the document is kept. Rows with the same ``doc_id`` are scored as one document.
    """
    trusted_keys = (
        trusted.select(col("doc_id").cast("bigint").alias("key")).dropna().distinct()
    )
    trusted_lookup = LookupTable(trusted_keys.withColumn("is_trusted", lit(True)))
    model = KneserNey.fit(docs, settings, trusted_lookup)
    scores = LookupTable(model.perplexities(docs), per_document=True)

    languages = docs.select(
        col("doc_id").alias("key"), fingerprint("lang").alias("language")
    ).distinct()
    trusted_scores = languages.join(trusted_keys, "key", "semi").join(
        scores.table, "key"
    )
    quantile = percentile(
        F.round(log10("perplexity"), QUANTILE_DECIMALS), settings.quantile
    )
    threshold = when(
        count("*") >= settings.min_trusted, settings.tolerance * F.pow(10.0, quantile)
    )
    thresholds = LookupTable(
        trusted_scores.groupBy(col("language").alias("key")).agg(
            threshold.alias("max_perplexity")
        )
    )

    scored_docs = thresholds.join(
        scores.join(docs, document_key()), fingerprint("lang"), spread_by=col("doc_id")
    )
    return scored_docs.withColumn(
        "kept", coalesce(col("perplexity") <= col("max_perplexity"), lit(True))
    )


def _vocabularies(
    texts: DataFrame, settings: PerplexityFilter, n_shards: int
) -> dict[tuple[int, int], pa.Array]:
    """Build each model's vocabulary by descending count, then word. Truncate by rank so no language displaces another."""
    count_words = partial(
        tasks.word_blocks, n_shards=n_shards, max_bytes=MAX_COMMON_WORD_BYTES
    )
    shards = texts.mapInArrow(count_words, tasks.PACKED_WORDS_SCHEMA).groupBy(
        *tasks.SHARD_KEYS
    )
    words = shards.applyInArrow(
        tasks.make_word_merger(settings.vocabulary_size), tasks.WORDS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy(*tasks.MODEL_KEYS).orderBy(desc("count"), "word")
    )
    ranked = checkpoint(
        words.withColumn("rank", rank).filter(col("rank") <= settings.vocabulary_size)
    )
    rank_weighted = ranked.withColumn(
        "count", settings.vocabulary_size + 1 - col("rank")
    )
    top_words = (
        most_frequent(rank_weighted, settings.max_known_words).toArrow().sort_by("rank")
    )
    word_lists = top_words.group_by(tasks.MODEL_KEYS, use_threads=False).aggregate(
        [("word", "list")]
    )
    return {
        (row["language"], row["fold"]): pa.array(row["word_list"], pa.string())
        for row in word_lists.to_pylist()
    }


def _fold_id() -> Column:
    return pmod(xxhash64(text_or_empty()), 2).cast("int")


def _text_size_bytes() -> Column:
    """Return the text size in bytes, plus one for the end token."""
    return octet_length(text_or_empty()).cast("bigint") + 1
