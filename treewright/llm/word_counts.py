"""Corpus-wide word counts, and a smoothed word-frequency model used as a baseline."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    log10,
    octet_length,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from treewright.llm.batches import (
    blockwise_udf,
    iter_grouped_blocks,
    split_words,
    to_struct_array,
)
from treewright.llm.columns import row_key
from treewright.llm.lookup import LookupTable, most_frequent
from treewright.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

# Longer words are excluded from the common-word list sent to every task, which also bounds its size in bytes.
MAX_COMMON_WORD_BYTES = 64
PSEUDO_COUNT = 0.5


def count_words(
    docs: DataFrame, group_cols: Sequence[str] = (), lower: bool = False
) -> DataFrame:
    """Return the ``count`` of each ``word``, grouped by ``group_cols``. With ``lower``, text is ASCII-lowercased."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in iter_grouped_blocks(batch, group_cols)
        ):
            words = split_words(
                pc.ascii_lower(block["text"]) if lower else block["text"]
            )
            distinct_words, counts = pc.value_counts(words.values).flatten()
            group_keys = {
                name: pa.repeat(block[name][0], len(counts)) for name in group_cols
            }
            yield pa.record_batch(
                group_keys | {"word": distinct_words, "count": counts}
            )

    schema = docs.select(
        *group_cols, col("text").alias("word"), lit(None).cast("bigint").alias("count")
    ).schema
    return (
        docs.select(*group_cols, "text")
        .mapInArrow(count_partition, schema)
        .groupBy(*group_cols, "word")
        .agg(F.sum("count").alias("count"))
    )


def common_words(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect up to ``limit`` of the most frequent short words and their counts, by descending count, then word."""
    common = most_frequent(
        counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES), limit
    )
    table = (
        common.select("word", "count")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


@dataclass(frozen=True)
class WordFrequencies:
    """Counts of all training tokens: ASCII-lowercased words, plus one end-of-text token per text."""

    counts: DataFrame
    n_words: int
    n_distinct_words: int
    n_texts: int

    @classmethod
    def of(cls, docs: DataFrame) -> WordFrequencies:
        """Count the words in all texts. Null text is treated as empty, and rows are not deduplicated."""
        counts = checkpoint(count_words(docs, lower=True))
        n_words, n_distinct_words = counts.agg(F.sum("count"), count("*")).collect()[0]
        return cls(counts, n_words or 0, n_distinct_words, docs.count())

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.n_words + self.n_texts

    def score(self, docs: DataFrame, n_common_words: int = 200_000) -> DataFrame:
        """Append ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``.

        ``base_score`` is the log10 probability of the tokens with additive smoothing: 0.5 is added to every count,
        including that of a single unknown token. Null or empty text has only an end token, and each row is scored on
        its own text regardless of its id. Common words are looked up during the scan and only the long tail is joined,
        which keeps hot keys out of the shuffle; ``n_common_words`` affects the query plan but not the result.
        """
        common = common_words(self.counts, n_common_words)
        score_common_udf = blockwise_udf(
            partial(
                _score_common_words,
                common=common["word"],
                counts=common["count"].to_numpy(),
            ),
            "n_words bigint, log_counts double, rare array<string>",
        )
        partial_scores = docs.select(
            row_key("text").alias("key"), score_common_udf("text").alias("part")
        )
        exploded = partial_scores.select(
            "key", "part.n_words", "part.log_counts", posexplode_outer("part.rare")
        )
        # A document's first exploded row carries its common-word totals, even if it has no rare words.
        is_first = coalesce("pos", lit(0)) == 0
        is_rare = col("pos").isNotNull()
        exploded = exploded.select(
            "key",
            when(is_rare, col("col"))
            .otherwise(format_string(" %d", xxhash64("key")))
            .alias("word"),
            is_rare.alias("is_rare"),
            when(is_first, struct("n_words", "log_counts")).alias("common"),
        )
        log_count = log10(coalesce("count", lit(0)) + PSEUDO_COUNT)
        totals = (
            exploded.join(self.counts, "word", "left")
            .groupBy("key")
            .agg(
                count("common").alias("n_copies"),
                (F.sum("common.n_words") + count_if("is_rare")).alias("n_words"),
                (F.sum("common.n_words") + count("count")).alias("n_known"),
                (
                    F.sum("common.log_counts")
                    + F.sum(when(col("is_rare"), log_count).otherwise(0.0))
                ).alias("logs"),
            )
        )
        vocab_size = self.n_distinct_words + bool(self.n_texts) + 1
        log_total = math.log10(self.n_tokens + PSEUDO_COUNT * vocab_size)
        log_counts = col("logs") / col("n_copies") + math.log10(
            self.n_texts + PSEUDO_COUNT
        )
        n_tokens = expr("n_words div n_copies") + 1
        scores = totals.select(
            "key",
            n_tokens.alias("n_tokens"),
            (expr("n_known div n_copies") + int(bool(self.n_texts))).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
        )
        return LookupTable(scores, per_document=True).join(docs, row_key("text"))


def _score_common_words(
    texts: pa.Array, common: pa.Array, counts: np.ndarray
) -> pa.StructArray:
    """Return each text's number of common words, the sum of their smoothed log10 counts, and its rare words."""
    words = split_words(pc.ascii_lower(texts))
    ranks = pc.fill_null(pc.index_in(words.values, common), -1).to_numpy()
    is_common = ranks >= 0
    text_indices = words.text_nos[is_common]
    log_counts = np.log10(counts + PSEUDO_COUNT)[ranks[is_common]]
    n_common = np.bincount(text_indices, minlength=len(texts))
    rare = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(words.counts - n_common)),
        words.values.filter(~is_common),
    )
    log_count_sums = np.bincount(text_indices, log_counts, len(texts)).astype(float)
    return to_struct_array(n_words=n_common, log_counts=log_count_sums, rare=rare)
