"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language is modeled by a static context tree of byte n-gram counts. A byte is encoded in the longest context
where it was observed, after an escape from each longer context (method C, with exclusion). The predicted language
is the one with the shortest total code length.

An n-gram is packed into one integer: a sentinel 1 followed by its bytes. Shifting out the last byte gives its context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    sequence,
    sha2,
    shiftright,
    when,
)

from treewright.llm.batches import (
    blockwise_udf,
    find_sorted,
    iter_grouped_blocks,
    to_struct_array,
    utf8_bytes,
)
from treewright.llm.columns import row_key, text_or_empty, with_struct_fields
from treewright.llm.lookup import LookupTable, most_frequent
from treewright.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_ORDER = 6
# Number of bytes encoded per chunk, regardless of text length.
STRIDE_BYTES = 2**21
# Contexts are sharded by their low 12 bits: the last byte and half of the preceding byte.
N_SHARDS = 2**12
COUNTS_TYPE = "lang string, string bigint, count bigint"
PREDICTION_TYPE = "lang_pred string, score double, code_bits double"


class ContextTree:
    """N-gram counts for one language. Each count array ends with a default for missing n-grams or contexts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        sort_indices = np.argsort(ngrams)
        self.strings = ngrams[sort_indices]
        counts = counts[sort_indices].astype(float)
        self.counts = np.append(counts, 0.0)
        self.contexts, context_ids = np.unique(self.strings >> 8, return_inverse=True)
        suffix_counts = self.counts[
            find_sorted(
                self.strings,
                _ngram_suffixes(self.strings, _ngram_lengths(self.strings) - 1),
            )
        ]
        self.totals = np.append(np.bincount(context_ids, counts), 0.0)
        self.n_successors = np.append(np.bincount(context_ids), 0)
        # Total count of each context's successors in the next shorter context, excluded there after an escape.
        self.ruled_out = np.append(np.bincount(context_ids, suffix_counts), 0.0)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        lengths = _ngram_lengths(ngrams)
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for length in range(lengths.max(initial=0), 0, -1):
            idx = np.flatnonzero(is_pending & (lengths >= length))
            suffixes = _ngram_suffixes(ngrams[idx], length)
            counts = self.counts[find_sorted(self.strings, suffixes)]
            contexts = find_sorted(self.contexts, suffixes >> 8)
            escapes = np.maximum(self.n_successors[contexts], 1)
            bits[idx] += np.log2(
                (self.totals[contexts] - excluded[idx] + escapes)
                / np.where(counts, counts, escapes)
            )
            excluded[idx], is_pending[idx] = self.ruled_out[contexts], counts == 0
        n_unseen_bytes = 256 - self.n_successors[0]
        return bits + is_pending * np.log2(max(n_unseen_bytes, 1))


@dataclass(frozen=True)
class LanguageIdentifier:
    """PPM language classifier holding a ``count`` per n-gram (``string``) and ``lang``.

    ``order`` is the maximum context length in bytes. ``trees`` holds the same counts by language if they are small
    enough to send to every task, and is None otherwise.
    """

    counts: DataFrame
    languages: Sequence[str]
    trees: Mapping[str, ContextTree] | None
    order: int
    max_nodes: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
    ) -> LanguageIdentifier:
        """Count the byte n-grams in ``text`` for each ``lang``, ignoring rows where either is null.

        Counts are never pruned. ``max_nodes`` limits how many counts or code lengths are sent to each task, so it
        affects the execution plan but not the result.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        count_fn = partial(_count_ngrams, order=order)
        longest_ngrams = (
            docs.select("lang", "text").dropna().mapInArrow(count_fn, COUNTS_TYPE)
        )
        total = F.sum("count").alias("count")
        ngram = col("string")
        sentinels = [256**length for length in range(1, order + 2)]
        suffixes = array_compact(
            array(
                *(
                    when(ngram >= sentinel, sentinel + ngram % sentinel)
                    for sentinel in sentinels
                )
            )
        )
        all_ngrams = (
            longest_ngrams.groupBy("lang", "string")
            .agg(total)
            .withColumn("string", explode(suffixes))
        )
        counts = checkpoint(all_ngrams.groupBy("lang", "string").agg(total))
        node_counts = dict(counts.groupBy("lang").count().collect())
        trees = (
            _trees(counts.toArrow()) if sum(node_counts.values()) <= max_nodes else None
        )
        return cls(counts, sorted(node_counts), trees, order, max_nodes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Append ``lang_pred``, its posterior probability ``score`` and its ``code_bits``, using only ``text``.

        The prior is uniform, and ties go to the first language in code point order. Texts that are null or contain
        no letters get ``und``, score 0 and null bits, as do all texts if the model has no languages.
        """
        if self.trees is None:
            return self._predict_by_join(docs)
        identify_fn = partial(_identify_languages, trees=self.trees, order=self.order)
        return with_struct_fields(
            docs, blockwise_udf(identify_fn, PREDICTION_TYPE)("text")
        )

    def price(self, ngrams: DataFrame) -> DataFrame:
        """Append ``bits``, the per-language code lengths of the last byte of each n-gram in ``string``.

        Contexts shorter than two bytes are replicated to every shard that escapes to them, so each context is
        co-located with all its suffixes. A single shard therefore gives the same code lengths as the full trees.
        """
        ngram = col("string")
        context = shiftright("string", 8)
        sharded_ngrams = ngrams.withColumn("shard", context % N_SHARDS)
        shards = (
            when(ngram < 256**2, sequence(lit(0), lit(N_SHARDS - 1)))
            .when(ngram < 256**3, sequence(context % 256, lit(N_SHARDS - 1), lit(256)))
            .otherwise(array(context % N_SHARDS))
        )
        active_shards = [
            row.shard for row in sharded_ngrams.select("shard").distinct().collect()
        ]
        nodes = self.counts.withColumn("shard", explode(shards)).filter(
            col("shard").isin(active_shards)
        )
        languages = self.languages
        schema = ngrams.withColumn("bits", lit(None).cast("array<double>")).schema

        def score_shard(shard_ngrams: pa.Table, counts: pa.Table) -> pa.Table:
            trees = _trees(counts)
            bits = np.array(
                [
                    trees[lang].code_lengths(shard_ngrams["string"].to_numpy())
                    for lang in languages
                ]
            )
            return shard_ngrams.drop_columns("shard").append_column(
                "bits", _as_lists(bits)
            )

        return (
            sharded_ngrams.groupBy("shard")
            .cogroup(nodes.groupBy("shard"))
            .applyInArrow(score_shard, schema)
        )

    def _predict_by_join(self, docs: DataFrame) -> DataFrame:
        """Score each distinct n-gram once, then look up the most frequent during the scan and join the rest."""
        languages = self.languages
        count_fn = partial(_count_ngrams, order=self.order)
        ngram_counts = docs.select(lit("").alias("lang"), "text").mapInArrow(
            count_fn, COUNTS_TYPE
        )
        code_lengths = checkpoint(
            self.price(
                checkpoint(
                    ngram_counts.groupBy("string").agg(F.sum("count").alias("count"))
                )
            )
        )
        common_ngrams, bits = _collect_common_code_lengths(
            code_lengths, len(languages), self.max_nodes
        )
        score_udf = blockwise_udf(
            partial(
                _score_common_ngrams,
                common=common_ngrams,
                prices=bits,
                order=self.order,
            ),
            "has_letter boolean, bits array<double>, rare array<struct<string:bigint,count:bigint>>",
        )
        key = (
            row_key("text") if "doc_id" in docs.columns else sha2(text_or_empty(), 256)
        )
        partial_scores = docs.select(
            key.alias("key"), score_udf("text").alias("part")
        ).select("key", "part.*")
        partial_scores = checkpoint(partial_scores.dropDuplicates(["key"]))
        code_length_lookup = LookupTable(
            code_lengths.select(col("string").alias("key"), "bits")
        )
        contributions = code_length_lookup.join(
            partial_scores.select("key", inline("rare")), col("string")
        ).unionByName(
            partial_scores.select("key", "has_letter", "bits", lit(1).alias("count")),
            allowMissingColumns=True,
        )
        total_bits = array(
            *(F.sum(col("bits")[i] * col("count")) for i in range(len(languages)))
        )
        doc_scores = contributions.groupBy("key").agg(
            total_bits.alias("bits"), F.max("has_letter").alias("has_letter")
        )

        def predict_batch(bits: pa.Array, has_letter: pa.Array) -> pa.Array:
            return _build_predictions(
                _as_matrix(bits, len(languages)),
                has_letter.to_numpy(zero_copy_only=False),
                languages,
            )

        predictions = doc_scores.select(
            "key",
            arrow_udf(predict_batch, PREDICTION_TYPE)("bits", "has_letter").alias(
                "verdict"
            ),
        )
        return LookupTable(
            predictions.select("key", "verdict.*"), per_document=True
        ).join(docs, key)


def compute_code_lengths(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> np.ndarray:
    """Return each text's total code length in bits per language, with shape (n_languages, n_texts)."""
    bits = np.zeros((len(trees), len(texts)))
    for ngrams, offsets in _iter_byte_ngrams(texts, order):
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        nonempty = np.flatnonzero(np.diff(offsets))
        for lang_bits, tree in zip(bits, trees.values()):
            lang_bits[nonempty] += np.add.reduceat(
                tree.code_lengths(distinct)[ngram_ids], offsets[nonempty]
            )
    return bits


def _trees(counts: pa.Table) -> dict[str, ContextTree]:
    by_language = (
        counts.group_by("lang")
        .aggregate([("string", "list"), ("count", "list")])
        .sort_by("lang")
    )
    columns = (by_language[name] for name in ("lang", "string_list", "count_list"))
    return {
        lang.as_py(): ContextTree(ngrams.values.to_numpy(), counts.values.to_numpy())
        for lang, ngrams, counts in zip(*columns)
    }


def _collect_common_code_lengths(
    prices: DataFrame, n_languages: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent n-grams, sorted by value, and their code lengths.

    The code length matrix has shape (n_languages, n_ngrams) and at most ``limit`` entries.
    """
    top_ngrams = most_frequent(prices, limit // n_languages).toArrow().sort_by("string")
    return top_ngrams["string"].to_numpy(), _as_matrix(
        top_ngrams["bits"].combine_chunks(), n_languages
    )


def _score_common_ngrams(
    texts: pa.Array, common: np.ndarray, prices: np.ndarray, order: int
) -> pa.StructArray:
    """Return each text's ``has_letter`` flag, per-language bits for common n-grams, and counts of the remaining ones."""
    bits = np.zeros((len(prices), len(texts)))
    rare_chunks = [np.zeros((3, 0), np.int64)]
    for ngrams, text_offsets in _iter_byte_ngrams(texts, order):
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy()
        common_ids = find_sorted(common, distinct)[ngram_ids]
        text_ids = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        is_common = common_ids >= 0
        pairs, counts = np.unique(
            text_ids[~is_common] * len(distinct) + ngram_ids[~is_common],
            return_counts=True,
        )
        rare_chunks.append(
            np.array([pairs // len(distinct), distinct[pairs % len(distinct)], counts])
        )
        common_ids = common_ids[is_common]
        text_ids = text_ids[is_common]
        for lang_bits, code_lengths in zip(bits, prices):
            lang_bits += np.bincount(text_ids, code_lengths[common_ids], len(texts))
    text_ids, ngrams, counts = np.concatenate(rare_chunks, axis=1)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    rare_ngrams = pa.ListArray.from_arrays(
        offsets, to_struct_array(string=ngrams, count=counts)
    )
    return to_struct_array(
        has_letter=_has_letter(texts), bits=_as_lists(bits), rare=rare_ngrams
    )


def _as_lists(bits: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, bits.size + 1, len(bits)), bits.T.ravel()
    )


def _as_matrix(bits: pa.ListArray, n_languages: int) -> np.ndarray:
    return bits.flatten().to_numpy().reshape(-1, n_languages).T


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(
        zero_copy_only=False
    )


def _identify_languages(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> pa.StructArray:
    bits = (
        compute_code_lengths(texts, trees, order)
        if trees
        else np.zeros((1, len(texts)))
    )
    return _build_predictions(bits, _has_letter(texts) & bool(trees), list(trees))


def _build_predictions(
    bits: np.ndarray, is_known: np.ndarray, languages: Sequence[str]
) -> pa.StructArray:
    min_bits = bits.min(axis=0)
    return to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(
            np.where(is_known, bits.argmin(axis=0), len(languages))
        ),
        score=is_known / np.exp2(min_bits - bits).sum(axis=0),
        code_bits=pa.array(min_bits, mask=~is_known),
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        block for batch in batches for block in iter_grouped_blocks(batch, ["lang"])
    ):
        for ngrams, _ in _iter_byte_ngrams(block["text"], order):
            distinct, counts = pc.value_counts(ngrams).flatten()
            lang = pa.repeat(block["lang"][0], len(counts))
            yield pa.record_batch({"lang": lang, "string": distinct, "count": counts})


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed n-grams and text offsets per chunk. Each byte gets up to ``order`` context bytes from its text."""
    data, text_offsets = utf8_bytes(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), STRIDE_BYTES):
        end = min(start + STRIDE_BYTES, len(data))
        ngrams = np.ones(end - start, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + offset : end + offset]
        for length in range(order, 0, -1):
            prefix_ends = text_offsets[:-1] + length - 1
            idx = prefix_ends[(prefix_ends >= start) & (prefix_ends < end)] - start
            ngrams[idx] = _ngram_suffixes(ngrams[idx], length)
        yield ngrams, np.clip(text_offsets, start, end) - start


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(1, MAX_ORDER + 2), ngrams, side="right")


def _ngram_suffixes(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return ngrams & sentinel - 1 | sentinel
