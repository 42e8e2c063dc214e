"""Executor-side functions for extracting, sharding, counting and scoring n-grams.

An n-gram is encoded as one integer of 16-bit token ids: its context, nearest token first, then the predicted token.
N-grams are sharded by the nearest token, so one shard holds all the counts above unigrams needed to score them.
The most frequent tokens would cause shard skew, so their trigrams are salted (*spread*) with the farthest token,
and their bigram counts are summed across shards.
N-grams are shuffled as sorted, compressed arrays, which are a fraction of the size of one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext

from treewright.llm.batches import (
    find_sorted,
    iter_grouped_blocks,
    split_words,
    utf8_bytes,
)
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

START, END, UNKNOWN, FIRST_WORD = range(4)
ID_BITS = 16
ID_MASK = 2**ID_BITS - 1
MAX_ORDER = 3
MAX_SPREAD_TOKENS = 64
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Costs (negative log10 probabilities) are integer multiples of this unit, so totals do not depend on summation order.
COST_UNIT = 1e-7

MODEL_KEYS = ["language", "fold"]
SHARD_KEYS = [*MODEL_KEYS, "shard"]
PACKED_WORDS_SCHEMA = (
    "language bigint, fold int, shard int, words binary, counts binary"
)
WORDS_SCHEMA = "language bigint, fold int, word string, count bigint"
COUNTS_SCHEMA = "language bigint, fold int, shard int, ngrams binary, counts binary"
SHARD_SCHEMA = f"{COUNTS_SCHEMA}, n_tokens bigint, summary binary"
SUMMARY_SCHEMA = "language bigint, fold int, summary binary"
REQUEST_SCHEMA = "language bigint, fold int, shard int, replica int, keys array<bigint>, entries binary"
COST_SCHEMA = "key bigint, n_tokens bigint, cost bigint"


class ShardLayout(NamedTuple):
    """Tokenization and sharding parameters: per-model vocabularies, n-gram order and shard count."""

    vocabularies: Mapping[tuple[int, int], pa.Array]
    order: int
    n_shards: int

    def vocabulary(self, rows: pa.RecordBatch | pa.Table) -> pa.Array:
        """Return the vocabulary for ``rows``, which must all belong to the same model."""
        return self.vocabularies.get(
            tuple(rows[name][0].as_py() for name in MODEL_KEYS),
            pa.array([], pa.string()),
        )

    @property
    def n_spread(self) -> int:
        """Token ids below this value are salted. Higher ids are less frequent, so each fills only part of a shard."""
        return (
            min(FIRST_WORD + self.n_shards // 4, MAX_SPREAD_TOKENS)
            if self.order > 2
            else 0
        )


class _SmoothedOrder(NamedTuple):
    """One n-gram order of a smoothed shard. Each value array ends with the default for unseen keys."""

    ngrams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


def word_blocks(
    batches: Iterable[pa.RecordBatch], n_shards: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard word counts for each block of training texts, skipping words longer than ``max_bytes``."""
    for block in (
        block for batch in batches for block in iter_grouped_blocks(batch, MODEL_KEYS)
    ):
        word_counts = pc.value_counts(split_words(block["text"]).values).sort(
            by="values"
        )
        words, counts = word_counts.filter(
            pc.less_equal(pc.binary_length(word_counts.field("values")), max_bytes)
        ).flatten()
        data, offsets = utf8_bytes(words)
        shard_ids = np.add.reduceat(data, offsets[:-1], dtype=np.int64) % n_shards
        shard_indices = _indices_by_shard(shard_ids, n_shards)
        yield _row_per_shard(
            block,
            words=[
                zstandard.compress(
                    " ".join(words.take(idx).to_numpy(False)).encode(), 1
                )
                for idx in shard_indices
            ],
            counts=[_pack(counts.to_numpy()[idx]) for idx in shard_indices],
        )


def merge_words(partials: pa.Table, limit: int) -> pa.Table:
    """Return a shard's top ``limit`` words, excluding singletons, ordered by descending count and then by word."""
    words = split_words(
        pa.array(
            [
                zstandard.decompress(blob.as_buffer()).decode()
                for blob in partials["words"]
            ]
        )
    ).values
    counts = np.concatenate([*map(_unpack, partials["counts"])]).astype(np.int64)
    totals = (
        pa.table({"word": words, "n": counts})
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    frequent = totals.filter(pc.greater(totals["n_sum"], 1)).sort_by(
        [("n_sum", "descending"), ("word", "ascending")]
    )
    model_columns = {
        name: pa.repeat(partials[name][0], len(frequent)) for name in MODEL_KEYS
    }
    return pa.table(
        model_columns | {"word": frequent["word"], "count": frequent["n_sum"]}
    )[:limit]


def make_word_merger(limit: int) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``merge_words`` as a single-argument function for ``applyInArrow``."""
    return lambda partials: merge_words(partials, limit)


def count_blocks(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard n-gram counts for each block of training texts."""
    for block in (
        block for batch in batches for block in iter_grouped_blocks(batch, MODEL_KEYS)
    ):
        ngrams, counts = np.unique(
            _extract_ngrams(block, layout)[0], return_counts=True
        )
        shard_indices = _partition_ngrams(ngrams, layout)
        yield _row_per_shard(
            block,
            ngrams=[_pack(ngrams[idx]) for idx in shard_indices],
            counts=[_pack(counts[idx]) for idx in shard_indices],
        )


def merge_counts(partials: pa.Table, order: int, n_spread: int) -> pa.Table:
    """Sum a shard's partial counts and compute its contribution to the model-wide summary.

    The summary holds the counts of counts (1 to 4) for each order above 1, then each token's continuation count
    (its number of distinct preceding tokens). Both exclude bigrams of salted tokens, whose partial counts come last.
    """
    ngrams, counts = (
        np.concatenate([*map(_unpack, partials[name])]) for name in ("ngrams", "counts")
    )
    ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
    counts = np.bincount(ngram_idx, counts).astype(np.int64)
    (bigrams, bigram_counts), *higher_orders = _counts_by_order(ngrams, counts, order)
    bigrams, is_local = bigrams.astype(np.intp), bigrams >= n_spread << ID_BITS
    histograms = map(
        _count_of_counts,
        (bigram_counts[is_local], *(level_counts for _, level_counts in higher_orders)),
    )
    continuations = np.bincount(bigrams[is_local] & ID_MASK, minlength=ID_MASK + 1)
    summary = np.concatenate(
        [
            *histograms,
            continuations,
            np.bincount(
                bigrams[~is_local], bigram_counts[~is_local], n_spread << ID_BITS
            ),
        ]
    )
    values = {
        "ngrams": _pack(ngrams),
        "counts": _pack(counts),
        "n_tokens": counts.sum(),
        "summary": _pack(summary),
    }
    return pa.table(
        {name: partials[name][:1] for name in SHARD_KEYS}
        | {name: [value] for name, value in values.items()}
    )


def make_count_merger(order: int, n_spread: int) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``merge_counts`` as the single-argument function that ``applyInArrow`` expects."""
    return lambda partials: merge_counts(partials, order, n_spread)


def merge_summaries(shards: pa.Table) -> pa.Table:
    """Sum the summaries of a model's shards."""
    summary = _pack(sum(map(_unpack, shards["summary"])))
    return pa.table(
        {name: shards[name][:1] for name in MODEL_KEYS} | {"summary": [summary]}
    )


def request_blocks(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard scoring requests for each block of texts, tagging each n-gram with its text's index in the block.

    The replica is derived from the partition id, so a retried task routes every text the same way as the failed attempt.
    """
    partition_id = TaskContext.get().partitionId()
    for block in (
        block for batch in batches for block in iter_grouped_blocks(batch, MODEL_KEYS)
    ):
        ngrams, text_idx = _extract_ngrams(block, layout)
        entries = np.sort(ngrams << ID_BITS | text_idx)
        yield _row_per_shard(
            block,
            replica=partition_id % block["n_replicas"][0].values.to_numpy(),
            keys=[block["key"].to_numpy()] * layout.n_shards,
            entries=[
                _pack(entries[idx])
                for idx in _partition_ngrams(entries >> ID_BITS, layout)
            ],
        )


def score_requests(
    requests: pa.Table, shard: pa.Table, layout: ShardLayout, unknown_cost: float
) -> pa.Table:
    """Return, for each requested text, the number of tokens scored by this shard and their total cost."""
    keys, n_tokens, costs = ([np.zeros(0, np.int64)] for _ in range(3))
    if len(requests) and len(shard):
        unigrams, levels = _smooth(shard, layout)
        for text_keys, entries in zip(
            requests["keys"], map(_unpack, requests["entries"])
        ):
            ngrams = entries >> ID_BITS
            text_idx = (entries & ID_MASK).astype(np.intp)
            token_costs = unknown_cost * (ngrams & ID_MASK == UNKNOWN) - np.log10(
                _probability(ngrams, unigrams, levels)
            )
            keys.append(text_keys.values.to_numpy())
            n_tokens.append(np.bincount(text_idx, minlength=len(text_keys)))
            costs.append(
                np.bincount(
                    text_idx, np.rint(token_costs / COST_UNIT), len(text_keys)
                ).astype(np.int64)
            )
    return pa.table(
        {
            "key": np.concatenate(keys),
            "n_tokens": np.concatenate(n_tokens),
            "cost": np.concatenate(costs),
        }
    )


def make_request_scorer(
    layout: ShardLayout, unknown_cost: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Wrap ``score_requests`` as a two-argument function for a cogrouped ``applyInArrow``."""
    return lambda requests, shard: score_requests(requests, shard, layout, unknown_cost)


def _extract_ngrams(
    block: pa.RecordBatch, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per word and end-of-text token, along with the index of each n-gram's text."""
    words = split_words(block["text"])
    padding = MAX_ORDER - 1
    ranks = pc.index_in(words.values, layout.vocabulary(block))
    tokens = np.full(len(ranks) + MAX_ORDER * len(block), START, np.uint64)
    word_positions = np.arange(len(ranks)) + MAX_ORDER * words.text_nos + padding
    tokens[word_positions] = (
        pc.fill_null(ranks, UNKNOWN - FIRST_WORD).to_numpy() + FIRST_WORD
    )
    tokens[np.cumsum(words.counts + MAX_ORDER) - 1] = END
    # A run of one frequent word would get a low perplexity, so treat it as unknown from the third occurrence on.
    tokens[2:][(tokens[2:] == tokens[1:-1]) & (tokens[2:] == tokens[:-2])] = UNKNOWN
    target_positions = np.flatnonzero(tokens != START)
    ngrams = np.zeros(len(target_positions), np.uint64)
    for distance in (*range(1, layout.order), 0):
        ngrams = ngrams << ID_BITS | tokens[target_positions - distance]
    return ngrams, np.repeat(np.arange(len(block), dtype=np.uint64), words.counts + 1)


def _partition_ngrams(ngrams: np.ndarray, layout: ShardLayout) -> list[np.ndarray]:
    nearest, farthest = (
        (ngrams >> ID_BITS * position).astype(np.uint16)
        for position in (layout.order - 1, 1)
    )
    return _indices_by_shard(
        (nearest + farthest * (nearest < layout.n_spread)) % layout.n_shards,
        layout.n_shards,
    )


def _indices_by_shard(shard_ids: np.ndarray, n_shards: int) -> list[np.ndarray]:
    """Return the indices assigned to each shard, in ascending order."""
    return np.split(
        np.argsort(shard_ids, kind="stable"),
        np.bincount(shard_ids, minlength=n_shards).cumsum()[:-1],
    )


def _row_per_shard(block: pa.RecordBatch, **columns: Sequence) -> pa.RecordBatch:
    n_shards = len(next(iter(columns.values())))
    model_columns = {name: pa.repeat(block[name][0], n_shards) for name in MODEL_KEYS}
    return pa.record_batch(
        model_columns | {"shard": np.arange(n_shards, dtype=np.int32)} | columns
    )


def _backoff_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop the farthest context token from each n-gram."""
    return ngrams >> 2 * ID_BITS << ID_BITS | ngrams & ID_MASK


def _counts_by_order(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-grams and counts for each order from 2 up. All but the highest order use continuation counts."""
    levels = [(ngrams, counts)]
    while len(levels) < order - 1:
        levels.insert(0, np.unique(_backoff_ngrams(levels[0][0]), return_counts=True))
    return levels


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.intp), minlength=5)[1:5]


def _discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ (Chen and Goodman, 1998)."""
    if count_of_counts.all():
        n = count_of_counts.astype(float)
        k = np.arange(1, 4)
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.append(0.0, FALLBACK_DISCOUNTS)


def _smooth(
    shard: pa.Table, layout: ShardLayout
) -> tuple[np.ndarray, list[_SmoothedOrder]]:
    """Return the model's unigram probabilities by token id and the shard's smoothed higher orders."""
    ngrams, counts, summary = (
        _unpack(shard[name][0]) for name in ("ngrams", "counts", "summary")
    )
    n_bins = 4 * (layout.order - 1)
    counts_of_counts, continuations, salted_counts = np.split(
        summary.astype(np.int64), [n_bins, n_bins + ID_MASK + 1]
    )
    salted = np.flatnonzero(salted_counts)
    counts_of_counts[:4] += _count_of_counts(salted_counts[salted])
    continuations += np.bincount(salted & ID_MASK, minlength=ID_MASK + 1)
    (bigrams, bigram_counts), *higher_orders = _counts_by_order(
        ngrams, counts.astype(np.int64), layout.order
    )
    is_local = bigrams >= len(salted_counts)
    bigram_level = np.append(salted.astype(np.uint64), bigrams[is_local]), np.append(
        salted_counts[salted], bigram_counts[is_local]
    )

    discounts = _discounts(_count_of_counts(continuations))[
        np.minimum(continuations, 3)
    ]
    n_outcomes = len(layout.vocabulary(shard)) + FIRST_WORD - 1
    unigrams = (
        continuations - discounts + discounts.sum() / n_outcomes
    ) / continuations.sum()
    levels = []
    for (ngrams, counts), histogram in zip(
        [bigram_level, *higher_orders], counts_of_counts.reshape(-1, 4)
    ):
        discounts = _discounts(histogram)[np.minimum(counts, 3)]
        contexts, context_idx = np.unique(ngrams >> ID_BITS, return_inverse=True)
        totals = np.bincount(context_idx, counts)
        discounted = (counts - discounts) / totals[context_idx]
        backoff_weights = np.bincount(context_idx, discounts) / totals
        levels.append(
            _SmoothedOrder(
                ngrams,
                np.append(discounted, 0.0),
                contexts,
                np.append(backoff_weights, 1.0),
            )
        )
    return unigrams, levels


def _probability(
    ngrams: np.ndarray, unigrams: np.ndarray, levels: Sequence[_SmoothedOrder]
) -> np.ndarray:
    if not levels:
        return unigrams[ngrams]
    *lower_orders, level = levels
    backoff_weights = level.left_over[find_sorted(level.contexts, ngrams >> ID_BITS)]
    discounted = level.discounted[find_sorted(level.ngrams, ngrams)]
    return discounted + backoff_weights * _probability(
        _backoff_ngrams(ngrams), unigrams, lower_orders
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since each byte position has its own distribution.

    The upper 32 bits are delta-encoded, which gives very small values for sorted input.
    """
    halves = values.astype("<u8").view("<u4").reshape(-1, 2)
    halves[1:, 1] = np.diff(halves[:, 1])
    stream = zstandard.ZstdCompressor(level=1).compressobj(8 * len(values))
    planes = halves.view(np.uint8).T
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    halves = planes.T.copy().view("<u4")
    halves[:, 1] = np.cumsum(halves[:, 1], dtype=np.uint32)
    return halves.view("<u8").ravel()
