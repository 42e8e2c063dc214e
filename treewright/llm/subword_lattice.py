"""Score texts by their probability under a unigram subword model, summed over all segmentations (Kudo, 2018).

The pieces come from an existing SentencePiece vocabulary and stay fixed. The model emits a sequence of pieces
followed by an end-of-text token. Texts are ASCII-lowercased and split into words, each prefixed with a space. No
piece spans two words, so a text's lattice is a chain of word lattices, and each distinct word in a block is
scored once. Every single byte is also a piece (byte fallback), so every text has a nonzero probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treewright.llm.batches import (
    iter_block_slices,
    blockwise_udf,
    split_words,
    utf8_bytes,
)
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

# Total pseudo-count given to the vocabulary's own scores when fitting probabilities to a corpus.
PRIOR_WEIGHT = 1_000.0
DEFAULT_END_PROBABILITY = 1e-3


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words. Each piece occurrence is an edge from its start to its end node."""

    starts: np.ndarray
    ends: np.ndarray
    piece_nos: np.ndarray
    # The byte offset of each node within its word, and the last node of each word.
    depths: np.ndarray
    last_nodes: np.ndarray


class _Trie:
    """Byte-level trie of the pieces. The root is node 0, and the n-th transition (1-based) leads to node n."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 9 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = pd.Index(list(transitions))
        self.piece_nos = np.full(len(transitions) + 1, -1)
        self.piece_nos[terminal_nodes] = np.arange(len(terminal_nodes))

    def lattice(self, words: pa.Array) -> _Lattice:
        """Build the lattice with a vectorised trie traversal from every byte offset of every word."""
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        )
        symbols = data.astype(np.int64)
        # A sentinel outside the byte range stops every traversal at the end of its word.
        symbols[offsets[1:] - 1] = 256
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        edges = []
        while len(starts) or not edges:
            nodes = self.steps.get_indexer(nodes << 9 | symbols[starts + length]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            piece_ids = self.piece_nos[nodes]
            match_starts = starts[piece_ids >= 0]
            edges.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
        depths = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        return _Lattice(*map(np.concatenate, zip(*edges)), depths, offsets[1:] - 1)


class SubwordModel(NamedTuple):
    """Unigram model holding the natural log probability of each piece and of the end-of-text token."""

    trie: _Trie
    log_probabilities: np.ndarray
    log_end: float

    @classmethod
    def of(
        cls,
        weights: Mapping[bytes, float],
        end_probability: float = DEFAULT_END_PROBABILITY,
    ) -> SubwordModel:
        """Build a model from relative piece weights. Missing single-byte pieces get the minimum weight."""
        all_weights = dict(weights)
        min_weight = min(all_weights.values(), default=1.0)
        all_weights |= {
            bytes([byte]): min_weight
            for byte in range(256)
            if bytes([byte]) not in all_weights
        }
        values = np.array(list(all_weights.values()), float)
        return cls(
            _Trie(all_weights),
            np.log(values / values.sum() * (1 - end_probability)),
            math.log(end_probability),
        )

    def fit(
        self, word_counts: DataFrame, n_texts: int, n_passes: int = 3
    ) -> SubwordModel:
        """Return a model with the same pieces, fitted to a corpus given as the ``count`` of each ``word``.

        Every expectation-maximisation pass covers all words. This model serves as both the initial estimate and the
        prior, so an empty corpus leaves the probabilities unchanged.
        """
        model = self
        prior = PRIOR_WEIGHT * np.exp(np.append(self.log_probabilities, self.log_end))
        for _ in range(n_passes):
            partials = word_counts.select("word", "count").mapInArrow(
                model._expected_uses, "piece_no bigint, uses double"
            )
            totals = (
                partials.groupBy("piece_no").agg(F.sum("uses").alias("uses")).toArrow()
            )
            counts = prior.copy()
            counts[totals["piece_no"].to_numpy()] += totals["uses"].to_numpy()
            counts[-1] += n_texts
            log_probs = np.log(counts / counts.sum())
            model = SubwordModel(self.trie, log_probs[:-1], float(log_probs[-1]))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the log10 probability of the whole ``text``. Null or empty text has only an end token."""
        return docs.withColumn(
            "score", blockwise_udf(self.log10_probabilities, "double")("text")
        )

    def log10_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the marginal log10 probability of each text."""
        words = split_words(pc.ascii_lower(texts))
        encoded = pc.dictionary_encode(words.values)
        lattices = (
            self.trie.lattice(encoded.dictionary[span])
            for span in iter_block_slices(encoded.dictionary)
        )
        marginals = np.concatenate(
            [self._forward(lattice)[lattice.last_nodes] for lattice in lattices]
        )
        log_probs = np.bincount(
            words.text_nos, marginals[encoded.indices.to_numpy()], len(texts)
        )
        return pa.array((log_probs + self.log_end) / math.log(10))

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths to it from the start of its word."""
        log_alpha = np.where(lattice.depths == 0, 0.0, -np.inf)
        weights = self.log_probabilities[lattice.piece_nos]
        return _propagate_log_sums(
            log_alpha,
            lattice.starts,
            lattice.ends,
            weights,
            lattice.depths[lattice.starts],
        )

    def _backward(self, lattice: _Lattice, final_log_weights: np.ndarray) -> np.ndarray:
        """Return each node's log sum over all paths to the end of its word, starting from ``final_log_weights``."""
        log_beta = np.full(len(lattice.depths), -np.inf)
        log_beta[lattice.last_nodes] = final_log_weights
        weights = self.log_probabilities[lattice.piece_nos]
        return _propagate_log_sums(
            log_beta,
            lattice.ends,
            lattice.starts,
            weights,
            ~lattice.depths[lattice.ends],
        )

    def _expected_uses(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(self.log_probabilities))
        for block in (
            batch[span]
            for batch in batches
            for span in iter_block_slices(batch["word"])
        ):
            lattice = self.trie.lattice(block["word"])
            log_alpha = self._forward(lattice)
            log_beta = self._backward(
                lattice,
                np.log(block["count"].to_numpy()) - log_alpha[lattice.last_nodes],
            )
            log_counts = (
                log_alpha[lattice.starts]
                + self.log_probabilities[lattice.piece_nos]
                + log_beta[lattice.ends]
            )
            expected_counts += np.bincount(
                lattice.piece_nos, np.exp(log_counts), len(expected_counts)
            )
        used_ids = np.flatnonzero(expected_counts)
        yield pa.record_batch({"piece_no": used_ids, "uses": expected_counts[used_ids]})


def _propagate_log_sums(
    log_sums: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Propagate log sums along edges, one level at a time. Edges in the same level must have distinct targets."""
    order = np.argsort(levels, kind="stable")
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    offsets = [0, *np.cumsum(np.bincount(levels)).tolist()]
    for level in map(slice, offsets, offsets[1:]):
        level_targets = targets[level]
        log_sums[level_targets] = np.logaddexp(
            log_sums[level_targets], log_sums[sources[level]] + weights[level]
        )
    return log_sums
