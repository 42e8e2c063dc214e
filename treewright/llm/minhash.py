"""Executor-side b-bit MinHash: hash word shingles, build signatures, and compare signatures and shingle sets."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from treewright.functions.draws import DEFAULT_SEED
from treewright.llm.batches import (
    iter_block_slices,
    split_words,
    to_struct_array,
    utf8_bytes,
)
from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

SKETCH_TYPE = "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
# Pairs estimated up to this many standard errors below the threshold are still verified on the full sets.
ESTIMATE_SLACK = 5.5
# Compute minima over about this many shingles at a time so that they stay in the CPU cache.
SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True, kw_only=True)
class MinHash:
    """MinHash LSH for near duplicates: texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Two texts are a candidate pair if all ``band_rows`` minima match in any of the ``n_bands`` bands. With the defaults,
    the false negative rate at the threshold is about 3e-6. A signature stores the low ``bits`` of each minimum.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 42
    band_rows: int = 6
    bits: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= self.bits <= 8:
            raise ValueError("threshold must be in (0, 1], and bits from 1 to 8")

    @property
    def n_minima(self) -> int:
        """The number of hash functions."""
        return self.n_bands * self.band_rows

    @property
    def signature_words(self) -> int:
        """The number of 64-bit words in one bit plane of a signature."""
        return math.ceil(self.n_minima / 64)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        sets = []
        for block_slice in iter_block_slices(texts):
            words = split_words(pc.ascii_lower(texts[block_slice]))
            encoded = pc.dictionary_encode(words.values.cast(pa.binary()))
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)),
                np.uint64,
            )
            # Zero-pad each text so that a short text still fills one shingle.
            padded = np.zeros(
                len(words.values) + self.shingle_words * (len(words.counts) + 1),
                np.uint64,
            )
            padded[
                np.arange(len(words.values)) + self.shingle_words * words.text_nos
            ] = hashes[encoded.indices]
            shingles = np.zeros(len(padded) - self.shingle_words, np.uint64)
            for offset in range(self.shingle_words):
                shingles = _splitmix64(
                    shingles + padded[offset : offset + len(shingles)]
                )
            starts = (
                np.cumsum(words.counts + self.shingle_words)
                - words.counts
                - self.shingle_words
            )
            lengths = np.maximum(
                words.counts - self.shingle_words + 1, words.counts > 0
            )
            sets += [
                _sorted_unique(shingles[start : start + length])
                for start, length in zip(starts, lengths)
            ]
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return ``shingle_sets`` as lists of signed integers, since Spark has no unsigned types."""
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest, packed signature and LSH band keys."""
        sets = self.shingle_sets(texts)
        minima = _splitmix64(self._minima(sets).astype(np.uint64))
        bands = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            bands = _splitmix64(bands + minima[:, row :: self.band_rows])
        bit_planes = np.zeros(
            (len(sets), self.bits, 64 * self.signature_words), np.uint8
        )
        bit_planes[..., : self.n_minima] = (
            minima.astype(np.uint8)[:, None] >> np.arange(self.bits)[:, None] & 1
        )
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(
                map(np.ndarray.tobytes, np.packbits(bit_planes, axis=2)), pa.binary()
            ),
            bands=pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity of signature pairs, corrected for b-bit collisions (Li and König, 2010)."""
        n_differing = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - n_differing / self.n_minima / (1 - 2.0**-self.bits)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack binary signatures into an array of shape (n_signatures, bits, signature_words)."""
        return (
            utf8_bytes(signatures)[0]
            .view(np.uint64)
            .reshape(-1, self.bits, self.signature_words)
        )

    def match_signatures(
        self, signatures: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether signature pairs are similar enough for exact verification."""
        unpacked = self.unpack(signatures)
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return (
            lambda left, right: self.estimate(unpacked[left], unpacked[right])
            >= self.threshold - ESTIMATE_SLACK * std_error
        )

    def match_texts(
        self, texts: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether text pairs meet the Jaccard threshold, using exact arithmetic.

        The Hamming distance between parity bitmaps is a lower bound on the size of the sets' symmetric difference
        (Sandes et al., 2020). This prunes most non-matching pairs before set intersection, with no false negatives.
        """
        sets, (numerator, denominator) = (
            self.shingle_sets(texts),
            Fraction(str(self.threshold)).as_integer_ratio(),
        )
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        bitmaps = _build_parity_bitmaps(sets)

        def is_similar(set_a: np.ndarray, set_b: np.ndarray) -> bool:
            n_shared = int(
                np.count_nonzero(
                    set_a.take(set_a.searchsorted(set_b), mode="clip") == set_b
                )
            )
            return denominator * n_shared >= numerator * (
                len(set_a) + len(set_b) - n_shared
            )

        def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_distance = (
                (sizes[left] + sizes[right])
                * (1 - self.threshold)
                / (1 + self.threshold)
            )
            matches = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1
            ) <= np.ceil(max_distance)
            matches[matches] = [
                is_similar(sets[a], sets[b])
                for a, b in zip(left[matches], right[matches])
            ]
            return matches

        return match

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each multiplicative hash function, or zeros for an empty set."""
        masks, multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_minima), dtype=np.uint32
        )
        sizes = np.array([len(shingle_set) for shingle_set in sets], int)
        nonempty = np.flatnonzero(sizes)
        minima = np.zeros((self.n_minima, len(sets)), np.uint32)
        batch_ids = np.cumsum(sizes[nonempty]) // SHINGLES_PER_BATCH
        for set_indices in filter(
            len, np.split(nonempty, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            values = np.concatenate([sets[i] for i in set_indices]).astype(np.uint32)
            starts = np.cumsum(sizes[set_indices]) - sizes[set_indices]
            for hash_minima, mask, multiplier in zip(minima, masks, multipliers | 1):
                hash_minima[set_indices] = np.minimum.reduceat(
                    (values ^ mask) * multiplier, starts
                )
        return minima.T


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014), a bijective bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _build_parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with about four bits per shingle of an average set. Each shingle toggles one bit."""
    sizes = [len(shingle_set) for shingle_set in sets]
    shingles = np.concatenate(sets)
    bitmaps = np.zeros((len(sets), len(shingles) // (16 * len(sets)) + 1), np.uint64)
    word_indices = np.repeat(np.arange(len(sets)) * bitmaps.shape[1], sizes) + (
        shingles % bitmaps.shape[1]
    ).astype(np.intp)
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, np.uint64(1) << (shingles >> 58))
    return bitmaps


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
