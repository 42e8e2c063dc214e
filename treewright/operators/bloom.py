"""A DataFrame-backed Bloom filter to prune rows before a shuffle join whose other side is too large to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from treewright.workspace import checkpoint

MAX_WORDS = 2**20
BITS_PER_KEY = 4
KEYS_PER_WORD = 4


class BloomFilter:
    """A Bloom filter over a table's keys, capped at ``MAX_WORDS`` 64-bit words regardless of the key count.

    The false positive rate is about 0.5% for up to four million keys and increases beyond that.
    """

    def __init__(self, table: DataFrame, key: Column, n_keys: int) -> None:
        self.n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        self.words = checkpoint(
            table.groupBy(self._word_no(key)).agg(bit_or(_bits(key)))
        )

    def test(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Append a membership flag with no false negatives. ``key`` must have the type the filter was built with."""
        word_index_col = f"{output_col}_word"
        words_df = broadcast(self.words.toDF(word_index_col, output_col))
        joined_df = (
            df.withColumn(word_index_col, self._word_no(key))
            .join(words_df, word_index_col, "left")
            .drop(word_index_col)
        )
        return joined_df.withColumn(
            output_col, col(output_col).bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
        )

    def _word_no(self, key: Column) -> Column:
        return pmod(xxhash64(lit("word"), key), self.n_words)


def _bits(key: Column) -> Column:
    one = lit(1).cast("bigint")
    bit_masks = (
        call_function("shiftleft", one, F.hash(lit(seed), key))
        for seed in range(BITS_PER_KEY)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
