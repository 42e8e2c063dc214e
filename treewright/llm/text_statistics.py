"""Text statistics as column expressions. None is more expensive than sorting the text's words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from treewright.llm.columns import WORD_PATTERN, bind

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    ``word_chars`` counts the code points in words; ``n_symbols``, ``n_letters`` and ``n_capitals`` count them by
    character class. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those duplicating an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """

    def count_chars(pattern: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(f"{pattern}+"), 0)))

    def build_stats(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        fields = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(SYMBOLS),
            "n_letters": word_chars - count_chars(r"[^\p{L}\s]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    lines_expr = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: bind(lines_expr, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as packed integers, with the hash in the high bits and the position in the low bits. Only
    n-grams that share a hash are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashed = transform(
        words, lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 31) + start
    )
    candidates = _filter_duplicate_keys(hashed, lambda packed: shiftright(packed, 31))
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram.words
    )
    positions = transform(
        repeated,
        lambda ngram: array(*(ngram.start + offset for offset in range(WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the elements whose key occurs more than once. Sorting the elements must also order them by key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return bind(sort_array(values), filter_sorted)
