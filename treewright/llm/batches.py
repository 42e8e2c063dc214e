"""Executor-side helpers for splitting Arrow text batches into size-bounded blocks, groups and words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 4 * 2**20
# Per-row overhead added to each text's size, so that a block's row count is also bounded.
ROW_BYTES = 128


class TokenizedTexts(NamedTuple):
    """Flattened words in input order, with each word's source text index and the word count per text."""

    values: pa.Array
    text_nos: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return TokenizedTexts(
        tokens.values.filter(is_word),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and start offsets, ending with the total length. Nulls count as empty."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of up to ``BLOCK_BYTES`` of text each, not counting the last row. Texts are never split."""
    sizes = (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_grouped_blocks(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group a batch by ``group_cols`` and yield each group in blocks sized by its ``text`` column."""
    groups: dict[tuple, list[int]] = {}
    for row_index, *key_values in zip(
        range(len(batch)), *(batch[name].to_pylist() for name in group_cols)
    ):
        groups.setdefault(tuple(key_values), []).append(row_index)
    for row_indices in groups.values():
        group = batch.take(row_indices)
        yield from (
            group[block_slice] for block_slice in iter_block_slices(group["text"])
        )


def blockwise_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one block of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block_slice]) for block_slice in iter_block_slices(texts)]
        )

    return arrow_udf(apply, return_type)


def to_struct_array(**fields: Sequence) -> pa.StructArray:
    """Combine equal-length arrays into the fields of a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_sorted(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys, queries)
    return np.where(sorted_keys.take(indices, mode="clip") == queries, indices, -1)
