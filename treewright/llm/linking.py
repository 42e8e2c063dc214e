"""Link matching members within arbitrarily large groups without materializing all pairs.

Each group is split into task-sized chunks, and a few *anchors* (the central member plus a random sample) are
replicated to every chunk. A task compares only members that are not yet connected and emits one component label per
member. In a group of duplicates, nearly all members get the same anchor's label, so the cost is linear. Members with
the most common label form the *core*. Only the remaining *unmatched* members are then compared across chunks, one
*tile* (pair of chunks) at a time. That cost is quadratic in their number, so groups with many unmatched members are
first prefiltered to those that can still match. Every pair within a group is accounted for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from treewright.llm.components import merge_roots
from treewright.llm.lookup import LookupTable
from treewright.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

MAX_CHUNK_MEMBERS = 512
MAX_CHUNK_BYTES = 4 * 2**20
MAX_ANCHORS = 16
# Up to this many chunks of unmatched members per group, direct comparison is cheaper than prefiltering.
MAX_UNSCREENED_CHUNKS = 4

# Takes member payloads and returns a vectorized match predicate over two arrays of member indices.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes members and the links found so far, and returns the members that may still form a new link.
Prefilter = Callable[[DataFrame, DataFrame], DataFrame]


def compute_chunk_count(n_members: Column, n_bytes: Column) -> Column:
    """Return the number of chunks for a group, keeping at least about two members per chunk regardless of size."""
    chunks_by_bytes = least(ceil(n_bytes / MAX_CHUNK_BYTES), ceil(n_members / 2))
    return greatest(ceil(n_members / MAX_CHUNK_MEMBERS), chunks_by_bytes)


def link_members(
    members: DataFrame, matcher: Matcher, prefilter: Prefilter | None = None
) -> DataFrame:
    """Return (``id``, ``label``) edges with the same connected components as the matching pairs in each ``group``.

    Each member also needs a ``payload`` for the matcher, and its group's ``n_members`` and ``n_chunks``. To reduce
    comparisons, flag the member with the most matches as ``is_central`` or pass a ``prefilter``.
    """
    n_members = col("n_members")
    n_chunks = col("n_chunks")
    n_anchors = least(lit(MAX_ANCHORS), ceil(n_members / n_chunks / 2))
    is_sampled = pmod(xxhash64(lit("anchor"), "group", "id"), n_members) < n_anchors
    is_anchor = (n_chunks > 1) & (col("is_central") | is_sampled)
    chunk_ids = when(is_anchor, sequence(lit(0), n_chunks - 1)).otherwise(
        array(_chunk_id(n_chunks))
    )
    tiled_df = members.withColumns(
        {"label": col("id"), "is_anchor": is_anchor, "tile": explode(chunk_ids)}
    )
    labelled_df = _label_tiles(
        tiled_df.withColumn("tile", xxhash64("group", "tile")), matcher
    )
    labelled_df = checkpoint(
        labelled_df.filter((n_chunks > 1) | (col("id") != col("label"))).select(
            "group",
            "id",
            "label",
            when(n_chunks > 1, col("payload")).alias("payload"),
            _is_original_row().alias("is_home"),
        )
    )
    links = labelled_df.select("id", "label")
    multi_chunk_df = labelled_df.filter(
        col("payload").isNotNull() & col("is_home")
    ).drop("is_home")
    tile_plans = LookupTable(_plan_tiles(multi_chunk_df))
    needs_prefilter = col("n_stray_chunks") > MAX_UNSCREENED_CHUNKS
    if (
        prefilter
        and tile_plans.n_rows
        and tile_plans.table.filter(needs_prefilter).count()
    ):
        planned_df = tile_plans.join(
            multi_chunk_df, col("group"), "inner", spread_by=col("id")
        )
        oversized_df, other_df = (
            planned_df.filter(cond).select(multi_chunk_df.columns)
            for cond in (needs_prefilter, ~needs_prefilter)
        )
        multi_chunk_df = checkpoint(
            other_df.unionByName(
                prefilter(oversized_df, links.filter(col("id") != col("label")))
            )
        )
        tile_plans = LookupTable(_plan_tiles(multi_chunk_df))
    if tile_plans.n_rows:
        planned_df = tile_plans.join(
            multi_chunk_df, col("group"), "inner", spread_by=col("id")
        )
        links = links.union(
            _label_tiles(_build_unmatched_tiles(planned_df), matcher).select(
                "id", "label"
            )
        )
    return links.filter(col("id") != col("label")).distinct()


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("group", "id"), n_chunks)


def _is_original_row() -> Column:
    """Return whether a row is the original member rather than an anchor replica in another chunk."""
    return col("tile") == xxhash64("group", _chunk_id(col("n_chunks")))


def _plan_tiles(multi_chunk_df: DataFrame) -> DataFrame:
    """Return the most common label and the unmatched and core chunk counts for each group with unmatched members."""
    component_sizes = multi_chunk_df.groupBy("group", "label").agg(
        count("*").alias("n_members"), F.sum(octet_length("payload")).alias("n_bytes")
    )
    core = F.max(struct("n_members", "n_bytes", "label"))
    tile_plans = component_sizes.groupBy(col("group").alias("key")).agg(
        core.label.alias("core"),
        compute_chunk_count(
            F.sum("n_members") - core.n_members, F.sum("n_bytes") - core.n_bytes
        ).alias("n_stray_chunks"),
        compute_chunk_count(core.n_members, core.n_bytes).alias("n_core_chunks"),
    )
    return tile_plans.filter(col("n_stray_chunks") > 0)


def _build_unmatched_tiles(planned_df: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its chunk and at least one chunk of unmatched members."""
    is_core = col("label") == col("core")
    n_unmatched_chunks = col("n_stray_chunks")
    chunk_id = when(
        is_core, n_unmatched_chunks + _chunk_id(col("n_core_chunks"))
    ).otherwise(_chunk_id(n_unmatched_chunks))
    n_paired_chunks = n_unmatched_chunks + when(is_core, 0).otherwise(
        col("n_core_chunks")
    )
    paired_df = planned_df.withColumn(
        "partner", explode(sequence(lit(0), n_paired_chunks - 1))
    )
    tile_id = xxhash64(
        "group", least(chunk_id, "partner"), greatest(chunk_id, "partner")
    )
    return paired_df.select(
        tile_id.alias("tile"), "id", "label", is_core.alias("is_anchor"), "payload"
    )


def _label_tiles(tiled_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Assign one ``label`` to each connected component within a ``tile``, preferring an anchor's label."""
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions(
        "tile", desc("is_anchor"), "label", "id"
    )
    return sorted_df.mapInArrow(partial(_relabel, matcher=matcher), tiled_df.schema)


def _relabel(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        tiles = batch["tile"].to_numpy()
        labels = batch["label"].to_numpy()
        roots = _find_tile_components(tiles, labels, matcher(batch["payload"]))
        yield batch.set_column(
            batch.schema.get_field_index("label"),
            batch.schema.field("label"),
            labels[roots],
        )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches."""
    buffered = None
    for batch in filter(len, batches):
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.argmax(tiles == tiles[-1]))
        buffered = rows[last_tile_start:]
        if last_tile_start:
            yield rows[:last_tile_start]
    if buffered is not None:
        yield buffered


def _find_tile_components(
    tiles: np.ndarray, labels: np.ndarray, match: Callable
) -> np.ndarray:
    """Return each row's root: the index of the first row in its connected component within the tile.

    Rows with the same label start out connected. All tiles are processed together: iteration d compares each row
    with the row at offset d, and a tile is skipped once it forms a single component.
    """
    rows = np.arange(len(tiles))
    is_tile_start = np.append(True, tiles[1:] != tiles[:-1])
    roots = np.maximum.accumulate(
        np.where(is_tile_start | np.append(True, labels[1:] != labels[:-1]), rows, 0)
    )
    tile_indices = np.cumsum(is_tile_start) - 1
    tile_starts = np.flatnonzero(is_tile_start)
    tile_ends = np.append(tile_starts[1:], len(tiles))[tile_indices]
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows[roots[rows] != roots[rows + offset]]
        if len(matched := candidates[match(candidates, candidates + offset)]):
            roots = merge_roots(roots, matched, matched + offset)
            rows = rows[
                (np.maximum.reduceat(roots, tile_starts) > tile_starts)[
                    tile_indices[rows]
                ]
            ]
        offset += 1
    return roots
