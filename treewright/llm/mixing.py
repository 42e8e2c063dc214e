"""Mix sources to target weights, accounting for text that is duplicated across sources.

Documents are aggregated by *membership pattern*: the set of sources containing their text, and its approximate
duplicate count. A min-cost flow over the patterns meets each source's quota while minimizing repetition of distinct
text. Seeded sampling then converts the flow of each (pattern, source) cell into integer copy counts per document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    log2,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from treewright.functions.draws import DEFAULT_SEED, uniform
from treewright.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    row_key,
    text_or_empty,
    temp_column_name,
)
from treewright.llm.flow import Cell, allocate_capped_targets, solve_min_cost_flow
from treewright.llm.lookup import LookupTable
from treewright.sources.tables import create_small_dataframe
from treewright.workspace import checkpoint

# Sampling priorities are bucketed into ranges of about this many documents, so each source sorts only one range.
DOCUMENTS_PER_RANGE = 100_000
MIN_RANGES = 256


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append ``size`` (word count), ``source_size``, source ``target``, ``n_copies`` and ``taken`` (words sampled).

    ``budget`` times the total word count is allocated to sources by weight. Each document is sampled at most
    ``max_repeats`` times, and any resulting shortfall is redistributed to the other sources. Each source's sampled
    word count is within half a document of its target.

    A null source uses the key ``None``, and sources without a weight are not sampled. Texts without words have size 0
    and are never sampled. Duplicate rows all count and get the same ``n_copies``, as if they were one larger document.
    The result is deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    return _build_plan_lookup(docs, weights, budget, max_repeats, seed).join(
        docs, _mix_row_key()
    )


def mix_corpus(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mixed corpus, with one row per copy planned by ``plan_mix`` and a 1-based ``copy_no``."""
    plan_col = temp_column_name()
    planned_df = _build_plan_lookup(docs, weights, budget, max_repeats, seed).join(
        docs, _mix_row_key(), into=plan_col
    )
    n_copies = col(plan_col).n_copies
    return (
        planned_df.filter(n_copies > 0)
        .withColumn("copy_no", explode(sequence(lit(1), n_copies)))
        .drop(plan_col)
    )


def _mix_row_key() -> Column:
    return row_key("text", "source")


def _build_plan_lookup(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float,
    max_repeats: int,
    seed: int,
) -> LookupTable:
    if min([budget, *weights.values()]) < 0 or max_repeats < 1:
        raise ValueError(
            "weights and budget must not be negative, and max_repeats must be at least 1"
        )
    spark = docs.sparkSession
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = checkpoint(
        docs.select(
            _mix_row_key().alias("key"),
            "source",
            fingerprint("text").alias("text"),
            word_count,
        )
    )
    doc_patterns = checkpoint(_with_patterns(doc_sizes))
    cells = checkpoint(
        doc_patterns.groupBy("pattern", "source").agg(
            *_size_aggregates(), count("*").alias("n_documents")
        )
    )

    source_index = create_small_dataframe(
        spark, enumerate(weights), "source_no int, name string"
    )
    weighted_cells = cells.join(
        broadcast(source_index), cells.source.eqNullSafe(source_index.name)
    )
    source_stats = {
        row.source_no: row
        for row in weighted_cells.groupBy("source_no")
        .agg(*_size_aggregates())
        .collect()
    }
    n_words, n_documents = cells.agg(F.sum("size"), F.sum("n_documents")).collect()[0]
    capacities = [
        max_repeats * source_stats[i].size if i in source_stats else 0
        for i in range(len(weights))
    ]
    targets = allocate_capped_targets(
        list(weights.values()), capacities, budget * (n_words or 0)
    )

    flow_cells = _collect_flow_cells(weighted_cells, max_repeats)
    flows = solve_min_cost_flow(flow_cells, [round(target) for target in targets])
    source_names = list(weights)
    rates = [
        (source_names[cell.source_no], cell.pattern, max_repeats * flow / cell.capacity)
        for cell, flow in zip(flow_cells, flows)
    ]
    doc_rates = _with_rates(
        doc_patterns,
        create_small_dataframe(
            spark, rates, "source string, pattern bigint, rate double"
        ),
    )
    target_lookup = _build_target_lookup(
        cells,
        create_small_dataframe(
            spark, zip(weights, targets), "name string, target double"
        ),
    )
    doc_rates = target_lookup.join(
        doc_rates, fingerprint("source"), spread_by=col("key")
    )
    sampled_df = _sample_copy_counts(
        doc_rates,
        max(MIN_RANGES, math.ceil((n_documents or 0) / DOCUMENTS_PER_RANGE)),
        seed,
    )
    sampled_words = (col("n_copies") * col("size")).alias("taken")
    plan = sampled_df.select(
        "key", "size", "source_size", "target", "n_copies", sampled_words
    ).distinct()
    return LookupTable(plan, per_document=True)


def _size_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("size", "distinct_size")]


def _with_patterns(doc_sizes: DataFrame) -> DataFrame:
    """Add the membership ``pattern`` and ``distinct_size``, the word count split evenly among rows with the same text."""
    text_stats = doc_sizes.groupBy(col("text").alias("key")).agg(
        sort_array(collect_set(fingerprint("source"))).alias("sources"),
        count("*").alias("n_rows"),
    )
    pattern = xxhash64("sources", floor(log2("n_rows")))
    duplicate_lookup = LookupTable(
        text_stats.filter(col("n_rows") > 1).select(
            "key", pattern.alias("pattern"), "n_rows"
        )
    )
    return duplicate_lookup.join(doc_sizes, col("text"), spread_by=col("key")).select(
        "key",
        "source",
        "size",
        coalesce("pattern", fingerprint("source")).alias("pattern"),
        (col("size") / coalesce("n_rows", lit(1)))
        .cast("decimal(28, 12)")
        .alias("distinct_size"),
    )


def _collect_flow_cells(weighted_cells: DataFrame, max_repeats: int) -> list[Cell]:
    """Collect cells with a nonzero word count, largest first. The fixed order breaks ties between equal-cost flows."""
    cells = (
        weighted_cells.filter(col("size") > 0)
        .select("pattern", "source_no", "size", "distinct_size")
        .toArrow()
    )
    cells = cells.sort_by(
        [("size", "descending"), ("pattern", "ascending"), ("source_no", "ascending")]
    )
    return [
        Cell(
            pattern.as_py(),
            source_no.as_py(),
            max_repeats * size.as_py(),
            float(distinct_size.as_py()),
        )
        for pattern, source_no, size, distinct_size in zip(*cells.columns)
    ]


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the sampling ``rate`` of each row's cell, in copies per document."""
    rate_lookup = LookupTable(
        rates.select(fingerprint("source", "pattern").alias("key"), "rate")
    )
    df = rate_lookup.join(df, fingerprint("source", "pattern"), spread_by=col("key"))
    rate = when(col("size") > 0, col("rate"))
    return df.select("key", "source", "size", coalesce(rate, lit(0.0)).alias("rate"))


def _build_target_lookup(cells: DataFrame, targets: DataFrame) -> LookupTable:
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_targets = sizes.join(
        broadcast(targets), sizes.source.eqNullSafe(targets.name), "left"
    ).fillna({"target": 0.0})
    return LookupTable(
        source_targets.select(
            fingerprint("source").alias("key"), "source_size", "target"
        )
    )


def _sample_copy_counts(doc_rates: DataFrame, n_ranges: int, seed: int) -> DataFrame:
    """Round rates to ``n_copies`` with Pareto order sampling (Rosén, 1997) so that each source meets its target.

    Documents are rounded up in seeded priority order for as long as this brings the source closer to its target.
    Rates with a larger fractional part tend to be rounded up first.
    """
    base_copies = floor("rate")
    random_value = uniform(col("key"), "mix", seed)
    fraction = col("rate") - base_copies
    priority = when(
        fraction > 0,
        random_value
        * (1 - fraction)
        / (random_value * (1 - fraction) + fraction * (1 - random_value)),
    )
    ranked_df = doc_rates.withColumns(
        {"source": fingerprint("source"), "whole": base_copies, "priority": priority}
    )
    ranked_df = checkpoint(
        ranked_df.withColumn("range", floor(col("priority") * n_ranges))
    )

    size = col("size")
    source_window = Window.partitionBy("source")
    ranges = ranked_df.groupBy("source", "target", "range").agg(
        F.sum(size).alias("size"), F.sum(size * col("whole")).alias("certain")
    )
    preceding_size = (
        F.sum(when(col("range").isNotNull(), size)).over(source_window.orderBy("range"))
        - size
    )
    ranges = ranges.withColumn(
        "room", col("target") - F.sum("certain").over(source_window) - preceding_size
    )
    cutoff_ranges = (
        ranges.filter(col("room") > 0)
        .groupBy("source")
        .agg(F.max(struct("range", "room")).alias("last"))
    )
    cutoff_ranges = LookupTable(
        cutoff_ranges.select(struct("source", "last.range").alias("key"), "last.room")
    )

    boundary_df = cutoff_ranges.join(
        ranked_df, struct("source", "range"), "inner", spread_by=col("key")
    )
    priority_sizes = boundary_df.groupBy("source", "range", "room", "priority").agg(
        F.sum(size).alias("size")
    )
    fits_budget = F.sum(size).over(source_window.orderBy("priority")) - size / 2 <= col(
        "room"
    )
    cutoffs = priority_sizes.withColumn(
        "fitting", when(fits_budget, col("priority"))
    ).groupBy(col("source").alias("key"))
    cutoffs = LookupTable(
        cutoffs.agg(
            F.max("range").alias("last_range"), F.max("fitting").alias("last_priority")
        )
    )

    is_rounded_up = (col("range") < col("last_range")) | (
        col("priority") <= col("last_priority")
    )
    n_copies = (col("whole") + when(is_rounded_up, 1).otherwise(0)).cast("int")
    return cutoffs.join(ranked_df, col("source"), spread_by=col("key")).withColumn(
        "n_copies", n_copies
    )
