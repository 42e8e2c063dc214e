"""Test the min-cost flow solver against brute force, and corpus mixes against their targets and caps."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, desc, when

from tests.llm import plain
from tests.llm.support import create_documents_df, assert_input_preserved, prose
from treewright.llm import jobs
from treewright.llm.flow import (
    Cell,
    allocate_capped_targets,
    cost_steps,
    solve_min_cost_flow,
)
from treewright.llm.mixing import mix_corpus, plan_mix
from treewright.llm.tables import read_documents

RESULT_COLUMNS = ("size", "source_size", "target", "n_copies", "taken")


def total_flow_cost(cells, flows):
    allocated, distinct = Counter(), Counter()
    for cell, flow in zip(cells, flows):
        allocated[cell.pattern] += flow
        distinct[cell.pattern] += cell.distinct_words
    units = (
        (pattern, unit)
        for pattern in allocated
        for unit in range(1, allocated[pattern] + 1)
    )
    return sum(
        next(step for step in cost_steps() if unit <= step * distinct[pattern])
        for pattern, unit in units
    )


def flow_per_source(cells, flows):
    return [
        sum(flow for cell, flow in zip(cells, flows) if cell.source_no == source_no)
        for source_no in range(3)
    ]


def assert_meets_targets(rows, slack=0.5):
    for source in {row.source for row in rows}:
        group = [row for row in rows if row.source == source]
        assert {row.source_size for row in group} == {
            sum(len(plain.words(row.text)) for row in group)
        }
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= slack * max(row.size for row in group) + 1
        )
    assert all(
        row.taken == row.n_copies * row.size and 0 <= row.n_copies <= 3 for row in rows
    )


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    pairs = rng.sample(list(product("abc", range(3))), 6)
    cells = [
        Cell(pattern, source_no, rng.randint(1, 4), rng.uniform(0.3, 3))
        for pattern, source_no in pairs
    ]
    quotas = flow_per_source(cells, [rng.randint(0, cell.capacity) for cell in cells])
    feasible = (
        flows
        for flows in product(*(range(cell.capacity + 1) for cell in cells))
        if flow_per_source(cells, flows) == quotas
    )
    flows = solve_min_cost_flow(cells, quotas)
    assert flow_per_source(cells, flows) == quotas
    assert total_flow_cost(cells, flows) == pytest.approx(
        min(total_flow_cost(cells, candidate) for candidate in feasible)
    )


def test_redistributes_excess_until_targets_are_within_caps():
    assert allocate_capped_targets([1, 2, 3, 0], [100, 35, 6, 9], 96) == [55, 35, 6, 0]
    assert allocate_capped_targets([1, 1], [3, 4], 100) == [3, 4]


def test_cross_source_duplicates_are_selected_once(spark):
    shared_rows = [(i, prose(i % 100, 20), "en", "ab"[i // 100]) for i in range(200)]
    unique_rows = [(i, prose(i, 20), "en", "b") for i in range(200, 300)]
    mixed = mix_corpus(
        create_documents_df(spark, shared_rows + unique_rows),
        {"a": 1, "b": 1},
        budget=2 / 3,
    ).collect()
    assert sorted(row.doc_id for row in mixed) == [*range(100), *range(200, 300)]


def test_detects_cross_source_duplicates_among_many_larger_cells(spark):
    shared_rows = [(i, f"text{i % 20}", "en", "ab"[i // 20]) for i in range(40)]
    unique_rows = [(i, f"text{i}", "en", "b") for i in range(40, 60)]
    large_rows = [
        (-i, f"{i} " * 21, "en", f"s{bit}")
        for i in range(2**12)
        for bit in range(12)
        if i >> bit & 1
    ]
    weights = {"a": 1, "b": 1} | {f"s{bit}": 0 for bit in range(12)}
    mixed = mix_corpus(
        create_documents_df(spark, shared_rows + unique_rows + large_rows),
        weights,
        budget=40 / (60 + 21 * len(large_rows)),
    ).collect()
    assert sorted(row.doc_id for row in mixed) == [*range(20), *range(40, 60)]


def test_job_meets_targets_regardless_of_partitioning(spark, small_dir):
    docs = read_documents(spark, small_dir)
    rows = jobs.source_mix(spark, small_dir).join(docs, "doc_id").collect()
    assert_meets_targets(rows)
    weights = dict(zip(sorted({row.source for row in rows}), [1, 2, 3] * 9))
    words_per_weight = sum(row.size for row in rows) / sum(weights.values())
    for row in rows:
        assert math.isclose(
            row.target,
            min(words_per_weight * weights[row.source], 3 * row.source_size),
            rel_tol=0.05,
        )
    repartitioned_mix = mix_corpus(
        docs.repartition(3, "lang").sortWithinPartitions(desc("doc_id")), weights
    ).collect()
    assert sorted((row.doc_id, row.copy_no) for row in repartitioned_mix) == sorted(
        (row.doc_id, i + 1) for row in rows for i in range(row.n_copies)
    )


def test_edge_case_rows_without_broadcast(odd_documents, no_broadcasts):
    source = (
        when(col("doc_id") == 9005, "unlisted")
        .when(col("doc_id") < 10, "")
        .otherwise(col("source"))
    )
    docs = odd_documents.withColumn("source", source)
    rows = assert_input_preserved(
        docs,
        plan_mix(docs, {"web": 2, "": 1, None: 5, "absent": 1}, budget=0.1),
        *RESULT_COLUMNS,
    )
    assert_meets_targets(rows, slack=1)
    remaining_budget = 0.1 * sum(row.size for row in rows) - 360
    targets = {
        "web": 2 * remaining_budget / 3,
        "": remaining_budget / 3,
        None: 360,
        "unlisted": 0,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(row.n_copies == 0 for row in rows if row.size == 0)


def test_source_weights_follow_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark,
        [(1, "", "en", source) for source in ["b", None, "B", "\U0001f34b", "ａ", "b"]],
    )
    assert list(jobs.source_weights(docs).items()) == [
        ("B", 1),
        ("b", 2),
        ("ａ", 3),
        ("\U0001f34b", 1),
        (None, 2),
    ]
