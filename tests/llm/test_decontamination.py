"""Test containment search against a brute-force comparison of all benchmark items and documents."""

import random

import pytest

from tests.llm import plain
from tests.llm.support import (
    create_documents_df,
    assert_input_preserved,
    prose,
    run_sql,
)
from tests.support import assert_same_table
from treewright.llm import jobs, jobs_sql
from treewright.llm.decontamination import ContainmentSearch, find_contamination
from treewright.sources.tables import create_small_dataframe


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_partial_containment_matches_brute_force_across_item_sizes(spark, threshold):
    rng = random.Random(1)
    items = [
        plain.words(prose(f"item {i}", size))
        for i, size in enumerate([5, 6, 9, 14, 24, 36, 70, 150, 600] * 2)
    ]
    texts = []
    for i in range(200):
        prefixes = [
            item[: round(len(item) * rng.uniform(0.4, 1.1))]
            for item in rng.sample(items, 2)
        ]
        texts.append(
            " ".join(
                [
                    *prefixes[0],
                    *plain.words(prose(i, rng.choice([0, 50, 2_000]))),
                    *prefixes[1],
                ]
            )
        )
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        benchmark_df,
        ContainmentSearch(threshold=threshold),
    )
    item_shingles = [plain.shingles(item, 5) for item in items]
    rows = result_df.collect()
    for row in rows:
        doc_shingles = plain.shingles(plain.words(row.text), 5)
        containments = [
            (i, len(item & doc_shingles) / len(item))
            for i, item in enumerate(item_shingles)
        ]
        assert row.matches == [pair for pair in containments if pair[1] >= threshold]
    assert 50 < sum(row.contaminated for row in rows) < len(rows)
    assert any(match.containment == threshold for row in rows for match in row.matches)


def test_finds_items_shorter_than_shingle_in_longer_documents(spark):
    items = [
        "red",
        "red fox",
        "Red fox runs",
        "red fox runs far",
        "red fox runs far away",
        "fox red",
        "far away",
    ]
    texts = [
        f"{prose(0)} red fox, runs FAR {prose(1)}",
        f"red fox {prose(2)}",
        f"{prose(3)} red",
        "red fox runs",
    ]
    texts += ["red fox runs far away", "reddish fox runs", "red red fox fox", prose(4)]
    rows = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    ).collect()
    expected = [
        [0, 1, 2, 3],
        [0, 1],
        [0],
        [0, 1, 2],
        [0, 1, 2, 3, 4, 6],
        [],
        [0, 1],
        [],
    ]
    assert [row.matches for row in sorted(rows)] == [
        [(item_id, 1) for item_id in item_ids] for item_ids in expected
    ]


def test_job_matches_sql(spark, small_dir):
    assert_same_table(
        jobs.benchmark_leaks(spark, small_dir),
        run_sql(jobs_sql.BENCHMARK_LEAKS, small_dir),
    )


def test_edge_case_rows_and_items_without_broadcast(
    spark, odd_documents, no_broadcasts
):
    suffix = "?! ".join(plain.words(prose("long", 60_000))[-12:]).upper()
    edge_cases = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, prose("no id")),
        (3, None),
        (4, "..."),
        (5, "er on"),
    ]
    benchmark_df = create_benchmark_df(
        spark, [*edge_cases, (6, prose("repeated row")), (7, prose("second text"))]
    )
    rows = assert_input_preserved(
        odd_documents,
        find_contamination(odd_documents, benchmark_df),
        "matches",
        "contaminated",
    )

    def get_doc_key(row):
        return row.text if row.doc_id is None else row.doc_id

    expected_keys = {
        get_doc_key(row)
        for row in rows
        if ("er", "on") in plain.shingles(plain.words(row.text), 2)
    }
    assert (
        expected_keys
        and {get_doc_key(row) for row in rows if (5, 1) in row.matches} == expected_keys
    )
    assert all(row.contaminated == bool(row.matches) for row in rows)
    actual = [
        (row.doc_id, matches)
        for row in rows
        if (matches := [match for match in row.matches if match != (5, 1)])
    ]
    expected = [
        (None, [(None, 1)]),
        (9005, [(1, 1), (2, 1)]),
        *[(9007, [(6, 1)])] * 2,
        *[(9008, [(7, 1)])] * 2,
    ]
    assert sorted(actual, key=lambda pair: pair[0] or 0) == expected


def test_empty_tables(spark, odd_documents, no_documents):
    assert (
        find_contamination(
            no_documents, create_benchmark_df(spark, [(1, prose(1))])
        ).collect()
        == []
    )
    assert not any(
        row.contaminated
        for row in find_contamination(
            odd_documents, create_benchmark_df(spark, [])
        ).collect()
    )
