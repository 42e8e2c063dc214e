"""Test near-duplicate clustering against an all-pairs baseline, including groups that span multiple tasks."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm import plain
from tests.llm.support import (
    create_documents_df,
    assert_input_preserved,
    prose,
    run_sql,
)
from tests.support import assert_same_table
from treewright.llm import components, jobs, jobs_sql, linking
from treewright.llm.minhash import MinHash
from treewright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from treewright.llm.overlap_bounds import filter_by_overlap_bound
from treewright.sources.tables import create_small_dataframe


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(text, n_edits, rng):
    words = plain.words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for n_shared in (0, 100, 180):
        starts = [
            start + shift
            for start in range(0, 200_000, 1_000)
            for shift in (0, 200 - n_shared)
        ]
        sketches = minhash.sketch(
            pa.array([numbered_words(start, start + 200) for start in starts])
        )
        signatures = minhash.unpack(sketches.field("signature"))
        assert signatures[0].nbytes == 32 * bits
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(n_shared / (400 - n_shared), abs=0.015)


def test_band_collision_rate_at_threshold_matches_independent_hashes():
    texts = [
        numbered_words(start + shift, start + shift + 49)
        for start in range(0, 200_000, 100)
        for shift in (0, 5)
    ]
    bands = np.array(MinHash().sketch(pa.array(texts)).field("bands").to_pylist())
    collisions = bands[::2] == bands[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**6, abs=0.01)
        and collisions.any(axis=1).all()
    )


@pytest.mark.parametrize("max_unscreened_chunks", [0, 1_000])
def test_multi_chunk_groups_match_all_pairs_baseline(
    spark, monkeypatch, max_unscreened_chunks
):
    monkeypatch.setattr(linking, "MAX_UNSCREENED_CHUNKS", max_unscreened_chunks)
    monkeypatch.setattr(linking, "MAX_CHUNK_MEMBERS", 12)
    rng = random.Random(2)
    variants = [
        apply_random_edits(prose("base", 150), rng.choice([1, 1, 2, 3, 4]), rng)
        for _ in range(90)
    ]
    chain = [numbered_words(start, start + 49) for start in [*range(0, 150, 5), 151]]
    passages = [f"{prose('shared', 80)} {prose(i, 3 * i)}" for i in range(20)]
    short_texts = ["Two Words", "two\twords", "two words more", "É", "é"]
    texts = [*variants, *chain, *passages, *short_texts, *[prose("copied")] * 50]
    rng.shuffle(texts)
    rows = find_near_duplicates(create_documents_df(spark, enumerate(texts))).collect()
    assert {
        row.doc_id: row.component_id for row in rows
    } == plain.near_duplicate_groups(dict(enumerate(texts)))
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_large_group_matching_only_central_member_is_read_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def build_central_matcher(payloads):
        n_read.add(len(payloads))
        is_central = np.array(payloads.to_pylist()) == "777"
        return lambda left, right: is_central[left] | is_central[right]

    group_columns = {
        "group": lit(1),
        "n_members": lit(20_000),
        "n_chunks": linking.compute_chunk_count(lit(20_000), lit(0)),
    }
    members = (
        spark.range(20_000)
        .selectExpr("id", "string(id) AS payload", "id = 777 AS is_central")
        .withColumns(group_columns)
    )
    assert (
        components.connected_components(
            linking.link_members(members, build_central_matcher)
        ).count()
        == 19_999
    )
    assert n_read.value < 22_000


def run_prefilter(spark, texts, component_ids=None):
    """Apply the overlap-bound prefilter to the texts as one group and return the indices that pass."""
    shingle_counts = [len(plain.shingles(plain.words(text), 5)) for text in texts]
    rows = zip(
        range(len(texts)), component_ids or range(len(texts)), shingle_counts, texts
    )
    df = create_small_dataframe(
        spark, rows, "id bigint, owner bigint, n_shingles bigint, text string"
    )
    return {
        row.id
        for row in filter_by_overlap_bound(
            df.selectExpr("1 AS group", "id"), df, MinHash()
        ).collect()
    }


def test_prefilter_keeps_only_unlinked_duplicates_among_texts_with_shared_passage(
    spark,
):
    texts = [
        f"{numbered_words(0, 100)} {numbered_words(start, start + 15)}"
        for start in range(1_000, 51_000, 1_000)
    ]
    linked = f"{texts[3]} more"
    unlinked = f"{texts[7]} more"
    assert run_prefilter(spark, [*texts, linked, unlinked], [*range(50), 3, 51]) == {
        7,
        51,
    }


@pytest.mark.parametrize(
    ("first", "second", "staying"),
    [((0, 49), (5, 54), {0, 1}), ((0, 54), (0, 44), {0, 1}), ((0, 49), (6, 55), set())],
    ids=["equal sizes at the threshold", "a subset at the threshold", "just below it"],
)
def test_prefilter_at_similarity_threshold(
    spark, no_broadcasts, first, second, staying
):
    assert (
        run_prefilter(spark, [numbered_words(*first), numbered_words(*second)])
        == staying
    )


def test_match_texts_agrees_with_exact_jaccard_around_threshold():
    rng = random.Random(6)
    texts = [
        apply_random_edits(prose("base", 150), rng.randrange(5), rng) for _ in range(80)
    ]
    sets, (left, right) = [
        plain.shingles(text.split(), 5) for text in texts
    ], np.triu_indices(len(texts), 1)
    expected = [
        5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        for a, b in zip(left, right)
    ]
    assert MinHash().match_texts(pa.array(texts))(left, right).tolist() == expected
    assert 0.2 < np.mean(expected) < 0.8


def test_connected_components_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(20)] + [
        rng.choices(range(30, 200), k=2) for _ in range(130)
    ]
    actual = components.connected_components(
        create_small_dataframe(spark, edges, "id bigint, label bigint")
    ).collect()
    assert sorted(actual) == [
        pair
        for pair in plain.connected_components(range(200), edges).items()
        if pair[0] != pair[1]
    ]


def test_job_matches_sql(spark, data_dir):
    assert_same_table(
        jobs.near_duplicate_groups(spark, data_dir),
        run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, data_dir),
    )


def test_edge_case_rows_without_broadcasts(odd_documents, no_broadcasts):
    copies = odd_documents.filter("doc_id in (0, 9005) or doc_id is null").withColumn(
        "doc_id", col("n_chars") * -1
    )
    docs = odd_documents.union(
        copies.withColumn("text", concat("text", lit(" more"))).filter("doc_id < 0")
    )
    rows = assert_input_preserved(
        docs, find_near_duplicates(docs), "n_shingles", "component_id", "kept"
    )
    assert {row.text for row in rows if not row.kept} == {
        prose(0),
        prose("long", 60_000),
        prose("no id"),
    }
    assert all(
        row.component_id == (row.doc_id if row.kept else -row.n_chars) for row in rows
    )
    assert all(
        row.n_shingles == len(plain.shingles(plain.words(row.text), 5)) for row in rows
    )


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(
    odd_documents,
):
    deduplicated = drop_near_duplicates(odd_documents).collect()
    assert sorted(deduplicated, key=str) == sorted(
        set(odd_documents.collect()), key=str
    )
