"""Test each pipeline stage on known bad documents, edge-case rows and empty input."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import add_file
from treewright.llm.tables import SCHEMAS
from treewright.sources.tables import create_small_dataframe, write_table

BENCHMARK_ITEM = prose("benchmark item", 20)
CLEAN_DOCS = [(i, prose(i), "en", "ab"[i % 2]) for i in range(60)]
# The email address is fictitious.
BAD_DOCS = [
    (100, prose("junk").replace(" ", "$$$ "), "en", "a"),
    (101, prose(1), "en", "a"),
    (102, prose(2) + " on", "en", "b"),
    (103, f"{prose('leak')} {BENCHMARK_ITEM}", "en", "a"),
    (104, f"{prose('letter')} ann@mail.example", "en", "b"),
]


def write_test_data(spark, data_dir, rows):
    add_file(data_dir, "documents", create_documents_df(spark, rows).toArrow())
    add_file(
        data_dir,
        "benchmark",
        create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
        ).toArrow(),
    )
    add_file(
        data_dir,
        "labels",
        create_small_dataframe(
            spark, [(i, 1, 0) for i in range(40)], SCHEMAS["labels"]
        ).toArrow(),
    )
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    sf_dir = write_test_data(spark, tmp_path, [])
    docs = create_documents_df(spark, [*CLEAN_DOCS, *BAD_DOCS, *edge_case_rows()])
    snapshots = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = write_table(
            stage(spark, with_clashing_columns(docs), sf_dir), f"{tmp_path}/{name}"
        )
        snapshots.append(docs.collect())
    id_counts = [
        Counter(row.doc_id for row in rows if (row.text or "").strip())
        for rows in snapshots
    ]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:5])
    ]
    assert dropped_ids == [{100, 9006}, {101, 102, 9007}, {103}, set()]
    (masked_row,) = set(snapshots[4]) - set(snapshots[3])
    assert (masked_row.text, masked_row.n_chars) == (
        f"{prose('letter')} <EMAIL>",
        len(masked_row.text),
    )
    assert {row[:5] for row in snapshots[5]} <= set(snapshots[4])
    assert all(id_counts[5][doc_id] == 3 for doc_id in range(60))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_test_data(spark, tmp_path, []), str(tmp_path / "stages")
    )
    assert mixed_df.collect() == [] and mixed_df.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        "copy_no",
    ]
    assert {path.name for path in (tmp_path / "stages").iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
