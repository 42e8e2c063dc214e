"""Test text statistics against SQL, MCD estimates against exhaustive search, and quality filtering against labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    create_documents_df,
    assert_input_preserved,
    prose,
    run_sql,
)
from tests.support import assert_same_table, read_arrow
from treewright.llm import jobs, jobs_sql
from treewright.llm.quality_rules import apply_quality_rules
from treewright.llm.robust_covariance import fit_mcd
from treewright.llm.text_statistics import text_statistics
from treewright.sources.tables import create_small_dataframe

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def test_text_statistics_on_short_texts(spark):
    expected = {
        "": (0, 0, 0, 0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 3, 0, 1, 0, 0),
        "a a a a": (4, 4, 0, 4, 0, 1, 0, 4),
        "a b c x\na b c x\n \n \na b C x ": (12, 12, 0, 12, 1, 3, 1, 10),
        "É\U0001f34b <b>\x0b#1": (2, 8, 3, 2, 1, 1, 0, 0),
    }
    rows = (
        create_documents_df(spark, enumerate(expected))
        .select("text", text_statistics(col("text")))
        .collect()
    )
    assert dict(rows) == expected


def test_mcd_estimates_are_robust_to_outlier_masking(spark):
    rng = np.random.default_rng(4)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    large = np.vstack(
        [
            rng.multivariate_normal([3, -2], covariance, 2_000),
            rng.normal([6, -5], 0.3, (900, 2)),
        ]
    )
    small = np.vstack([rng.uniform(-1, 1, (9, 2)), rng.normal(0, 30, (6, 2))])
    points = [
        (i, list(vector))
        for i, cohort in enumerate([large, small, np.ones((5, 2))])
        for vector in cohort
    ]
    estimates_df = fit_mcd(
        create_small_dataframe(spark, points, "cohort bigint, vector array<double>"),
        [0.01, 0.01],
        support=0.6,
    )
    estimates = dict(estimates_df.collect())

    assert estimates[0].center == pytest.approx([3, -2], abs=0.08)
    estimated_covariance = np.linalg.inv(np.reshape(estimates[0].precision, (2, 2)))
    assert estimated_covariance == pytest.approx(covariance, abs=0.15)
    assert estimates[0].log_det == pytest.approx(
        np.log(np.linalg.det(estimated_covariance))
    )
    min_det_subset = min(
        combinations(small, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates[1].center == pytest.approx(np.mean(min_det_subset, axis=0))
    assert estimates[2].precision == pytest.approx([1e4, 0, 0, 1e4])


def test_job_matches_sql_and_labels(spark, data_dir):
    result_df = jobs.document_outliers(spark, data_dir)
    assert_same_table(
        result_df.drop("kept", "distance"), run_sql(jobs_sql.TEXT_COUNTS, data_dir)
    )
    pdf = result_df.toPandas().merge(read_arrow(data_dir, "labels").to_pandas())
    keep_rate = pdf[~pdf.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[1] >= 0.98
        and keep_rate[0] <= 0.05
        and not pdf[pdf.base_failed].kept.any()
    )


def test_edge_case_rows_and_per_source_baseline(spark, odd_documents, no_broadcasts):
    uppercase_rows = [
        (i, prose(i).upper(), "en", "web" if i == 100 else "telegrams")
        for i in range(100, 140)
    ]
    duplicates = [(i, prose(100).upper()) for i in range(200, 300)]
    docs = odd_documents.unionByName(
        create_documents_df(spark, uppercase_rows + duplicates),
        allowMissingColumns=True,
    )
    rows = assert_input_preserved(
        docs,
        apply_quality_rules(docs),
        *COUNT_COLUMNS,
        "base_failed",
        "distance",
        "kept",
    )
    for row in rows:
        assert row.base_failed == (row.n_words < 50) == (row.distance is None)
        if row.doc_id != 9005:
            assert row.kept == (not row.base_failed and row.text != prose(100).upper())


def test_empty_and_tiny_tables(spark, no_documents):
    assert apply_quality_rules(no_documents).collect() == []
    result_df = apply_quality_rules(
        create_documents_df(spark, [(1, prose(1)), (2, "short")])
    )
    assert sorted(result_df.select("doc_id", "distance", "kept").collect()) == [
        (1, None, True),
        (2, None, False),
    ]
