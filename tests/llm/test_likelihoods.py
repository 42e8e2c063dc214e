"""Test lattice probabilities against brute-force segmentation, and word frequencies against reference SQL."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.support import create_documents_df, assert_input_preserved, run_sql
from tests.support import assert_same_table
from treewright.llm import jobs, jobs_sql
from treewright.llm.subword_lattice import PRIOR_WEIGHT, SubwordModel
from treewright.llm.tables import read_documents
from treewright.llm.vocabularies import load_piece_weights
from treewright.llm.word_counts import WordFrequencies

WEIGHTS = {
    b" ": 5,
    b"a": 9,
    b"b": 4,
    b" a": 7,
    b"ab": 6,
    b"ba": 2,
    b" aba": 3,
    "é".encode(): 2,
}
WEIGHTS |= {bytes([byte]): 0.01 for byte in range(256) if bytes([byte]) not in WEIGHTS}
MODEL = SubwordModel.of(WEIGHTS, end_probability=0.1)
PROBABILITIES = {
    piece: 0.9 * weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}
TEXTS = ["abab", "ABA  ba\nabababa", "é É?", "", None, "a a a"]


def weighted_segmentations(word):
    segmentations = plain.segmentations(
        f" {word.translate(plain.ASCII_LOWER_TABLE)}".encode(), PROBABILITIES
    )
    return [
        (pieces, math.prod(map(PROBABILITIES.get, pieces))) for pieces in segmentations
    ]


def test_text_probability_is_sum_over_segmentations():
    marginals = [
        [sum(p for _, p in weighted_segmentations(word)) for word in plain.words(text)]
        for text in TEXTS
    ]
    expected = [math.log10(0.1 * math.prod(word_probs)) for word_probs in marginals]
    assert MODEL.log10_probabilities(pa.array(TEXTS)).to_pylist() == pytest.approx(
        expected
    )


def test_single_em_iteration_matches_expected_piece_counts(spark):
    piece_counts = Counter(
        {
            piece: PRIOR_WEIGHT * probability
            for piece, probability in PROBABILITIES.items()
        }
    )
    for segmentations in (
        weighted_segmentations(word) for text in TEXTS for word in plain.words(text)
    ):
        for pieces, probability in segmentations:
            for piece in pieces:
                piece_counts[piece] += probability / sum(p for _, p in segmentations)
    expected = np.array([*piece_counts.values(), 0.1 * PRIOR_WEIGHT + len(TEXTS)])
    frequencies = WordFrequencies.of(create_documents_df(spark, enumerate(TEXTS)))
    fitted = MODEL.fit(frequencies.counts, frequencies.n_texts, n_passes=1)
    np.testing.assert_allclose(
        np.exp([*fitted.log_probabilities, fitted.log_end]), expected / expected.sum()
    )


def test_job_matches_sql_and_fitting_improves_held_out_likelihood(spark, small_dir):
    scored_df = jobs.document_likelihoods(spark, small_dir)
    assert_same_table(
        scored_df.drop("score"), run_sql(jobs_sql.WORD_FREQUENCY_SCORES, small_dir)
    )
    baseline_df = (
        SubwordModel.of(load_piece_weights())
        .score(read_documents(spark, small_dir))
        .select("doc_id", "score")
    )
    merged_pdf = (
        scored_df.where("held_out")
        .toPandas()
        .merge(baseline_df.toPandas(), on="doc_id", suffixes=("", "_before"))
    )
    assert 0.8 * merged_pdf.score_before.sum() < merged_pdf.score.sum() < 0


def test_edge_case_rows_when_most_words_use_shuffle_join(odd_documents, no_broadcasts):
    scored_df = WordFrequencies.of(odd_documents.where("doc_id < 20")).score(
        MODEL.score(odd_documents), n_common_words=9
    )
    rows = assert_input_preserved(
        odd_documents, scored_df, "score", "n_tokens", "n_known", "base_score"
    )
    tokenized = [
        [*plain.words((row.text or "").translate(plain.ASCII_LOWER_TABLE)), None]
        for row in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized)
        if row.doc_id in range(20)
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row, tokens in zip(rows, tokenized):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        )
        assert (
            row.score == pytest.approx(-1)
            if len(tokens) == 1
            else -math.inf < row.score < -1
        )


def test_empty_tables(spark, no_documents):
    frequencies = WordFrequencies.of(no_documents)
    assert frequencies.score(MODEL.score(no_documents)).collect() == []
    scored_df = frequencies.score(create_documents_df(spark, [(1, "two words")]))
    assert scored_df.select("n_tokens", "n_known", "base_score").collect() == [
        (3, 0, pytest.approx(0))
    ]
    assert MODEL.fit(
        frequencies.counts, 0, n_passes=1
    ).log_probabilities == pytest.approx(MODEL.log_probabilities)
