"""Test code lengths against a byte-level reference PPM coder, and predictions against held-out language labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.support import create_documents_df, assert_input_preserved, prose
from tests.support import read_arrow
from treewright.llm import jobs, language_id
from treewright.llm.language_id import LanguageIdentifier, compute_code_lengths
from treewright.sources.tables import create_small_dataframe

TRAINING = {
    lang: [*(prose(i, 60, lang) for i in range(5)), "a", ""] for lang in ("de", "en")
}
TEXTS = [
    prose("x", 30, "en"),
    "",
    "ü",
    "er",
    prose("y", 30, "de"),
    "never seen: \U0001f34b\x00",
]


@pytest.fixture(scope="module")
def training(spark):
    rows = [(1, text, lang) for lang, texts in TRAINING.items() for text in texts]
    return create_documents_df(
        spark, [*rows, (2, "no language", None), (3, None, "fr")]
    )


@pytest.fixture(scope="module")
def identifier(training):
    return LanguageIdentifier.fit(training)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_strides(training, monkeypatch, order):
    trees = LanguageIdentifier.fit(training, order).trees
    monkeypatch.setattr(language_id, "STRIDE_BYTES", 7)
    expected = [
        [plain.ppm_code_length(TRAINING[lang], text, order) for text in TEXTS]
        for lang in TRAINING
    ]
    np.testing.assert_allclose(
        compute_code_lengths(pa.array(TEXTS), trees, order), expected
    )


def test_sharded_model_probabilities_sum_to_one(spark, training):
    contexts = (b"", b"e", b" er", b"zzz")
    ngram_keys = [
        int.from_bytes(b"\x01" + context + bytes([byte]))
        for context in contexts
        for byte in range(256)
    ]
    ngrams_df = create_small_dataframe(
        spark, enumerate(ngram_keys, 1), "count bigint, string bigint"
    )
    code_lengths_df = LanguageIdentifier.fit(training, max_nodes=200).price(ngrams_df)
    assert (
        100
        < language_id._collect_common_code_lengths(code_lengths_df, len(TRAINING), 200)[
            1
        ].size
        <= 200
    )
    bits = np.array([row.bits for row in sorted(code_lengths_df.collect())]).reshape(
        len(contexts), 256, len(TRAINING)
    )
    np.testing.assert_allclose(np.exp2(-bits).sum(axis=1), 1)


@pytest.mark.parametrize(
    ("order", "max_nodes"), [(3, 200), (3, 2_000_000), (6, 200), (0, 0)]
)
def test_code_lengths_match_reference_with_imbalanced_languages(
    spark, order, max_nodes
):
    skewed = {"de": TRAINING["de"][:1], "en": TRAINING["en"] * 40}
    training_df = create_documents_df(
        spark, [(1, text, lang) for lang, texts in skewed.items() for text in texts]
    )
    texts_df = create_documents_df(spark, enumerate(filter(None, TEXTS))).select("text")
    for row in (
        LanguageIdentifier.fit(training_df, order, max_nodes)
        .predict(texts_df)
        .collect()
    ):
        bits = {
            lang: plain.ppm_code_length(skewed[lang], row.text, order)
            for lang in skewed
        }
        assert (row.lang_pred, row.code_bits) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.code_bits - lang_bits) for lang_bits in bits.values())
        )


def test_sharded_model_matches_unsharded_on_edge_case_rows(
    training, identifier, odd_documents, no_documents, no_broadcasts
):
    sharded = LanguageIdentifier.fit(training, max_nodes=200)
    result_columns = ("lang_pred", "score", "code_bits")
    expected = {
        row.text: [row[name] for name in result_columns]
        for row in identifier.predict(odd_documents).collect()
    }
    for row in assert_input_preserved(
        odd_documents, sharded.predict(odd_documents), *result_columns
    ):
        assert [row[name] for name in result_columns] == pytest.approx(
            expected[row.text]
        )
    assert sharded.predict(no_documents).collect() == []


def test_predicts_language_of_held_out_documents(spark, small_dir):
    pdf = (
        jobs.document_languages(spark, small_dir)
        .toPandas()
        .merge(read_arrow(small_dir, "documents").to_pandas())
    )
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() >= 0.95
    assert pdf.score.between(0, 1).all()


def test_edge_case_rows(identifier, odd_documents):
    rows = assert_input_preserved(
        odd_documents,
        identifier.predict(odd_documents),
        "lang_pred",
        "score",
        "code_bits",
    )
    for row in rows:
        if not (row.text or "").strip():
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)
        elif row.doc_id != 9006:
            assert (row.lang_pred, row.score) == ("en", pytest.approx(1))


def test_digits_are_undetermined_and_ties_resolve_to_first_language(spark):
    tied_model = LanguageIdentifier.fit(
        create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    predictions_df = tied_model.predict(
        create_documents_df(spark, [(1, "12 + 3"), (2, "same")])
    )
    assert predictions_df.select("lang_pred", "score").collect() == [
        ("und", 0),
        ("a", 0.5),
    ]


def test_empty_tables(identifier, odd_documents, no_documents):
    assert identifier.predict(no_documents).collect() == []
    predictions_df = LanguageIdentifier.fit(no_documents).predict(odd_documents)
    assert predictions_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]
