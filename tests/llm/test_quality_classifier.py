"""Test sharded Kneser-Ney perplexities against a recursive reference, and the quality filter against labels."""

from collections import Counter

import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.llm import plain
from tests.llm.support import create_documents_df, assert_input_preserved, prose
from tests.support import read_arrow
from treewright.llm import quality_classifier
from treewright.llm.quality_classifier import (
    KneserNey,
    PerplexityFilter,
    classify_quality,
)
from treewright.llm.tables import read_documents, read_table

RESULT_COLUMNS = ("n_tokens", "perplexity", "max_perplexity", "kept")


@pytest.mark.parametrize(("order", "n_shards"), [(2, 1), (3, 5)])
def test_perplexities_match_reference_implementation(
    spark, monkeypatch, order, n_shards
):
    monkeypatch.setattr(quality_classifier, "MAX_BYTES_PER_REPLICA", 500)
    train_rows = [
        (i, prose(i, 300, lang), lang)
        for i, lang in enumerate(["en"] * 20 + ["de"] * 8)
    ]
    eval_rows = [
        *train_rows[::7],
        (100, prose("new"), "en"),
        (101, "", "de"),
        (102, "er er er er unheard er", "en"),
    ]
    model = KneserNey.fit(
        create_documents_df(spark, train_rows),
        PerplexityFilter(order=order, n_shards=n_shards),
    )
    actual = {
        row.key: row
        for row in model.perplexities(create_documents_df(spark, eval_rows)).collect()
    }

    folds = dict(
        create_documents_df(spark, train_rows + eval_rows)
        .select("doc_id", pmod(xxhash64("text"), 2))
        .collect()
    )
    for doc_id, text, lang in eval_rows:
        out_of_fold_rows = [
            row
            for row in train_rows
            if folds[row[0]] != folds[doc_id] and row[2] == lang
        ]
        counts = Counter(
            word for row in out_of_fold_rows for word in plain.words(row[1])
        )
        vocabulary = {word for word, count in counts.items() if count > 1}
        reference = plain.KneserNey(
            [row[1] for row in out_of_fold_rows], vocabulary, order
        )
        context, tokens = ("on", "er")[-(order - 1) :], [*vocabulary, "<unk>", "</s>"]
        assert sum(
            reference.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)
        assert actual[doc_id].n_tokens == len(plain.words(text)) + 1
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text, 1e6), rel=1e-6
        )


def test_high_resource_language_does_not_affect_low_resource_model(spark):
    german_df = create_documents_df(
        spark, [(i, prose(i, 300, "de"), "de") for i in range(10)]
    )
    mixed_df = german_df.union(
        create_documents_df(spark, [(i, prose(i, 3_000)) for i in range(10, 50)])
    )
    german_model, mixed_model = (
        KneserNey.fit(docs, PerplexityFilter(vocabulary_size=40))
        for docs in (german_df, mixed_df)
    )
    assert sorted(mixed_model.perplexities(german_df).collect()) == sorted(
        german_model.perplexities(german_df).collect()
    )


def test_max_known_words_truncates_largest_vocabularies(spark):
    rows = [
        (1, prose(1, 3_000), "en"),
        (2, prose(2, 900, "de"), "de"),
        (3, "b a b a c c c", "xx"),
    ]
    rows += [(4, "once", "yy"), (5, None, "zz"), (6, f"{'x' * 65} " * 2, None)]
    model = KneserNey.fit(
        create_documents_df(spark, rows), PerplexityFilter(max_known_words=44)
    )
    smallest, *others = sorted(model.layout.vocabularies.values(), key=len)
    assert smallest.to_pylist() == ["c", "a", "b"] and [
        len(words) for words in others
    ] == [20, 20]


def test_predicts_held_out_labels(spark, data_dir):
    train_labels = read_table(spark, data_dir, "labels").where(
        "quality = 1 and doc_id % 2 = 0"
    )
    result_df = (
        classify_quality(read_documents(spark, data_dir), train_labels)
        .where("doc_id % 2 = 1")
        .select("doc_id", "kept")
    )
    keep_rate = (
        result_df.toPandas()
        .merge(read_arrow(data_dir, "labels").to_pandas())
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] >= 0.97 and keep_rate[0] <= 0.1


def test_edge_case_rows_with_training_byte_limit_and_no_broadcasts(
    odd_documents, no_broadcasts
):
    trusted_df = odd_documents.where("doc_id < 40 or doc_id = 9007 or doc_id is null")
    result_df = classify_quality(
        odd_documents, trusted_df, PerplexityFilter(max_training_bytes=15_000)
    )
    rows = assert_input_preserved(odd_documents, result_df, *RESULT_COLUMNS)
    by_id = {row.doc_id: row for row in rows}
    assert (
        by_id[9001].perplexity == by_id[9002].perplexity == by_id[9003].perplexity
        and by_id[9001].n_tokens == 1
    )
    assert (by_id[9004].perplexity, by_id[9004].max_perplexity, by_id[9004].kept) == (
        None,
        None,
        True,
    )
    assert (by_id[9005].n_tokens, by_id[9005].kept, by_id[9006].kept) == (
        60_001,
        True,
        False,
    )
    assert by_id[9007].kept and by_id[9008].n_tokens == 242
    assert all(row.kept for row in rows if row.doc_id is None or row.doc_id < 40)


def test_keeps_all_documents_when_trusted_corpus_is_empty(odd_documents, no_documents):
    result_df = classify_quality(odd_documents, no_documents)
    assert result_df.select(*RESULT_COLUMNS).distinct().collect() == [
        (None, None, None, True)
    ]


def test_rejects_vocabulary_size_exceeding_token_id_range():
    with pytest.raises(ValueError, match="vocabulary_size"):
        PerplexityFilter(vocabulary_size=70_000)


def test_trusted_corpus_exceeding_task_limit_is_fully_counted(spark):
    docs = create_documents_df(spark, [(i, prose(i, 300)) for i in range(30)])
    limited_config = PerplexityFilter(n_shards=1, max_training_bytes=2_000)
    sharded, baseline = (
        classify_quality(docs, docs, config).collect()
        for config in (limited_config, PerplexityFilter())
    )
    assert sorted(sharded) == sorted(baseline)


def test_trigrams_with_frequent_word_do_not_skew_shards(spark):
    # Synthetic skew: every other token is the same word.
    text = " ".join(f"the w{i}" for i in list(range(1_000)) * 2)
    model = KneserNey.fit(
        create_documents_df(spark, [(1, text)]),
        PerplexityFilter(max_training_bytes=len(text) // 10),
    )
    shard_sizes = [row.n_tokens for row in model.shards.select("n_tokens").collect()]
    assert (
        len(shard_sizes) == 11 and sum(shard_sizes) == 4_001 and max(shard_sizes) < 400
    )
