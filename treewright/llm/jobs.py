"""Predefined corpus jobs. Each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from treewright.llm.decontamination import find_contamination
from treewright.llm.html_templates import extract_articles
from treewright.llm.language_id import LanguageIdentifier
from treewright.llm.minhash import MinHash
from treewright.llm.mixing import plan_mix
from treewright.llm.near_duplicates import find_near_duplicates
from treewright.llm.personal_data import find_personal_data
from treewright.llm.quality_classifier import classify_quality
from treewright.llm.quality_rules import apply_quality_rules
from treewright.llm.subword_lattice import SubwordModel
from treewright.llm.tables import read_documents, read_table
from treewright.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlClassifier, judge_urls
from treewright.llm.vocabularies import load_piece_weights
from treewright.llm.word_counts import WordFrequencies
from treewright.workspace import repartition_small_scan

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# PII kinds included in the per-kind counts and the span digest.
COUNTED_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHTS = (1, 2, 3)
MAX_WEIGHTED_SOURCES = 100_000
N_FOLDS = 5


def load_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``doc_id`` of each document labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign the repeating weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    names = [row.source for row in sources.limit(MAX_WEIGHTED_SOURCES + 1).collect()]
    if len(names) > MAX_WEIGHTED_SOURCES:
        raise ValueError(
            f"a mix cannot weigh more than {MAX_WEIGHTED_SOURCES} sources; group them first"
        )
    return dict(zip(names, cycle(SOURCE_WEIGHTS)))


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text in its language, and whether it is kept."""
    classified = classify_quality(
        read_documents(spark, data_dir), load_trusted_doc_ids(spark, data_dir)
    )
    return classified.select(
        "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", "kept"
    )


def classify_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a tree model trained on the labelled URLs."""
    classified = judge_urls(pages, UrlClassifier.fit(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(0))
    predictions = LanguageIdentifier.fit(docs.filter(~col("held_out"))).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the number of matches and the maximum containment."""
    flagged = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    max_containment = coalesce(array_max("matches.containment"), lit(0.0)).alias(
        "containment"
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        max_containment,
        "matches",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_articles(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    grouped = find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a corpus-sized mix weighted by ``source_weights``."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies"
    )


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, robust distance from its language and source group, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = apply_quality_rules(read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword model and under a word-frequency baseline.

    One fifth of the documents are ``held_out`` from training for both models.
    """
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(1))
    frequencies = WordFrequencies.of(docs.filter(~col("held_out")))
    model = SubwordModel.of(load_piece_weights(vocabulary_path)).fit(
        frequencies.counts, frequencies.n_texts
    )
    scored = frequencies.score(model.score(docs))
    train_tokens = lit(frequencies.n_tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _is_in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``N_FOLDS``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)
