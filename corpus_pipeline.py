"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII masking, mixing.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the data directory. Its output is written to
Parquet and read back as the next stage's input to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from treewright.llm.decontamination import find_contamination
from treewright.llm.jobs import source_weights, load_trusted_doc_ids
from treewright.llm.mixing import mix_corpus
from treewright.llm.near_duplicates import drop_near_duplicates
from treewright.llm.personal_data import mask_personal_data
from treewright.llm.quality_classifier import classify_quality
from treewright.llm.tables import read_documents, read_table
from treewright.sources.tables import write_table
from treewright.workspace import make_unique_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds their language's threshold. Documents that cannot be scored are kept.

    Like the next three stages, this returns only ``DOCUMENT_COLUMNS``, and empty input produces empty output.
    """
    return (
        classify_quality(docs, load_trusted_doc_ids(spark, sf_dir))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts with no words are never deduplicated."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` without dropping any rows. Rows with null text are unchanged."""
    n_chars = coalesce(length("text"), "n_chars")
    return (
        mask_personal_data(docs).withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: 0-3 copies per document, numbered by ``copy_no``. Texts with no words are excluded."""
    return mix_corpus(docs.select(DOCUMENT_COLUMNS), source_weights(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage writes to ``output_dir/<stage name>``. ``output_dir`` defaults to a new path in the shared directory.
    """
    base_dir = output_dir or make_unique_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
