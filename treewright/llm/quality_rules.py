"""Filter out documents whose statistics are outliers for their language and source, without Python UDFs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    sqrt,
    when,
)

from treewright.llm.columns import fingerprint, row_key, text_or_empty
from treewright.llm.lookup import LookupTable
from treewright.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from treewright.llm.text_statistics import text_statistics
from treewright.workspace import checkpoint

# Each feature is a ratio of two counts, square-rooted to stabilise its variance. It maps to a minimum standard
# deviation: the variation to tolerate even when most documents have exactly the same value.
FEATURES = {
    ("n_words", "word_chars"): 0.01,
    ("n_symbols", "word_chars"): 0.04,
    ("n_letters", "word_chars"): 0.02,
    ("n_capitals", "word_chars"): 0.04,
    ("n_dup_lines", "n_lines"): 0.15,
    ("n_repeat_words", "n_words"): 0.12,
}


@dataclass(frozen=True, kw_only=True)
class QualityRules:
    """Length and repetition thresholds, and outlier detection settings.

    Estimates are fitted on the closest ``support`` fraction of a cohort's distinct feature vectors. A (language,
    source) cohort with fewer than ``min_cohort`` distinct vectors falls back to the language-level estimate, then to
    the corpus-level one. A document is an outlier if its squared distance exceeds the chi-square ``quantile``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    min_cohort: int = 30
    quantile: float = 0.9999


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Append the ``text_statistics`` counts, ``base_failed``, the Mahalanobis ``distance`` and ``kept``.

    Documents that are too short or too repetitive are flagged ``base_failed``: they get a null distance, are not
    kept and are excluded from fitting. Null text is treated as empty, and a null ``lang`` or ``source`` as a distinct
    value. Duplicate documents and rows count once in the estimates and get identical results. A document exactly at
    the distance threshold is kept. If the corpus is too small for any estimate, only the base rules apply.
    """
    key = row_key("text", "lang", "source")
    stats = docs.select(
        key.alias("key"),
        _cohorts().alias("cohorts"),
        text_statistics(text_or_empty()).alias("of"),
    )
    n_words = col("n_words")
    failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    stats = (
        checkpoint(stats)
        .select("key", "cohorts", "of.*")
        .withColumn("base_failed", failed)
    )
    vector = when(
        ~col("base_failed"),
        array(*(sqrt(col(num) / col(denom)) for num, denom in FEATURES)),
    )

    vectors = checkpoint(
        stats.select("cohorts", vector.alias("vector")).dropna().distinct()
    )
    cohort_lookup = LookupTable(_choose_cohorts(vectors, rules.min_cohort))
    used_cohorts = LookupTable(
        cohort_lookup.table.select(col("cohort").alias("key"), "cohort").distinct()
    )
    exploded = vectors.select(explode("cohorts").alias("cohort"), "vector")
    points = checkpoint(
        used_cohorts.join(exploded, col("cohort"), "inner", spread_by=col("vector"))
    )
    fitted = fit_mcd(points, list(FEATURES.values()), rules.support)
    estimates = LookupTable(fitted.withColumnRenamed("cohort", "key"))

    with_cohort = cohort_lookup.join(
        stats.withColumn("vector", vector), col("cohorts")[0], spread_by=col("key")
    )
    joined = estimates.join(with_cohort, col("cohort"), spread_by=col("key"))
    distance = sqrt(squared_distance(col("vector"), col("estimate"), len(FEATURES)))
    is_inlier = col("distance") <= math.sqrt(
        chi_square_quantile(rules.quantile, len(FEATURES))
    )
    scored = joined.withColumn("distance", distance).withColumn(
        "kept", coalesce(is_inlier, ~col("base_failed"))
    )
    results = scored.drop("cohorts", "cohort", "vector", "estimate").distinct()
    return LookupTable(results, per_document=True).join(docs, key)


def _cohorts() -> Column:
    """Return a document's cohort keys, from most to least specific."""
    levels = ("lang", "source"), ("lang",), ()
    return array(*(fingerprint(lit(len(columns)), *columns) for columns in levels))


def _choose_cohorts(vectors: DataFrame, min_cohort: int) -> DataFrame:
    """Select the most specific cohort with at least ``min_cohort`` vectors for each language and source."""
    counts = (
        vectors.groupBy("cohorts")
        .count()
        .select(
            col("cohorts")[0].alias("key"),
            "count",
            posexplode("cohorts").alias("level", "cohort"),
        )
    )
    eligible = (
        counts.groupBy("cohort")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_cohort)
    )
    return (
        counts.join(eligible, "cohort")
        .groupBy("key")
        .agg(min_by("cohort", "level").alias("cohort"))
    )
