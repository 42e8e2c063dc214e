"""Allow or block URLs by explicit rules, falling back to gradient-boosted trees on lexical features.

Features, suffix statistics and the trees are all evaluated as column expressions and joins, without Python UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from treewright.functions.draws import DEFAULT_SEED, uniform_int, uniform
from treewright.functions.values import evaluate_once, sigmoid
from treewright.llm.columns import (
    ascii_lower,
    bind,
    text_or_empty,
    temp_column_name,
    url_host,
    url_path,
)
from treewright.llm.lookup import LookupTable
from treewright.model.ensemble import Ensemble, Node
from treewright.operators.encoding import FeatureSpec
from treewright.training.learners import GradientBoosting
from treewright.training.spark_ml import build_gbt_pipeline, pipeline_to_ensemble
from treewright.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
# Suffix statistics are computed out of fold, so a URL's own label never leaks into its features.
N_FOLDS = 4
# Prior weight, in URLs, for smoothing a suffix's block rate toward the overall rate.
PRIOR_URLS = 20
LEARNER = GradientBoosting(n_trees=20, max_depth=4, step_size=0.3)
URLS_PER_TRAINING_TASK = 10_000
SUFFIX_KINDS = ("top_level", "domain", "extension")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's host and path prefix, such as ``example.net/en/``."""
        return self.host + self.path


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the length, depth, character ratio, entropy and parameter count features of a non-null URL."""
    host, path, query = (
        url_host(url),
        url_path(url),
        regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_hyphens": count_matches(host, "-"),
        "entropy": bind(url, _entropy),
        "host_entropy": bind(host, _entropy),
        "n_parameters": count_matches(query, "[^&;]+"),
    }


@dataclass(frozen=True)
class UrlClassifier:
    """A boosted-tree URL classifier with its suffix statistics and the overall block rate of the labelled URLs.

    Without examples of both classes, no trees are trained and every URL is scored with the overall block rate.
    """

    trees: Ensemble | None
    suffixes: LookupTable
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        learner: GradientBoosting = LEARNER,
        max_training_urls: int = 1_000_000,
        seed: int = DEFAULT_SEED,
    ) -> UrlClassifier:
        """Train on ``url`` and the boolean ``blocked`` label, dropping rows where either is null.

        Suffix statistics use all remaining rows after deduplication. The trees are fitted on a seeded
        sample of about ``max_training_urls`` rows if there are more.
        """
        examples = checkpoint(
            labelled.select("url", col("blocked").cast("int").alias("label"))
            .dropna()
            .distinct()
        )
        n_urls, n_blocked = examples.agg(
            count("*"), coalesce(F.sum("label"), lit(0))
        ).collect()[0]
        untrained = cls(
            None, LookupTable(_suffix_statistics(examples)), n_blocked / max(n_urls, 1)
        )
        if not 0 < n_blocked < n_urls:
            return untrained
        sample = examples.filter(
            uniform(col("url"), "url sample", seed) * n_urls <= max_training_urls
        )
        train_df = checkpoint(
            untrained._with_features(sample, "features").select("label", "features.*")
        )
        n_tasks = math.ceil(min(n_urls, max_training_urls) / URLS_PER_TRAINING_TASK)
        model = build_gbt_pipeline(
            FeatureSpec(fields=tuple(train_df.columns[1:])), learner, seed
        ).fit(train_df.coalesce(n_tasks))
        return cls(
            pipeline_to_ensemble(labelled.sparkSession, model),
            untrained.suffixes,
            untrained.block_rate,
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Append ``block_probability``. A null ``url`` is scored as an empty string."""
        if self.trees is None:
            return pages.withColumn("block_probability", lit(self.block_rate))
        features_col = temp_column_name()

        def compute_margin(features: Column) -> Column:
            return sum(
                tree.weight * _tree_score(tree.root, features)
                for tree in self.trees.trees
            )

        probability = sigmoid(
            self.trees.coefficient * bind(col(features_col), compute_margin)
        )
        return (
            self._with_features(pages, features_col)
            .withColumn("block_probability", evaluate_once(probability))
            .drop(features_col)
        )

    def _with_features(self, pages: DataFrame, features_col: str) -> DataFrame:
        url = text_or_empty("url")
        features = lexical_features(url)
        stats_cols = {kind: temp_column_name() for kind in SUFFIX_KINDS}
        for kind, suffix in _suffixes(url).items():
            join_key = _suffix_key(lit(kind), suffix, _fold_id(url))
            pages = self.suffixes.join(
                pages, join_key, spread_by=url, into=stats_cols[kind]
            )
            n_urls, n_blocked = (
                coalesce(col(stats_cols[kind])[field], lit(0))
                for field in ("n_urls", "n_blocked")
            )
            features[f"{kind}_urls"] = log1p(n_urls)
            features[f"{kind}_block_rate"] = (
                n_blocked + PRIOR_URLS * self.block_rate
            ) / (n_urls + PRIOR_URLS)
        feature_struct = struct(
            *(
                value.cast("double").alias(feature)
                for feature, value in features.items()
            )
        )
        return pages.withColumn(features_col, evaluate_once(feature_struct)).drop(
            *stats_cols.values()
        )


def judge_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule applies, with ties going to the first one listed. If no rule matches, ``rule`` is
    null and the URL is blocked if its probability is strictly above the threshold. A URL that is null or has no
    ``://`` gets an empty host and path, so it matches no rule. Rows are evaluated independently.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matches = [
        concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        for rule in sorted_rules
    ]
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    decisions = {
        "rule": coalesce(
            *map(when, matches, (rule.name for rule in sorted_rules)),
            lit(None).cast("string"),
        ),
        "verdict": coalesce(
            *map(when, matches, (rule.verdict for rule in sorted_rules)), model_verdict
        ),
    }
    url_parts = {"host": url_host(col("url")), "path": url_path(col("url"))}
    return classifier.score(pages).withColumns(url_parts).withColumns(decisions)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - bind(probability, lambda p: p * log2(p))

    return when(text == "", 0.0).otherwise(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_term)
    )


def _suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain, the last two labels of the host, and the path's file extension."""
    host = url_host(url)
    extension = regexp_extract(url_path(url), r"\.([A-Za-z0-9]{1,8})\z", 1)
    values = (
        substring_index(host, ".", -1),
        substring_index(host, ".", -2),
        ascii_lower(extension),
    )
    return dict(zip(SUFFIX_KINDS, values))


def _fold_id(url: Column) -> Column:
    return uniform_int(url, "url fold", N_FOLDS)


def _suffix_key(kind: Column, suffix: Column, fold: Column) -> Column:
    return concat_ws(" ", kind, fold, suffix)


def _suffix_statistics(examples: DataFrame) -> DataFrame:
    """Compute out-of-fold counts of total and blocked URLs for each suffix and fold."""
    url = col("url")
    suffixes = create_map(
        *(
            expr
            for kind, suffix in _suffixes(url).items()
            for expr in (lit(kind), suffix)
        )
    )
    exploded = examples.select(
        "label", _fold_id(url).alias("fold"), explode(suffixes).alias("kind", "suffix")
    )
    out_of_fold = exploded.withColumn(
        "fold", explode(array_except(lit(list(range(N_FOLDS))), array("fold")))
    )
    grouped = out_of_fold.groupBy(
        _suffix_key(*map(col, ("kind", "suffix", "fold"))).alias("key")
    )
    return grouped.agg(count("*").alias("n_urls"), F.sum("label").alias("n_blocked"))


def _tree_score(node: Node, features: Column) -> Column:
    """Recursively score the first child whose threshold condition holds, falling back to the node's own score."""

    def prepend_branch(fallback: Column, child: Node) -> Column:
        return when(
            features[child.condition.field] <= child.condition.value,
            _tree_score(child, features),
        ).otherwise(fallback)

    return reduce(prepend_branch, reversed(node.children), lit(node.score))
