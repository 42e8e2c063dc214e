"""Test URL rules against SQL, lexical features against their definitions, and the classifier on held-out labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import assert_input_preserved, run_sql, with_clashing_columns
from tests.support import assert_same_table, physical_plan
from treewright import GradientBoosting
from treewright.llm import jobs, jobs_sql
from treewright.llm.tables import read_table
from treewright.llm.url_filter import (
    UrlRule,
    UrlClassifier,
    judge_urls,
    lexical_features,
)
from treewright.sources.tables import create_small_dataframe


def labelled_urls(spark, seed, n_urls):
    """Generate synthetic labelled URLs. Blocked URLs have a random host, many query parameters, or a high-risk TLD."""
    rng = random.Random(seed)

    def generate_row(kind):
        subdomain = (
            f"{rng.getrandbits(56):x}"
            if kind == 1
            else rng.choice(["news", "wiki", "recipes", "garden"])
        )
        query = "&".join(
            f"p{i}=1"
            for i in range(rng.randrange(4, 7) if kind == 2 else rng.randrange(2))
        )
        suffix = rng.choice(["aa", "bb"] if kind == 3 else ["cc", "dd"])
        return (
            f"https://{subdomain}.example.{suffix}/{rng.randrange(10**6)}?{query}",
            kind > 0,
        )

    rows = [generate_row(rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(n_urls)]
    return create_small_dataframe(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def classifier(spark):
    learner = GradientBoosting(n_trees=4, max_depth=4, step_size=0.3)
    return UrlClassifier.fit(
        labelled_urls(spark, 1, 2_000), learner, max_training_urls=1_000
    )


def test_classifies_held_out_urls_without_python_udfs(spark, classifier, capsys):
    result_df = judge_urls(labelled_urls(spark, 2, 600), classifier)
    assert "Python" not in physical_plan(result_df, capsys)
    assert (
        result_df.filter((col("verdict") == "block") == col("blocked")).count() >= 590
    )


def test_lexical_features_match_definitions(spark):
    url = "http://A-1.example.org/x//y.html?a=1&b=22#c?d"
    features = spark.range(1).withColumns(lexical_features(lit(url))).first()
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert features.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert (features.length, features.digit_ratio, features.host_hyphens) == (
        len(url),
        4 / len(url),
        1,
    )
    assert (features.host_depth, features.path_depth, features.n_parameters) == (
        3,
        2,
        2,
    )


def test_rule_matching_on_edge_case_urls(spark, classifier):
    expected = {
        "HTTP://Sub.EXAMPLE.net/en/1?to=http://b.org/fr/": (
            "sub.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/#x": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "ftp://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://É.internet/": ("É.internet", "/", None),
        "http://a.net/"
        + "x" * 200_000: ("a.net", "/" + "x" * 200_000, "net/", "block"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = with_clashing_columns(
        create_small_dataframe(
            spark, [(None, url) for url in expected] * 2, "page_id bigint, url string"
        )
    )
    result_df = judge_urls(pages, classifier, jobs.URL_RULES)
    for row in assert_input_preserved(
        pages, result_df, "host", "path", "rule", "verdict", "block_probability"
    ):
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            *expected[row.url],
            model_verdict,
        )[:4]
    assert judge_urls(pages.limit(0), classifier, jobs.URL_RULES).collect() == []


def test_only_rules_block_urls_without_training_labels(spark, small_dir):
    result_df = jobs.classify_urls(
        read_table(spark, small_dir, "pages"), labelled_urls(spark, 1, 0)
    )
    rule_verdicts = result_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS rule_verdict"
    )
    assert_same_table(rule_verdicts, run_sql(jobs_sql.URL_RULE_VERDICTS, small_dir))
    assert result_df.filter("rule is null").select("verdict").distinct().collect() == [
        ("allow",)
    ]


def test_rejects_unknown_verdict(spark, classifier):
    with pytest.raises(ValueError, match="deny"):
        judge_urls(labelled_urls(spark, 1, 1), classifier, [UrlRule("deny", "net")])
