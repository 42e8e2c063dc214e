"""Runs one corpus job from the command line: ``python -m treewright.llm NAME --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse

from treewright.llm import jobs
from treewright.session import build_session
from treewright.sources import files

JOBS = (
    jobs.benchmark_leaks,
    jobs.document_languages,
    jobs.document_likelihoods,
    jobs.document_outliers,
    jobs.document_perplexities,
    jobs.near_duplicate_groups,
    jobs.page_articles,
    jobs.personal_data_spans,
    jobs.source_mix,
)


def main() -> None:
    """Run the named job in its own Spark session and write the result as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="treewright.llm", description="Prepare text corpora on Spark."
    )
    parser.add_argument(
        "name", choices=jobs_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="a Spark master URL; by default that of spark-submit, or local"
    )
    options = parser.parse_args()
    with build_session(f"treewright {options.name}", options.master) as spark:
        files.require_path_absent(spark, options.output)
        jobs_by_name[options.name](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
