"""Command-line interface: ``train``, ``tune``, ``publish`` and ``score``, plus ``job`` to run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from treewright.operators.encoding import FeatureSpec
from treewright.operators.labels import keep_binary_labels
from treewright.operators.scoring import DOCUMENT_OUTPUTS, OUTPUTS, score
from treewright.plans import (
    evaluation,
    features,
    monitoring,
    preparation,
    scoring,
    training,
)
from treewright.session import build_session
from treewright.sources import files
from treewright.sources.documents import read_document
from treewright.sources.tables import load_table, create_small_dataframe
from treewright.streaming import jobs as streams
from treewright.training.learners import GradientBoosting, Learner, NewtonBoosting
from treewright.training.searches import publish_search
from treewright.training.tuning import DEFAULT_CHOICES, grid
from treewright.training.workflows import train_and_publish, tune_and_publish

LEARNERS = {"gradient": GradientBoosting, "newton": NewtonBoosting}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in (
            preparation,
            features,
            training,
            scoring,
            evaluation,
            monitoring,
            streams,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, _value(value)


def _choices(text: str) -> tuple[str, list]:
    name, _, values = text.partition("=")
    return name, [_value(value) for value in values.split(",")]


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return load_table(spark, options.table, options.schema, options.format)


def _build_feature_spec(options: argparse.Namespace) -> FeatureSpec:
    column_roles = tuple(options.features), tuple(options.categorical), options.label
    return FeatureSpec(*column_roles, options.unknown_slot, tuple(options.unimputed))


def _build_learner(options: argparse.Namespace) -> Learner:
    return LEARNERS[options.learner].from_parameters(dict(options.set))


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    learner = _build_learner(options)
    df = keep_binary_labels(_read_input(spark, options), options.label)
    return train_and_publish(
        df, _build_feature_spec(options), learner, options.document
    ).transform(df)


def _tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    candidates = grid(
        _build_learner(options), **(dict(options.grid) or DEFAULT_CHOICES)
    )
    args = (
        _build_feature_spec(options),
        options.document,
        options.key,
        candidates,
        options.folds,
        options.seed,
    )
    return tune_and_publish(_read_input(spark, options), *args).predictions


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    outputs = DOCUMENT_OUTPUTS if options.document_names else OUTPUTS
    return score(
        _read_input(spark, options), read_document(spark, options.document), outputs
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    search = publish_search(spark, options.search, options.schema, options.document)
    return create_small_dataframe(
        spark,
        enumerate(search.avgMetrics, start=1),
        "candidate_no int, mean_metric double",
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job, kwargs = discover_jobs()[options.name], {}
    # Without an output directory, a job would write to the scratch directory, which may not outlive the session.
    for option, parameter in (("store", "output_dir"), ("document", "document")):
        is_required = parameter in inspect.signature(job).parameters
        value = getattr(options, option)
        if is_required != (value is not None):
            raise ValueError(
                f"{options.name} {'needs' if is_required else 'takes no'} --{option}"
            )
        if is_required:
            kwargs[parameter] = value
    return job(spark, options.data, **kwargs)


def _add_table_options(parser: argparse.ArgumentParser, document_help: str) -> None:
    parser.add_argument("--table", required=True, help="the input file or folder")
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    parser.add_argument(
        "--schema",
        help="declared columns, such as 'f1 double, f2 string'; inferred if left out",
    )
    parser.add_argument("--document", required=True, help=document_help)


def _add_training_options(
    parser: argparse.ArgumentParser, default_learner: str
) -> None:
    _add_table_options(parser, "where to publish the model; must not exist yet")
    parser.add_argument(
        "--features", nargs="+", required=True, help="feature columns, in vector order"
    )
    parser.add_argument(
        "--categorical", nargs="+", default=[], help="the features that are categories"
    )
    parser.add_argument(
        "--unimputed",
        nargs="+",
        default=[],
        help="numbers whose missing values stay missing",
    )
    parser.add_argument(
        "--unknown-slot", action=argparse.BooleanOptionalAction, default=True
    )
    parser.add_argument("--label", default="label")
    parser.add_argument("--learner", choices=LEARNERS, default=default_learner)
    parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="learner settings",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="treewright", description="Boosted-tree classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master",
            help="a Spark master URL; by default that of spark-submit, or local",
        )
        subparser.add_argument(
            "--output",
            help="a new Parquet folder for the result; else its first rows are shown",
        )
        return subparser

    _add_training_options(
        add_command("train", _train, "train, publish, and predict the training rows"),
        "newton",
    )

    tune_cmd = add_command(
        "tune",
        _tune,
        "cross-validate a grid, publish the winner, and test it on held-out rows",
    )
    _add_training_options(tune_cmd, "gradient")
    tune_cmd.add_argument(
        "--key",
        help="the id column that decides subsets and folds; by default the whole row",
    )
    tune_cmd.add_argument(
        "--grid",
        nargs="+",
        default=[],
        type=_choices,
        metavar="NAME=A,B",
        help="settings to vary",
    )
    tune_cmd.add_argument("--folds", type=int, default=3)
    tune_cmd.add_argument("--seed", type=int, default=42)

    score_cmd = add_command("score", _score, "score a table from a published document")
    _add_table_options(score_cmd, "the PMML file to score with")
    score_cmd.add_argument(
        "--document-names",
        action="store_true",
        help="name the probabilities as documents do",
    )

    publish_cmd = add_command(
        "publish",
        _publish,
        "publish the winner of a saved Spark ML search, without retraining",
    )
    publish_cmd.add_argument(
        "--search", required=True, help="the folder of a saved CrossValidatorModel"
    )
    publish_cmd.add_argument(
        "--schema",
        required=True,
        help="the raw input columns, such as 'f1 double, f2 string'",
    )
    publish_cmd.add_argument(
        "--document",
        required=True,
        help="where to publish the model; must not exist yet",
    )

    job_cmd = add_command("job", _job, "run a ready-made job on a data folder")
    job_cmd.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    job_cmd.add_argument(
        "--data", required=True, help="the folder that holds the job's tables"
    )
    job_cmd.add_argument(
        "--store",
        help="the folder for the job's own tables, documents and progress, if it has any",
    )
    job_cmd.add_argument(
        "--document", help="the PMML file, for a job that scores from one"
    )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command and write or show its result."""
    if options.output:
        files.require_path_absent(spark, options.output)
        options.action(spark, options).write.parquet(options.output)
    else:
        options.action(spark, options).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("treewright").setLevel(logging.INFO)
    with build_session(f"treewright {options.command}", options.master) as spark:
        try:
            run(spark, options)
        except (ValueError, FileExistsError, FileNotFoundError) as error:
            raise SystemExit(f"treewright: {error}") from error
