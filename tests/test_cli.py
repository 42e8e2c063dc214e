"""Tests for the CLI, including training and scoring in separate processes that share only the PMML document."""

import logging
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

import treewright
from tests.support import add_file, read_arrow
from treewright import cli
from treewright.plans import training
from treewright.sources.tables import SCHEMAS

SAMPLE_ROLES = [
    "--features",
    "f1",
    "f2",
    "f3",
    "--categorical",
    "f2",
    "--no-unknown-slot",
]


def run_cli_subprocess(*args):
    command = [
        sys.executable,
        "-m",
        "treewright",
        *map(str, args),
        "--master",
        "local[2]",
    ]
    project_root = Path(treewright.__file__).parents[1]
    return subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )


def run_cli_in_session(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_separate_process_scores_from_published_document(small_dir, tmp_path):
    path_args = [
        "--table",
        f"{small_dir}/labelled_samples.parquet",
        "--document",
        tmp_path / "out" / "model.pmml",
    ]
    train_args = [
        "--schema",
        SCHEMAS["labelled_samples"],
        "--set",
        "n_trees=5",
        "objective=binary:logistic",
    ]
    train_result = run_cli_subprocess(
        "train", *path_args, *SAMPLE_ROLES, *train_args, "--output", tmp_path / "fitted"
    )
    assert train_result.returncode == 0, train_result.stderr
    score_args = ["--schema", "sample_id bigint, f1 double, f2 string, f3 double"]
    score_result = run_cli_subprocess(
        "score",
        *path_args,
        *score_args,
        "--document-names",
        "--output",
        tmp_path / "scored",
    )
    assert score_result.returncode == 0, score_result.stderr
    fitted_pdf, scored_pdf = (
        pd.read_parquet(tmp_path / name) for name in ("fitted", "scored")
    )
    assert len(scored_pdf) == len(pd.read_parquet(path_args[1]))
    document_probs = fitted_pdf.sample_id.map(
        dict(zip(scored_pdf.sample_id, scored_pdf["probability(1)"]))
    )
    assert document_probs.to_numpy() == pytest.approx(
        fitted_pdf.probability_1.to_numpy(), abs=1e-5
    )


def test_train_exits_with_error_naming_unknown_parameters(small_dir, tmp_path):
    path_args = [
        "--table",
        f"{small_dir}/labelled_samples.parquet",
        "--document",
        tmp_path / "model.pmml",
    ]
    result = run_cli_subprocess(
        "train", *path_args, *SAMPLE_ROLES, "--set", "threads=1"
    )
    assert result.returncode == 1
    assert "treewright: unknown training parameters: threads" in result.stderr


def test_tune_logs_progress_and_publishes_best_model(
    spark, small_dir, tmp_path, caplog
):
    path_args = [
        "--table",
        f"{small_dir}/labelled_samples.parquet",
        "--document",
        tmp_path / "new" / "model.pmml",
    ]
    search_args = ["--set", "max_depth=1", "--grid", "n_trees=1,8"]
    with caplog.at_level(logging.INFO, "treewright"):
        run_cli_in_session(spark, "tune", *path_args, *SAMPLE_ROLES, *search_args)
    assert "rows per label" in caplog.text and "test AUC" in caplog.text
    assert caplog.text.count("test prediction") == 10
    assert len(treewright.read_document(spark, str(path_args[-1])).trees) == 8


def test_tune_fails_fast_on_missing_columns(spark, small_dir, tmp_path):
    path_args = [
        "--table",
        f"{small_dir}/probe_samples.parquet",
        "--document",
        tmp_path / "model.pmml",
    ]
    with pytest.raises(ValueError, match="lacks: label"):
        run_cli_in_session(
            spark, "tune", *path_args, *SAMPLE_ROLES, "--key", "probe_id"
        )


def test_builtin_jobs_run_by_name(spark, small_dir, tmp_path, capsys):
    run_cli_in_session(
        spark, "job", "feature_layout", "--data", small_dir, "--store", tmp_path
    )
    assert "fill_value" in capsys.readouterr().out
    assert (tmp_path / "settings.json").exists()
    with pytest.raises(FileExistsError):
        run_cli_in_session(
            spark,
            "job",
            "label_distribution",
            "--data",
            small_dir,
            "--output",
            tmp_path,
        )


def test_job_that_writes_artifacts_requires_store_option(spark, small_dir):
    with pytest.raises(ValueError, match="tune_and_publish_gbt needs --store"):
        run_cli_in_session(spark, "job", "tune_and_publish_gbt", "--data", small_dir)


def test_separate_process_scores_probes_without_training_data(
    spark, small_dir, tmp_path
):
    learner = treewright.NewtonBoosting(n_trees=5)
    fitted_pdf = training.publish_restart_score_newton(
        spark, small_dir, str(tmp_path / "store"), learner
    ).toPandas()
    add_file(tmp_path / "data", "probe_samples", read_arrow(small_dir, "probe_samples"))
    path_args = [
        "--data",
        tmp_path / "data",
        "--document",
        tmp_path / "store" / "model.pmml",
        "--output",
        tmp_path / "out",
    ]
    result = run_cli_subprocess("job", "score_probes_from_document", *path_args)
    assert result.returncode == 0, result.stderr
    probs = pd.read_parquet(tmp_path / "out").set_index("probe_id").document_probability
    assert probs[fitted_pdf.probe_id].to_numpy() == pytest.approx(
        fitted_pdf.fitted_probability.to_numpy(), abs=1e-5
    )
