"""Tests for checkpoint directory resolution and task code serialization."""

import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest
from pyspark import cloudpickle

from treewright.model.pmml_reader import parse_document
from treewright.operators.leaf_masks import LeafMasks
from treewright.training import block_tasks, range_tasks
from treewright.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    make_unique_path,
    get_shared_dir,
)


def session_without_shared_folder(master):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    return session


def test_checkpoints_and_outputs_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(make_unique_path(spark, "scores")).parent == checkpoint_dir


def test_task_code_unpickles_without_package_installed():
    code = [
        parse_document,
        LeafMasks,
        block_tasks.pack,
        block_tasks.sum_histograms,
        range_tasks.sum_ranges,
    ]
    unpickle_script = "import pickle, sys; sys.modules['treewright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(code),
        check=True,
        timeout=60,
    )


def test_cluster_session_requires_shared_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(session_without_shared_folder("yarn"))


def test_local_session_falls_back_to_temp_dir():
    session = session_without_shared_folder("local[2]")
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
