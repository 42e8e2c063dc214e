import os
from contextlib import contextmanager
from itertools import count
from unittest import mock

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.support import add_file, read_arrow
from treewright import build_session
from treewright.sources import files
from treewright.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        # Avoid the 40 ms ACK delay that Python tasks with very small inputs incur over loopback TCP.
        "spark.python.unix.domain.socket.enabled": "true",
        # With artifact isolation enabled, codegen makes a network request for every class lookup.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("treewright-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Write shuffled, multi-file copies of the small tables with skewed columns (about 1/3 one value, 10% null)."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = read_arrow(small_dir, name)
        ids, id_indices = np.unique(table.column(0).to_numpy(), return_inverse=True)
        for col_idx, values in enumerate(table.columns):
            if (
                col_idx
                and name != "model_documents"
                and table.column_names[col_idx] != "file_name"
            ):
                samples = rng.random(len(ids))[id_indices]
                skewed = pc.if_else(samples < 1 / 3, values.drop_null()[1], values)
                table = table.set_column(
                    col_idx,
                    table.field(col_idx),
                    pc.if_else(samples < 0.9, skewed, None),
                )
        for row_indices in np.array_split(rng.permutation(len(table)), 3):
            add_file(output_dir, name, table.take(row_indices))
    return str(output_dir)


@pytest.fixture
def stop_at_commit():
    """Return a context manager that fails a job just before or after its n-th commit, once the data is on disk."""

    @contextmanager
    def inject_failure(commit_no, after=False):
        write_text = files.write_text
        commit_counter = count(1)

        def write_or_fail(spark, path, text):
            should_fail = next(commit_counter) == commit_no
            if after or not should_fail:
                write_text(spark, path, text)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with mock.patch.object(files, "write_text", write_or_fail):
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
