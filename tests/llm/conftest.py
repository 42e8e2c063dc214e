import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from treewright.llm import lookup


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting so every lookup uses the salted shuffle join meant for large tables."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return 40 regular documents plus the edge-case rows, with extra columns to test name collisions."""
    return with_clashing_columns(
        create_documents_df(
            spark, [*((i, prose(i)) for i in range(40)), *edge_case_rows()]
        )
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])
