"""Fixtures for the corpus operators."""

import duckdb
import pytest

from rosterlake.llm import side_tables
from rosterlake.plain_sql import statement


@pytest.fixture
def beyond_broadcasts(with_salting, monkeypatch):
    """Disable side table broadcasts and trigger salting even for small groups."""
    monkeypatch.setattr(side_tables, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("beyond_broadcasts")


@pytest.fixture
def plain_rows(sample_dir):
    """Return a function that runs a named reference query on the sample data and sorts the rows."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    return lambda name: sorted(connection.execute(statement(name)).fetchall())
