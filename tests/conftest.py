"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from rosterlake.operators import joins
from rosterlake.session import build_session
from rosterlake.sources import store
from tests import messy_company
from tests.builders import write_sources

# The tests run thousands of tiny jobs, so these options favour startup time over throughput.
_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_options = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session("local[*]", {**_OPTIONS, **catalog_options})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic raw tables for a company of about 2,000 employees."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of raw tables for about 20,000 employees, large enough for model evaluation."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of small raw tables with a high rate of every kind of invalid value."""
    return write_sources(
        tmp_path_factory.mktemp("messy"), messy_company.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty raw tables."""
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "messy", "empty"])
def any_dir(request):
    """Parametrize a test over the sample, messy and empty source directories."""
    return request.getfixturevalue(f"{request.param}_dir")


def _with_setting(spark, key, value):
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large lookup tables."""
    yield from _with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def with_salting(without_broadcasts, monkeypatch):
    """Lower the skew thresholds so that small tables trigger salting and exceed the hot key limit."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)


@pytest.fixture
def with_small_buckets(monkeypatch):
    """Reduce the bucket size so that even small tables are written to multiple buckets."""
    monkeypatch.setattr(store, "BUCKET_BYTES", 4_000)


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that tests can measure shuffle partition skew."""
    yield from _with_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
