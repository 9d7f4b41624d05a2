"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math

import duckdb

from rosterlake.plain_sql import statement
from tests.builders import COLUMNS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir, sql):
    """Run a DuckDB query against the raw tables in `data_dir` and return its rows."""
    return _connect_duckdb(data_dir).sql(sql).fetchall()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by value for a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df, key, *value_columns):
    """Collect a dict mapping a unique key to one column's value, or to a tuple of several."""
    rows = collect_sorted_rows(df, key, *value_columns)
    result = {row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def sort_rows(rows):
    def sort_key(value):
        return value is None, round(value, 7) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: list(map(sort_key, row)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for found, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted


def assert_matches_sql(df, data_dir, query_name):
    """Assert that the DataFrame's columns, types and rows match the named reference query."""
    expected = _connect_duckdb(data_dir).sql(statement(query_name))
    types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())
