"""Test that each query matches its reference SQL on realistic, messy and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterlake.plain_sql import has_statement
from rosterlake.registry import QUERIES
from tests.comparing import assert_matches_sql, physical_plan

_DESCRIPTION_COLUMNS = ["check_name", "details"]
# The reference SQL for these queries omits surrogate keys and free-text columns.
_PARTIAL_SQL_REFERENCES = {
    "dim_names": ("dimension_members", ["member_sk"]),
    "dim_employee": ("current_employee_versions", ["employee_sk"]),
    "employee_history_merge": ("assignment_versions", ["employee_sk"]),
    "check_row_counts": ("row_count_outcomes", _DESCRIPTION_COLUMNS),
    "check_kpi_reconciliation": ("reconciliation_outcomes", _DESCRIPTION_COLUMNS),
    "validation_report": ("check_outcomes", _DESCRIPTION_COLUMNS),
}
_QUERIES_WITH_SQL = [
    name for name in QUERIES if has_statement(name) or name in _PARTIAL_SQL_REFERENCES
]


def _assert_query_matches_sql(spark, name, data_dir):
    statement_name, excluded_columns = _PARTIAL_SQL_REFERENCES.get(name, (name, []))
    # Run each query in its own session to isolate the temp views it registers.
    result_df = QUERIES[name](spark.newSession(), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", physical_plan(result_df)
    )
    assert_matches_sql(result_df.drop(*excluded_columns), data_dir, statement_name)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, as one small query leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, source): pool.submit(
            _assert_query_matches_sql, spark, name, request.getfixturevalue(source)
        )
        for name, source in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", _QUERIES_WITH_SQL)
@pytest.mark.parametrize("source", ["sample_dir", "messy_dir", "empty_dir"])
def test_query_matches_reference_sql_without_cartesian_product(
    comparisons, source, name
):
    comparisons[name, source].result()
