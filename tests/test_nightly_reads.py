"""Test that nightly refresh steps share survey scans and still handle edge-case rows.

All people and records are synthetic.
"""

import pytest

from rosterlake.model import dimensions, facts, silver
from rosterlake.model.keyed_facts import build_keyed_fact_rows
from rosterlake.operators import sieve
from rosterlake.plans import validation
from rosterlake.plans.refresh import refresh
from rosterlake.plans.warehouse import Warehouse
from rosterlake.quality import checks, constraints
from rosterlake.settings import DEFAULTS
from rosterlake.sources.feeds import EMPLOYEES, SURVEY
from rosterlake.sources.scratch import materialize
from tests.builders import (
    survey_response,
    employee,
    make_df,
    make_raw_df,
    valid_source_tables,
    write_sources,
)
from tests.comparing import (
    assert_matches_sql,
    collect_by_key,
    sort_rows,
    collect_sorted_rows,
)
from tests.traffic import shuffled

RESPONSE_COUNT = 30_000


def _make_responses():
    return [survey_response(f"S{n}", 4) for n in range(RESPONSE_COUNT)]


def _materialize_silver(spark, feed, rows):
    typed = silver.trim_and_cast(make_raw_df(spark, feed.name, rows), feed)
    return materialize(typed.select(feed.columns), "rows")


def _count_survey_scans(metrics):
    return metrics["rows_read"] // RESPONSE_COUNT


@pytest.fixture
def with_large_tables(without_broadcasts, monkeypatch):
    """Treat every table as large."""
    monkeypatch.setattr(sieve, "LARGE_BYTES", 0)


def test_constraints_scan_once_for_rows_and_once_for_keys(
    spark, tmp_path, with_large_tables
):
    edge_cases = [
        survey_response(None, 4),
        survey_response("early", 4, survey_quarter="1999-Q1"),
        survey_response("early and long", 4, "x" * 51, survey_quarter="1999-Q1"),
        survey_response("stranger", 4, survey_quarter="1999-Q1", employee_id="unknown"),
        survey_response("nobody", 4, survey_quarter="1999-Q1", employee_id=None),
        survey_response("no quarter", 4, survey_quarter=None),
    ]
    tables = {
        SURVEY: _materialize_silver(spark, SURVEY, _make_responses() + edge_cases),
        EMPLOYEES: _materialize_silver(
            spark, EMPLOYEES, map(employee, ["E1", "E1", None])
        ),
    }
    with shuffled(spark, tmp_path) as metrics:
        violations = constraints.find_violations(tables.get, SURVEY, DEFAULTS)
        actual = collect_sorted_rows(violations, "response_id", "rule_name")
    assert violations.columns == [*SURVEY.columns, "rule_name"]
    assert actual == [
        ("early", "date_not_in_calendar"),
        ("early and long", "date_not_in_calendar"),
        ("early and long", "too_long"),
        ("no quarter", "null_required"),
        ("nobody", "null_required"),
        (None, "null_required"),
    ]
    assert _count_survey_scans(metrics) == 2


@pytest.mark.parametrize("copies", [0, 2])
def test_constraints_handle_empty_survey_and_duplicate_responses(
    spark, with_large_tables, copies
):
    tables = {
        SURVEY: _materialize_silver(
            spark, SURVEY, [survey_response("S1", 4, survey_quarter="1999-Q1")] * copies
        ),
        EMPLOYEES: _materialize_silver(spark, EMPLOYEES, [employee("E1")]),
    }
    actual = collect_sorted_rows(
        constraints.find_violations(tables.get, SURVEY, DEFAULTS), "rule_name"
    )
    assert actual == sort_rows([("date_not_in_calendar",), ("repeated_key",)] * copies)


@pytest.mark.parametrize(("broadcast_limit", "scans"), [(100, 3), (6_000, 2)])
def test_respondents_are_looked_up_once(
    spark, tmp_path, with_large_tables, broadcast_limit, scans
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    edge_cases = [
        survey_response(f"by {emp_id}", 4, employee_id=emp_id)
        for emp_id in ("E2", "E2", "unknown", None)
    ]
    rows = _make_responses() + edge_cases
    survey = _materialize_silver(spark, SURVEY, rows)
    employees = _materialize_silver(
        spark, EMPLOYEES, [employee(f"E{n}") for n in range(2_000)]
    )
    initial_dim = dimensions.dim_employee(employees.where("employee_id <> 'E2'"))
    incremental_dim = dimensions.dim_employee(
        employees.where("employee_id = 'E2'"), generation=1
    )
    departments = make_df(
        spark, "department_sk long, department_name string", [(1, "Sales")]
    )
    gold = {
        "dim_employee": materialize(initial_dim.union(incremental_dim), "dim"),
        "dim_department": departments,
    }
    surrogate_keys = collect_by_key(gold["dim_employee"], "employee_id", "employee_sk")
    with shuffled(spark, tmp_path) as metrics:
        fact_df = build_keyed_fact_rows(facts.SURVEY, survey, gold.get, DEFAULTS)
        actual = collect_sorted_rows(fact_df, "response_id", "employee_sk")
    assert actual == sort_rows(
        (row["response_id"], surrogate_keys.get(row["employee_id"])) for row in rows
    )
    assert _count_survey_scans(metrics) == scans


def test_validation_and_manifest_count_each_layer_once(spark, tmp_path):
    source_tables = valid_source_tables()
    source_tables[SURVEY.name] += [
        *_make_responses(),
        survey_response(None, 4),
        survey_response("X", 4, employee_id="unknown"),
    ]
    input_dir = write_sources(tmp_path / "input", source_tables)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    manifest = refresh(spark, input_dir, warehouse.folder, DEFAULTS.as_of)
    with shuffled(spark, tmp_path) as metrics:
        assert_matches_sql(manifest, input_dir, "warehouse_daily_refresh")
        report = validation.validate(warehouse)
    actual = collect_by_key(report, "check_id", "actual")
    assert (actual[4], actual[7]) == (
        str(RESPONSE_COUNT),
        "0",
    ) and "sizes" not in report.columns
    layer_count, survey_view_count = 3, 2
    assert _count_survey_scans(metrics) == layer_count + survey_view_count


def test_responses_with_unknown_or_null_employee_keys_are_orphans(spark):
    gold = {
        "fact_survey": make_df(spark, "employee_sk long", zip([1, 1, 1, 2, 2, None])),
        "dim_employee": make_df(spark, "employee_sk long", zip([1, 1, 3, None])),
    }
    respondents = checks.Layers(gold.get, gold.get, gold.get, DEFAULTS).respondents
    assert collect_sorted_rows(respondents) == [
        (1, 3, True),
        (2, 2, False),
        (None, 1, False),
    ]
