"""Tests that a warehouse with history computes SCD Type 2 versions and monthly totals only once.

All test data is synthetic.
"""

from datetime import date

import pytest

from rosterlake.model import history, silver
from rosterlake.plans import trial
from rosterlake.plans.gold import load_gold
from rosterlake.plans.publish import precompute_views
from rosterlake.plans.silver import load_assignments
from rosterlake.reports.views import VIEWS
from rosterlake.settings import Settings
from rosterlake.sources.feeds import ASSIGNMENTS, EMPLOYEES
from rosterlake.sources.store import Store
from tests.builders import assignment, employee, make_raw_df
from tests.comparing import sort_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def tables_built_from(monkeypatch):
    """Return a helper that lists the tables written from input files in a given directory."""
    input_files_by_table = {}
    original_replace = Store.replace

    def replace_spy(store, name, df):
        input_files_by_table[name] = " ".join(df.inputFiles())
        return original_replace(store, name, df)

    monkeypatch.setattr(Store, "replace", replace_spy)
    return lambda source_dir: [
        name
        for name, files in input_files_by_table.items()
        if f"/{source_dir}/" in files
    ]


def test_assignments_and_snapshot_each_have_one_downstream_write(
    spark, messy_dir, tables_built_from
):
    warehouse = trial.create_silver_warehouse(spark, messy_dir)
    load_assignments(warehouse)
    load_gold(warehouse, Settings(history=True))
    assert tables_built_from("silver/hris_assignments") == ["dim_employee"]

    precompute_views(warehouse)
    assert tables_built_from("gold/fact_employee_snapshot") == ["headcount_trend"]
    for view_name in ("attrition_by_department", "engagement_vs_attrition"):
        precomputed_df = warehouse.precomputed_views().read(view_name)
        expected_df = VIEWS[view_name].build(warehouse.mart())
        assert precomputed_df.dtypes == expected_df.dtypes
        assert (
            collect_sorted_rows(precomputed_df)
            == collect_sorted_rows(expected_df)
            != []
        )


def test_employee_versions_handle_edge_cases_with_single_join(spark):
    employee_rows = map(employee, ["moved", "never assigned", "twice", "twice", None])
    assignment_rows = [
        assignment("moved", "2024-02-01", None, None),
        assignment("moved", "2024-03-01", None, None),
        assignment("moved", "2024-04-01", "Care", "M2"),
        assignment("twice", "2024-02-01", "Care"),
        assignment("unknown", "2024-02-01", "Care"),
        assignment(None, "2024-02-01", "Care"),
    ]
    employees_df = silver.trim_and_cast(
        make_raw_df(spark, EMPLOYEES.name, employee_rows), EMPLOYEES
    )
    assignments_df = history.clean_assignments(
        make_raw_df(spark, ASSIGNMENTS.name, assignment_rows)
    )
    versions_df = history.build_employee_versions(employees_df, assignments_df)

    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    columns = [
        "employee_id",
        "department",
        "manager_id",
        "effective_from",
        "effective_to",
    ]
    assert collect_sorted_rows(versions_df, *columns, "is_current") == sort_rows(
        [
            ("moved", "Sales", "M1", None, february, False),
            ("moved", None, None, february, april, False),
            ("moved", "Care", "M2", april, None, True),
            ("never assigned", "Sales", "M1", None, None, True),
            *[("twice", "Sales", "M1", None, february, False)] * 2,
            *[("twice", "Care", "M1", february, None, True)] * 2,
            (None, "Sales", "M1", None, None, True),
        ]
    )
    unassigned_df = history.build_employee_versions(
        employees_df, assignments_df.limit(0)
    )
    assert (
        collect_sorted_rows(unassigned_df, *columns[1:])
        == [("Sales", "M1", None, None)] * 5
    )
    assert physical_plan(versions_df).count("Join") == 1
