"""Tests for the self-service KPI query."""

from datetime import date

import pytest

from rosterlake.measures.query import query_measures
from rosterlake.measures.slicing import Between
from rosterlake.model.mart import LiveMart
from rosterlake.plans import trial
from rosterlake.reports import managers, queries, views, workforce
from rosterlake.session import run_concurrently
from tests.builders import (
    survey_response,
    candidate,
    employee,
    terminated_employee,
    build_mart,
    requisition,
    build_sales_team_mart,
    write_sources,
)
from tests.comparing import assert_same_rows, collect_by_key, collect_sorted_rows


@pytest.fixture
def two_teams(spark):
    """Build a mart with five employees under manager "Large" and two under "Small".

    Each employee has one survey response.
    """
    manager_by_employee = {f"E{n}": "Large" if n < 5 else "Small" for n in range(7)}
    return build_mart(
        spark,
        employees=[
            employee(employee_id, manager_id=manager_id)
            for employee_id, manager_id in manager_by_employee.items()
        ],
        candidates=[candidate("C1")],
        survey=[
            survey_response(f"S{employee_id}", 4, employee_id=employee_id)
            for employee_id in manager_by_employee
        ],
    )


def test_filter_applies_only_to_related_fact_tables(two_teams):
    measures = ["current_headcount", "applicants", "respondents"]
    office_df = query_measures(two_teams, measures, filters={"location_name": "Office"})
    assert collect_sorted_rows(office_df) == [(None, 1, 7)]


def test_measure_is_null_when_no_fact_rows_match(two_teams):
    measures = ["current_headcount", "applicants", "respondents"]
    assert collect_sorted_rows(
        query_measures(two_teams, measures, filters={"year": 2025})
    ) == [(7, None, None)]


def test_filter_can_match_null_values(two_teams):
    result_df = query_measures(
        two_teams, ["new_hires"], ["gender"], {"gender": ["Female", None]}
    )
    assert collect_sorted_rows(result_df) == [(None, 7)]


@pytest.mark.parametrize(
    ("measures", "by", "message"),
    [
        (["applicants"], ["location_name"], "cannot group applicants by location_name"),
        (["response_rate"], ["level_name"], "cannot group respondents by level_name"),
        (["happiness"], [], "unknown measure"),
        (["hires"], ["shoe_size"], "unknown slice"),
        ([], [], "at least one"),
    ],
)
def test_rejects_invalid_requests(two_teams, measures, by, message):
    with pytest.raises(ValueError, match=message):
        query_measures(two_teams, measures, by)


@pytest.mark.parametrize("also_by", [[], ["survey_quarter"]])
def test_grouping_by_manager_suppresses_small_teams(two_teams, also_by):
    result_df = query_measures(two_teams, ["avg_engagement"], ["manager_id", *also_by])
    assert collect_by_key(
        result_df, "manager_id", "avg_engagement", "small_team_suppressed_flag"
    ) == {
        "Large": (4.0, 0),
        "Small": (None, 1),
    }


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [("Large", (5, 0)), ("Small", (None, 1)), (["Large", "Small"], (None, 1))],
)
def test_filtering_by_manager_suppresses_small_teams(two_teams, chosen, expected):
    result_df = query_measures(two_teams, ["new_hires"], filters={"manager_id": chosen})
    assert collect_sorted_rows(result_df) == [expected]


@pytest.mark.parametrize("stored", [False, True])
def test_suppression_uses_team_size_in_measure_period(spark, tmp_path, stored):
    """The team has two employees before July 2024 and six from then on."""
    hire_dates = {f"E{n}": "2023-01-01" if n < 2 else "2024-07-01" for n in range(6)}
    response_rows = [
        survey_response(f"1{employee_id}", 1, employee_id=employee_id)
        for employee_id in ("E0", "E1")
    ]
    response_rows += [
        survey_response(
            f"3{employee_id}", 5, employee_id=employee_id, survey_quarter="2024-Q3"
        )
        for employee_id in hire_dates
    ]
    source_tables = {
        "hris_employees": [employee(*item) for item in hire_dates.items()],
        "survey_engagement": response_rows,
    }
    source_dir = write_sources(tmp_path, source_tables)
    mart = (
        trial.create_gold_warehouse(spark, source_dir).mart()
        if stored
        else LiveMart.open(spark, source_dir)
    )
    q3_filters = {"quarter_name": "2024-Q3"}
    cases = [
        (["avg_engagement"], {"quarter_name": "2024-Q1"}, (None, 1)),
        (["avg_engagement"], {"survey_quarter": "2024-Q1"}, (None, 1)),
        (["avg_engagement"], {"survey_quarter": "2024-Q1", "year": 2024}, (None, 1)),
        (
            ["avg_engagement"],
            {"date": Between(date(2024, 1, 1), date(2024, 8, 31))},
            (None, 1),
        ),
        (["avg_engagement"], {"survey_quarter": "2024-Q3"}, (5.0, 0)),
        (["avg_engagement", "engagement_2q_ago"], q3_filters, (5.0, None, 1)),
        (
            ["current_headcount", "prior_headcount", "headcount_growth"],
            q3_filters,
            (6, None, None, 1),
        ),
        (["voluntary_attrition", "attrition_prior_year"], q3_filters, (0.0, None, 1)),
        (["span_of_control"], {"quarter_name": "2024-Q1"}, (None, 1)),
    ]

    def check_case(case):
        measures, filters, expected = case
        assert collect_sorted_rows(
            query_measures(mart, measures, ["manager_id"], filters)
        ) == [("M1", *expected)]
        assert collect_sorted_rows(
            query_measures(mart, measures, [], {**filters, "manager_id": "M1"})
        ) == [expected]

    run_concurrently(spark, check_case, cases)


def test_period_end_measure_is_suppressed_after_team_shrinks(spark):
    employee_rows = [
        employee("E0"),
        *(
            terminated_employee(f"E{n}", "2024-01-01", "2024-06-01")
            for n in range(1, 6)
        ),
    ]
    result_df = query_measures(
        build_mart(spark, employee_rows),
        ["terminations", "average_tenure_years"],
        ["manager_id"],
    )
    assert collect_sorted_rows(result_df) == [("M1", 5, None, 1)]


def test_current_measures_use_reporting_month_despite_future_termination(
    spark, tmp_path
):
    employee_rows = [employee(f"E{n}", "2024-12-31") for n in range(3)]
    employee_rows += [
        terminated_employee("E3", "2024-12-31", "2026-03-15"),
        employee("E4", "2025-12-31"),
    ]
    source_dir = write_sources(tmp_path, {"hris_employees": employee_rows})
    mart = LiveMart.open(spark, source_dir)
    measures = [
        "current_headcount",
        "average_tenure_years",
        "prior_headcount",
        "headcount_growth",
    ]
    assert collect_sorted_rows(query_measures(mart, measures)) == [
        (5, 292 / 365.25, 4, 0.25)
    ]
    company_total_df = workforce.current_headcount(mart).where(
        "department_name IS NULL"
    )
    assert collect_sorted_rows(company_total_df, *measures[:2]) == [(5, 292 / 365.25)]
    kpi_summary_df = queries.department_kpi_summary(spark, source_dir)
    assert collect_by_key(
        kpi_summary_df,
        "quarter_name",
        "current_headcount",
        "headcount_growth",
        "terminations",
    ) == {
        **dict.fromkeys(["2024-Q4", "2025-Q1", "2025-Q2", "2025-Q3"], (4, None, 0)),
        "2025-Q4": (5, 0.25, 0),
    }


def test_open_requisitions_and_span_of_control_combine_with_other_measures(spark):
    manager_ids = ["A", "A", "A", "B", None]
    mart = build_mart(
        spark,
        employees=[
            employee(f"E{n}", manager_id=manager_id)
            for n, manager_id in enumerate(manager_ids)
        ],
        requisitions=[
            requisition("R1", "2024-01-01", status="Filled", closed_date="2024-04-30"),
            requisition("R2", "2024-03-31", location="Office"),
            requisition("R3", "2024-01-01", status="Cancelled"),
        ],
    )
    measures = ["current_headcount", "managers", "span_of_control", "open_requisitions"]
    h1_filters = {"quarter_name": ["2024-Q1", "2024-Q2"]}
    assert collect_sorted_rows(
        query_measures(mart, measures, ["quarter"], h1_filters)
    ) == [
        (1, 5, 2, 2.0, 2),
        (2, 5, 2, 2.0, 1),
    ]
    remote_df = query_measures(mart, measures, filters={"location_name": "Remote"})
    assert collect_sorted_rows(remote_df) == [(5, 2, 2.0, 0)]


def test_latest_month_is_resolved_per_group(spark):
    former_employee = terminated_employee(
        "E2", "2024-01-01", "2024-03-05", department="Gone"
    )
    mart = build_mart(spark, [employee("E1", "2025-01-01"), former_employee])
    measures = ["current_headcount", "average_tenure_years"]
    result_df = query_measures(mart, measures, by=["department_name"])
    assert collect_sorted_rows(result_df) == [
        ("Gone", 0, None),
        ("Sales", 1, 364 / 365.25),
    ]


def test_prior_year_measures_look_back_beyond_date_filter(spark):
    result_df = query_measures(
        build_sales_team_mart(spark),
        ["current_headcount", "prior_headcount", "headcount_growth"],
        by=["date"],
        filters={"date": Between(date(2024, 2, 1), date(2024, 2, 29))},
    )
    assert collect_sorted_rows(result_df) == [(date(2024, 2, 29), 4, 1, 3.0)]


@pytest.mark.parametrize(
    ("view", "shown", "measure"),
    [
        (
            "attrition_by_department",
            "quarterly_voluntary_attrition_pct",
            "voluntary_attrition",
        ),
        ("recruitment_funnel", "pct_onsite_to_offer", "onsite_to_offer"),
        ("engagement_trend", "enps", "enps"),
    ],
)
def test_measures_match_views(spark, messy_dir, view, shown, measure):
    mart = LiveMart.open(spark, messy_dir)
    view_df = views.VIEWS[view].build(mart)
    period_column = (
        "quarter_name" if "quarter_name" in view_df.columns else "survey_quarter"
    )
    group_columns = [period_column, "department_name"]
    rounded_values = {
        row[:2]: row[2]
        for row in collect_sorted_rows(view_df.select(*group_columns, shown).dropna())
    }
    unrounded_rows = collect_sorted_rows(
        query_measures(mart, [measure], group_columns).dropna()
    )
    scale = 1 if measure == "enps" else 100
    assert rounded_values == pytest.approx(
        {row[:2]: row[2] * scale for row in unrounded_rows}, abs=0.0500001
    )


def test_suppression_matches_manager_report(spark, messy_dir):
    mart = LiveMart.open(spark, messy_dir)
    result_df = query_measures(
        mart, ["voluntary_attrition"], ["manager_id", "quarter_name"]
    )
    report_df = managers.manager_quarter_measures(mart).select(result_df.columns)
    assert_same_rows(
        collect_sorted_rows(result_df.dropna(subset="manager_id")),
        collect_sorted_rows(report_df),
    )
