"""Test reports against hand-computed results, and approximate reports against their error bounds."""

import math
from datetime import date, datetime

from rosterlake.model.mart import LiveMart
from rosterlake.plain_sql import statement
from rosterlake.reports import (
    attrition,
    engagement,
    executive,
    restatements,
    views,
    workforce,
)
from rosterlake.settings import Settings
from rosterlake.sources.feeds import EMPLOYEES
from tests.builders import (
    survey_response,
    candidate,
    employee,
    terminated_employee,
    build_mart,
    requisition,
    build_sales_team_mart,
)
from tests.comparing import collect_by_key, collect_sorted_rows, run_sql


def _make_responses(scores, **overrides):
    return [
        survey_response(f"S{n}{overrides}", score, **overrides)
        for n, score in enumerate(scores)
    ]


def test_attrition_rate_uses_unrounded_headcount(spark):
    quarterly_attrition = views.attrition_by_department(build_sales_team_mart(spark))
    first_quarter = quarterly_attrition.where("quarter_name = '2024-Q1'")
    assert collect_sorted_rows(first_quarter) == [
        (2024, "2024-Q1", "Sales", 2, 1, 3.3, 30.0)
    ]


def test_manager_attrition_counts_each_exit_once_by_default(spark):
    mart = build_sales_team_mart(spark)
    assert collect_sorted_rows(views.attrition_by_manager(mart)) == [
        ("M1", "Sales", 5, 2, 1, 20.0, 0)
    ]
    per_month = views.attrition_by_manager(mart, count_exits_per_month=True)
    assert collect_sorted_rows(per_month) == [("M1", "Sales", 5, 4, 3, 60.0, 0)]


def test_attrition_rate_is_suppressed_for_team_of_four(spark):
    team = [terminated_employee(f"E{n}", "2024-01-01", "2024-05-01") for n in range(4)]
    assert collect_sorted_rows(views.attrition_by_manager(build_mart(spark, team))) == [
        ("M1", "Sales", 4, 4, 4, None, 1)
    ]


def test_funnel_is_cumulative_and_counts_unknown_stages_as_applicants(spark):
    stages = ["Applied", "Phone Screen", "Onsite", "Offer", "Hired", "Interview"]
    mart = build_mart(spark, candidates=[candidate(stage, stage) for stage in stages])
    assert collect_sorted_rows(views.recruitment_funnel(mart)) == [
        (2024, "2024-Q1", "Sales", 6, 4, 3, 2, 1, 66.7, 75.0, 66.7, 50.0)
    ]
    assert collect_sorted_rows(views.source_effectiveness(mart)) == [
        ("Job Board", "Sales", 6, 1, 16.67)
    ]


def test_time_to_fill_counts_requisition_once_per_hire(spark):
    mart = build_mart(
        spark,
        requisitions=[requisition("R1", "2024-01-01", closed_date="2024-02-15")],
        candidates=[
            candidate("C1", "Hired"),
            candidate("C2", "Hired"),
            candidate("C3", "Hired", req_id="unknown"),
            candidate("C4", "Offer", final_status="Hired"),
        ],
    )
    assert collect_sorted_rows(views.time_to_fill(mart)) == [
        (2024, "2024-Q1", "Sales", 2, 45.0, 45, 45)
    ]


def test_enps_is_promoters_minus_detractors_among_valid_scores(spark):
    survey = _make_responses(
        [10, 9, 9, 8, 6, 11], category="eNPS (0-10)"
    ) + _make_responses([2] + [1] * 199)
    trend = views.engagement_trend(build_mart(spark, [employee("E1")], survey=survey))
    assert collect_by_key(trend, "category", "responses", "avg_score", "enps") == {
        "eNPS (0-10)": (5, 8.4, 40.0),
        "Growth": (200, 1.01, None),
    }


def test_missing_quarter_is_not_filled_from_later_quarter(spark):
    employees = [
        terminated_employee("E1", "2024-10-01", "2024-12-01"),
        employee("E2", "2025-04-01"),
    ]
    mart = build_mart(
        spark, employees, survey=_make_responses([4], survey_quarter="2024-Q4")
    )
    assert collect_sorted_rows(views.engagement_vs_attrition(mart)) == [
        ("2024-Q4", "Sales", 4.0, None, 1, None, 0, 150.0, None, 0.0)
    ]


def test_engagement_alert_fires_only_below_threshold(spark):
    survey = [
        *_make_responses([2] + [3] * 99, department="Low"),
        *_make_responses([2, 4], department="Borderline"),
        *_make_responses([None], department="Silent"),
    ]
    alerts = engagement.engagement_alerts(
        build_mart(spark, [employee("E1")], survey=survey)
    )
    assert collect_by_key(alerts, "department_name", "alert_flag") == {
        "Low": "⚠ At Risk",
        "Borderline": "Healthy",
        "Silent": None,
    }


def test_recent_hires_do_not_count_as_retained(spark):
    employees = [
        terminated_employee("left", "2024-01-01", "2024-05-01"),
        employee("stayed", "2024-01-01"),
        employee("new", "2025-12-01"),
    ]
    mart = build_mart(spark, employees)
    curve = attrition.retention_curve(
        mart.silver(EMPLOYEES), mart.settings, milestones=[90, 180]
    )
    assert collect_sorted_rows(curve) == [
        ("Sales", 90, 3, 0, 2, 1.0),
        ("Sales", 180, 3, 1, 1, 0.5),
    ]


def test_archived_kpis_include_employee_invalidated_by_later_record(spark):
    rows = [
        employee("E1", "2025-04-01", dw_load_date=datetime(2025, 7, 1, 23, 59)),
        employee("E1", "TBD", dw_load_date=datetime(2025, 7, 2)),
    ]
    mart = build_mart(spark, rows)
    archived = restatements.kpi_as_archived(mart.bronze(EMPLOYEES), mart.settings)
    assert collect_sorted_rows(archived) == [(date(2025, 6, 30), "Sales", 1, 0, 0, 0)]


def test_scorecard_covers_quarter_to_date(spark):
    employees = [
        employee("E1", "2023-01-01"),
        terminated_employee("E2", "2024-04-02", "2024-05-20"),
        terminated_employee("E3", "2023-01-01", "2024-06-10"),
    ]
    mart = build_mart(
        spark,
        employees,
        requisitions=[requisition("R1", status="OPEN")],
        survey=_make_responses([4], survey_quarter="2024-Q2")
        + _make_responses([1], survey_quarter="2024-Q1"),
        settings=Settings(as_of=date(2024, 5, 31)),
    )
    assert collect_sorted_rows(executive.executive_scorecard(mart)) == [
        (2, 1, 1, 40.0, 40.0, 4.0, None, None, None, 1)
    ]


def test_approx_respondent_counts_are_within_tolerance_at_every_rollup_level(
    spark, any_dir
):
    exact = run_sql(
        any_dir,
        f"""SELECT period, department_name, count(*), count(DISTINCT employee_id)
        FROM (SELECT *, unnest([quarter_name, year::VARCHAR, 'all']) AS period
              FROM ({statement("scored_answers")}))
        GROUP BY period, ROLLUP (department_name)""",
    )
    expected = {row[:2]: row[2:] for row in exact}
    estimates = collect_sorted_rows(
        engagement.approx_distinct_respondents(LiveMart.open(spark, any_dir))
    )
    assert len(estimates) == len(expected)
    for period, department, responses, respondents in estimates:
        exact_responses, exact_respondents = expected[period, department]
        assert responses == exact_responses
        assert abs(respondents - exact_respondents) <= max(2, 0.05 * exact_respondents)


def test_tenure_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    exact = run_sql(
        any_dir,
        f"""SELECT snapshot_date, department_name, list_sort(list(tenure_days))
        FROM ({statement("fact_employee_snapshot")}) WHERE headcount_flag = 1
        GROUP BY snapshot_date, ROLLUP (department_name)""",
    )
    tenures = {row[:2]: row[2] for row in exact}
    estimates = collect_sorted_rows(
        workforce.tenure_percentiles(LiveMart.open(spark, any_dir))
    )
    assert len(estimates) == len(tenures)
    for snapshot_date, department, headcount, *percentiles in estimates:
        values = tenures[snapshot_date, department]
        assert headcount == len(values)
        assert percentiles == sorted(percentiles)
        for percent, estimate in zip((25, 50, 75, 90), percentiles, strict=True):
            min_rank = max((percent - 1) * headcount // 100, 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((percent + 1) * headcount / 100)]
            )
