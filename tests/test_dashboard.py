"""Tests for shared dashboard filters, the stored extract and hand-calculated report values."""

from datetime import date

import pytest
from pyspark.sql.functions import concat_ws

from rosterlake.measures.slicing import Between
from rosterlake.model.mart import LiveMart
from rosterlake.quality.queries import cross_source_conflicts
from rosterlake.reports import (
    attrition,
    dashboard,
    engagement,
    queries,
    recruiting,
    workforce,
)
from rosterlake.reports.executive import executive_scorecard
from rosterlake.settings import DEFAULTS
from rosterlake.sources.store import Store
from tests.builders import (
    survey_response,
    assignment,
    candidate,
    employee,
    terminated_employee,
    build_mart,
    requisition,
    write_sources,
)
from tests.comparing import assert_same_rows, collect_by_key, collect_sorted_rows


@pytest.fixture(scope="module")
def company(spark):
    return build_mart(
        spark,
        employees=[
            employee("E1", "2023-01-01"),
            employee("E2", "2023-01-01", location="Office"),
            terminated_employee("E3", "2023-01-01", "2024-07-15"),
            terminated_employee("E4", "2025-01-01", "2025-03-01", "Layoff"),
            employee("E5", "2023-01-01", department="Care"),
        ],
        requisitions=[
            requisition("R1", closed_date="2024-01-21"),
            requisition("R2", location="Office"),
        ],
        candidates=[
            candidate("C1", "Hired"),
            candidate("C2", "Onsite"),
            candidate("C3", applied_date="2025-01-01"),
        ],
        survey=[
            survey_response("S1", 4),
            survey_response("S2", 1, survey_quarter="2025-Q1"),
            survey_response("S3", 2, department="Care"),
        ],
    )


def test_all_dashboard_reports_apply_shared_filters(company):
    filters = {"year": 2024, "department_name": "Sales", "location_name": "Remote"}
    attrition_pct = 100 / 1.5
    assert_same_rows(
        collect_sorted_rows(executive_scorecard(company, filters)),
        [(1, 0, 1, attrition_pct, attrition_pct, 4.0, None, 20.0, 50.0, 1)],
    )
    assert collect_sorted_rows(
        workforce.headcount_distribution(company, filters), "member_name", "headcount"
    ) == [
        ("L1", 1),
        ("Remote", 1),
        ("Sales", 1),
    ]
    assert collect_sorted_rows(attrition.termination_reasons(company, filters)) == [
        ("Sales", "Voluntary - Pay", True, 1, 1.0)
    ]
    assert collect_sorted_rows(
        attrition.attrition_by_tenure_band(company, filters)
    ) == [("Sales", "1-2yr", 2, 1, 1)]
    candidates_by_stage = collect_by_key(
        recruiting.funnel_stages(company, filters), "stage_order", "candidates"
    )
    assert candidates_by_stage == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1}
    heatmap_df = engagement.engagement_heatmap(company, filters=filters)
    assert collect_sorted_rows(
        heatmap_df, "quarter_name", "department_name", "growth"
    ) == [("2024-Q1", "Sales", 4.0)]


def test_report_rejects_filter_that_could_identify_a_team(company):
    with pytest.raises(ValueError, match="cannot be filtered by manager_id"):
        attrition.termination_reasons(company, {"manager_id": "M1"})


def test_stored_extract_is_overwritten_and_matches_reports(
    spark, company, messy_dir, tmp_path
):
    mart = LiveMart.open(spark, messy_dir)
    for source_mart in (company, mart):
        dashboard.store_extract(Store(spark, tmp_path), source_mart)
    filters_by_selection = {
        ("all", None, None): {
            "date": Between(DEFAULTS.calendar_start, DEFAULTS.calendar_end)
        },
        ("2024-Q3", "Sales", None): {
            "quarter_name": "2024-Q3",
            "department_name": "Sales",
        },
    }
    for selection, filters in filters_by_selection.items():
        visuals_df = dashboard.read_visuals(Store(spark, tmp_path), *selection)
        scorecard = executive_scorecard(mart, filters).first().asDict()
        assert collect_by_key(
            visuals_df.where("visual = 'executive_scorecard'"), "item", "value"
        ) == (
            pytest.approx(
                {
                    item: value
                    for item, value in scorecard.items()
                    if value is not None
                    and (item != "open_requisitions" or "all" in selection)
                }
            )
        )
        distribution_df = workforce.headcount_distribution(mart, filters)
        assert collect_sorted_rows(
            visuals_df.where("visual = 'headcount_distribution'"), "item", "value"
        ) == (
            collect_sorted_rows(
                distribution_df, concat_ws(":", "dimension", "member_name"), "headcount"
            )
        )


def test_headcount_bridge_counts_transfers_and_carries_closing_headcount_forward(
    spark, tmp_path, messy_dir
):
    source_tables = {
        "hris_employees": [
            employee("E1", "2025-10-01"),
            terminated_employee("E2", "2025-10-01", "2025-12-05"),
            employee("E3", "2025-11-01"),
        ],
        "hris_assignments": [assignment("E1", "2025-11-10", "Care")],
    }
    assert collect_sorted_rows(
        queries.headcount_bridge(spark, write_sources(tmp_path, source_tables))
    ) == [
        (date(2025, 10, 31), "Sales", 0, 2, 0, 0, 0, 2),
        (date(2025, 11, 30), "Care", 0, 0, 1, 0, 0, 1),
        (date(2025, 11, 30), "Sales", 2, 1, 0, 1, 0, 2),
        (date(2025, 12, 31), "Care", 1, 0, 0, 0, 0, 1),
        (date(2025, 12, 31), "Sales", 2, 0, 0, 0, 1, 1),
    ]
    previous_closing = {}
    for month, department, opening, *_, closing in collect_sorted_rows(
        queries.headcount_bridge(spark, messy_dir)
    ):
        assert month == date(2022, 1, 31) or opening == previous_closing.get(
            department, 0
        )
        previous_closing[department] = closing


def test_computes_time_between_stages(spark, tmp_path):
    stage_events = [
        ("C1", "Applied", 1),
        ("C1", "Phone Screen", 4),
        ("C1", "Onsite", 14),
    ]
    stage_events += [
        ("C2", "Applied", 1),
        ("C2", "Phone Screen", 9),
        ("C2", "Onsite", 5),
    ]
    source_tables = {
        "ats_candidates": [candidate("C1", "Onsite"), candidate("C2", "Onsite")],
        "ats_stage_events": [
            candidate(candidate_id, stage=stage, stage_date=f"2024-02-{day:02}")
            for candidate_id, stage, day in stage_events
        ],
    }
    assert collect_sorted_rows(
        queries.time_between_stages(spark, write_sources(tmp_path, source_tables))
    ) == [
        ("Sales", 2, "Phone Screen", 2, 5.5, 8),
        ("Sales", 3, "Onsite", 1, 10.0, 10),
    ]


def test_cross_source_conflict_types_and_boundary_cases(spark, tmp_path):
    source_tables = {
        "hris_employees": [
            terminated_employee("E1", "2024-03-31", "2024-07-01"),
            employee("E2"),
            employee("E3"),
        ],
        "hris_assignments": [
            assignment("E1", "2024-03-31", "Sales"),
            assignment("E2", "2024-01-01", "Sales", manager_id=None),
        ],
        "survey_engagement": [
            survey_response(quarter, 3, survey_quarter=quarter)
            for quarter in ("2023-Q4", "2024-Q1", "2024-Q3", "2024-Q4")
        ],
        "ats_requisitions": [
            requisition("R1", closed_date="2024-01-10", status="FILLED")
        ],
        "ats_candidates": [
            candidate("C1"),
            candidate("C2", applied_date="2024-01-11"),
            candidate("C3", "Hired", req_id="R9"),
            candidate("C4", req_id=None),
        ],
    }
    conflicts_df = cross_source_conflicts(spark, write_sources(tmp_path, source_tables))
    assert collect_sorted_rows(
        conflicts_df, "conflict", "record_key", "related_key"
    ) == [
        ("answer_outside_employment", "2023-Q4", "E1"),
        ("answer_outside_employment", "2024-Q4", "E1"),
        ("application_outside_opening", "C2", "R1"),
        ("assignment_differs", "E2", None),
        ("filled_without_hire", "R1", None),
        ("no_assignment", "E3", None),
        ("unknown_requisition", "C3", "R9"),
    ]
