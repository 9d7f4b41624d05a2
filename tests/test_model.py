"""Test cleaning rules, dimensions, facts and history against hand-computed results."""

from datetime import date, datetime

import pytest

from rosterlake.model import facts, history, labels, queries, silver, snapshot
from rosterlake.model.mart import LiveMart
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import CANDIDATES, EMPLOYEES, FEEDS, REQUISITIONS, SURVEY
from tests.builders import (
    survey_response,
    assignment,
    candidate,
    employee,
    terminated_employee,
    build_mart,
    make_raw_df,
    requisition,
    build_sales_team_mart,
)
from tests.comparing import collect_by_key, collect_sorted_rows

_EARLIER = datetime(2025, 1, 1)


def test_dedup_picks_latest_record_even_if_invalid(spark):
    rows = [
        employee("E1", department="Old", dw_load_date=_EARLIER),
        employee(" E1 ", department="New"),
        employee("E2", dw_load_date=_EARLIER),
        employee("E2", hire_date="TBD"),
        employee("  "),
        employee(None),
    ]
    cleaned = build_mart(spark, employees=rows).silver(EMPLOYEES)
    assert collect_by_key(cleaned, "employee_id", "department") == {"E1": "New"}


def test_dedup_breaks_ties_by_raw_text_ascending_nulls_last(spark):
    rows = [employee("E1", department=name) for name in (None, "A", " Z")]
    rows += [employee("E2", department=name) for name in ("\U0001f600", "\uffee")]
    cleaned = build_mart(spark, employees=rows).silver(EMPLOYEES)
    assert collect_by_key(cleaned, "employee_id", "department") == {
        "E1": "Z",
        "E2": "\uffee",
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_ignores_row_order_and_duplicates(spark, messy_dir, feed):
    raw = LiveMart.open(spark, messy_dir).bronze(feed)
    shuffled = raw.union(raw).repartition(5)
    assert collect_sorted_rows(silver.clean(shuffled, feed)) == collect_sorted_rows(
        silver.clean(raw, feed)
    )


def test_employment_status_is_derived_from_valid_termination_date(spark):
    rows = [
        terminated_employee(
            "early", "2024-02-29", "2024-01-01", employment_status="Terminated"
        ),
        terminated_employee("same day", "2024-02-29", "2024-02-29"),
        terminated_employee(
            "future", "2024-02-29", "2099-12-31", employment_status="Active"
        ),
    ]
    cleaned = build_mart(spark, employees=rows).silver(EMPLOYEES)
    assert collect_by_key(
        cleaned, "employee_id", "employment_status", "termination_reason"
    ) == {
        "early": ("Active", None),
        "same day": ("Terminated", "Voluntary - Pay"),
        "future": ("Terminated", "Voluntary - Pay"),
    }


def test_only_requisition_statuses_are_case_insensitive(spark):
    mart = build_mart(
        spark,
        requisitions=[
            requisition(str(s), status=s) for s in (" filled ", "On Hold", None)
        ],
        candidates=[
            candidate(stage, stage) for stage in ("Offer", "offer", "Interview")
        ],
    )
    statuses = collect_by_key(mart.silver(REQUISITIONS), "req_id", "status")
    stages = collect_by_key(mart.silver(CANDIDATES), "candidate_id", "furthest_stage")
    assert statuses == {"filled": "filled", "On Hold": "Unknown", "None": "Unknown"}
    assert stages == {"Offer": "Offer", "offer": "Unknown", "Interview": "Unknown"}


@pytest.mark.parametrize(
    ("category", "valid"),
    [("Growth", {1, 5}), ("eNPS (0-10)", {0, 1, 5, 6, 10}), (None, set())],
)
def test_invalid_scores_are_nulled_without_dropping_rows(spark, category, valid):
    scores = [-1, 0, 1, 5, 6, 10, 11, 3.5]
    cleaned = build_mart(
        spark, survey=[survey_response(str(s), s, category) for s in scores]
    ).silver(SURVEY)
    expected = {str(score): score if score in valid else None for score in scores}
    assert collect_by_key(cleaned, "response_id", "score") == expected


def test_survey_period_dedup_is_idempotent(spark, messy_dir):
    first_pass = queries.dedup_survey_period(spark, messy_dir).drop("answers_seen")
    second_pass = silver.one_answer_per_period(first_pass)
    assert collect_sorted_rows(second_pass) == [
        (*row, 1) for row in collect_sorted_rows(first_pass)
    ]


def test_dimension_keys_are_non_null_unique_and_deterministic(spark, messy_dir):
    for query, surrogate_key, natural_key in [
        (queries.dim_employee, "employee_sk", "employee_id"),
        (queries.dim_names, "member_sk", "member_name"),
    ]:
        members = collect_by_key(query(spark, messy_dir), surrogate_key, natural_key)
        assert None not in members
        assert members == collect_by_key(
            query(spark, messy_dir), surrogate_key, natural_key
        )


def test_snapshot_flags_and_tenure_for_small_team(spark):
    columns = ["employee_id", "snapshot_date", *facts.SNAPSHOT.values]
    snapshot_rows = collect_sorted_rows(
        build_sales_team_mart(spark).snapshot(), *columns
    )
    by_employee = {
        emp_id: [row[1:] for row in snapshot_rows if row[0] == emp_id]
        for emp_id in ("E2", "E3", "E5", "E7")
    }
    assert len(snapshot_rows) == 45
    assert by_employee["E2"] == [
        (date(2024, 1, 31), 1, 1, 0, 0, 0),
        (date(2024, 2, 29), 1, 0, 0, 0, 29),
        (date(2024, 3, 31), 0, 0, 1, 1, 60),
    ]
    assert by_employee["E3"] == [(date(2024, 2, 29), 0, 1, 1, 0, 15)]
    assert by_employee["E5"][0] == (date(2022, 1, 31), 1, 0, 0, 0, 61)
    assert by_employee["E7"] == []


@pytest.mark.parametrize("by", [(), ("department_name",), ("gender", "manager_id")])
@pytest.mark.parametrize(
    "settings", [DEFAULTS, Settings(date(2023, 5, 17), 2023, 2023)]
)
def test_monthly_totals_match_aggregated_snapshot(spark, messy_dir, by, settings):
    mart = LiveMart.open(spark, messy_dir, settings)
    expected = snapshot.sum_flags(mart.snapshot().groupBy(*by, "snapshot_date"))
    assert collect_sorted_rows(mart.monthly_workforce(*by)) == collect_sorted_rows(
        expected
    )


def test_quarter_label_is_parsed_from_year_prefix_and_quarter_suffix(spark):
    quarter_labels = ["2023Q2", "2024-Q4", "2024-Q5", "Q3-2024", "2021-Q4", "", None]
    survey = [
        survey_response(f"S{label}", 3, survey_quarter=label)
        for label in quarter_labels
    ]
    responses = build_mart(spark, employees=[employee("E1")], survey=survey).answers()
    assert collect_by_key(responses, "survey_quarter", "survey_date") == {
        "2023Q2": date(2023, 6, 30),
        "2024-Q4": date(2024, 12, 31),
    }


def test_assignment_effective_on_month_end_applies_to_that_month(spark):
    mart = build_mart(
        spark,
        employees=[
            terminated_employee("E1", "2024-01-15", "2024-05-10", department="Today")
        ],
    )
    assignments = [
        assignment("E1", "2024-02-29", "First"),
        assignment("E1", "2024-04-01", "Briefly"),
        assignment("E1", "2024-04-02", None),
    ]
    raw = make_raw_df(spark, "hris_assignments", assignments)
    versions = history.build_scd2_versions(history.latest_assignments(raw))
    snapshot_df = history.snapshot_as_of_history(
        mart.employments(), versions, mart.settings
    )
    assert collect_sorted_rows(
        snapshot_df, "snapshot_date", "department_name", "from_history"
    ) == [
        (date(2024, 1, 31), "Today", False),
        (date(2024, 2, 29), "First", True),
        (date(2024, 3, 31), "First", True),
        (date(2024, 4, 30), None, True),
        (date(2024, 5, 31), None, True),
    ]


def test_aliases_do_not_chain_or_duplicate_rows(spark):
    alias_pairs = [
        (" care ", "Support"),
        ("CARE", "Welfare"),
        ("Care", "Support"),
        ("Support", "Other"),
    ]
    aliases = make_raw_df(
        spark,
        "label_aliases",
        [
            {"label_kind": "department", "raw_label": a, "standard_label": b}
            for a, b in alias_pairs
        ],
    )
    rows = [employee(str(name), department=name) for name in ("Care", "Sales", None)]
    cleaned = build_mart(spark, rows).silver(EMPLOYEES)
    standardized = labels.standardize_table(cleaned, EMPLOYEES, aliases)
    added_columns = ["department_mapped_from", "location_mapped_from"]
    assert standardized.columns == [*EMPLOYEES.columns, *added_columns]
    assert collect_by_key(
        standardized, "employee_id", "department", "department_mapped_from"
    ) == {
        "Care": ("Support", "Care"),
        "Sales": ("Sales", None),
        "None": (None, None),
    }
