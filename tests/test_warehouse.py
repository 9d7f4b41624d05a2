"""Tests for the persisted warehouse and its nightly refresh."""

import inspect
import logging
from datetime import date

import pytest

from rosterlake.analytics import enps, forecast, hires, insights
from rosterlake.measures.catalogue import build_measure_catalogue
from rosterlake.measures.query import query_measures
from rosterlake.model.facts import FACTS
from rosterlake.model.mart import LiveMart
from rosterlake.plain_sql import has_statement
from rosterlake.plans import trial, validation
from rosterlake.plans.gold import GOLD_TABLES, load_gold
from rosterlake.plans.publish import precompute_views, publish_views
from rosterlake.plans.refresh import RefreshError, refresh
from rosterlake.plans.silver import load_silver
from rosterlake.plans.warehouse import Warehouse
from rosterlake.quality.constraints import foreign_key_violations
from rosterlake.reports import (
    attrition,
    engagement,
    executive,
    leading_indicators,
    managers,
    recruiting,
    workforce,
)
from rosterlake.reports.views import VIEWS
from rosterlake.session import run_concurrently
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import EMPLOYEES, FEEDS, SURVEY
from tests.builders import (
    survey_response,
    assignment,
    candidate,
    delivered_file,
    valid_source_tables,
    write_sources,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
)

_NEW_HIRE = "E9,2025-03-01,,,Sales,Clerk,L1,Remote,,E1,Active"


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir):
    return trial.create_gold_warehouse(spark, messy_dir)


@pytest.fixture(scope="module")
def sample_marts(spark, sample_dir):
    """Return the stored and live marts for a sample dataset large enough for model fitting."""
    return trial.create_gold_warehouse(spark, sample_dir).mart(), LiveMart.open(
        spark, sample_dir
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_stored_silver_matches_live_silver(spark, warehouse, messy_dir, feed):
    stored_df = warehouse.silver().read(feed)
    live_df = LiveMart.open(spark, messy_dir).silver(feed)
    assert stored_df.dtypes == live_df.dtypes
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(live_df)


def test_every_foreign_key_matches_exactly_one_dimension_row(warehouse):
    fk_results = collect_sorted_rows(foreign_key_violations(warehouse.gold().read))
    assert {row[0] for row in fk_results} == {fact.table for fact in FACTS}
    for *_, row_count, unmatched_count, ambiguous_count in fk_results:
        assert row_count > 0 and unmatched_count == ambiguous_count == 0


def test_published_views_match_reference_sql(spark, warehouse, messy_dir):
    assert publish_views(warehouse) == [*GOLD_TABLES, *VIEWS]
    for name in ("dim_date", *VIEWS):
        assert_matches_sql(spark.sql(f"SELECT * FROM {name}"), messy_dir, name)
        assert all("/gold/" in file for file in spark.table(name).inputFiles())


def test_stored_mart_reports_match_reference_sql(spark, warehouse, messy_dir):
    modules = (
        attrition,
        engagement,
        executive,
        leading_indicators,
        managers,
        recruiting,
        workforce,
    )
    reports = {
        name: report
        for module in modules
        for name, report in vars(module).items()
        if has_statement(name) and _required_arguments(report) == ["mart"]
    }
    reports["approx_tenure_percentiles"] = workforce.tenure_percentiles
    reports["attrition_forecast"] = forecast.attrition_forecast
    assert len(reports) > 30

    def assert_report_matches_sql(name):
        assert_matches_sql(reports[name](warehouse.mart()), messy_dir, name)

    run_concurrently(spark, assert_report_matches_sql, reports)


def _required_arguments(func):
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


@pytest.mark.parametrize(
    "analysis",
    [enps.enps_drivers, hires.source_quality_of_hire, insights.workforce_insights],
    ids=lambda analysis: analysis.__name__,
)
def test_analyses_match_between_stored_and_live_marts(spark, sample_marts, analysis):
    stored_rows, live_rows = run_concurrently(
        spark, lambda mart: collect_sorted_rows(analysis(mart)), sample_marts
    )
    assert stored_rows
    assert_same_rows(stored_rows, live_rows)


@pytest.mark.parametrize(
    "filters", [{}, {"gender": "Female", "year": 2024}, {"manager_id": "E3"}]
)
def test_measures_match_between_stored_and_live_marts(
    spark, warehouse, messy_dir, filters
):
    stored_df, live_df = (
        query_measures(mart, list(build_measure_catalogue(DEFAULTS)), ["year"], filters)
        for mart in (warehouse.mart(), LiveMart.open(spark, messy_dir))
    )
    assert_same_rows(collect_sorted_rows(stored_df), collect_sorted_rows(live_df))


def test_silver_reload_overwrites_rows_updates_timestamps_and_logs(
    spark, tmp_path, caplog
):
    dw = trial.create_silver_warehouse(
        spark, write_sources(tmp_path, valid_source_tables())
    )
    initial_rows = collect_sorted_rows(dw.silver().read(EMPLOYEES, stamped=True))
    with caplog.at_level(logging.INFO, logger="rosterlake"):
        load_silver(dw)
    reloaded_rows = collect_sorted_rows(dw.silver().read(EMPLOYEES, stamped=True))
    assert [row[:-1] for row in reloaded_rows] == [row[:-1] for row in initial_rows]
    assert min(row[-1] for row in reloaded_rows) > max(row[-1] for row in initial_rows)
    assert "loaded 2 rows into hris_employees" in caplog.text


def test_failed_refresh_publishes_nothing_and_resumes_on_retry(spark, tmp_path):
    lines = delivered_file("new.csv", EMPLOYEES.name, [_NEW_HIRE])
    input_dir = write_sources(
        tmp_path, {**valid_source_tables(), "extract_lines": lines}
    )
    dw = trial.create_gold_warehouse(spark, input_dir)
    initial_mart = dw.mart()

    def simulate_outage(table):
        if table == "fact_survey":
            raise OSError("made-up outage")

    with pytest.raises(RefreshError, match="stage 'gold': made-up outage"):
        refresh(
            spark, input_dir, dw.folder, DEFAULTS.as_of, on_gold_written=simulate_outage
        )
    published = dw.published_layers()
    assert (
        published.silver(EMPLOYEES).count()
        == published.gold("dim_employee").count()
        == 2
    )
    assert validation.REPORT not in dw.findings()

    bronze_version = dw.bronze().version
    manifest = collect_sorted_rows(refresh(spark, input_dir, dw.folder, DEFAULTS.as_of))
    assert {("bronze", "hris_employees", 3), ("gold", "dim_employee", 3)} < set(
        manifest
    )
    assert dw.bronze().version == bronze_version
    assert initial_mart.employments().count() == 2
    assert (
        collect_sorted_rows(refresh(spark, input_dir, dw.folder, DEFAULTS.as_of))
        == manifest
    )


def test_refresh_picks_up_new_as_of_date_and_source_rows(spark, tmp_path):
    source_tables = valid_source_tables()
    dw = trial.create_gold_warehouse(spark, write_sources(tmp_path, source_tables))
    source_tables["ats_candidates"].append(candidate("C9"))
    input_dir = write_sources(tmp_path, source_tables)
    refresh(spark, input_dir, dw.folder, date(2024, 3, 31))
    assert dw.mart().applications().count() == 3
    assert dw.mart().snapshot().count() == 5
    assert dw.mart(version=1).snapshot().count() == 26


@pytest.mark.parametrize("incremental", [False, True])
def test_correction_with_unchanged_file_size_propagates_to_gold(
    spark, tmp_path, incremental
):
    source_tables = valid_source_tables()
    survey_path = tmp_path / f"{SURVEY.name}.parquet"
    dw = trial.create_gold_warehouse(spark, write_sources(tmp_path, source_tables))
    original_size = survey_path.stat().st_size
    source_tables[SURVEY.name][0]["score"] = "2"
    input_dir = write_sources(tmp_path, source_tables)
    assert survey_path.stat().st_size == original_size
    refresh(spark, input_dir, dw.folder, DEFAULTS.as_of, incremental=incremental)
    assert collect_by_key(dw.mart().answers(), "response_id", "score") == {
        "S1": 2,
        "S2": 9,
    }
    assert validation.violations_table(SURVEY) in dw.findings()


def test_history_mode_preserves_snapshots_before_transfer(spark, tmp_path):
    source_tables = valid_source_tables()
    source_tables["hris_assignments"] = [
        assignment("E1", "2024-02-29", "Closed down", "M0"),
        assignment("E1", "2024-04-01", None),
        assignment("E1", "2024-05-02", "Never at a month-end"),
        assignment("E1", "2024-05-20", "Care"),
        assignment("unknown", "2024-01-01", "Nobody's"),
    ]
    dw = Warehouse(spark, tmp_path / "dw")
    input_dir = write_sources(tmp_path / "input", source_tables)
    options = {"settings": Settings(history=True), "database": "with_history"}
    refresh(spark, input_dir, dw.folder, date(2024, 5, 31), **options)

    snapshot_df = (
        dw.mart().snapshot("employee_id", "manager_id").where("employee_id = 'E1'")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            snapshot_df, "snapshot_date", "department_name", "manager_id"
        )
    ] == [
        ("Sales", "M1"),
        ("Closed down", "M0"),
        ("Closed down", "M0"),
        ("Sales", "M1"),
        ("Care", "M1"),
    ]
    assert set(
        collect_sorted_rows(
            dw.mart().answers("manager_id"), "department_name", "manager_id"
        )
    ) == {("Sales", "M0")}
    assert all(
        row[-2:] == (0, 0)
        for row in collect_sorted_rows(foreign_key_violations(dw.gold().read))
    )
    statuses = collect_by_key(
        dw.findings().read(validation.REPORT), "check_id", "status"
    )
    assert {statuses[check_id] for check_id in (2, 6, 7, 12)} == {"PASS"}

    new_session = spark.newSession()
    for name in (*GOLD_TABLES, *VIEWS):
        assert collect_sorted_rows(
            new_session.table(f"with_history.{name}")
        ) == collect_sorted_rows(spark.table(name))
    current_df = new_session.table("with_history.dim_employee").where("is_current")
    assert collect_by_key(current_df, "employee_id", "department") == {
        "E1": "Care",
        "E2": "Sales",
    }
    assert collect_sorted_rows(
        new_session.table("with_history.attrition_by_manager"), "total_exits"
    ) == [(1,)]


def test_precomputed_views_are_used_until_gold_version_changes(spark, tmp_path):
    dw = trial.create_gold_warehouse(
        spark, write_sources(tmp_path, valid_source_tables())
    )

    def publish_and_read_view():
        publish_views(dw)
        view_df = spark.table("headcount_trend")
        return collect_sorted_rows(view_df), any(
            "/gold/" in file for file in view_df.inputFiles()
        )

    rows, _ = publish_and_read_view()
    precompute_views(dw)
    assert publish_and_read_view() == (rows, False)
    load_gold(dw, Settings(as_of=date(2024, 3, 31)))
    assert publish_and_read_view() == (rows[:3], True)


def test_optional_rules_apply_to_facts_without_changing_silver(spark, tmp_path):
    source_tables = valid_source_tables()
    source_tables["survey_engagement"].append(
        survey_response("S3", 2, department="SALES TEAM")
    )
    source_tables["label_aliases"] = [
        {
            "label_kind": "department",
            "raw_label": "Sales Team",
            "standard_label": "Sales",
        }
    ]
    input_dir = write_sources(tmp_path, source_tables)
    settings = Settings(aliases_dir=input_dir, one_answer_per_period=True)
    dw = trial.create_silver_warehouse(spark, input_dir)
    load_gold(dw, settings)
    for mart in (dw.mart(), LiveMart.open(spark, input_dir, settings)):
        department_by_response = collect_by_key(
            mart.answers(), "response_id", "department_name"
        )
        assert department_by_response == {"S2": "Sales", "S3": "Sales"}
    assert dw.silver().read(SURVEY).count() == 3


def test_corrupt_source_fails_refresh_and_reports_stage(spark, tmp_path):
    input_dir = write_sources(tmp_path / "input", valid_source_tables())
    (tmp_path / "input" / f"{SURVEY.name}.parquet").write_text(
        "corrupted for this test"
    )
    with pytest.raises(RefreshError) as exc_info:
        refresh(spark, input_dir, tmp_path / "warehouse", DEFAULTS.as_of)
    assert exc_info.value.stage == "silver"
    assert EMPLOYEES.name not in Warehouse(spark, tmp_path / "warehouse").silver().store


def test_strict_mode_quarantines_invalid_rows_and_blocks_publish(spark, tmp_path):
    source_tables = valid_source_tables()
    source_tables["ats_candidates"].append(candidate("C9", applied_date="2021-12-31"))
    dw = Warehouse(spark, tmp_path / "warehouse")
    input_dir = write_sources(tmp_path / "input", source_tables)
    with pytest.raises(RefreshError, match="ats_candidates: 1 date_not_in_calendar"):
        refresh(spark, input_dir, dw.folder, DEFAULTS.as_of, strict=True)
    quarantined_df = dw.findings().read("ats_candidates_offenders")
    assert collect_by_key(quarantined_df, "candidate_id", "rule_name") == {
        "C9": "date_not_in_calendar"
    }
    with pytest.raises(LookupError, match="nothing has been published"):
        dw.mart()
