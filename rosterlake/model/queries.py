"""Queries that build each data model table from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import dimensions, facts, history, silver, snapshot
from rosterlake.model.mart import LiveMart
from rosterlake.sources.feeds import (
    ASSIGNMENTS,
    CANDIDATES,
    EMPLOYEES,
    REQUISITIONS,
    SURVEY,
    read_feed,
)


def silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee, with invalid terminations cleared and status recomputed."""
    return LiveMart.open(spark, data_dir).silver(EMPLOYEES)


def silver_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requisition, with a validated date range and status."""
    return LiveMart.open(spark, data_dir).silver(REQUISITIONS)


def silver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per application, with a validated stage and final status."""
    return LiveMart.open(spark, data_dir).silver(CANDIDATES)


def silver_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per survey response, with out-of-range scores set to null."""
    return LiveMart.open(spark, data_dir).silver(SURVEY)


def dedup_survey_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned responses to one per employee, quarter and category."""
    return silver.one_answer_per_period(silver_survey(spark, data_dir))


def dim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feeds' departments, locations, job levels and recruiting sources, with keys."""
    return dimensions.build_name_members(LiveMart.open(spark, data_dir).silver)


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension."""
    return dimensions.dim_employee(silver_employees(spark, data_dir))


def calendar_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with daily company-wide headcount, hires and exits."""
    mart = LiveMart.open(spark, data_dir)
    dim_date = dimensions.dim_date(spark, mart.settings)
    return snapshot.daily_headcount(mart.silver(EMPLOYEES), dim_date, mart.settings)


def fact_employee_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee and month-end, with headcount, hire and exit flags and tenure."""
    mart = LiveMart.open(spark, data_dir)
    return facts.build_snapshot_rows(mart.silver(EMPLOYEES), mart.settings)


def fact_recruitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per application, with funnel flags and, for hires, time to fill."""
    mart = LiveMart.open(spark, data_dir)
    return mart.with_time_to_fill(mart.applications()).select(
        "candidate_id",
        "req_id",
        "department_name",
        "source_name",
        "applied_date",
        "furthest_stage",
        "final_status",
        "rejection_reason",
        "hired_flag",
        "reached_phone_screen_flag",
        "reached_onsite_flag",
        "reached_offer_flag",
        "time_to_fill_days",
    )


def fact_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per response with a matching employee, dated at quarter-end."""
    responses = LiveMart.open(spark, data_dir).answers("employee_id")
    return responses.select(
        "response_id",
        "employee_id",
        "department_name",
        "survey_date",
        "survey_quarter",
        "category",
        "score",
    )


def snapshot_as_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot with the point-in-time department and manager for each month-end."""
    mart = LiveMart.open(spark, data_dir)
    assignments = history.latest_assignments(read_feed(spark, data_dir, ASSIGNMENTS))
    return history.snapshot_as_of_history(
        mart.employments(),
        history.build_scd2_versions(history.clean_assignments(assignments)),
        mart.settings,
    )
