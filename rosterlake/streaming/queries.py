"""Queries that replay raw tables through each streaming job and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model.mart import LiveMart
from rosterlake.sources.feeds import EMPLOYEES
from rosterlake.sources.scratch import materialize
from rosterlake.streaming import jobs, totals
from rosterlake.streaming.replay import replay


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed and rejected line counts per delivered file."""
    return replay(spark, jobs.bronze_landing(), data_dir)


def stream_silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver employee table built by incremental upserts."""
    return replay(spark, jobs.silver_table(EMPLOYEES), data_dir)


def stream_survey_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey row counts and data quality metrics per load day."""
    return replay(spark, jobs.survey_load_monitor(), data_dir)


def stream_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics and alerts per quarter and department."""
    employees = LiveMart.open(spark, data_dir).silver(EMPLOYEES)
    employee_ids = materialize(employees.select("employee_id"), "employees")
    return replay(spark, totals.engagement_alerts(employee_ids), data_dir)


def stream_recruitment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and time to fill per application quarter and department."""
    return replay(spark, totals.recruitment_funnel(), data_dir)
