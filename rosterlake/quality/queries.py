"""Entry points that compute each data quality report from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import history
from rosterlake.model.mart import LiveMart
from rosterlake.plans import trial, validation
from rosterlake.quality import (
    checks,
    conflicts,
    constraints,
    exclusions,
    profile,
    rules,
    sources,
)
from rosterlake.reports import views
from rosterlake.sources.feeds import ASSIGNMENTS, CANDIDATES, STAGE_EVENTS, read_feed


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch warehouse and run all seventeen checks, listing failures first."""
    return validation.validate(trial.create_gold_warehouse(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts across layers to show how many rows a load would drop."""
    return checks.run_checks(
        checks.Layers.preview(LiveMart.open(spark, data_dir)), ["RowCounts"]
    )


def check_kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile terminations, hires and headcount in the previewed facts against Silver."""
    layers = checks.Layers.preview(LiveMart.open(spark, data_dir))
    return checks.run_checks(layers, ["KPIReconciliation"])


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch Silver layer, then quarantine and count its constraint violations."""
    return validation.check_constraints(trial.create_silver_warehouse(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch warehouse and check that each fact key matches exactly one dimension row."""
    return constraints.foreign_key_violations(
        trial.create_gold_warehouse(spark, data_dir).gold().read
    )


def load_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows excluded from their fact table and list them with the reason."""
    findings = trial.create_empty_warehouse(spark).findings()
    return exclusions.quarantine_exclusions(LiveMart.open(spark, data_dir), findings)


def source_prechecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and business rule violations in the raw rows, per source file."""
    return sources.source_prechecks(LiveMart.open(spark, data_dir).bronze)


def silver_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values trimmed, removed or replaced during cleaning, per column."""
    return sources.repair_audit(LiveMart.open(spark, data_dir).bronze)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, maximum length, cardinality and dominant value."""
    return profile.profile_sources(LiveMart.open(spark, data_dir).bronze)


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records that violate business rules not enforced at load time."""
    mart = LiveMart.open(spark, data_dir)
    return rules.business_rule_violations(
        mart.silver, views.engagement_trend(mart), mart.settings
    )


def cross_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records that conflict with another feed."""
    mart = LiveMart.open(spark, data_dir)
    latest_df = history.latest_assignments(read_feed(spark, data_dir, ASSIGNMENTS))
    return conflicts.cross_source_conflicts(
        mart.silver, history.clean_assignments(latest_df), mart.settings
    )


def skipped_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates who skipped a hiring stage or went through the stages out of order."""
    candidates = LiveMart.open(spark, data_dir).silver(CANDIDATES)
    return rules.skipped_stage_flags(
        candidates, read_feed(spark, data_dir, STAGE_EVENTS)
    )
