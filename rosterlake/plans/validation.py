"""Run data quality checks on a warehouse and persist the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from rosterlake.plans.warehouse import Warehouse
from rosterlake.quality import checks, constraints
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import FEEDS, Feed

REPORT = "validation_report"
SUMMARY = "validation_summary"
_METRICS_TABLE = "validation_figures"


class ConstraintError(RuntimeError):
    """Raised in strict mode to block publishing when Silver violates declared constraints."""


def validate(warehouse: Warehouse) -> DataFrame:
    """Validate the published tables, persist the report and its summary, and return the report.

    Failed checks are recorded in the report and do not raise.
    """
    findings = warehouse.findings()
    layers = warehouse.published_layers()
    metrics = findings.replace(
        _METRICS_TABLE, checks.build_report(layers, with_sizes=True)
    )
    report = findings.replace(REPORT, metrics.drop("sizes"))
    findings.replace(SUMMARY, checks.summary(report))
    findings.commit(gold_version=warehouse.gold().version)
    return report.orderBy("report_position")


def get_validated_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return `layer`, `object_name` and `row_count` for each table read by the last validation."""
    metrics = warehouse.findings().read(_METRICS_TABLE)
    return metrics.where("report_position = 1").select(inline("sizes"))


def violations_table(feed: Feed) -> str:
    """Return the name of the quarantine table for a feed's constraint violations."""
    return f"{feed.name}_offenders"


def check_constraints(
    warehouse: Warehouse, settings: Settings = DEFAULTS, *, strict: bool = False
) -> DataFrame:
    """Quarantine Silver rows that violate a declared constraint and count them per rule.

    Reads the latest Silver version, not the published one, so it can run before Gold is built.

    Raises:
        ConstraintError: If any violations are found in strict mode.
    """
    silver = warehouse.silver()
    findings = warehouse.findings()
    findings.replace_all(
        {
            violations_table(feed): constraints.find_violations(
                silver.read, feed, settings
            )
            for feed in FEEDS
        }
    )
    findings.commit(silver_version=silver.store.version)
    counts = constraints.violation_counts(
        {feed: findings.read(violations_table(feed)) for feed in FEEDS}
    )
    if strict:
        # Safe to collect: at most one row per table and rule.
        failures = counts.where("violations > 0").collect()
        if failures:
            raise ConstraintError(
                "; ".join(
                    f"{row.table_name}: {row.violations} {row.rule_name}"
                    for row in failures
                )
            )
    return counts
