"""SCD Type 2 history of each employee's department and manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from rosterlake.functions.periods import month_number
from rosterlake.functions.text import parse_date
from rosterlake.model import silver, snapshot
from rosterlake.model.dimensions import EMPLOYEE_ATTRIBUTES
from rosterlake.operators.dedup import keep_first
from rosterlake.settings import Settings
from rosterlake.sources.feeds import ASSIGNMENTS

VERSION_KEY = ["employee_id", "effective_from"]


def latest_assignments(raw: DataFrame) -> DataFrame:
    """Return the latest raw assignment per employee and day, with the cleaned employee ID."""
    parsed = silver.with_record_key(raw, ASSIGNMENTS).withColumn(
        "day", parse_date("effective_date")
    )
    order = silver.latest_first_order(ASSIGNMENTS)
    return keep_first(
        parsed.dropna(subset="day"), [silver.RECORD_KEY, "day"], order
    ).drop("day")


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Trim and cast the output of `latest_assignments`."""
    return silver.trim_and_cast(assignments, ASSIGNMENTS).select(ASSIGNMENTS.columns)


def build_scd2_versions(assignments: DataFrame) -> DataFrame:
    """Build contiguous SCD2 versions from `clean_assignments` output, skipping unchanged rows.

    A version is valid from `effective_from` (inclusive) to `effective_to` (exclusive). The input
    has at most one row per employee and day, which bounds the window partition size.
    """
    window = Window.partitionBy("employee_id").orderBy("effective_date")
    tracked_attributes = struct("department", "manager_id")
    has_changed = ~tracked_attributes.eqNullSafe(lag(tracked_attributes).over(window))
    changes = assignments.withColumn("changed", has_changed).where("changed")
    return changes.select(
        "employee_id",
        "department",
        "manager_id",
        col("effective_date").alias("effective_from"),
        lead("effective_date").over(window).alias("effective_to"),
    ).withColumn("is_current", isnull("effective_to"))


def build_employee_versions(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build SCD2 versions covering all dates, with exactly one current row per Silver employee.

    A fallback version covers the dates before an employee's first assignment, or all dates if
    there is none. It has a null `effective_from` and the current department and manager.
    """
    window = Window.partitionBy("employee_id").orderBy("effective_from")
    assignment_versions = (
        build_scd2_versions(assignments)
        .withColumn("position", row_number().over(window))
        .withColumnsRenamed(
            {"department": "past_department", "manager_id": "past_manager_id"}
        )
    )
    # Explode each employee's first version into an extra fallback row to avoid a second join.
    fallback_flags = (
        when(isnull("position"), lit([True]))
        .when(col("position") == 1, lit([True, False]))
        .otherwise(lit([False]))
    )
    joined = employees.join(assignment_versions, "employee_id", "left")
    all_versions = joined.withColumn(
        "is_fallback", explode(fallback_flags)
    ).withColumns(
        {
            "department": expr("if(is_fallback, department, past_department)"),
            "manager_id": expr("if(is_fallback, manager_id, past_manager_id)"),
            "effective_from": expr("if(is_fallback, NULL, effective_from)"),
            "effective_to": expr("if(is_fallback, effective_from, effective_to)"),
        }
    )
    return all_versions.select(
        *EMPLOYEE_ATTRIBUTES,
        "department",
        "effective_from",
        "effective_to",
        isnull("effective_to").alias("is_current"),
    )


def versions_by_month(dim_employee: DataFrame, settings: Settings) -> DataFrame:
    """Collect each employee's versions valid at a month-end into a `versions` array.

    Each element includes its surrogate key. The calendar range bounds the array size.
    """
    version = struct("employee_sk", "department", "valid_from", "valid_until")
    return (
        _with_valid_months(dim_employee, settings)
        .groupBy("employee_id")
        .agg(collect_list(version).alias("versions"))
    )


def snapshot_as_of_history(
    employments: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Build the snapshot with the department and manager as of each month-end.

    Months before an employee's first version use current values. Employment periods are split at
    version boundaries before being expanded into months, so the monthly rows are never shuffled.
    """
    segments = employments.join(
        _month_ranges(history, settings), "employee_id", "left"
    ).withColumns(
        {
            "first_month": greatest("first_month", "piece_from"),
            "last_month": least("last_month", "valid_until"),
        }
    )
    monthly_df = snapshot.expand_months(segments.where("first_month <= last_month"))
    from_history = coalesce(col("month") >= col("valid_from"), lit(False))
    return monthly_df.select(
        "employee_id",
        "snapshot_date",
        *(
            when(from_history, col(f"past_{name}")).otherwise(col(name)).alias(name)
            for name in ("department_name", "manager_id")
        ),
        from_history.alias("from_history"),
        *snapshot.FLAG_TOTALS,
    )


def _month_ranges(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the versions valid at a calendar month-end, at most one per employee and month.

    An employee's first version has a null `piece_from`, so its segment also covers earlier months.
    """
    ranges = _with_valid_months(history, settings).select(
        "employee_id",
        col("department").alias("past_department_name"),
        col("manager_id").alias("past_manager_id"),
        "valid_from",
        "valid_until",
    )
    window = Window.partitionBy("employee_id").orderBy("valid_from")
    return ranges.withColumn("piece_from", lag("valid_until").over(window) + 1)


def _with_valid_months(history: DataFrame, settings: Settings) -> DataFrame:
    """Add each version's first and last valid month; drop those covering no calendar month-end."""
    start = month_number(settings.calendar_start)
    end = month_number(settings.calendar_end)
    return history.withColumns(
        {
            "valid_from": greatest(month_number("effective_from"), start),
            "valid_until": least(month_number("effective_to") - 1, end),
        }
    ).where("valid_from <= valid_until")
