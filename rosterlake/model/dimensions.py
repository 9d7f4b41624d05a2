"""The six dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    last_day,
    lit,
    month,
    quarter,
    year,
)

from rosterlake.functions import periods
from rosterlake.operators.joins import union_all
from rosterlake.operators.keys import assign_surrogate_keys
from rosterlake.settings import Settings
from rosterlake.sources.feeds import CANDIDATES, EMPLOYEES, FEEDS, REQUISITIONS, Feed

DIM_DATE = "dim_date"
DIM_EMPLOYEE = "dim_employee"

CALENDAR_ATTRIBUTES: dict[str, Callable[[Column | str], Column]] = {
    "year": year,
    "quarter": quarter,
    "quarter_name": periods.quarter_name,
    "month": month,
    "month_name": periods.month_name,
}

EMPLOYEE_ATTRIBUTES = (
    "employee_id",
    "gender",
    "hire_date",
    "termination_date",
    "termination_reason",
    "employment_status",
    "job_title",
    "manager_id",
)


@dataclass(frozen=True, eq=False)
class NameDimension:
    """A lookup dimension with only a surrogate key and a name.

    Attributes:
        table: Dimension table name.
        key: Surrogate key column.
        label: Member name column.
        sources: Mapping of each feed to the Silver column that supplies the member names.
    """

    table: str
    key: str
    label: str
    sources: Mapping[Feed, str]


DEPARTMENT = NameDimension(
    "dim_department",
    "department_sk",
    "department_name",
    dict.fromkeys(FEEDS, "department"),
)
LOCATION = NameDimension(
    "dim_location",
    "location_sk",
    "location_name",
    {EMPLOYEES: "location", REQUISITIONS: "location"},
)
JOB_LEVEL = NameDimension(
    "dim_job_level",
    "job_level_sk",
    "level_name",
    {EMPLOYEES: "job_level", REQUISITIONS: "level"},
)
SOURCE = NameDimension(
    "dim_recruitment_source", "source_sk", "source_name", {CANDIDATES: "source"}
)
NAME_DIMENSIONS = (DEPARTMENT, LOCATION, JOB_LEVEL, SOURCE)


def calendar_columns(date_col: str, *names: str) -> list[Column]:
    """Derive the named calendar attributes from a date column."""
    return [CALENDAR_ATTRIBUTES[name](date_col).alias(name) for name in names]


def dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension, with one row per day of the reporting calendar."""
    dates_df = spark.range(settings.calendar_days, numPartitions=1).select(
        date_add(lit(settings.calendar_start), col("id").cast("int")).alias("full_date")
    )
    return dates_df.select(
        periods.date_key("full_date").alias("date_sk"),
        "full_date",
        *calendar_columns("full_date", *CALENDAR_ATTRIBUTES),
        (last_day("full_date") == col("full_date")).alias("is_month_end"),
    )


def count_name_usage(
    read_silver: Callable[[Feed], DataFrame], versions: DataFrame | None = None
) -> DataFrame:
    """Count occurrences of each member name per dimension, scanning each Silver table once.

    Employee SCD2 `versions`, if given, add departments that appear only in historical records.
    """

    def select_name_columns(feed: Feed) -> DataFrame:
        columns = [
            col(dimension.sources[feed]).alias(dimension.table)
            for dimension in NAME_DIMENSIONS
            if feed in dimension.sources
        ]
        return read_silver(feed).select(columns)

    tables = list(map(select_name_columns, FEEDS))
    if versions is not None:
        tables.append(versions.select(col("department").alias(DEPARTMENT.table)))
    names_df = union_all(
        table.unpivot([], None, "dimension", "member_name") for table in tables
    )
    return names_df.dropna().groupBy(names_df.columns).agg(count("*").alias("uses"))


def assign_member_keys(usage_counts: DataFrame, generation: int = 0) -> DataFrame:
    """Add a `member_sk` surrogate key to the output of `count_name_usage`."""
    return assign_surrogate_keys(
        usage_counts, ["dimension", "member_name"], "member_sk", generation
    )


def build_name_members(read_silver: Callable[[Feed], DataFrame]) -> DataFrame:
    """Return the members of all name dimensions with their surrogate keys."""
    return assign_member_keys(count_name_usage(read_silver)).select(
        "dimension", "member_name", "member_sk"
    )


def build_name_dimension(members: DataFrame, dimension: NameDimension) -> DataFrame:
    """Build one dimension table from the output of `build_name_members`."""
    return members.where(col("dimension") == dimension.table).select(
        col("member_sk").alias(dimension.key), col("member_name").alias(dimension.label)
    )


def dim_employee(
    employees: DataFrame, versions: DataFrame | None = None, generation: int = 0
) -> DataFrame:
    """Build the employee dimension by assigning surrogate keys to the SCD2 `versions`.

    Without `versions`, each employee gets one current version, effective from the hire date.
    """
    if versions is not None:
        # The current version has a null `effective_to`, so its key depends only on the employee id,
        # as it does without history.
        natural_key = ["employee_id", "effective_to"]
        return assign_surrogate_keys(versions, natural_key, "employee_sk", generation)
    current_versions = employees.select(
        *EMPLOYEE_ATTRIBUTES,
        col("hire_date").alias("effective_from"),
        lit(None).cast("date").alias("effective_to"),
        lit(True).alias("is_current"),
    )
    return assign_surrogate_keys(
        current_versions, ["employee_id"], "employee_sk", generation
    )
