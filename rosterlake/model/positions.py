"""Open requisition counts over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    least,
    sequence,
    when,
)

from rosterlake.functions.periods import end_of_month, month_number
from rosterlake.functions.text import is_in_ignore_case, null_to_empty
from rosterlake.settings import Settings
from rosterlake.vocabulary import OPEN

# Maps requisition columns to the corresponding dimension label columns.
LABEL_NAMES = {
    "department": "department_name",
    "location": "location_name",
    "level": "level_name",
}


def is_open() -> Column:
    """Return a predicate for requisitions with an open status, regardless of their dates."""
    return is_in_ignore_case("status", [OPEN])


def monthly_openings(requisitions: DataFrame, settings: Settings) -> DataFrame:
    """Return partial `open_requisitions` counts that sum to each month-end's total, up to `as_of`.

    A requisition counts from its open date to its close date, or indefinitely if its status is
    open. Its closing month gets a zero-count row, so a group ends at zero once its last position
    is filled. Null labels are replaced with empty strings.
    """
    first_month = greatest(
        month_number("opened_date"), month_number(settings.calendar_start)
    )
    closing_month = when(~is_open(), month_number("closed_date"))
    last_month = least("closing_month", month_number(settings.as_of))
    interval_counts = (
        requisitions.where(is_open() | isnotnull("closed_date"))
        .groupBy(
            *(
                null_to_empty(column).alias(name)
                for column, name in LABEL_NAMES.items()
            ),
            first_month.alias("first_month"),
            closing_month.alias("closing_month"),
        )
        .count()
    )
    is_closing_month = col("month").eqNullSafe(col("closing_month"))
    return (
        interval_counts.where(col("first_month") <= last_month)
        .withColumn("month", explode(sequence("first_month", last_month)))
        .select(
            *LABEL_NAMES.values(),
            end_of_month("month").alias("snapshot_date"),
            when(is_closing_month, 0)
            .otherwise(col("count"))
            .alias("open_requisitions"),
        )
    )
