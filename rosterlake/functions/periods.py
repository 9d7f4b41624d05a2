"""Calendar arithmetic.

Months and quarters are numbered consecutively from January 1970, so "two quarters earlier"
is a subtraction and is unaffected by gaps in the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    dayofmonth,
    expr,
    last_day,
    lit,
    month,
    quarter,
    year,
)

DAYS_PER_YEAR = 365.25

_EPOCH = date(1970, 1, 1)


def month_number(day: str | date) -> Column:
    """Return the number of months since the epoch for a date literal or date column."""
    return expr(
        f"(year({_date_to_sql(day)}) - {_EPOCH.year}) * 12 + month({_date_to_sql(day)}) - 1"
    )


def quarter_number(day: str | date) -> Column:
    """Return the number of quarters since the epoch for a date literal or date column."""
    return expr(
        f"(year({_date_to_sql(day)}) - {_EPOCH.year}) * 4 + quarter({_date_to_sql(day)}) - 1"
    )


def _date_to_sql(day: str | date) -> str:
    return f"DATE '{day}'" if isinstance(day, date) else f"`{day}`"


def end_of_month(month_index: Column | str) -> Column:
    """Return the last day of a month, given its `month_number`."""
    return last_day(add_months(lit(_EPOCH), month_index))


def end_of_quarter(quarter_index: Column) -> Column:
    """Return the last day of a quarter, given its `quarter_number`."""
    return end_of_month(quarter_index * 3 + 2)


def quarter_end(day: str) -> Column:
    """Return the last day of the quarter containing the date."""
    return end_of_quarter(quarter_number(day))


def quarter_name(day: Column | str) -> Column:
    """Return the quarter label for a date, such as 2024-Q3."""
    return concat(year(day).cast("string"), lit("-Q"), quarter(day).cast("string"))


def month_name(day: Column | str) -> Column:
    """Return the full English month name for a date."""
    return date_format(day, "MMMM")


def date_key(day: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def in_period(
    offset: int, value: Column | str, period: Column | str, by: Sequence[str]
) -> Column:
    """Return the value of a series `offset` periods later, or null if that period is missing.

    The input has one row per series (`by`) and numbered `period`, so window partition size is
    bounded by the calendar. Unlike `lag`, this never substitutes an adjacent row for a gap.
    """
    return F.max(value).over(
        Window.partitionBy(*by).orderBy(period).rangeBetween(offset, offset)
    )
