"""Monthly employee snapshots (one row per employee and month-end) and their aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    make_date,
    sequence,
    when,
    year,
)

from rosterlake.functions.arithmetic import flag
from rosterlake.functions.periods import end_of_month, month_number
from rosterlake.settings import Settings
from rosterlake.vocabulary import VOLUNTARY_PREFIX

# Maps each snapshot flag column to the monthly total it is summed into.
FLAG_TOTALS = {
    "headcount_flag": "headcount",
    "new_hire_flag": "new_hires",
    "termination_flag": "terminations",
    "voluntary_termination_flag": "voluntary_terminations",
}
_MOVEMENTS = ("new_hires", "terminations", "voluntary_terminations")
MONTHLY_TOTALS = ("headcount", *_MOVEMENTS, "active_tenure_days")


def is_voluntary_termination() -> Column:
    """Return whether an employee's past or scheduled termination is voluntary."""
    return expr(f"startswith(termination_reason, '{VOLUNTARY_PREFIX}') IS TRUE")


def employed_on(day: Column) -> Column:
    """Return whether an employee is active at the end of the given day."""
    termination_date = col("termination_date")
    return (col("hire_date") <= day) & (
        termination_date.isNull() | (termination_date > day)
    )


def month_span(settings: Settings) -> tuple[Column, Column]:
    """Return an employee's first and last snapshot month numbers (first > last if none)."""
    first_month = greatest(
        month_number("hire_date"), month_number(settings.calendar_start)
    )
    end_month = coalesce(month_number("termination_date"), month_number(settings.as_of))
    return first_month, least(end_month, month_number(settings.calendar_end))


def with_month_span(employees: DataFrame, settings: Settings) -> DataFrame:
    """Add the month number columns required by `expand_months` and `monthly_totals`."""
    first_month, last_month = month_span(settings)
    return employees.withColumns(
        {
            "first_month": first_month,
            "last_month": last_month,
            "hire_month": month_number("hire_date"),
            "exit_month": month_number("termination_date"),
        }
    )


def expand_months(employments: DataFrame) -> DataFrame:
    """Explode each employment into month-end rows with flags and tenure, without a shuffle."""
    month = col("month")
    is_exit_month = month.eqNullSafe(col("exit_month"))
    return (
        employments.withColumn("month", explode(sequence("first_month", "last_month")))
        .withColumn("snapshot_date", end_of_month(month))
        .withColumns(
            {
                "headcount_flag": flag(~is_exit_month),
                "new_hire_flag": flag(month == col("hire_month")),
                "termination_flag": flag(is_exit_month),
                "voluntary_termination_flag": flag(
                    is_exit_month & is_voluntary_termination()
                ),
                "tenure_days": datediff(
                    least("termination_date", "snapshot_date"), "hire_date"
                ),
            }
        )
    )


def sum_flags(snapshot: GroupedData) -> DataFrame:
    """Aggregate grouped snapshot rows into monthly totals."""
    return snapshot.agg(
        *(
            F.sum(flag_col).alias(total_col)
            for flag_col, total_col in FLAG_TOTALS.items()
        ),
        F.sum(col("tenure_days") * col("headcount_flag")).alias("active_tenure_days"),
    )


def sum_totals(totals: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Roll up grouped monthly totals to a coarser grain, with any extra aggregates listed first."""
    return totals.agg(
        *extra_aggs, *(F.sum(name).alias(name) for name in MONTHLY_TOTALS)
    )


def monthly_totals(employments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute monthly totals without exploding to one row per employee and month.

    Equivalent to applying `sum_flags` to the grouped output of `expand_months`. Each employment
    contributes a headcount delta of +1 in its first month and -1 when it ends. Deltas are summed
    per group and month, so the running total that yields the headcount covers at most one row per
    calendar month. `by` must contain at least one column.
    """
    month_window = Window.partitionBy(*by).orderBy("month")
    running_totals = _headcount_changes(employments, by).withColumns(
        {
            "headcount": F.sum("staff").over(month_window),
            "hire_days": F.sum("hire_days").over(month_window),
            "holds_until": coalesce(lead("month").over(month_window) - 1, "month"),
        }
    )
    months = running_totals.withColumn(
        "later", expr("explode(sequence(month, holds_until))")
    )
    totals = months.withColumn("snapshot_date", end_of_month("later")).selectExpr(
        *by,
        "snapshot_date",
        "headcount",
        *(f"if(later = month, {name}, 0) AS {name}" for name in _MOVEMENTS),
        "headcount * unix_date(snapshot_date) - hire_days AS active_tenure_days",
    )
    return totals.where("headcount + terminations > 0")


def _headcount_changes(employments: DataFrame, by: Sequence[str]) -> DataFrame:
    # Terminated employees leave the headcount in their last month; all others in the month after.
    events = employments.withColumn("resigned", is_voluntary_termination()).selectExpr(
        "*",
        """stack(2,
            1, first_month, hire_month = first_month, false,
            -1, least(exit_month, last_month + 1), false, exit_month = last_month
        ) AS (step, month, is_hire, is_exit)""",
    )
    return events.groupBy(*by, "month").agg(
        expr("sum(step) AS staff"),
        expr("sum(step * unix_date(hire_date)) AS hire_days"),
        expr("count_if(is_hire) AS new_hires"),
        expr("count_if(is_exit) AS terminations"),
        expr("count_if(is_exit AND resigned) AS voluntary_terminations"),
    )


def daily_headcount(
    employees: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Add end-of-day headcount, new hires and terminations to each calendar day."""
    events = employees.unpivot([], ["hire_date", "termination_date"], "event", "day")
    daily_counts = events.groupBy("day").agg(
        count_if(col("event") == "hire_date").alias("came"),
        count_if(col("event") == "termination_date").alias("went"),
    )
    # The running total is partitioned by year, so earlier events are carried forward to January 1.
    effective_date = greatest("day", make_date("year", lit(1), lit(1)))
    in_year = year("day") == col("year")
    deltas = (
        daily_counts.withColumn("year", explode(lit(list(settings.years))))
        .where(year("day") <= col("year"))
        .groupBy(effective_date.alias("full_date"))
        .agg(
            F.sum(col("came") - col("went")).alias("change"),
            F.sum(when(in_year, col("came"))).alias("new_hires"),
            F.sum(when(in_year, col("went"))).alias("terminations"),
        )
    )
    # Safe to broadcast: there is at most one delta row per calendar day.
    days = calendar.join(broadcast(deltas), "full_date", "left").fillna(
        0, deltas.columns[1:]
    )
    headcount = F.sum("change").over(Window.partitionBy("year").orderBy("full_date"))
    return days.select(
        *calendar.columns, headcount.alias("headcount"), "new_hires", "terminations"
    )
