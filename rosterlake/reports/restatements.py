"""KPI restatements: originally reported values compared with values from the latest data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
)

from rosterlake.functions.periods import end_of_quarter, quarter_number
from rosterlake.model import facts, silver, snapshot
from rosterlake.model.silver import RECORD_KEY
from rosterlake.operators.dedup import keep_first
from rosterlake.settings import Settings
from rosterlake.sources.feeds import EMPLOYEES, LOAD_DATE


def kpi_as_archived(
    raw_employees: DataFrame, settings: Settings, grace_days: int = 1
) -> DataFrame:
    """Return as-reported and restated headcount and exits per closed quarter and department.

    A quarter's report includes rows loaded up to `grace_days` after quarter end. Each raw row is
    assigned the range of quarters in which it was the employee's latest version, so the table is
    scanned once instead of rebuilding the snapshot for every quarter.
    """
    first_quarter = quarter_number(settings.calendar_start)
    last_quarter = quarter_number(settings.month_end + timedelta(days=1)) - 1

    first_report_quarter = greatest(quarter_number("loaded_for"), first_quarter)
    records = (
        silver.with_record_key(raw_employees, EMPLOYEES)
        .withColumn("loaded_for", date_sub(col(LOAD_DATE).cast("date"), grace_days))
        .withColumn("seen_from", least(first_report_quarter, last_quarter + 1))
    )
    deduped = keep_first(
        records, [RECORD_KEY, "seen_from"], silver.latest_first_order(EMPLOYEES)
    )
    # After deduplication, this window processes at most one row per employee and quarter.
    replaced_in = lead("seen_from").over(
        Window.partitionBy(RECORD_KEY).orderBy("seen_from")
    )
    versions = (
        silver.conform(deduped, EMPLOYEES)
        .withColumn("replaced_in", replaced_in)
        .where(silver.is_usable(EMPLOYEES))
    )

    employed_quarters = expr("sequence(int(first_month / 3), int(last_month / 3))")
    quarter = col("quarter")
    is_latest = isnull("replaced_in")
    is_reported = (quarter >= col("seen_from")) & (
        is_latest | (quarter < col("replaced_in"))
    )
    is_employed = snapshot.employed_on(col("quarter_end"))
    terminated_in_quarter = quarter_number("termination_date") == quarter
    return (
        facts.employments(versions, settings)
        .withColumn("quarter", explode(employed_quarters))
        .where((quarter <= last_quarter) & (is_latest | is_reported))
        .withColumn("quarter_end", end_of_quarter(quarter))
        .groupBy("quarter_end", "department_name")
        .agg(
            count_if(is_reported & is_employed).alias("reported_headcount"),
            count_if(is_latest & is_employed).alias("final_headcount"),
            count_if(is_reported & terminated_in_quarter).alias(
                "reported_terminations"
            ),
            count_if(is_latest & terminated_in_quarter).alias("final_terminations"),
        )
    )
