"""Attrition reports: rates, termination reasons, tenure at exit and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    product,
    when,
    year,
)

from rosterlake.functions.periods import DAYS_PER_YEAR
from rosterlake.functions.text import null_to_empty
from rosterlake.measures import kpi
from rosterlake.measures.query import query_measures
from rosterlake.measures.slicing import Between, Filters, apply_shared_filters
from rosterlake.model import snapshot
from rosterlake.model.dimensions import calendar_columns
from rosterlake.model.mart import Mart
from rosterlake.operators.grouping import rollup_within, with_share
from rosterlake.settings import Settings

# Bands for 0, 1, 2, and 3 or more completed years of tenure at exit.
TENURE_BANDS = ("<1yr", "1-2yr", "2-3yr", "3yr+")
RETENTION_MILESTONES = (90, 180, 365, 730, 1095)


def leavers(mart: Mart, filters: Filters | None = None) -> DataFrame:
    """Return employments terminated by the calendar end. Period filters use the exit month."""
    terminated = mart.employments().where(
        col("termination_date") <= mart.settings.calendar_end
    )
    return apply_shared_filters(terminated, last_day("termination_date"), filters)


def tenure_band(day: Column | str) -> tuple[Column, Column]:
    """Return an employee's tenure band as of `day`, and the band's 1-based sort order."""
    years = floor(datediff(day, "hire_date") / DAYS_PER_YEAR)
    band_order = greatest(least(years + 1, lit(len(TENURE_BANDS))), lit(1)).cast("int")
    return element_at(lit(list(TENURE_BANDS)), band_order), band_order


def tenure_at_exit() -> list[Column]:
    """Return the `tenure_band` and `band_order` columns as of the termination date."""
    band, band_order = tenure_band("termination_date")
    return [band.alias("tenure_band"), band_order.alias("band_order")]


def attrition_rates(mart: Mart) -> DataFrame:
    """Compute quarterly overall, voluntary and involuntary attrition (null department = total)."""
    monthly_totals = mart.monthly_workforce("department_name")
    rollup = rollup_within(monthly_totals, "snapshot_date", "department_name")
    exit_counts = {
        "overall": kpi.terminations(),
        "voluntary": kpi.voluntary_terminations(),
        "involuntary": kpi.involuntary_terminations(),
    }
    return (
        snapshot.sum_totals(rollup)
        .groupBy(*calendar_columns("snapshot_date", "quarter_name"), "department_name")
        .agg(
            kpi.avg_monthly_headcount().value().alias("avg_monthly_headcount"),
            exit_counts["overall"].alias("terminations"),
            exit_counts["voluntary"].alias("voluntary_terminations"),
            exit_counts["involuntary"].alias("involuntary_terminations"),
            *(
                kpi.attrition_rate(count)
                .percent()
                .value()
                .alias(f"{exit_type}_attrition_pct")
                for exit_type, count in exit_counts.items()
            ),
        )
    )


def attrition_vs_prior_year(mart: Mart) -> DataFrame:
    """Compare each department's quarterly voluntary attrition year over year."""
    return query_measures(
        mart,
        [
            "voluntary_terminations",
            "voluntary_attrition",
            "attrition_prior_year",
            "attrition_change_pp",
        ],
        by=["quarter_name", "department_name"],
        filters={
            "date": Between(mart.settings.calendar_start, mart.settings.month_end)
        },
    ).withColumnRenamed("attrition_change_pp", "change_pp")


def department_attrition_ranking(mart: Mart) -> DataFrame:
    """Rank departments within each year by voluntary attrition, highest first."""
    yearly_attrition = (
        mart.monthly_workforce("department_name")
        .groupBy(year("snapshot_date").alias("year"), "department_name")
        .agg(
            kpi.voluntary_terminations().alias("voluntary_terminations"),
            kpi.avg_monthly_headcount().value().alias("avg_monthly_headcount"),
            kpi.voluntary_attrition().value().alias("voluntary_attrition"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("year").orderBy(desc("voluntary_attrition"))
    )
    return yearly_attrition.withColumn(
        "attrition_rank", when(isnotnull("voluntary_attrition"), rank)
    )


def termination_reasons(mart: Mart, filters: Filters | None = None) -> DataFrame:
    """Count exits by department and stated reason, with each reason's share of department exits."""
    by_reason = leavers(mart, filters).groupBy(
        "department_name",
        null_to_empty("termination_reason").alias("termination_reason"),
        snapshot.is_voluntary_termination().alias("is_voluntary"),
    )
    exit_counts = by_reason.agg(F.count("*").alias("exits"))
    return with_share(exit_counts, "exits", ["department_name"], "department_share")


def attrition_by_tenure_band(mart: Mart, filters: Filters | None = None) -> DataFrame:
    """Count exits by department and tenure band."""
    by_band = leavers(mart, filters).groupBy("department_name", *tenure_at_exit())
    return by_band.agg(
        F.count("*").alias("exits"),
        count_if(snapshot.is_voluntary_termination()).alias("voluntary_exits"),
    )


def retention_curve(
    employees: DataFrame,
    settings: Settings,
    milestones: Sequence[int] = RETENTION_MILESTONES,
) -> DataFrame:
    """Estimate each department's Kaplan-Meier retention beyond each milestone, given in days.

    Takes Silver employees. Active employees are right-censored at the reporting date, so recent
    hires do not bias the later milestones. The window runs over one row per distinct tenure,
    so its partition size is bounded by the calendar length.
    """
    as_of = lit(settings.as_of)
    hires = employees.dropna(subset="department").where(
        col("hire_date").between(settings.calendar_start, as_of)
    )
    observed_days = datediff(least("termination_date", as_of), "hire_date")
    tenure_counts = hires.groupBy("department", observed_days.alias("service")).agg(
        F.count("*").alias("people"),
        count_if(col("termination_date") <= as_of).alias("left"),
    )
    tenure_days = col("service")
    hire_count = col("people")
    exit_count = col("left")
    at_risk = F.sum(hire_count).over(
        Window.partitionBy("department").orderBy(tenure_days.desc())
    )
    milestone = col("service_days")
    within_milestone = tenure_days <= milestone
    return (
        tenure_counts.withColumn("survival", 1 - exit_count / at_risk)
        .withColumn("service_days", explode(lit(list(milestones))))
        .groupBy("department", milestone)
        .agg(
            F.sum(hire_count).alias("hires"),
            F.sum(when(within_milestone, exit_count).otherwise(0)).alias("exits"),
            F.sum(when(tenure_days >= milestone, hire_count).otherwise(0)).alias(
                "at_risk"
            ),
            product(when(within_milestone, col("survival")).otherwise(1)).alias(
                "retention"
            ),
        )
    )
