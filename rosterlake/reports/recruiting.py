"""Recruiting reports: open requisitions, funnel conversion, time to hire and time to fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    get,
    lit,
    posexplode,
    when,
    year,
)

from rosterlake import vocabulary as words
from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.text import null_to_empty
from rosterlake.measures import kpi
from rosterlake.measures.slicing import Filters, apply_shared_filters
from rosterlake.model import facts, labels
from rosterlake.model.dimensions import calendar_columns
from rosterlake.model.mart import Mart
from rosterlake.model.positions import is_open
from rosterlake.model.stages import stage_timelines
from rosterlake.operators.grouping import with_share


def open_requisitions(mart: Mart) -> DataFrame:
    """Count open requisitions per department and location, keeping null labels as empty strings."""
    grouped = (
        mart.requisitions()
        .where(is_open())
        .groupBy(
            *(null_to_empty(name).alias(name) for name in ("department", "location"))
        )
    )
    return grouped.agg(
        count("*").alias("open_requisitions"),
        F.min("opened_date").alias("oldest_opened_date"),
    )


def recruitment_measures(mart: Mart) -> DataFrame:
    """Return all recruiting KPIs cubed by application year, department and source."""
    df = mart.with_time_to_fill(mart.applications()).withColumn(
        "year", year("applied_date")
    )
    return df.cube("year", "department_name", "source_name").agg(
        *kpi.funnel_counts(),
        *(
            kpi.conversion(stage).value().alias(name)
            for name, stage in kpi.CONVERSIONS.items()
        ),
        kpi.conversion(words.HIRED).value().alias("offer_acceptance"),
        kpi.hire_rate().value().alias("hire_rate"),
        kpi.avg_time_to_fill().value().alias("avg_time_to_fill_days"),
    )


def requisition_measures(mart: Mart) -> DataFrame:
    """Return funnel KPIs per requisition.

    Includes requisitions with no applicants and those that appear only in applications.
    """
    grouped = mart.applications().dropna(subset="req_id").groupBy("req_id")
    funnels = grouped.agg(
        *kpi.funnel_counts(), kpi.hire_rate().value().alias("hire_rate")
    )
    count_cols = ["applicants", "reached_onsite", "reached_offer", "hires"]
    requisitions = (
        mart.requisitions().join(funnels, "req_id", "full").fillna(0, count_cols)
    )
    return requisitions.select(
        "req_id",
        "status",
        "opened_date",
        *count_cols,
        "hire_rate",
        when(col("hires") > 0, facts.days_open()).alias("time_to_fill_days"),
    )


def _stage_columns(index: Column) -> list[Column]:
    stage = get(lit(list(words.STAGES)), index)
    return [(index + 1).alias("stage_order"), stage.alias("stage")]


def funnel_stages(mart: Mart, filters: Filters | None = None) -> DataFrame:
    """Return candidate and drop-off counts, with one row per department and funnel stage."""
    counts = array(*map(kpi.reached, words.STAGES))
    applications = apply_shared_filters(
        mart.applications(), col("applied_date"), filters
    )
    funnels = applications.groupBy("department_name").agg(counts.alias("counts"))
    index = col("index")
    candidates = col("candidates")
    return funnels.select(
        "*", posexplode("counts").alias("index", "candidates")
    ).select(
        "department_name",
        *_stage_columns(index),
        candidates,
        (candidates - get("counts", index + 1)).alias("stopped_here"),
        (candidates / get("counts", 0)).alias("share_of_applicants"),
    )


def time_to_hire(mart: Mart) -> DataFrame:
    """Return mean days from application to hire per application quarter and department."""
    avg_days = kpi.avg_time_to_hire()
    return (
        mart.applications()
        .where("hired_flag = 1")
        .groupBy(*calendar_columns("applied_date", "quarter_name"), "department_name")
        .agg(
            kpi.hires().alias("hires"),
            avg_days.denominator.alias("timed_hires"),
            avg_days.value().alias("avg_time_to_hire_days"),
        )
    )


def time_between_stages(mart: Mart, raw_events: DataFrame) -> DataFrame:
    """Return mean and maximum days between consecutive hiring stages per department.

    Helps locate bottlenecks in the hiring process. Out-of-order transitions are excluded.
    """
    transitions = (
        mart.applications()
        .join(stage_timelines(raw_events), "candidate_id")
        .select(
            "department_name", "dates", posexplode("dates").alias("index", "reached")
        )
        .withColumn("days", datediff("reached", get("dates", col("index") - 1)))
        .where("days >= 0")
    )
    return transitions.groupBy("department_name", *_stage_columns(col("index"))).agg(
        count("*").alias("candidates"),
        avg("days").alias("avg_days_waited"),
        F.max("days").alias("max_days_waited"),
    )


def time_to_fill_vs_org(mart: Mart) -> DataFrame:
    """Compare each department's mean time to fill with the hire-weighted company mean."""
    filled = mart.hires().dropna(subset="time_to_fill_days")
    departments = filled.groupBy("department_name").agg(
        *kpi.avg_time_to_fill().parts("days")
    )
    avg_days = Ratio.of_parts("days")
    return departments.select(
        "department_name",
        avg_days.denominator.alias("filled_positions"),
        avg_days.value().alias("avg_time_to_fill_days"),
        departments.select(avg_days.summed().value()).scalar().alias("org_avg_days"),
    ).withColumn("difference_days", col("avg_time_to_fill_days") - col("org_avg_days"))


def rejection_reason_groups(mart: Mart, aliases: DataFrame) -> DataFrame:
    """Count rejections per department, stage and standardized reason, with each reason's share."""
    group_cols = ["department_name", "furthest_stage"]
    rejected = mart.applications().where(col("final_status") == words.REJECTED)
    raw_counts = rejected.groupBy(*group_cols, "rejection_reason").count()
    reason_counts = (
        labels.standardize(
            raw_counts, "rejection_reason", aliases, spread_by="department_name"
        )
        .groupBy(*group_cols, null_to_empty("rejection_reason").alias("reason_group"))
        .agg(F.sum("count").alias("rejections"))
    )
    return with_share(reason_counts, "rejections", group_cols, "stage_share")
