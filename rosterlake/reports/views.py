"""The eight reporting views. Rates are percentages, rounded for display."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.periods import quarter_number
from rosterlake.measures import kpi
from rosterlake.measures.privacy import suppress_small_teams
from rosterlake.model import snapshot
from rosterlake.model.dimensions import calendar_columns
from rosterlake.model.mart import Mart
from rosterlake.vocabulary import ENPS_CATEGORY

# Column suffixes in `engagement_vs_attrition` for lags of 0, 1 and 2 quarters.
LAG_NAMES = ("same_quarter", "next_quarter", "two_quarters_later")


def _group_by_department_quarter(df: DataFrame, date_col: str) -> GroupedData:
    return df.groupBy(
        *calendar_columns(date_col, "year", "quarter_name"), "department_name"
    )


def headcount_trend(mart: Mart) -> DataFrame:
    """Return headcount, hires and exits per month, department, location and job level."""
    dimensions = ("department_name", "location_name", "level_name")
    return mart.monthly_workforce(*dimensions).select(
        "snapshot_date",
        *calendar_columns("snapshot_date", "year", "quarter_name", "month_name"),
        *dimensions,
        *snapshot.FLAG_TOTALS.values(),
    )


def attrition_by_department(mart: Mart) -> DataFrame:
    """Return exits and the voluntary attrition rate per quarter and department."""
    monthly_totals = mart.monthly_workforce("department_name")
    return _group_by_department_quarter(monthly_totals, "snapshot_date").agg(
        kpi.terminations().alias("terminations"),
        kpi.voluntary_terminations().alias("voluntary_terminations"),
        kpi.avg_monthly_headcount().rounded(1).alias("avg_monthly_headcount"),
        kpi.voluntary_attrition()
        .percent()
        .rounded(1)
        .alias("quarterly_voluntary_attrition_pct"),
    )


def attrition_by_manager(
    mart: Mart, *, count_exits_per_month: bool = False
) -> DataFrame:
    """Return all-time team size and exits per manager and department, suppressing small-team rates.

    With `count_exits_per_month`, a terminated employee counts once per snapshot month. This
    overstates exits and is only for reconciling with legacy reports that counted that way.
    """
    if count_exits_per_month:
        df = mart.snapshot(
            "employee_id", "manager_id", "termination_date", "termination_reason"
        )
        team_size = count_distinct("employee_id")
    else:
        df, team_size = mart.employments(), count("*")
    resignations = count_if(snapshot.is_voluntary_termination())
    teams = (
        df.dropna(subset="manager_id")
        .groupBy("manager_id", "department_name")
        .agg(
            team_size.alias("team_size_ever"),
            count("termination_date").alias("total_exits"),
            resignations.alias("voluntary_exits"),
            Ratio(resignations, team_size)
            .percent()
            .rounded(1)
            .alias("voluntary_exit_rate_pct"),
        )
    )
    return suppress_small_teams(
        teams, "team_size_ever", ["voluntary_exit_rate_pct"], mart.settings
    )


def recruitment_funnel(mart: Mart) -> DataFrame:
    """Return funnel counts and stage conversion rates per application quarter and department."""
    return _group_by_department_quarter(mart.applications(), "applied_date").agg(
        *kpi.funnel_counts(hires_as="hired"),
        *(
            kpi.conversion(stage).percent().rounded(1).alias(f"pct_{name}")
            for name, stage in kpi.CONVERSIONS.items()
        ),
    )


def time_to_fill(mart: Mart) -> DataFrame:
    """Return mean, minimum and maximum time to fill per application quarter and department."""
    filled = mart.hires().dropna(subset="time_to_fill_days")
    return _group_by_department_quarter(filled, "applied_date").agg(
        count("*").alias("filled_positions"),
        kpi.avg_time_to_fill().value().alias("avg_time_to_fill_days"),
        F.min("time_to_fill_days").alias("min_time_to_fill_days"),
        F.max("time_to_fill_days").alias("max_time_to_fill_days"),
    )


def source_effectiveness(mart: Mart) -> DataFrame:
    """Return applicants, hires and the hire rate per recruiting source and department."""
    grouped = mart.applications().groupBy("source_name", "department_name")
    return grouped.agg(
        kpi.applicants().alias("applicants"),
        kpi.hires().alias("hires"),
        kpi.hire_rate().percent().rounded(2).alias("applicant_to_hire_pct"),
    )


def engagement_trend(mart: Mart) -> DataFrame:
    """Return mean scores per survey, department and category, plus eNPS for the eNPS category."""
    avg_score = kpi.avg_score()
    grouped = mart.answers().groupBy("survey_quarter", "department_name", "category")
    return grouped.agg(
        avg_score.denominator.alias("responses"),
        avg_score.rounded(2).alias("avg_score"),
        when(col("category") == ENPS_CATEGORY, kpi.enps().rounded(1)).alias("enps"),
    ).where("responses > 0")


def engagement_vs_attrition(mart: Mart) -> DataFrame:
    """Compare department engagement with voluntary attrition in the same quarter and the next two.

    If engagement is a leading indicator, low scores correlate with high attrition at later lags.
    """
    grain = ["survey_quarter", "survey_date", "department_name"]
    measures = {
        "avg_engagement": kpi.avg_engagement(),
        "avg_manager_effectiveness": kpi.manager_effectiveness(),
    }
    answers, measures = mart.answers_for(measures, grain)
    engagement = (
        answers.groupBy(grain)
        .agg(*(measure.rounded(2).alias(name) for name, measure in measures.items()))
        .dropna(subset="avg_engagement")
        .withColumn("quarter", quarter_number("survey_date"))
    )
    return engagement.join(
        _future_attrition_rates(mart), ["department_name", "quarter"], "left"
    ).select(
        "survey_quarter",
        "department_name",
        "avg_engagement",
        "avg_manager_effectiveness",
        *(f"attrition_{name}" for name in LAG_NAMES),
        *(f"attrition_pct_{name}" for name in LAG_NAMES),
    )


def _future_attrition_rates(mart: Mart) -> DataFrame:
    """Compute resignation counts and rates at each lag per department and quarter in one scan."""
    quarterly = (
        mart.monthly_workforce("department_name")
        .groupBy(
            "department_name", quarter_number("snapshot_date").alias("exit_quarter")
        )
        .agg(
            kpi.voluntary_terminations().alias("attrition"),
            kpi.voluntary_attrition().percent().rounded(1).alias("attrition_pct"),
        )
        .withColumn("lag", explode(lit(list(range(len(LAG_NAMES))))))
    )
    lag = col("lag")
    return quarterly.groupBy(
        "department_name", (col("exit_quarter") - lag).alias("quarter")
    ).agg(
        *(
            F.max(when(lag == lag_quarters, col(measure))).alias(f"{measure}_{name}")
            for measure in ("attrition", "attrition_pct")
            for lag_quarters, name in enumerate(LAG_NAMES)
        )
    )


@dataclass(frozen=True)
class View:
    """A published report and the control total column used to verify completeness on read-back."""

    build: Callable[[Mart], DataFrame]
    control_column: str


VIEWS = {
    "headcount_trend": View(headcount_trend, "headcount"),
    "attrition_by_department": View(attrition_by_department, "terminations"),
    "attrition_by_manager": View(attrition_by_manager, "team_size_ever"),
    "recruitment_funnel": View(recruitment_funnel, "applicants"),
    "time_to_fill": View(time_to_fill, "filled_positions"),
    "source_effectiveness": View(source_effectiveness, "hires"),
    "engagement_trend": View(engagement_trend, "responses"),
    "engagement_vs_attrition": View(engagement_vs_attrition, "attrition_same_quarter"),
}
