"""Executive scorecard of workforce, survey and recruiting KPIs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from rosterlake.functions.arithmetic import Ratio
from rosterlake.measures import kpi
from rosterlake.measures.slicing import Filters, apply_shared_filters, has_period_filter
from rosterlake.model import positions, snapshot
from rosterlake.model.mart import Mart
from rosterlake.operators.joins import full_outer_join_all
from rosterlake.reports.workforce import monthly_totals_to_date

ORG_SLICES = ("department_name", "location_name")


def workforce_cards() -> dict[str, Column]:
    """Return the scorecard KPIs aggregated from monthly workforce totals."""
    return {
        "total_headcount": kpi.current_headcount(),
        "new_hires": kpi.new_hires(),
        "employee_exits": kpi.terminations(),
        "overall_attrition_pct": kpi.attrition_rate(kpi.terminations())
        .percent()
        .value(),
        "voluntary_attrition_pct": kpi.voluntary_attrition().percent().value(),
    }


def survey_cards() -> dict[str, Ratio]:
    """Return the scorecard KPIs aggregated from survey answers."""
    return {"avg_engagement": kpi.avg_engagement(), "enps": kpi.enps()}


def recruiting_cards() -> dict[str, Ratio]:
    """Return the scorecard KPIs aggregated from applications."""
    return {
        "avg_time_to_fill_days": kpi.avg_time_to_fill(),
        "hiring_conversion_pct": kpi.hire_rate().percent(),
    }


def executive_scorecard(mart: Mart, filters: Filters | None = None) -> DataFrame:
    """Return the ten executive KPIs, always as exactly one row.

    KPIs cover the reporting quarter to date unless `filters` specifies a period. A location filter
    applies only to the workforce and requisitions. Requisitions are those currently open,
    regardless of the period.
    """
    settings = mart.settings

    def apply_filters(
        df: DataFrame, date_col: str, end_date: date = settings.month_end
    ) -> DataFrame:
        if not has_period_filter(filters):
            df = df.where(col(date_col).between(settings.quarter_start(), end_date))
        return apply_shared_filters(df, col(date_col), filters)

    def aggregate_cards(df: DataFrame, cards: Mapping[str, Ratio]) -> DataFrame:
        return df.agg(*(ratio.value().alias(name) for name, ratio in cards.items()))

    org_filter_cols = [name for name in ORG_SLICES if name in (filters or ())]
    monthly_totals = apply_filters(
        monthly_totals_to_date(mart, *org_filter_cols), "snapshot_date"
    )
    if org_filter_cols:
        monthly_totals = snapshot.sum_totals(monthly_totals.groupBy("snapshot_date"))
    answers, survey_ratios = mart.answers_for(
        survey_cards(), ["survey_date", "department_name"]
    )
    # Answers are dated at quarter end, even while the quarter is still in progress.
    answers = apply_filters(answers, "survey_date", end_date=settings.quarter_end)
    applications = mart.with_time_to_fill(
        apply_filters(mart.applications(), "applied_date")
    )
    requisitions = mart.requisitions().withColumnsRenamed(positions.LABEL_NAMES)
    kpi_dfs = [
        monthly_totals.agg(
            *(value.alias(name) for name, value in workforce_cards().items())
        ),
        aggregate_cards(answers, survey_ratios),
        aggregate_cards(applications, recruiting_cards()),
        apply_shared_filters(requisitions, None, filters).agg(
            count_if(positions.is_open()).alias("open_requisitions")
        ),
    ]
    return full_outer_join_all(kpi_dfs, []).fillna(
        0, ["total_headcount", "new_hires", "employee_exits"]
    )
