"""Reports on engagement as a leading indicator of voluntary attrition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    covar_pop,
    isnotnull,
    isnull,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.periods import end_of_quarter, quarter_name, quarter_number
from rosterlake.measures import kpi
from rosterlake.model import facts, snapshot
from rosterlake.model.mart import Mart
from rosterlake.operators.grouping import rollup_within
from rosterlake.operators.joins import lookup_join, full_outer_join_all
from rosterlake.reports import views
from rosterlake.reports.workforce import monthly_totals_to_date
from rosterlake.sources.scratch import materialize


def leading_indicator_series(mart: Mart) -> DataFrame:
    """Join each department's quarterly voluntary attrition to its engagement lagged two quarters.

    The series extends past the reporting date as far as lagged survey data is available.
    """
    attrition = (
        monthly_totals_to_date(mart, "department_name")
        .groupBy(quarter_number("snapshot_date").alias("quarter"), "department_name")
        .agg(
            kpi.avg_monthly_headcount().value().alias("avg_monthly_headcount"),
            kpi.voluntary_attrition().value().alias("voluntary_attrition"),
        )
    )
    lagged_engagement = (
        mart.answers()
        .groupBy(
            (quarter_number("survey_date") + 2).alias("quarter"), "department_name"
        )
        .agg(kpi.avg_engagement().value().alias("engagement_2q_ago"))
        .dropna(subset="engagement_2q_ago")
        .where(col("quarter") <= quarter_number(mart.settings.calendar_end))
    )
    series = full_outer_join_all(
        [attrition, lagged_engagement], ["quarter", "department_name"]
    )
    quarter_label = quarter_name(end_of_quarter(col("quarter")))
    return series.select(quarter_label.alias("quarter_name"), *series.columns[1:])


def lagged_correlation(mart: Mart) -> DataFrame:
    """Correlate engagement with later attrition, per department and pooled (null department).

    Quarters after the reporting date are excluded because they contain only announced exits.
    """
    rates = array(*(f"attrition_pct_{name}" for name in views.LAG_NAMES))
    rates_by_lag = views.engagement_vs_attrition(mart).select(
        "*",
        facts.survey_date(mart.settings).alias("survey_date"),
        posexplode(rates).alias("lag_quarters", "rate"),
    )
    exit_quarter = quarter_number("survey_date") + col("lag_quarters")
    is_valid_pair = isnotnull("rate") & (
        exit_quarter <= quarter_number(mart.settings.as_of)
    )
    pairs = rates_by_lag.withColumns(
        {name: when(is_valid_pair, col(name)) for name in ("avg_engagement", "rate")}
    )
    correlations = rollup_within(pairs, "lag_quarters", "department_name").agg(
        count("rate").alias("pairs"),
        F.round(_pearson("avg_engagement", "rate"), 6).alias("correlation"),
    )
    return correlations.select(
        "department_name", "lag_quarters", "pairs", "correlation"
    )


def _pearson(x: str, y: str) -> Column:
    """Compute `corr`, but return null instead of raising when either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def engagement_before_exit(mart: Mart, lookback_quarters: int = 4) -> DataFrame:
    """Compare leavers' engagement in the quarters before resigning with that of stayers.

    Each answer is benchmarked against stayers in the same department and survey, to control
    for quarter and department effects.
    """
    lead_time = quarter_number("termination_date") - quarter_number("survey_date")
    is_leaver = snapshot.is_voluntary_termination() & lead_time.between(
        0, lookback_quarters
    )
    survey_keys = ["department_name", "survey_date"]
    # Stayers have no termination date, so they form one row per survey key, with a null lead time.
    scores = (
        mart.answers("employee_id", "termination_date", "termination_reason")
        .where(is_leaver | isnull("termination_date"))
        .groupBy(
            *survey_keys,
            lead_time.alias("quarters_before"),
            when(is_leaver, col("employee_id")).alias("leaver_id"),
        )
        .agg(*kpi.avg_engagement().parts("score"))
    )
    score = Ratio.of_parts("score")
    scores = materialize(scores.where(score.denominator > 0), "scores-before-exit")
    benchmarks = scores.where("leaver_id IS NULL").select(
        *survey_keys, score.value().alias("benchmark")
    )
    answer_count = F.sum(score.denominator)
    leaver_scores = scores.dropna(subset="leaver_id")
    return (
        lookup_join(
            leaver_scores, benchmarks, survey_keys, "inner", spread_by="leaver_id"
        )
        .groupBy("department_name", "quarters_before")
        .agg(
            count_distinct("leaver_id").alias("leavers"),
            answer_count.alias("answers"),
            score.summed().value().alias("leaver_score"),
            (F.sum(score.denominator * col("benchmark")) / answer_count).alias(
                "stayer_score"
            ),
        )
    )
