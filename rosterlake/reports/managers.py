"""Reports on managers and their direct teams. Metrics for small teams are suppressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, min_by, row_number

from rosterlake.functions.arithmetic import Ratio, to_exact_numeric
from rosterlake.functions.periods import quarter_end, quarter_name
from rosterlake.measures import kpi
from rosterlake.measures.privacy import suppress_small_teams
from rosterlake.model.mart import Mart
from rosterlake.operators.grouping import rollup_within
from rosterlake.operators.joins import lookup_join
from rosterlake.reports import views
from rosterlake.reports.workforce import current_staff
from rosterlake.sources.scratch import materialize

_TEAM_KEY = ["manager_id", "department_name"]


def span_of_control(mart: Mart) -> DataFrame:
    """Summarise current direct reports per manager, by department (null department = total)."""
    direct_reports = current_staff(mart).dropna(subset="manager_id")
    spans = rollup_within(direct_reports, "manager_id", "department_name").agg(
        count("*").alias("span")
    )
    return spans.groupBy("department_name").agg(
        count("*").alias("managers"),
        F.sum("span").alias("direct_reports"),
        avg("span").alias("avg_span"),
        F.max("span").alias("max_span"),
    )


def manager_quarter_measures(mart: Mart) -> DataFrame:
    """Compute attrition and survey scores per manager for each quarter in which they had a team."""
    # A quarter's team size is its opening headcount plus the hires made during it.
    opening_headcount = min_by(
        expr("headcount + terminations - new_hires"), "snapshot_date"
    )
    team_attrition = (
        mart.monthly_workforce("manager_id")
        .dropna(subset="manager_id")
        .groupBy("manager_id", quarter_end("snapshot_date").alias("quarter_end"))
        .agg(
            (opening_headcount + kpi.new_hires()).alias("team_size"),
            kpi.voluntary_terminations().alias("voluntary_terminations"),
            kpi.voluntary_attrition().value().alias("voluntary_attrition"),
        )
    )
    team_scores = (
        mart.answers("manager_id")
        .groupBy("manager_id", col("survey_date").alias("quarter_end"))
        .agg(
            kpi.avg_engagement().value().alias("avg_engagement"),
            kpi.manager_effectiveness().value().alias("manager_effectiveness"),
        )
    )
    metric_cols = [*team_attrition.columns[3:], *team_scores.columns[2:]]
    report = team_attrition.join(
        team_scores, ["manager_id", "quarter_end"], "left"
    ).select(
        "manager_id",
        quarter_name("quarter_end").alias("quarter_name"),
        "team_size",
        *metric_cols,
    )
    return suppress_small_teams(report, "team_size", metric_cols, mart.settings)


def manager_scorecard(mart: Mart) -> DataFrame:
    """Return each team's all-time exits, eNPS, and engagement relative to its department."""
    engagement = Ratio.of_parts("engagement").summed()
    enps = Ratio.of_parts("enps").summed()
    employee_totals = materialize(
        mart.answers("employee_id")
        .groupBy("employee_id", "department_name")
        .agg(*kpi.avg_engagement().parts("engagement"), *kpi.enps().parts("enps")),
        "scores-per-employee",
    )
    department_scores = employee_totals.groupBy("department_name").agg(
        engagement.value().alias("department_engagement")
    )
    team_scores = (
        employee_totals.drop("department_name")
        .join(mart.employments(), "employee_id")
        .groupBy(_TEAM_KEY)
        .agg(
            engagement.value().alias("team_engagement"), enps.value().alias("team_enps")
        )
    )
    team_exits = views.attrition_by_manager(mart)
    report = (
        lookup_join(
            team_exits,
            department_scores,
            "department_name",
            "left",
            spread_by="manager_id",
        )
        .join(team_scores, _TEAM_KEY, "left")
        .select(
            *_TEAM_KEY,
            "team_size_ever",
            "total_exits",
            "voluntary_exits",
            "voluntary_exit_rate_pct",
            "team_engagement",
            "department_engagement",
            (col("team_engagement") - col("department_engagement")).alias(
                "engagement_gap"
            ),
            "team_enps",
        )
    )
    return suppress_small_teams(
        report, "team_size_ever", report.columns[3:], mart.settings
    )


def elevated_attrition_managers(mart: Mart, top: int = 10) -> DataFrame:
    """Return each department's top managers by voluntary exits in excess of the department rate.

    Ranking by excess exits rather than by rate keeps small-sample noise out of the results.
    """
    team_exits = views.attrition_by_manager(mart)
    department_rates = team_exits.groupBy("department_name").agg(
        *Ratio(col("voluntary_exits"), col("team_size_ever")).summed().parts("rate")
    )
    # For a given team size, more exits always mean a larger excess, so only the top N of each size
    # can qualify. Pruning the rest keeps the final window small, even for a very large department.
    size_window = Window.partitionBy("department_name", "team_size_ever")
    rank_in_size = row_number().over(
        size_window.orderBy(desc("voluntary_exits"), "manager_id")
    )
    candidates = (
        team_exits.where(col("team_size_ever") >= mart.settings.min_team_size)
        .withColumn("place", rank_in_size)
        .where(col("place") <= top)
    )
    rate = Ratio.of_parts("rate")
    # Both values are scaled by the department size, which avoids division and keeps ranking exact.
    expected = to_exact_numeric(col("team_size_ever")) * rate.numerator
    excess = to_exact_numeric(col("voluntary_exits")) * rate.denominator - expected
    rank_window = Window.partitionBy("department_name").orderBy(
        excess.desc(), "manager_id"
    )
    return (
        candidates.join(department_rates, "department_name")
        .where(excess > 0)
        .select(
            "department_name",
            "manager_id",
            "team_size_ever",
            "voluntary_exits",
            (expected.cast("double") / rate.denominator).alias("expected_exits"),
            (excess.cast("double") / rate.denominator).alias("excess_exits"),
            row_number().over(rank_window).alias("manager_rank"),
        )
        .where(col("manager_rank") <= top)
    )
