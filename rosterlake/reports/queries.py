"""Entry points that compute each report from a directory of raw tables with default settings.

To use other settings or a published warehouse, call the report function directly with a `Mart`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.measures.catalogue import build_measure_catalogue
from rosterlake.measures.query import query_measures
from rosterlake.model import facts
from rosterlake.model.mart import LiveMart
from rosterlake.model.queries import snapshot_as_of_history
from rosterlake.reports import (
    attrition,
    dashboard,
    engagement,
    executive,
    leading_indicators,
    managers,
    organization,
    recruiting,
    restatements,
    views,
    workforce,
)
from rosterlake.settings import DEFAULTS
from rosterlake.sources.feeds import (
    EMPLOYEES,
    STAGE_EVENTS,
    SURVEY,
    read_feed,
    read_label_aliases,
)
from rosterlake.sources.scratch import scratch_folder
from rosterlake.sources.store import Store


def headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly headcount, hires and exits by department, location and level."""
    return views.headcount_trend(LiveMart.open(spark, data_dir))


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly exits and voluntary attrition per department."""
    return views.attrition_by_department(LiveMart.open(spark, data_dir))


def attrition_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time team size and exits per manager and department."""
    return views.attrition_by_manager(LiveMart.open(spark, data_dir))


def recruitment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and conversion rates per quarter and department."""
    return views.recruitment_funnel(LiveMart.open(spark, data_dir))


def time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time to fill in days per quarter and department."""
    return views.time_to_fill(LiveMart.open(spark, data_dir))


def source_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hire rate per recruiting source and department."""
    return views.source_effectiveness(LiveMart.open(spark, data_dir))


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and eNPS per survey, department and category."""
    return views.engagement_trend(LiveMart.open(spark, data_dir))


def engagement_vs_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement with voluntary attrition in the same quarter and the next two."""
    return views.engagement_vs_attrition(LiveMart.open(spark, data_dir))


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten quarter-to-date executive KPIs."""
    return executive.executive_scorecard(LiveMart.open(spark, data_dir))


def workforce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly workforce KPIs cubed by department, location, level and gender."""
    return workforce.workforce_measures(LiveMart.open(spark, data_dir))


def current_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest headcount and tenure by department and location, with subtotals."""
    return workforce.current_headcount(LiveMart.open(spark, data_dir))


def headcount_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in quarterly closing headcount."""
    return workforce.headcount_growth_yoy(LiveMart.open(spark, data_dir))


def organizational_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and quarter-over-quarter headcount growth."""
    return workforce.organizational_growth_rate(LiveMart.open(spark, data_dir))


def headcount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current headcount by department, by location and by level."""
    return workforce.headcount_distribution(LiveMart.open(spark, data_dir))


def recent_headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly company headcount for the last eight quarters."""
    return workforce.recent_headcount_trend(LiveMart.open(spark, data_dir))


def approx_tenure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenure quartiles and the 90th percentile per month and department."""
    return workforce.tenure_percentiles(LiveMart.open(spark, data_dir))


def attrition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall, voluntary and involuntary attrition per quarter."""
    return attrition.attrition_rates(LiveMart.open(spark, data_dir))


def attrition_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly voluntary attrition with the same quarter of the prior year."""
    return attrition.attrition_vs_prior_year(LiveMart.open(spark, data_dir))


def department_attrition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by yearly voluntary attrition."""
    return attrition.department_attrition_ranking(LiveMart.open(spark, data_dir))


def termination_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terminations per department and reason."""
    return attrition.termination_reasons(LiveMart.open(spark, data_dir))


def attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits per department and tenure band."""
    return attrition.attrition_by_tenure_band(LiveMart.open(spark, data_dir))


def open_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requisitions per department and location."""
    return recruiting.open_requisitions(LiveMart.open(spark, data_dir))


def recruitment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recruiting KPIs cubed by year, department and source."""
    return recruiting.recruitment_measures(LiveMart.open(spark, data_dir))


def requisition_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recruiting KPIs per requisition."""
    return recruiting.requisition_measures(LiveMart.open(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts per department and stage."""
    return recruiting.funnel_stages(LiveMart.open(spark, data_dir))


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days from application to hire per quarter and department."""
    return recruiting.time_to_hire(LiveMart.open(spark, data_dir))


def time_to_fill_vs_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's mean time to fill with the company mean."""
    return recruiting.time_to_fill_vs_org(LiveMart.open(spark, data_dir))


def engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments and quarters with engagement below the alert threshold."""
    return engagement.engagement_alerts(LiveMart.open(spark, data_dir))


def declining_engagement_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments whose engagement fell for two or more consecutive quarters."""
    return engagement.declining_engagement_runs(LiveMart.open(spark, data_dir))


def engagement_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly survey KPIs overall and by department, gender and status."""
    return engagement.engagement_measures(LiveMart.open(spark, data_dir))


def survey_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rate per survey and department."""
    return engagement.survey_response_rate(LiveMart.open(spark, data_dir))


def engagement_category_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter change in category scores."""
    return engagement.engagement_category_change(LiveMart.open(spark, data_dir))


def engagement_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly mean scores by department and category."""
    return engagement.engagement_heatmap(LiveMart.open(spark, data_dir))


def survey_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey KPIs per employee and survey."""
    return engagement.survey_wide(LiveMart.open(spark, data_dir))


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct respondent counts, rolled up over time and departments."""
    return engagement.approx_distinct_respondents(LiveMart.open(spark, data_dir))


def leading_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voluntary attrition with engagement lagged by two quarters."""
    return leading_indicators.leading_indicator_series(LiveMart.open(spark, data_dir))


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between engagement and attrition zero to two quarters later."""
    return leading_indicators.lagged_correlation(LiveMart.open(spark, data_dir))


def engagement_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare terminated employees' last survey scores with those of retained employees."""
    return leading_indicators.engagement_before_exit(LiveMart.open(spark, data_dir))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct reports per manager, by department and overall."""
    return managers.span_of_control(LiveMart.open(spark, data_dir))


def manager_quarter_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly attrition and survey scores per manager."""
    return managers.manager_quarter_measures(LiveMart.open(spark, data_dir))


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exits, engagement and eNPS per team."""
    return managers.manager_scorecard(LiveMart.open(spark, data_dir))


def elevated_attrition_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams per department by resignations above the expected count."""
    return managers.elevated_attrition_managers(LiveMart.open(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's retention rate at fixed tenure milestones."""
    mart = LiveMart.open(spark, data_dir)
    return attrition.retention_curve(mart.silver(EMPLOYEES), mart.settings)


def rejection_reason_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per department, stage and standardized reason."""
    mart = LiveMart.open(spark, data_dir)
    return recruiting.rejection_reason_groups(mart, read_label_aliases(spark, data_dir))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcount and exits as reported at each quarter's close with restated values."""
    mart = LiveMart.open(spark, data_dir)
    return restatements.kpi_as_archived(mart.bronze(EMPLOYEES), mart.settings)


def headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's monthly headcount change into hires, transfers and exits."""
    return workforce.headcount_bridge(snapshot_as_of_history(spark, data_dir), DEFAULTS)


def time_between_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days between consecutive hiring stages per department."""
    events = read_feed(spark, data_dir, STAGE_EVENTS)
    return recruiting.time_between_stages(LiveMart.open(spark, data_dir), events)


def manager_exits_counted_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's exits once per snapshot month, to reconcile with legacy reports."""
    return views.attrition_by_manager(
        LiveMart.open(spark, data_dir), count_exits_per_month=True
    )


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and depth of each employee's reporting chain."""
    return organization.reporting_chain(
        LiveMart.open(spark, data_dir).silver(EMPLOYEES)
    )


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, resignations and engagement over each leader's entire organization."""
    mart = LiveMart.open(spark, data_dir)
    answers = facts.with_survey_date(mart.silver(SURVEY), mart.settings)
    return organization.org_rollup(mart.silver(EMPLOYEES), answers, mart.settings)


def measure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query dashboard measures from all three fact tables; each filter applies to some of them."""
    return query_measures(
        LiveMart.open(spark, data_dir),
        [
            "avg_monthly_headcount",
            "voluntary_attrition",
            "applicants",
            "hires",
            "avg_engagement",
            "enps",
        ],
        by=["quarter_name", "department_name"],
        filters={
            "year": [2024, 2025],
            "gender": "Female",
            "location_name": "Remote",
            "source_name": "Job Board",
        },
    )


def department_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures per quarter and department. Workforce KPIs end at the reporting month."""
    mart = LiveMart.open(spark, data_dir)
    grain = ["quarter_name", "department_name"]
    return query_measures(
        mart, list(build_measure_catalogue(mart.settings)), grain, to_date=True
    )


def workforce_planning_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly cube of headcount, open positions and span of control."""
    return workforce.workforce_planning_measures(LiveMart.open(spark, data_dir))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard extract for every period, department and location."""
    store = Store(spark, scratch_folder(spark, "dashboard"))
    return dashboard.store_extract(store, LiveMart.open(spark, data_dir))
