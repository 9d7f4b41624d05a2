"""Canonical KPI definitions, as aggregate expressions that work with any grouping.

Workforce KPIs aggregate monthly totals with one row per group and month-end, as returned by
`Mart.monthly_workforce`. Recruiting KPIs aggregate applications; survey KPIs aggregate answers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    when,
)

from rosterlake import vocabulary as words
from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.periods import DAYS_PER_YEAR
from rosterlake.model.facts import STAGE_FLAGS
from rosterlake.settings import Settings

# Map the measure names for conversion rates and intermediate counts to their funnel stages.
CONVERSIONS = {
    "applicant_to_phone": words.PHONE_SCREEN,
    "phone_to_onsite": words.ONSITE,
    "onsite_to_offer": words.OFFER,
    "offer_to_hire": words.HIRED,
}
STAGE_REACHED_MEASURES = {
    "reached_phone_screen": words.PHONE_SCREEN,
    "reached_onsite": words.ONSITE,
    "reached_offer": words.OFFER,
}


def employee_months() -> Column:
    """Sum headcount over month-ends. For a single month, this equals that month's headcount."""
    return F.sum("headcount")


def at_close(monthly: Column | str) -> Column:
    """Return a monthly metric's value at each group's latest month-end."""
    return max_by(monthly, "snapshot_date")


def current_headcount() -> Column:
    """Return the headcount at each group's latest month-end."""
    return at_close("headcount")


def average_tenure_years() -> Column:
    """Return the mean tenure in years of the employees counted in `current_headcount`."""
    avg_tenure_days = Ratio(at_close("active_tenure_days"), current_headcount())
    return avg_tenure_days.value() / DAYS_PER_YEAR


def new_hires() -> Column:
    """Count employees who started in the period."""
    return F.sum("new_hires")


def terminations() -> Column:
    """Count employees who left for any reason."""
    return F.sum("terminations")


def voluntary_terminations() -> Column:
    """Count employees who resigned."""
    return F.sum("voluntary_terminations")


def involuntary_terminations() -> Column:
    """Count terminations other than resignations, including those with no recorded reason."""
    return terminations() - voluntary_terminations()


def avg_monthly_headcount() -> Ratio:
    """Return the mean headcount over months in which the group had employees or terminations."""
    return Ratio(employee_months(), count("*"))


def attrition_rate(termination_count: Column) -> Ratio:
    """Return terminations divided by average monthly headcount, not annualised."""
    avg_headcount = avg_monthly_headcount()
    return Ratio(termination_count * avg_headcount.denominator, avg_headcount.numerator)


def voluntary_attrition() -> Ratio:
    """Return the attrition rate due to resignations."""
    return attrition_rate(voluntary_terminations())


def has_manager() -> Column:
    """Check whether a row of per-manager monthly totals has a manager and a positive headcount."""
    return isnotnull("manager_id") & (col("headcount") > 0)


def direct_reports() -> Column:
    """Count employees who have a manager, from one month-end's per-manager totals."""
    return F.sum(when(has_manager(), col("headcount")).otherwise(0))


def team_counts() -> list[Column]:
    """Count `direct_reports` and distinct `managers` from one month-end's per-manager totals."""
    return [
        direct_reports().alias("direct_reports"),
        count_distinct(when(has_manager(), col("manager_id"))).alias("managers"),
    ]


def span_of_control() -> Ratio:
    """Return direct reports per manager, using the columns from `team_counts`."""
    return Ratio(col("direct_reports"), col("managers"))


def open_position_count() -> Column:
    """Sum `open_requisitions` over one month-end's rows of monthly openings."""
    return coalesce(F.sum("open_requisitions"), lit(0)).alias("open_requisitions")


def applicants() -> Column:
    """Count all applications, including those whose stage is unknown."""
    return count("*")


def reached(stage: str) -> Column:
    """Count applications that reached or passed the given stage."""
    return F.sum(STAGE_FLAGS[stage]) if stage in STAGE_FLAGS else applicants()


def hires() -> Column:
    """Count applications that resulted in a hire."""
    return reached(words.HIRED)


def funnel_counts(hires_as: str = "hires") -> list[Column]:
    """Return the five funnel stage counts as aliased columns."""
    return [
        applicants().alias("applicants"),
        *(reached(stage).alias(name) for name, stage in STAGE_REACHED_MEASURES.items()),
        hires().alias(hires_as),
    ]


def conversion(stage: str) -> Ratio:
    """Return the conversion rate from the previous funnel stage to `stage`."""
    previous_stage = words.STAGES[words.STAGES.index(stage) - 1]
    return Ratio(reached(stage), reached(previous_stage))


def hire_rate() -> Ratio:
    """Return the ratio of hires to applicants."""
    return Ratio(hires(), applicants())


def avg_time_to_fill() -> Ratio:
    """Return the mean number of days a requisition was open, counted once per hire."""
    return _mean(col("time_to_fill_days"))


def avg_time_to_hire() -> Ratio:
    """Return the mean number of days from application to hire."""
    return _mean(col("time_to_hire_days"))


def is_engagement_answer() -> Column:
    """Check whether an answer uses the engagement scale (every category except eNPS)."""
    return col("category") != words.ENPS_CATEGORY


def avg_score() -> Ratio:
    """Return the mean score per answer. Only meaningful within a single category."""
    return _mean(col("score"))


def avg_engagement() -> Ratio:
    """Return the mean score per answer across the engagement categories."""
    return _mean(when(is_engagement_answer(), col("score")))


def category_score(category: str) -> Ratio:
    """Return the mean score per answer for the given category."""
    return _mean(_score_for_category(category))


def category_scores(categories: Mapping[str, str]) -> list[Column]:
    """Return a mean score column per category, given a mapping of column name to category."""
    return [
        category_score(category).value().alias(name)
        for name, category in categories.items()
    ]


def manager_effectiveness() -> Ratio:
    """Return the mean score that employees give their manager."""
    return category_score(words.MANAGER_CATEGORY)


def enps() -> Ratio:
    """Return the promoter percentage minus the detractor percentage among scored eNPS answers."""
    score = _score_for_category(words.ENPS_CATEGORY)
    promoters = count_if(score >= words.LOWEST_PROMOTER_SCORE)
    detractors = count_if(score <= words.HIGHEST_DETRACTOR_SCORE)
    return Ratio(promoters - detractors, count(score)).percent()


def respondents() -> Column:
    """Return the exact distinct count of respondents, including those with invalid scores."""
    return count_distinct("employee_id")


def engagement_alert(engagement: Column, settings: Settings) -> Column:
    """Return the alert label for a mean engagement score, or null if the score is null."""
    at_risk = engagement < settings.alert_threshold
    return when(at_risk, words.AT_RISK).when(~at_risk, words.HEALTHY)


def _score_for_category(category: str) -> Column:
    return when(col("category") == category, col("score"))


def _mean(value: Column) -> Ratio:
    return Ratio(F.sum(value), count(value))
