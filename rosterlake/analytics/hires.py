"""Quality of hire by recruiting source, measured by retention and engagement.

Candidates and employees share no join key, so links are inferred by FIFO matching: candidates who
accept the same type of position are assumed to start in acceptance order. Links that ordering
cannot resolve are flagged as ambiguous, and the output reports match quality for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnull,
    lit,
    sqrt,
    when,
)

from rosterlake.functions.arithmetic import Ratio
from rosterlake.measures import kpi
from rosterlake.measures.privacy import suppress_small_teams
from rosterlake.model import snapshot
from rosterlake.model.mart import Mart
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.matching import match_fifo
from rosterlake.sources.scratch import materialize

MAX_DAYS_TO_START = 90

_POSITION_COLUMNS = ("department_name", "location_name", "level_name")
# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def link_hires(mart: Mart, max_days_to_start: int = MAX_DAYS_TO_START) -> DataFrame:
    """Link each hired candidate to the most likely employee record, if any.

    Each employee is linked at most once. `link` is "position" when department, location and level
    all match, and "department" for fallback matches on department only. Fallback matches are always
    `ambiguous`, as are links that ordering cannot resolve. A hire is `expired` if it is still
    unmatched once `max_days_to_start` days have elapsed.
    """
    positions = mart.requisitions().select(
        "req_id",
        col("location").alias("location_name"),
        col("level").alias("level_name"),
        "closed_date",
    )
    hired_applications = mart.applications().where("hired_flag = 1")
    accepted_date = coalesce(
        date_add("applied_date", "time_to_hire_days"), "closed_date"
    )
    hires = lookup_join(
        hired_applications, positions, "req_id", "left", spread_by="candidate_id"
    ).select(
        col("candidate_id").alias("id"),
        accepted_date.alias("day"),
        "source_name",
        *_POSITION_COLUMNS,
    )
    starts = mart.employments().select(
        col("employee_id").alias("id"),
        col("hire_date").alias("day"),
        *_POSITION_COLUMNS,
    )
    # Materialize because both matching passes scan both inputs repeatedly. Only hires have a source.
    events = materialize(union_all([hires, starts]), "hires-and-starts")
    hires = events.where("source_name IS NOT NULL")
    starts = events.where("source_name IS NULL")

    exact_matches = match_fifo(hires, starts, _POSITION_COLUMNS, max_days_to_start)
    exact_matches = materialize(exact_matches, "position-links")
    fallback_matches = match_fifo(
        hires.join(exact_matches, col("id") == col("earlier_id"), "left_anti"),
        starts.join(exact_matches, col("id") == col("later_id"), "left_anti"),
        _POSITION_COLUMNS[:1],
        max_days_to_start,
    )
    links = exact_matches.withColumn("link", lit("position")).union(
        fallback_matches.withColumns(
            {"ambiguous": lit(True), "link": lit("department")}
        )
    )
    is_overdue = date_add("day", max_days_to_start) <= mart.settings.as_of
    return hires.join(links, col("id") == col("earlier_id"), "left").select(
        col("id").alias("candidate_id"),
        "source_name",
        col("later_id").alias("employee_id"),
        "link",
        col("gap_days").alias("days_to_start"),
        "ambiguous",
        (isnull("link") & coalesce(is_overdue, lit(False))).alias("expired"),
    )


def source_quality_of_hire(
    mart: Mart, max_days_to_start: int = MAX_DAYS_TO_START
) -> DataFrame:
    """Compute retention, resignation and engagement metrics for each source's linked hires.

    Retention rates only include employees whose retention window ends by the reporting date.
    `retention_1y_floor` is the 95% Wilson lower bound over unambiguous links only, so neither
    ambiguous matches nor small samples can inflate it. It is null when there are too few such
    links, and all outcome metrics are suppressed for sources with too few linked hires.
    """
    as_of = lit(mart.settings.as_of)

    def retention_rate(days: int, *, include_ambiguous: bool = True) -> Ratio:
        milestone_date = date_add("hire_date", days)
        is_eligible = (milestone_date <= as_of) & (
            lit(include_ambiguous) | ~col("ambiguous")
        )
        return Ratio(
            count_if(is_eligible & snapshot.employed_on(milestone_date)),
            count_if(is_eligible),
        )

    scores = (
        mart.answers("employee_id")
        .groupBy("employee_id")
        .agg(*kpi.avg_engagement().parts("engagement"), *kpi.enps().parts("enps"))
    )
    employees = mart.employments().join(scores, "employee_id", "left")
    linked_count = count("link")
    resignation_count = count_if(
        snapshot.is_voluntary_termination() & (col("termination_date") <= as_of)
    )
    unambiguous_retention = retention_rate(365, include_ambiguous=False)
    meets_min_size = unambiguous_retention.denominator >= mart.settings.min_team_size
    outcomes = {
        "retention_90d": retention_rate(90).value(),
        "retention_1y": retention_rate(365).value(),
        "retention_1y_floor": when(
            meets_min_size, _wilson_lower_bound(unambiguous_retention)
        ),
        "resigned_share": Ratio(resignation_count, linked_count).value(),
        # Weight employees equally, regardless of how many answers they submitted.
        "avg_engagement": avg(Ratio.of_parts("engagement").value()),
        "enps": avg(Ratio.of_parts("enps").value()),
    }
    # Unlinked hires bypass the join to avoid skew on the null join key.
    links = materialize(link_hires(mart), "linked-hires")
    source_metrics = (
        union_all([links.join(employees, "employee_id"), links.where("link IS NULL")])
        .groupBy("source_name")
        .agg(
            count("*").alias("hires"),
            linked_count.alias("linked_hires"),
            count_if(col("link") == "position").alias("linked_by_position"),
            count_if("ambiguous").alias("ambiguous_links"),
            count_if("expired").alias("expired_links"),
            *(value.alias(name) for name, value in outcomes.items()),
        )
    )
    return suppress_small_teams(
        source_metrics, "linked_hires", list(outcomes), mart.settings
    )


def _wilson_lower_bound(proportion: Ratio) -> Column:
    successes = proportion.numerator
    trials = proportion.denominator
    margin = _Z_95 * sqrt(successes * (1 - proportion.value()) + _Z_95**2 / 4)
    return (successes + _Z_95**2 / 2 - margin) / (trials + _Z_95**2)
