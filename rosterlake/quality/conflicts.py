"""Detect records that are individually valid but conflict with another feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, trunc

from rosterlake import vocabulary as words
from rosterlake.functions.text import is_in_ignore_case
from rosterlake.model import facts, history
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.quality.rules import explode_rule_violations
from rosterlake.settings import Settings
from rosterlake.sources.feeds import CANDIDATES, EMPLOYEES, REQUISITIONS, SURVEY, Feed


def cross_source_conflicts(
    read_silver: Callable[[Feed], DataFrame], assignments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per `conflict` and Silver record, with the related record's key, if any.

    `assignments` must already be cleaned. Date ranges are inclusive, and a range with a null end
    date is open-ended.
    """
    employees, requisitions, candidates = map(
        read_silver, (EMPLOYEES, REQUISITIONS, CANDIDATES)
    )
    return union_all(
        [
            _assignment_conflicts(employees, assignments),
            _survey_employment_conflicts(read_silver(SURVEY), employees, settings),
            _candidate_requisition_conflicts(candidates, requisitions),
            _requisition_hire_conflicts(requisitions, candidates),
        ]
    )


def _select_conflicts(
    df: DataFrame,
    feed: Feed,
    rules: Mapping[str, Column],
    related_key: str | None = None,
) -> DataFrame:
    return explode_rule_violations(df, rules).select(
        col("rule_name").alias("conflict"),
        lit(feed.name).alias("table_name"),
        col(feed.key).alias("record_key"),
        (col(related_key) if related_key else lit(None).cast("string")).alias(
            "related_key"
        ),
    )


def _assignment_conflicts(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    assignment_struct = struct("department", "manager_id")
    current_df = history.build_scd2_versions(assignments).where("is_current")
    current_assignments = current_df.select(
        "employee_id", assignment_struct.alias("assigned")
    )
    joined_df = employees.join(current_assignments, "employee_id", "left")
    rules = {
        "assignment_differs": col("assigned") != assignment_struct,
        "no_assignment": isnull("assigned"),
    }
    return _select_conflicts(joined_df, EMPLOYEES, rules)


def _survey_employment_conflicts(
    survey: DataFrame, employees: DataFrame, settings: Settings
) -> DataFrame:
    periods = employees.select("employee_id", "hire_date", "termination_date")
    before_hire = col("survey_date") < col("hire_date")
    after_termination = trunc("survey_date", "quarter") > col("termination_date")
    rules = {"answer_outside_employment": before_hire | after_termination}
    return _select_conflicts(
        facts.answers(survey, periods, settings), SURVEY, rules, "employee_id"
    )


def _candidate_requisition_conflicts(
    candidates: DataFrame, requisitions: DataFrame
) -> DataFrame:
    periods = requisitions.select("req_id", "opened_date", "closed_date")
    linked_candidates = candidates.dropna(subset="req_id")
    joined_df = lookup_join(
        linked_candidates, periods, "req_id", "left", spread_by="candidate_id"
    )
    applied, opened, closed = map(col, ("applied_date", "opened_date", "closed_date"))
    rules = {
        "unknown_requisition": opened.isNull(),
        "application_outside_opening": (applied < opened) | (applied > closed),
    }
    return _select_conflicts(joined_df, CANDIDATES, rules, "req_id")


def _requisition_hire_conflicts(
    requisitions: DataFrame, candidates: DataFrame
) -> DataFrame:
    hired_reqs = (
        candidates.where(col("furthest_stage") == words.HIRED)
        .select("req_id")
        .distinct()
    )
    rules = {"filled_without_hire": is_in_ignore_case("status", [words.FILLED])}
    return _select_conflicts(
        requisitions.join(hired_reqs, "req_id", "left_anti"), REQUISITIONS, rules
    )
