"""Detect violations of business rules that are not enforced at load time."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    sort_array,
    when,
)

from rosterlake import vocabulary as words
from rosterlake.functions.arithmetic import any_of
from rosterlake.model.stages import stage_timelines
from rosterlake.operators.joins import union_all
from rosterlake.settings import Settings
from rosterlake.sources.feeds import CANDIDATES, EMPLOYEES, FEEDS, SURVEY, Feed

# Executives have no manager, and the data does not distinguish them from other employees.
_WARNING_ONLY_RULES = ("missing_manager",)


def explode_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per matching violation condition, tagged with its `rule_name`."""
    rule_names = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    invalid_df = df.where(any_of(rules.values()))
    return invalid_df.withColumn("rule_name", explode(rule_names)).dropna(
        subset="rule_name"
    )


def _record_rules(feed: Feed, settings: Settings) -> dict[str, Column]:
    rules = {"missing_department": isnull("department")}
    if feed is EMPLOYEES:
        rules["future_hire_date"] = col("hire_date") > settings.as_of
        rules["missing_manager"] = isnull("manager_id")
    if feed is CANDIDATES:
        rules["hire_without_source"] = (col("furthest_stage") == words.HIRED) & isnull(
            "source"
        )
        rules["missing_req_id"] = isnull("req_id")
    return rules


def business_rule_violations(
    read_silver: Callable[[Feed], DataFrame],
    engagement_trend: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return Silver records that violate a rule, plus any reported eNPS outside [-100, 100]."""

    def apply_rules(
        df: DataFrame, rules: Mapping[str, Column], feed: Feed, key: Column
    ) -> DataFrame:
        return explode_rule_violations(df, rules).select(
            "rule_name", lit(feed.name).alias("table_name"), key.alias("record_key")
        )

    record_violations = [
        apply_rules(
            read_silver(feed), _record_rules(feed, settings), feed, col(feed.key)
        )
        for feed in FEEDS
    ]
    enps_violations = apply_rules(
        engagement_trend.where(col("category") == words.ENPS_CATEGORY),
        {"enps_out_of_range": F.abs("enps") > 100},
        SURVEY,
        concat_ws("/", "survey_quarter", "department_name"),
    )
    severity = when(col("rule_name").isin(*_WARNING_ONLY_RULES), words.WARN).otherwise(
        words.FAIL
    )
    return union_all([*record_violations, enps_violations]).withColumn(
        "severity", severity
    )


def skipped_stage_flags(candidates: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return Silver candidates with out-of-order stages or a gap before their furthest stage."""
    furthest_index = array_position(lit(list(words.STAGES)), col("furthest_stage")) - 1
    skipped_stages = [
        when((index < furthest_index) & isnull(get("dates", index)), stage)
        for index, stage in enumerate(words.STAGES)
    ]
    stage_dates = array_compact("dates")
    return (
        candidates.where(col("furthest_stage") != words.UNKNOWN)
        .join(stage_timelines(raw_events), "candidate_id", "left")
        .select(
            "candidate_id",
            "furthest_stage",
            concat_ws(",", *skipped_stages).alias("skipped_stages"),
            (~stage_dates.eqNullSafe(sort_array(stage_dates))).alias("out_of_order"),
        )
        .where("skipped_stages <> '' OR out_of_order")
    )
