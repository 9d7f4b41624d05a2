"""Validate declared length, not-null and key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from rosterlake.functions.arithmetic import all_of, any_of
from rosterlake.model import facts
from rosterlake.model.silver import ROW_ID, with_row_id
from rosterlake.operators.dedup import repeated_keys
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.sieve import should_use_bloom_filter
from rosterlake.quality.rules import explode_rule_violations
from rosterlake.settings import Settings
from rosterlake.sources.feeds import CANDIDATES, EMPLOYEES, SURVEY, Feed
from rosterlake.sources.scratch import has_scratch_space, materialize

RULES = ("too_long", "null_required", "repeated_key", "date_not_in_calendar")
_DATED_FACTS = {CANDIDATES: facts.RECRUITMENT, SURVEY: facts.SURVEY}


def find_violations(
    read_silver: Callable[[Feed], DataFrame], feed: Feed, settings: Settings
) -> DataFrame:
    """Return the rows of a Silver table that violate a constraint, once per `rule_name`."""
    df = read_silver(feed)
    row_rules = {
        "too_long": any_of(length(name) > width for name, width in feed.widths.items()),
        "null_required": any_of(
            map(isnull, (feed.key, feed.essential, *feed.required))
        ),
    }
    if feed in _DATED_FACTS:
        row_rules["date_not_in_calendar"] = _is_outside_calendar(
            _DATED_FACTS[feed], settings
        )
    if feed is SURVEY:
        row_violations, row_count = _find_survey_violations(
            df, row_rules, read_silver(EMPLOYEES)
        )
    else:
        row_violations = explode_rule_violations(df, row_rules)
        row_count = None
    violation_dfs = [row_violations]
    # Check the keys first to avoid shuffling all columns when there are no duplicates.
    duplicate_keys = repeated_keys(df, [feed.key], row_count).select(feed.key)
    if should_use_bloom_filter(df):
        duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    if not duplicate_keys.isEmpty():
        duplicates = lookup_join(
            with_row_id(df), duplicate_keys, feed.key, "left_semi", spread_by=ROW_ID
        )
        violation_dfs.append(_with_rule_name(duplicates.drop(ROW_ID), "repeated_key"))
    return union_all(violation_dfs)


def _find_survey_violations(
    survey: DataFrame, row_rules: Mapping[str, Column], employees: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return row-level violations and, for a large survey table, its row count, in one scan.

    The date rule applies only to known employees. The employee lookup reads the violations
    several times, so they are materialized first if scratch space is available.
    """
    observation = Observation() if should_use_bloom_filter(survey) else None
    if observation:
        survey = survey.observe(observation, count("*").alias("rows"))
    violations = explode_rule_violations(survey, row_rules)
    if has_scratch_space(survey.sparkSession):
        violations = materialize(violations, "broken-answers")
    is_date_rule = col("rule_name") == "date_not_in_calendar"
    ids = employees.select("employee_id")
    date_violations = violations.where(is_date_rule)
    matched_df = lookup_join(
        date_violations, ids, "employee_id", "left_semi", spread_by=SURVEY.key
    )
    return violations.where(~is_date_rule).unionByName(matched_df), (
        observation.get["rows"] if observation else None
    )


def _with_rule_name(df: DataFrame, rule: str) -> DataFrame:
    return df.withColumn("rule_name", lit(rule))


def _is_outside_calendar(fact: facts.Fact, settings: Settings) -> Column:
    """Return whether a row has all its dimension labels but a date outside the calendar."""
    return all_of(map(isnotnull, fact.label_names)) & ~fact.in_calendar(settings)


def violation_counts(violations_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count `find_violations` rows per table and rule. `publishable` is true if there are none."""
    table_counts = union_all(
        df.agg(
            lit(feed.name).alias("table_name"),
            *(count_if(col("rule_name") == rule).alias(rule) for rule in RULES),
        )
        for feed, df in violations_by_feed.items()
    )
    counts = table_counts.unpivot("table_name", list(RULES), "rule_name", "violations")
    return counts.withColumn(
        "publishable", counts.select(F.sum("violations") == 0).scalar()
    )


def foreign_key_violations(read_gold: Callable[[str], DataFrame]) -> DataFrame:
    """For each foreign key, count the fact rows that match zero or multiple dimension rows.

    Facts are aggregated by key first to keep the join small and avoid skew.
    """
    return union_all(
        _key_matches(read_gold(fact.table).select(key), read_gold(dimension)).select(
            lit(fact.table).alias("fact_table"),
            lit(dimension).alias("dimension_table"),
            "*",
        )
        for fact in facts.FACTS
        for dimension, key in fact.foreign_keys.items()
    )


def _key_matches(fact_keys: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Count total, unmatched and ambiguous fact rows, joining on the dimension's first column."""
    fact_counts, dimension_counts = (
        df.groupBy(col(df.columns[0]).alias("key")).agg(count("*").alias(name))
        for df, name in ((fact_keys, "uses"), (dimension_df, "matches"))
    )

    def count_fact_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("uses"))), lit(0))

    return fact_counts.join(dimension_counts, "key", "left").agg(
        count_fact_rows(lit(True)).alias("fact_rows"),
        count_fact_rows(isnull("matches")).alias("unmatched_rows"),
        count_fact_rows(col("matches") > 1).alias("ambiguous_rows"),
    )
