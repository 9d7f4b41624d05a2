"""Silver cleaning rules that turn raw data into one typed row per key.

Deduplication runs before validation. If a key's latest row is invalid, the key is dropped
instead of falling back to a version that the source has superseded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from rosterlake import vocabulary as words
from rosterlake.operators import cleaning
from rosterlake.operators.dedup import keep_first_low_shuffle
from rosterlake.sources.feeds import (
    CANDIDATES,
    EMPLOYEES,
    LOAD_DATE,
    REQUISITIONS,
    SURVEY,
    Feed,
)

RECORD_KEY = "record_key"
ROW_ID = "row_id"


def latest_first_order(feed: Feed) -> list[Column]:
    """Return a deterministic sort order: latest load date first, with ties broken by content."""
    return [desc(LOAD_DATE), *map(asc_nulls_last, feed.columns)]


def with_record_key(raw: DataFrame, feed: Feed) -> DataFrame:
    """Add the trimmed key as `record_key` and drop rows where it is null or empty."""
    return raw.withColumn(RECORD_KEY, trim(feed.key)).where(f"{RECORD_KEY} <> ''")


def with_row_id(raw: DataFrame) -> DataFrame:
    """Add a unique row ID so that even exact duplicates can be distributed across tasks.

    Call this before any shuffle; otherwise the IDs are not stable across task retries.
    """
    return raw.withColumn(ROW_ID, monotonically_increasing_id())


def record_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct cleaned keys of the raw rows."""
    return with_record_key(raw, feed).select(col(RECORD_KEY).alias(feed.key)).distinct()


def dedup_latest(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest raw row for each key, without cleaning its values."""
    return keep_first_low_shuffle(
        with_record_key(raw, feed), [RECORD_KEY], latest_first_order(feed)
    )


def score_bounds(category: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum valid score for a survey category, or nulls if it is null."""
    min_score, max_score = (
        when(category == words.ENPS_CATEGORY, enps).when(
            category.isNotNull(), engagement
        )
        for enps, engagement in zip(
            words.ENPS_SCALE, words.ENGAGEMENT_SCALE, strict=True
        )
    )
    return min_score, max_score


def employment_status(termination_date: Column) -> Column:
    """Derive the status from the termination date. Future dates also count as terminated."""
    return when(termination_date.isNull(), words.ACTIVE).otherwise(words.TERMINATED)


def trim_and_cast(raw: DataFrame, feed: Feed) -> DataFrame:
    """Trim strings and cast columns to their declared types, without applying business rules."""
    return cleaning.coerce_types(
        cleaning.blank_to_null(raw, list(feed.widths)), feed.types
    )


def _conform_employees(raw: DataFrame) -> DataFrame:
    df = cleaning.repair_interval(
        trim_and_cast(raw, EMPLOYEES),
        "hire_date",
        "termination_date",
        ["termination_reason"],
    )
    return df.withColumn(
        "employment_status", employment_status(col("termination_date"))
    )


def _conform_requisitions(raw: DataFrame) -> DataFrame:
    df = cleaning.repair_interval(
        trim_and_cast(raw, REQUISITIONS), "opened_date", "closed_date"
    )
    return cleaning.restrict_domain(
        df, "status", words.REQUISITION_STATUSES, ignore_case=True
    )


def _conform_candidates(raw: DataFrame) -> DataFrame:
    df = cleaning.restrict_domain(
        trim_and_cast(raw, CANDIDATES), "furthest_stage", words.STAGES
    )
    return cleaning.restrict_domain(df, "final_status", words.FINAL_STATUSES)


def _conform_survey(raw: DataFrame) -> DataFrame:
    df = cleaning.blank_to_null(raw, ["response_id", "employee_id", "department"])
    df = df.withColumns(
        {label: trim(label) for label in ("survey_quarter", "category")}
    )
    df = cleaning.coerce_types(df, SURVEY.types)
    return cleaning.null_out_of_range(df, "score", *score_bounds(col("category")))


_CONFORMERS = {
    EMPLOYEES: _conform_employees,
    REQUISITIONS: _conform_requisitions,
    CANDIDATES: _conform_candidates,
    SURVEY: _conform_survey,
}


def conform(raw: DataFrame, feed: Feed) -> DataFrame:
    """Apply a feed's cleaning rules, preserving all rows and any extra columns."""
    return _CONFORMERS[feed](raw)


def is_usable(feed: Feed) -> Column:
    """Return the Silver filter for conformed rows: the feed's required column must be non-null."""
    return col(feed.essential).isNotNull()


def clean(raw: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's Silver table by deduplicating, conforming and filtering its raw rows."""
    df = conform(dedup_latest(raw, feed), feed).where(is_usable(feed))
    # Alias the partitioning column as the key so downstream joins on it avoid a shuffle.
    return df.selectExpr(f"{RECORD_KEY} AS {feed.key}", *feed.columns[1:])


def one_answer_per_period(survey: DataFrame) -> DataFrame:
    """Keep the last submitted response per employee, quarter and category.

    `answers_seen` holds the number of responses in each group before deduplication.
    """
    aggregated_df = survey.groupBy("employee_id", "survey_quarter", "category").agg(
        F.max(struct("response_id", "department", "score")).alias("last"),
        count("*").alias("answers_seen"),
    )
    return aggregated_df.select("*", "last.*").select(*SURVEY.columns, "answers_seen")
