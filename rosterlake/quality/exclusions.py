"""Audit raw rows that are excluded from their fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from rosterlake.functions.text import tidy
from rosterlake.model import silver
from rosterlake.model.facts import FACTS
from rosterlake.model.mart import LiveMart
from rosterlake.model.silver import RECORD_KEY, ROW_ID
from rosterlake.operators.dedup import mark_first
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.settings import Settings
from rosterlake.sources.feeds import EMPLOYEES, FEEDS, LOAD_DATE, SURVEY, Feed
from rosterlake.sources.store import Store

_FACT_BY_FEED = {fact.feed: fact for fact in FACTS}


def excluded_rows(mart: LiveMart, feed: Feed) -> DataFrame:
    """Return a feed's excluded raw rows, unmodified, with the first applicable `reason`."""
    raw_df = mart.bronze(feed)
    keyed_df = silver.with_row_id(raw_df).withColumn(RECORD_KEY, tidy(feed.key))
    ranked_df = mark_first(
        keyed_df, [RECORD_KEY], silver.latest_first_order(feed), "won", spread_by=ROW_ID
    )
    df = silver.conform(ranked_df.withColumn("raw", struct(*feed.bronze_columns)), feed)
    if feed is SURVEY:
        employees = mart.silver(EMPLOYEES).select(
            "employee_id", lit(True).alias("employee_known")
        )
        responses = silver.conform(raw_df, feed)
        df = lookup_join(
            df, employees, "employee_id", "left", spread_by=ROW_ID, keys_like=responses
        )
    classified_df = df.select(
        "raw.*", _exclusion_reason(feed, mart.settings).alias("reason")
    )
    return classified_df.dropna(subset="reason")


def _exclusion_reason(feed: Feed, settings: Settings) -> Column:
    reason = (
        when(isnull(RECORD_KEY), "no_key")
        .when(~col("won"), "superseded")
        .when(~silver.is_usable(feed), "missing_required")
    )
    if feed is SURVEY:
        reason = reason.when(isnull("employee_known"), "unknown_employee")
    if fact := _FACT_BY_FEED.get(feed):
        is_in_calendar = coalesce(fact.in_calendar(settings), lit(False))
        reason = reason.when(~fact.has_labels(), "missing_label")
        reason = reason.when(~is_in_calendar, "outside_calendar")
    return reason


def quarantine_exclusions(mart: LiveMart, store: Store) -> DataFrame:
    """Write each feed's `excluded_rows` to `<feed>_excluded` and return a combined report."""
    table_names = {feed: f"{feed.name}_excluded" for feed in FEEDS}
    store.replace_all(
        {name: excluded_rows(mart, feed) for feed, name in table_names.items()}
    )
    store.commit()
    return union_all(
        store.read(name).select(
            lit(feed.name).alias("table_name"),
            tidy(feed.key).alias("record_key"),
            LOAD_DATE,
            "reason",
        )
        for feed, name in table_names.items()
    )
