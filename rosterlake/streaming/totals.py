"""Streaming jobs that incrementally maintain report totals as source rows are corrected.

Streaming aggregations do not support retractions. Instead, each batch is merged into Silver, and
totals are updated by subtracting the affected rows' old contributions and adding their new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterlake.functions.arithmetic import Ratio
from rosterlake.measures import kpi
from rosterlake.model import facts
from rosterlake.model.dimensions import calendar_columns
from rosterlake.operators.grouping import apply_deltas
from rosterlake.operators.joins import union_all
from rosterlake.plans.silver_tables import Change, SilverTables
from rosterlake.reports import engagement
from rosterlake.session import run_concurrently
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import CANDIDATES, REQUISITIONS, SURVEY
from rosterlake.sources.store import Store
from rosterlake.streaming.runner import SOURCE_TABLE, StreamJob, feed_inputs

_ALERTS = "engagement_alerts"
_FUNNEL = "recruitment_funnel"
_FILLS = "hires_per_requisition"
_FUNNEL_FEEDS = (CANDIDATES, REQUISITIONS)
_FUNNEL_GRAIN = ("quarter_name", "department_name")


def engagement_alerts(employees: DataFrame, settings: Settings = DEFAULTS) -> StreamJob:
    """Build a job that maintains department engagement and alerts for static Silver `employees`."""

    def compute_totals(survey: DataFrame) -> DataFrame:
        return engagement.engagement_totals(
            facts.filter_known_respondents(survey, employees, settings)
        )

    def update(store: Store, batch_df: DataFrame) -> None:
        change = SilverTables(store).merge(SURVEY, batch_df)
        totals = compute_totals(change.after)
        if _ALERTS in store:
            totals = apply_deltas(
                store.read(_ALERTS),
                engagement.ALERT_GRAIN,
                plus=totals,
                minus=compute_totals(change.before),
            )
        store.replace(
            _ALERTS, engagement.with_alerts(totals.where("answers > 0"), settings)
        )

    def read_result(store: Store) -> DataFrame:
        return store.read(_ALERTS).select(*engagement.ALERT_COLUMNS)

    return StreamJob(feed_inputs(SURVEY), update, read_result)


def recruitment_funnel(settings: Settings = DEFAULTS) -> StreamJob:
    """Build a job that maintains funnel counts and time to fill from candidates and requisitions.

    Hires are also counted per requisition. When a requisition closes, its hire count determines
    the change in time to fill, so no candidates outside the batch are read.
    """

    def build_applications(candidates: DataFrame) -> DataFrame:
        applications = facts.applications(candidates, settings)
        return applications.select(
            "*", *calendar_columns("applied_date", "quarter_name")
        )

    def update(store: Store, batch_df: DataFrame) -> None:
        tables = SilverTables(store)
        candidates, requisitions = run_concurrently(
            store.spark,
            lambda feed: tables.merge(
                feed, batch_df.where(col(SOURCE_TABLE) == feed.name)
            ),
            _FUNNEL_FEEDS,
        )
        before = build_applications(candidates.before)
        after = build_applications(candidates.after)
        fills = _update_fills(
            tables, requisitions.keys, _select_hires(before), _select_hires(after)
        )
        totals = apply_deltas(
            store.read(_FUNNEL) if _FUNNEL in store else None,
            _FUNNEL_GRAIN,
            plus=_funnel_measures(after, fills.after),
            minus=_funnel_measures(before, fills.before),
        ).where("applicants > 0")
        avg_time_to_fill = Ratio.of_parts("days").value()
        store.replace(
            _FUNNEL, totals.withColumn("avg_time_to_fill_days", avg_time_to_fill)
        )

    def read_result(store: Store) -> DataFrame:
        return store.read(_FUNNEL).drop("days_numerator", "days_denominator")

    return StreamJob(feed_inputs(*_FUNNEL_FEEDS), update, read_result)


def _select_hires(applications: DataFrame) -> DataFrame:
    hired = applications.where("hired_flag = 1 AND req_id IS NOT NULL")
    return hired.select("req_id", *_FUNNEL_GRAIN, lit(1).cast("long").alias("hires"))


def _update_fills(
    tables: SilverTables,
    requisition_keys: DataFrame,
    before: DataFrame,
    after: DataFrame,
) -> Change:
    """Upsert hire counts and time to fill for every requisition affected by a batch."""
    store = tables.store
    keys = union_all([requisition_keys, before, after]).select("req_id").distinct()
    days_open = tables.read_keys(REQUISITIONS, keys).select(
        "req_id", facts.days_open().alias("days")
    )
    existing = store.read_keys(_FILLS, keys) if _FILLS in store else None
    hires = apply_deltas(
        existing, ["req_id", *_FUNNEL_GRAIN], plus=after, minus=before
    ).where("hires > 0")
    updated = store.upsert(_FILLS, keys, hires.join(days_open, "req_id", "left"))
    return Change(
        keys, updated.where(lit(False)) if existing is None else existing, updated
    )


def _funnel_measures(applications: DataFrame, fills: DataFrame) -> DataFrame:
    counts = applications.groupBy(*_FUNNEL_GRAIN).agg(
        *kpi.funnel_counts(hires_as="hired")
    )
    fill_time_cols = Ratio(col("hires") * col("days"), col("hires")).parts("days")
    return union_all(
        [counts, fills.dropna(subset="days").select(*_FUNNEL_GRAIN, *fill_time_cols)]
    )
