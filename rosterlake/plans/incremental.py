"""Incremental updates to stored tables, limited to the affected keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, when

from rosterlake.functions.arithmetic import any_of
from rosterlake.model import facts, snapshot
from rosterlake.operators.grouping import apply_deltas
from rosterlake.operators.joins import full_outer_join_all, union_all
from rosterlake.plans.silver_tables import SilverTables
from rosterlake.plans.warehouse import Warehouse
from rosterlake.session import run_concurrently
from rosterlake.settings import Settings
from rosterlake.sources.feeds import EMPLOYEES, FEEDS, Feed

_MONTHLY_TOTALS = "monthly_totals"
_MONTHLY_GRAIN = ("snapshot_date", "department_name")
_RESTATED_TOTALS = ("headcount", "new_hires", "terminations")


def _change_outcome(*, added: str, removed: str, changed: str, absent: str) -> Column:
    """Classify each key's change from the `before` and `after` columns of `Change.per_key`."""
    before, after = col("before"), col("after")
    return (
        when(before.isNull() & after.isNull(), absent)
        .when(before.isNull(), added)
        .when(after.isNull(), removed)
        .when(before != after, changed)
        .otherwise("unchanged")
    )


def can_merge(warehouse: Warehouse) -> bool:
    """Return whether Silver exists and lags Bronze only by newly ingested deliveries."""
    loaded_version = warehouse.silver().store.notes.get("bronze_version")
    return (
        loaded_version is not None
        and warehouse.bronze(loaded_version).notes == warehouse.bronze().notes
    )


def merge_deliveries(warehouse: Warehouse) -> DataFrame:
    """Merge rows ingested since the last load into Silver and return the merge action per key.

    The merge is idempotent, and the resulting tables match a full load.
    """
    if not can_merge(warehouse):
        raise ValueError(
            "Silver needs a full load: it is missing, or attached history has changed"
        )
    bronze = warehouse.bronze()
    silver_tables = warehouse.silver()
    previous_bronze = warehouse.bronze(silver_tables.store.notes["bronze_version"])
    action = _change_outcome(
        added="insert", removed="delete", changed="update", absent="reject"
    )

    def merge_feed(feed: Feed) -> DataFrame:
        appended_df = bronze.read_appended(feed.name, since=previous_bronze)
        counts = appended_df.groupBy(trim(feed.key).alias(feed.key)).count()
        changes = silver_tables.merge(feed, appended_df).per_key()
        return changes.join(counts, feed.key).select(
            lit(feed.name).alias("table_name"),
            col(feed.key).alias("record_key"),
            action.alias("merge_action"),
            col("count").alias("landed_rows"),
        )

    reports = run_concurrently(warehouse.spark, merge_feed, FEEDS)
    silver_tables.store.commit(bronze_version=bronze.version)
    return union_all(reports)


def withdraw_files(
    silver_tables: SilverTables,
    feed: Feed,
    bronze_df: DataFrame,
    file_prefixes: Sequence[str],
) -> DataFrame:
    """Roll back Silver rows from files matching any name prefix. Bronze is not modified.

    Returns:
        One row per key in those files, with its `outcome` and current cleaned columns.
    """
    change = silver_tables.withdraw(feed, bronze_df, file_prefixes)
    silver_tables.store.commit()
    outcome = _change_outcome(
        added="restored", removed="removed", changed="reverted", absent="unchanged"
    )
    return change.per_key().select(
        feed.key,
        outcome.alias("outcome"),
        *(f"after.{column}" for column in feed.columns[1:]),
    )


def load_snapshot(
    silver_tables: SilverTables, raw_employees: DataFrame, settings: Settings
) -> None:
    """Load Silver employees, their snapshot and its totals as a baseline for `refresh_snapshot`."""
    silver_tables.rebuild(EMPLOYEES, raw_employees)
    employees = silver_tables.read(EMPLOYEES)
    silver_tables.store.replace_all(
        {
            facts.SNAPSHOT.table: facts.build_snapshot_rows(employees, settings),
            _MONTHLY_TOTALS: _monthly_totals(employees, settings),
        }
    )
    silver_tables.store.commit(settings=settings.to_dict())


def refresh_snapshot(
    silver_tables: SilverTables, raw_employees: DataFrame
) -> DataFrame:
    """Recompute the stored snapshot rows of the employees in a delivery.

    Totals are adjusted by the delta between those employees' old and new contributions, which
    avoids scanning the snapshot.

    Returns:
        The months and departments whose headcount, hires or terminations changed, with their
        before and after values.
    """
    store = silver_tables.store
    settings = Settings.from_dict(store.notes["settings"])
    change = silver_tables.merge(EMPLOYEES, raw_employees)
    snapshot_df = facts.build_snapshot_rows(change.after, settings)
    store.upsert(facts.SNAPSHOT.table, change.keys, snapshot_df)
    before = store.read(_MONTHLY_TOTALS)
    totals = apply_deltas(
        before,
        _MONTHLY_GRAIN,
        plus=_monthly_totals(change.after, settings),
        minus=_monthly_totals(change.before, settings),
    )
    after = store.replace(_MONTHLY_TOTALS, totals)
    store.commit()
    return _restated_months({"before": before, "after": after})


def _monthly_totals(employees: DataFrame, settings: Settings) -> DataFrame:
    totals = snapshot.monthly_totals(
        facts.employments(employees, settings), ["department_name"]
    )
    return totals.select(*_MONTHLY_GRAIN, *_RESTATED_TOTALS)


def _restated_months(totals_by_version: Mapping[str, DataFrame]) -> DataFrame:
    totals = [
        df.withColumnsRenamed(
            {total: f"{total}_{version}" for total in _RESTATED_TOTALS}
        )
        for version, df in totals_by_version.items()
    ]
    columns = [
        f"{total}_{version}"
        for total in _RESTATED_TOTALS
        for version in totals_by_version
    ]
    has_changed = any_of(
        col(f"{name}_before") != col(f"{name}_after") for name in _RESTATED_TOTALS
    )
    return (
        full_outer_join_all(totals, _MONTHLY_GRAIN)
        .fillna(0, columns)
        .where(has_changed)
        .select(*_MONTHLY_GRAIN, *columns)
    )
