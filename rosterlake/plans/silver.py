"""Full load of the Silver layer."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterlake.model import labels
from rosterlake.operators.grouping import row_counts
from rosterlake.operators.joins import full_outer_join_all
from rosterlake.plans.warehouse import Warehouse
from rosterlake.session import run_concurrently
from rosterlake.sources.feeds import ASSIGNMENTS, FEEDS, SURVEY, Feed
from rosterlake.sources.store import Store

log = logging.getLogger(__name__)


def load_silver(warehouse: Warehouse) -> None:
    """Rebuild the four Silver tables from Bronze. If one fails, none is replaced."""
    bronze = warehouse.bronze()
    silver = warehouse.silver()

    def load_feed(feed: Feed) -> None:
        start_time = time.monotonic()
        silver.rebuild(feed, bronze.read(feed.name))
        if log.isEnabledFor(logging.INFO):
            elapsed_seconds = time.monotonic() - start_time
            row_count = silver.read(feed).count()
            log.info(
                "loaded %d rows into %s in %.1f s",
                row_count,
                feed.name,
                elapsed_seconds,
            )

    run_concurrently(warehouse.spark, load_feed, FEEDS)
    silver.store.commit(bronze_version=bronze.version)


def load_assignments(warehouse: Warehouse) -> None:
    """Rebuild the Silver assignments from Bronze. Gold needs them when history is enabled."""
    silver = warehouse.silver()
    silver.rebuild_assignments(warehouse.bronze().read(ASSIGNMENTS.name))
    silver.store.commit()


def silver_is_current(warehouse: Warehouse) -> bool:
    """Return whether Silver is up to date with the latest Bronze version."""
    return (
        warehouse.silver().store.notes.get("bronze_version")
        == warehouse.bronze().version
    )


def silver_audit(warehouse: Warehouse) -> DataFrame:
    """Return read and loaded row counts per Silver table, and the number of null survey scores."""
    silver = warehouse.silver()
    bronze = warehouse.bronze(silver.store.notes["bronze_version"])
    read_counts = row_counts(
        {feed.name: bronze.read(feed.name) for feed in FEEDS}, "rows_read"
    )
    loaded_counts = row_counts(
        {feed.name: silver.read(feed) for feed in FEEDS}, "rows_loaded"
    )
    null_score_counts = row_counts(
        {SURVEY.name: silver.read(SURVEY).where("score IS NULL")}, "null_scores"
    )
    return full_outer_join_all(
        [read_counts, loaded_counts, null_score_counts], ["table_name"]
    )


def write_standardized(
    store: Store, read_silver: Callable[[Feed], DataFrame], aliases: DataFrame
) -> DataFrame:
    """Write Silver tables with standardized labels and return the mapping for each label in use."""
    store.replace_all(
        {
            feed.name: labels.standardize_table(read_silver(feed), feed, aliases)
            for feed in FEEDS
        }
    )
    store.commit()
    return labels.label_usage(lambda feed: store.read(feed.name))
