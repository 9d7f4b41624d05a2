"""Orchestration of the nightly warehouse refresh."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from rosterlake.operators.grouping import row_counts
from rosterlake.operators.joins import union_all
from rosterlake.plans import validation
from rosterlake.plans.bronze import attach_history, ingest
from rosterlake.plans.gold import GOLD_TABLES, Listener, load_gold
from rosterlake.plans.gold_merge import can_merge_gold, merge_gold
from rosterlake.plans.incremental import can_merge, merge_deliveries
from rosterlake.plans.publish import precompute_views, publish_to_catalog, publish_views
from rosterlake.plans.silver import load_assignments, load_silver, silver_is_current
from rosterlake.plans.warehouse import Warehouse
from rosterlake.quality.checks import table_sizes
from rosterlake.reports.views import VIEWS
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.deliveries import read_delivery
from rosterlake.sources.feeds import FEEDS

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when a refresh stage fails. The original exception is chained as the cause."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"the refresh failed in stage {stage!r}: {cause}")
        self.stage = stage


def refresh(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    as_of: date,
    *,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    incremental: bool = False,
    precompute: bool = False,
    database: str | None = None,
    on_gold_written: Listener | None = None,
) -> DataFrame:
    """Ingest new files, rebuild Silver and Gold, publish the views and run validation.

    A failed run is safe to retry, as previously ingested files are skipped. A run that failed in
    the Gold stage resumes there, unless Bronze, Silver or the options have since changed. Readers
    see the previous Gold version until the new one is committed.

    Args:
        spark: The Spark session.
        input_dir: Directory of delivered files and, optionally, raw tables from earlier loads.
        warehouse_dir: Warehouse directory, created if it does not exist.
        as_of: The reporting date.
        settings: The calendar, thresholds and optional rules, and whether to keep history.
        strict: Whether to fail before publishing if Silver violates a declared constraint.
        incremental: Whether to merge new files into Silver and Gold where possible.
        precompute: Whether to materialize the views for faster reads.
        database: Catalog database in which to register tables and views so they outlive the session.
        on_gold_written: Called with the name of each Gold table once it has been written.

    Returns:
        The manifest: the row count of every table and view, and the number of checks per status.

    Raises:
        RefreshError: If a stage fails. Later stages are not run.
    """
    settings = replace(settings, as_of=as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    options = {
        "settings": settings.to_dict(),
        "strict": strict,
        "incremental": incremental,
    }
    with _stage("bronze"):
        attach_history(warehouse, input_dir)
        ingest(warehouse, read_delivery(spark, input_dir))
    with _stage("silver"):
        can_resume = _can_resume_at_gold(warehouse, options)
        if not can_resume:
            _update_silver(warehouse, incremental)
            if settings.history:
                load_assignments(warehouse)
    with _stage("constraints"):
        if not can_resume:
            validation.check_constraints(warehouse, settings, strict=strict)
            warehouse.findings().commit(
                ready_for_gold=_checkpoint_state(warehouse, options)
            )
    with _stage("gold"):
        if incremental and can_merge_gold(warehouse, settings):
            merge_gold(warehouse, settings)
        else:
            load_gold(warehouse, settings, on_gold_written)
    with _stage("views"):
        if precompute:
            precompute_views(warehouse)
        if database:
            publish_to_catalog(warehouse, database)
        publish_views(warehouse)
    with _stage("validation"):
        validation.validate(warehouse)
    return _build_manifest(warehouse)


def _checkpoint_state(
    warehouse: Warehouse, options: Mapping[str, Any]
) -> dict[str, Any]:
    """Return the checkpoint for a run with these options. Any Silver or Gold commit changes it."""
    silver = warehouse.silver().store
    gold = warehouse.gold()
    return {"silver_version": silver.version, "gold_version": gold.version, **options}


def _can_resume_at_gold(warehouse: Warehouse, options: Mapping[str, Any]) -> bool:
    """Return whether an identical run already built and checked Silver but did not commit Gold."""
    checkpoint = warehouse.findings().notes.get("ready_for_gold")
    return checkpoint == _checkpoint_state(warehouse, options) and silver_is_current(
        warehouse
    )


def _update_silver(warehouse: Warehouse, incremental: bool) -> None:
    if not (incremental and can_merge(warehouse)):
        load_silver(warehouse)
    elif not silver_is_current(warehouse):
        merge_deliveries(warehouse)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise RefreshError(name, error) from error
    log.info("stage %s took %.1f s", name, time.monotonic() - start_time)


def _build_manifest(warehouse: Warehouse) -> DataFrame:
    """Build the manifest, reusing validation's row counts to avoid rescanning the large tables."""
    layers = warehouse.published_layers()
    tables_by_layer = {
        "bronze": {feed.name: layers.bronze(feed) for feed in FEEDS},
        "silver": {feed.name: layers.silver(feed) for feed in FEEDS},
        "gold": {name: layers.gold(name) for name in GOLD_TABLES},
        "view": {name: warehouse.spark.table(name) for name in VIEWS},
    }
    counted_tables = table_sizes(layers)
    counts_by_layer = {}
    for layer, tables in tables_by_layer.items():
        if uncounted_tables := {
            name: df
            for name, df in tables.items()
            if (layer, name) not in counted_tables
        }:
            counts_by_layer[layer] = row_counts(uncounted_tables, "row_count")
    counts_by_layer["validation"] = warehouse.findings().read(validation.SUMMARY)
    remaining_counts = union_all(
        df.select(lit(layer), "*").toDF("layer", "object_name", "row_count")
        for layer, df in counts_by_layer.items()
    )
    layer_order = array_position(lit([*tables_by_layer, "validation"]), col("layer"))
    manifest = validation.get_validated_row_counts(warehouse).unionByName(
        remaining_counts
    )
    # A single partition is safe: there is one row per object, regardless of warehouse size.
    return manifest.repartition(1).sortWithinPartitions(layer_order, "object_name")
