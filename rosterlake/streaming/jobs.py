"""Streaming jobs that ingest, clean and monitor incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from rosterlake.model import silver
from rosterlake.operators.joins import union_all
from rosterlake.plans import bronze
from rosterlake.plans.silver_tables import SilverTables
from rosterlake.quality import checks
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources import deliveries
from rosterlake.sources.feeds import FEEDS, LOAD_DATE, SOURCE_FILE, SURVEY, Feed
from rosterlake.sources.store import Store
from rosterlake.streaming.runner import StreamJob, feed_inputs

_FILES_SEEN = "files_seen"
_MONITOR = "survey_load_monitor"


def bronze_landing() -> StreamJob:
    """Build a job that appends lines to Bronze or its quarantine and counts both per file."""

    def update(store: Store, lines: DataFrame) -> None:
        # Track every file so that header-only files still appear in the result.
        files = lines.select("feed_name", "file_name").distinct()
        tables = {
            **bronze.split_lines(deliveries.with_target(lines)),
            _FILES_SEEN: files,
        }
        store.append_all(tables)
        for name in tables:
            store.compact(name)

    return StreamJob(
        {deliveries.EXTRACT_LINES: deliveries.LINE_SCHEMA},
        update,
        _count_lines_per_file,
    )


def _count_lines_per_file(store: Store) -> DataFrame:
    landed_dfs = [
        store.read(feed.name).select(
            lit(feed.name).alias("feed_name"),
            col(SOURCE_FILE).alias("file_name"),
            lit(True).alias("landed"),
        )
        for feed in FEEDS
    ]
    rejected_df = store.read(bronze.REJECTED_LINES).withColumn("landed", lit(False))
    lines = union_all([*landed_dfs, rejected_df, store.read(_FILES_SEEN)])
    return lines.groupBy("feed_name", "file_name").agg(
        count_if("landed").alias("rows_landed"),
        count_if(~col("landed")).alias("rows_rejected"),
    )


def silver_table(feed: Feed) -> StreamJob:
    """Build a job that merges a feed into its Silver table, handling out-of-order rows."""

    def update(store: Store, batch_df: DataFrame) -> None:
        SilverTables(store).merge(feed, batch_df)

    return StreamJob(
        feed_inputs(feed), update, lambda store: SilverTables(store).read(feed)
    )


def survey_load_monitor(settings: Settings = DEFAULTS) -> StreamJob:
    """Build a job counting total and invalid survey rows per load day. State is one row per day."""

    def aggregate_daily(raw_df: DataFrame) -> DataFrame:
        is_missing_id = isnull("response_id") | isnull("employee_id")
        is_missing_score = isnull("score")
        total = count("*")
        invalid = count_if(is_missing_id | is_missing_score)
        by_day = silver.conform(raw_df, SURVEY).groupBy(
            col(LOAD_DATE).cast("date").alias("load_day")
        )
        return by_day.agg(
            total.alias("rows_received"),
            count_if(is_missing_id).alias("missing_ids"),
            count_if(is_missing_score).alias("null_scores"),
            invalid.alias("bad_rows"),
            checks.check_status(total, total - invalid, settings.tolerance_pct).alias(
                "status"
            ),
        )

    def update(store: Store, daily_metrics: DataFrame) -> None:
        store.replace(_MONITOR, daily_metrics)

    return StreamJob(
        feed_inputs(SURVEY), update, lambda store: store.read(_MONITOR), aggregate_daily
    )
