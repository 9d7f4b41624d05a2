"""Trial runs of the load jobs. Each loads a source folder into scratch space and reports on it."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlake.model.dimensions import DIM_EMPLOYEE
from rosterlake.model.mart import LiveMart
from rosterlake.operators.joins import union_all
from rosterlake.plans import bronze, gold, history, incremental, publish, silver, trial
from rosterlake.plans.gold_merge import merge_gold
from rosterlake.plans.refresh import refresh
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources import deliveries
from rosterlake.sources.feeds import (
    ASSIGNMENTS,
    EMPLOYEES,
    FEEDS,
    LOAD_DATE,
    SOURCE_FILE,
    read_feed,
    read_label_aliases,
)
from rosterlake.sources.scratch import scratch_folder
from rosterlake.sources.store import Store


def warehouse_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly refresh and return its manifest."""
    return refresh(
        spark, data_dir, trial.create_empty_warehouse(spark).folder, DEFAULTS.as_of
    )


def warehouse_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh with history and query the attrition view from another session."""
    warehouse_dir = trial.create_empty_warehouse(spark).folder
    database = f"trial_{uuid.uuid4().hex}"
    settings = Settings(history=True)
    refresh(
        spark,
        data_dir,
        warehouse_dir,
        settings.as_of,
        settings=settings,
        database=database,
    )
    reader_session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    reader_session.conf.set(config_key, spark.conf.get(config_key))
    output_path = f"{scratch_folder(spark, 'read-back')}/rows"
    publish.attrition_with_versions(reader_session, database).write.parquet(output_path)
    return spark.read.parquet(output_path)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `engagement_vs_attrition` after a simulated Gold failure and after the restart."""
    warehouse = trial.create_gold_warehouse(spark, data_dir)
    return trial.simulate_restart(
        warehouse, data_dir, DIM_EMPLOYEE, "engagement_vs_attrition"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return the union of the four Bronze tables."""
    warehouse = trial.create_empty_warehouse(spark)
    bronze.ingest(warehouse, deliveries.read_delivery(spark, data_dir))
    bronze_store = warehouse.bronze()
    bronze_df = union_all(
        bronze_store.read(feed.name).withColumn("target_table", lit(feed.name))
        for feed in FEEDS
    )
    source_columns = dict.fromkeys(column for feed in FEEDS for column in feed.columns)
    return bronze_df.select("target_table", *source_columns, LOAD_DATE, SOURCE_FILE)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the raw tables and return the load audit."""
    return silver.silver_audit(trial.create_silver_warehouse(spark, data_dir))


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and the star schema, and return loaded and excluded row counts per table."""
    return gold.gold_audit(trial.create_gold_warehouse(spark, data_dir))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, register its SQL views and return the view audit."""
    publish.publish_views(trial.create_gold_warehouse(spark, data_dir))
    return publish.audit_views(spark)


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver with standardized labels and return the mapping for each label in use."""
    store = Store(spark, scratch_folder(spark, "standardized"))
    aliases = read_label_aliases(spark, data_dir)
    return silver.write_standardized(
        store, LiveMart.open(spark, data_dir).silver, aliases
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, merge the delivered files into it and return the merge action per key."""
    warehouse = trial.create_silver_warehouse(spark, data_dir)
    bronze.ingest(warehouse, deliveries.read_delivery(spark, data_dir))
    return incremental.merge_deliveries(warehouse)


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, merge the delivered files into it and report the changed Gold rows."""
    warehouse = trial.create_gold_warehouse(spark, data_dir)
    bronze.ingest(warehouse, deliveries.read_delivery(spark, data_dir))
    incremental.merge_deliveries(warehouse)
    return merge_gold(warehouse)


def snapshot_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, apply the delivered employee files and return the restated months."""
    silver_tables = trial.create_empty_warehouse(spark).silver()
    incremental.load_snapshot(
        silver_tables, read_feed(spark, data_dir, EMPLOYEES), DEFAULTS
    )
    lines = deliveries.with_target(deliveries.read_delivery(spark, data_dir))
    return incremental.refresh_snapshot(
        silver_tables, deliveries.parse_records(lines, EMPLOYEES)
    )


def silver_withdraw_files(
    spark: SparkSession, data_dir: str, file_prefix: str = "hris_employees_202506"
) -> DataFrame:
    """Build Silver employees, roll back matching files and return the outcome per affected key."""
    raw_df = read_feed(spark, data_dir, EMPLOYEES)
    silver_tables = trial.create_empty_warehouse(spark).silver()
    silver_tables.rebuild(EMPLOYEES, raw_df)
    silver_tables.store.commit()
    affected_df = incremental.withdraw_files(
        silver_tables, EMPLOYEES, raw_df, [file_prefix]
    )
    report_columns = [
        "department",
        "manager_id",
        "termination_date",
        "employment_status",
    ]
    return affected_df.select("employee_id", "outcome", *report_columns)


def employee_history_merge(
    spark: SparkSession, data_dir: str, merge_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Build the history from loads before `merge_from`, merge the remaining loads and return it."""
    raw_df = read_feed(spark, data_dir, ASSIGNMENTS)
    is_incremental = col(LOAD_DATE).cast("date") >= merge_from
    store = Store(spark, scratch_folder(spark, "history"))
    history.merge_assignments(store, raw_df.where(~is_incremental))
    return history.merge_assignments(store, raw_df.where(is_incremental))
