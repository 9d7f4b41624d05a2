"""Temporary warehouses for testing a job on real data without modifying production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlake.plans.bronze import attach_history
from rosterlake.plans.gold import load_gold
from rosterlake.plans.publish import publish_views
from rosterlake.plans.refresh import RefreshError, refresh
from rosterlake.plans.silver import load_silver
from rosterlake.plans.warehouse import Warehouse
from rosterlake.settings import DEFAULTS
from rosterlake.sources.scratch import scratch_folder


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a refresh."""


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse loaded through Silver from the raw tables in `data_dir`."""
    warehouse = create_empty_warehouse(spark)
    attach_history(warehouse, data_dir)
    load_silver(warehouse)
    return warehouse


def create_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse loaded through Gold from the raw tables in `data_dir`."""
    warehouse = create_silver_warehouse(spark, data_dir)
    load_gold(warehouse)
    return warehouse


def simulate_restart(
    warehouse: Warehouse, input_dir: str, fail_after: str, view: str
) -> DataFrame:
    """Interrupt a refresh after the Gold table `fail_after` is written, then rerun it.

    Returns:
        The rows a new reader sees in `view` after the failure (phase "stopped") and after the
        rerun (phase "resumed").
    """
    spark = warehouse.spark

    def inject_failure(table: str) -> None:
        if table == fail_after:
            raise _SimulatedFailure

    try:
        refresh(
            spark,
            input_dir,
            warehouse.folder,
            DEFAULTS.as_of,
            on_gold_written=inject_failure,
        )
    except RefreshError as error:
        if not isinstance(error.__cause__, _SimulatedFailure):
            raise
    publish_views(warehouse)
    stopped_df = spark.table(view).select(lit("stopped").alias("phase"), "*")

    refresh(spark, input_dir, warehouse.folder, DEFAULTS.as_of)
    return stopped_df.unionByName(spark.table(view).withColumn("phase", lit("resumed")))
