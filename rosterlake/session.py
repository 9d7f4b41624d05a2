"""Spark session creation and concurrent job submission on a shared session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # IDs and labels compress very well, so scale up size estimates to avoid oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Sketches are small, so keep more groups in memory before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Fact tables have few partitions, so a task can use concurrent writers and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Reports share most of their query plans, so cache generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure resources through `spark-submit` or `options`.

    The library does not depend on these options and works with any session.
    """
    builder = SparkSession.builder.appName("rosterlake").config(
        map={**_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs do not leave cores idle.

    Waits for all jobs to finish, then raises the first exception in input order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
