"""Scratch space on shared cluster storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.files import Location


def has_scratch_space(spark: SparkSession) -> bool:
    """Return whether a scratch directory is accessible to all executors."""
    return bool(_configured_folder(spark)) or spark.sparkContext.master.startswith(
        "local"
    )


def _configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = _configured_folder(spark)
    if checkpoint_dir:
        return checkpoint_dir
    if not has_scratch_space(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return str(Location(spark, _shared_folder(spark)).make_temporary_child(label))


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write a table to a scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = table.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
