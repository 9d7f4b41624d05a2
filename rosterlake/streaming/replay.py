"""Replay stored tables through a streaming job to test it on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from rosterlake.session import run_concurrently
from rosterlake.sources.feeds import table_path
from rosterlake.sources.files import Location
from rosterlake.sources.parquet import write_parquet
from rosterlake.sources.scratch import scratch_folder
from rosterlake.sources.store import Store
from rosterlake.streaming.runner import StreamJob


def replay(
    spark: SparkSession, job: StreamJob, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a job's input tables in batches and return its final result.

    Rows are hash-partitioned into batches, so they arrive out of order. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    root = scratch_folder(spark, "replay")
    staging, inbox, output = (
        f"{root}/{name}" for name in ("waiting", "inbox", "output")
    )

    def stage_batches(name: str) -> None:
        df = spark.read.schema(job.inputs[name]).parquet(table_path(data_dir, name))
        batched_df = df.withColumn(
            "batch", pmod(xxhash64(*df.columns), lit(num_batches))
        )
        write_parquet(batched_df, f"{staging}/{name}", ["batch"])
        if not Location(spark, f"{staging}/{name}/batch=0").exists():
            # Write an empty first batch so that the job still creates its tables.
            df.where(lit(False)).write.parquet(f"{staging}/{name}/batch=0")
        Location(spark, table_path(inbox, name)).make_folder()

    run_concurrently(spark, stage_batches, job.inputs)
    for batch_id in range(num_batches):
        for name in job.inputs:
            batch_dir = Location(spark, f"{staging}/{name}/batch={batch_id}")
            if batch_dir.exists():
                batch_dir.move_to(
                    Location(spark, f"{table_path(inbox, name)}/batch-{batch_id}")
                )
        job.start(spark, inbox, output).awaitTermination()
    return job.result(Store(spark, output))
