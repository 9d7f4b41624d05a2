"""Stream files from an inbox directory and apply each micro-batch to a store exactly once.

These jobs set no watermark, because corrections arrive months late and must still be applied.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.joins import union_all
from rosterlake.sources.feeds import Feed, table_path
from rosterlake.sources.store import Store

# Column identifying the source table of each streamed row.
SOURCE_TABLE = "source_table"
MAX_BATCH_BYTES = 64 << 30


def feed_inputs(*feeds: Feed) -> dict[str, str]:
    """Map feed names to their Bronze schemas, for use as `StreamJob.inputs`."""
    return {feed.name: feed.bronze_schema for feed in feeds}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job.

    Attributes:
        inputs: The schema of each input table in the inbox, keyed by table name.
        update: Writes a micro-batch to the store, without committing.
        result: Reads the job's current result from the store.
        aggregate: An optional streaming aggregation of the input. If set, `update` receives the
            complete aggregated result for each micro-batch instead of the new rows.
    """

    inputs: Mapping[str, str]
    update: Callable[[Store, DataFrame], None]
    result: Callable[[Store], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        Args:
            spark: The Spark session.
            inbox_dir: Contains one `<table>.parquet` directory per input, where new files arrive.
            output_dir: The directory for the job's tables and checkpoint.
            trigger_interval: A processing-time interval such as "5 minutes". If omitted, the job
                processes all available files and stops.
            max_batch_bytes: The approximate micro-batch size limit per input.
        """
        stream_df = union_all(
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(table_path(inbox_dir, name), recursiveFileLookup=True)
            .withColumn(SOURCE_TABLE, lit(name))
            for name, schema in self.inputs.items()
        )
        if self.aggregate:
            writer = self.aggregate(stream_df).writeStream.outputMode("complete")
        else:
            writer = stream_df.writeStream
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.foreachBatch(
                lambda df, batch_id: self.apply(df, batch_id, output_dir)
            )
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Apply a micro-batch idempotently, skipping retries of already committed batches."""
        store = Store(batch_df.sparkSession, output_dir)
        if batch_id > store.notes.get("batch", -1):
            self.update(store, batch_df)
            store.commit(batch=batch_id)
