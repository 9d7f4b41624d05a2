"""Raw data ingestion into the Bronze layer."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from rosterlake.operators.joins import lookup_join
from rosterlake.plans.warehouse import Warehouse
from rosterlake.sources import deliveries
from rosterlake.sources.feeds import ASSIGNMENTS, FEEDS, table_path
from rosterlake.sources.files import Location
from rosterlake.sources.scratch import materialize

LANDED_FILES = "landed_files"
REJECTED_LINES = "rejected_lines"

_FILE_KEY = ["feed_name", "file_name"]


def attach_history(warehouse: Warehouse, data_dir: str) -> None:
    """Register the raw tables in `data_dir` with Bronze in place, without copying them.

    If any file's path, size or modification time has changed since the last call, a new Bronze
    version is committed, which merges will reject.
    """
    bronze = warehouse.bronze()
    prev_listings = bronze.notes.get("history_listings", {})
    listings = dict(prev_listings)
    for feed in (*FEEDS, ASSIGNMENTS):
        location = Location(warehouse.spark, table_path(data_dir, feed.name))
        if location.exists():
            bronze.attach(feed.name, str(location), feed.bronze_schema)
            listings[str(location)] = hashlib.sha256(
                repr(location.files()).encode()
            ).hexdigest()
    if listings != prev_listings:
        bronze.commit(history_listings=listings)


def ingest(warehouse: Warehouse, lines: DataFrame) -> None:
    """Ingest the lines of delivered files, skipping files already ingested with the same content.

    Sources may reuse a file name every night. A file is new if its content differs from the latest
    file ingested under that name and it is not a replay of an earlier delivery.

    Ingestion is idempotent: the file manifest is committed atomically with the data, so a failed
    run can be retried without duplicating or losing a file. The same commit compacts deliveries
    that Silver has processed, so the directory count does not grow with each nightly run.
    """
    bronze = warehouse.bronze()
    lines = lines.withColumn("received_at", col("received_at").cast("timestamp_ntz"))
    if LANDED_FILES in bronze:
        new_files = materialize(
            _find_new_files(_fingerprint_files(lines), bronze.read(LANDED_FILES)),
            "new-files",
        )
        if new_files.isEmpty():
            return
        lines = lookup_join(
            lines, new_files, _FILE_KEY, "left_semi", spread_by="line_no"
        )
    lines = deliveries.archive_lines(
        lines, f"{warehouse.folder}/landing/{uuid.uuid4().hex}"
    )
    files = _fingerprint_files(lines).withColumn(
        "bronze_version", lit(bronze.version + 1)
    )
    tables = {**split_lines(lines), LANDED_FILES: files}
    bronze.append_all(tables)
    processed_bronze = warehouse.bronze(
        warehouse.silver().store.notes.get("bronze_version")
    )
    for name in tables:
        bronze.compact(name, up_to=processed_bronze)
    bronze.commit()


def split_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Split lines into parsed records per feed and quarantined lines, keyed by table name."""
    tables = {feed.name: deliveries.parse_records(lines, feed) for feed in FEEDS}
    return {**tables, REJECTED_LINES: deliveries.rejected_lines(lines)}


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Fingerprint each file's numbered lines. Summing their hashes allows partial aggregation."""
    line_hash = xxhash64("line_no", "line_text").cast("decimal(20, 0)")
    return lines.groupBy(_FILE_KEY).agg(
        F.sum(line_hash).alias("fingerprint"), F.max("received_at").alias("received_at")
    )


def _find_new_files(files: DataFrame, landed_files: DataFrame) -> DataFrame:
    latest_version = F.max("bronze_version").over(Window.partitionBy(_FILE_KEY))
    latest_files = landed_files.withColumn("last", latest_version).where(
        "bronze_version = last"
    )
    changed_files = files.join(latest_files, [*_FILE_KEY, "fingerprint"], "left_anti")
    return changed_files.join(landed_files, files.columns, "left_anti").select(
        _FILE_KEY
    )
