"""Read delivered CSV files line by line and separate valid records from rejected lines."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from rosterlake.functions.arithmetic import any_of
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.sources.feeds import FEEDS, LOAD_DATE, SOURCE_FILE, Feed, table_path
from rosterlake.sources.files import FileStatus, Location
from rosterlake.sources.literals import literal_table
from rosterlake.sources.scratch import materialize

EXTRACT_LINES = "extract_lines"
LINE_SCHEMA = (
    "file_name string, line_no bigint, feed_name string, received_at timestamp_ntz, "
    "line_text string"
)
_NO_TARGET = "none"
# Spark's default timestamp format would truncate `received_at` to milliseconds.
_ARCHIVE_OPTIONS = {
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Matches one CSV field: fully quoted with inner quotes doubled, or containing no quotes.
# Possessive quantifiers keep matching time linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_GLOB = "*.[cC][sS][vV]"


def read_csv_lines(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """Recursively read all CSV lines in a directory, including headers and blank lines.

    `received_at` is the file's modification time. Each non-CSV, empty or hidden file produces one
    row with a null line number and text, so that it is recorded in the quarantine.
    """
    text_df = spark.read.text(
        feed_dir, pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True
    )
    lines = _with_line_numbers(text_df).select(
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
        "line_no",
        lit(feed.name).alias("feed_name"),
        col("file_modification_time").cast("timestamp_ntz").alias("received_at"),
        col("value").alias("line_text"),
    )
    read_paths = {unquote(urlparse(file).path) for file in text_df.inputFiles()}
    all_files = Location(spark, feed_dir).files()
    skipped_files = [
        file for file in all_files if file.path not in read_paths or not file.length
    ]
    return union_all([lines, _skipped_file_rows(spark, skipped_files, feed.name)])


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines from an input directory's line table and per-feed subdirectories.

    Top-level CSV files belong to no feed, so they are recorded as skipped without being read.
    """
    root = Location(spark, input_dir)
    if not root.exists():
        raise FileNotFoundError(f"there is no input folder {input_dir}")
    entry_names = root.names()
    dfs = [
        read_csv_lines(spark, f"{input_dir}/{feed.name}", feed)
        for feed in FEEDS
        if feed.name in entry_names
    ]
    if top_level_csvs := [
        name for name in entry_names if name.lower().endswith(".csv")
    ]:
        files = [file for name in top_level_csvs for file in (root / name).files()]
        dfs.append(_skipped_file_rows(spark, files, feed_name=""))
    line_table_path = table_path(input_dir, EXTRACT_LINES)
    paths = [line_table_path] if Location(spark, line_table_path).exists() else []
    return union_all([spark.read.schema(LINE_SCHEMA).parquet(*paths), *dfs])


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, even when a file is split across tasks.

    Lines get consecutive IDs within a split. Cumulative line counts give each split's offset.
    """
    split_key = ["file_path", "file_block_start"]
    metadata_cols = [
        f"_metadata.{c}" for c in (*split_key, "file_name", "file_modification_time")
    ]
    indexed = text_df.select(
        "value", *metadata_cols, monotonically_increasing_id().alias("position")
    )
    lines = materialize(indexed, "delivered-lines")
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    split_offsets = (
        lines.groupBy(split_key)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .withColumn("shift", running_count - col("last_position"))
    )
    lines_with_offsets = lookup_join(
        lines,
        materialize(split_offsets, "file-parts"),
        split_key,
        "inner",
        spread_by="position",
        counted_in="lines",
    )
    return lines_with_offsets.withColumn("line_no", col("position") + col("shift"))


def _skipped_file_rows(
    spark: SparkSession, files: Sequence[FileStatus], feed_name: str
) -> DataFrame:
    files_df = literal_table(
        spark, map(FileStatus._asdict, files), "path: string, modified_ms: long"
    )
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        lit(feed_name).alias("feed_name"),
        timestamp_millis("modified_ms").cast("timestamp_ntz").alias("received_at"),
    )


def with_target(lines: DataFrame) -> DataFrame:
    """Add a `target` column naming each line's Bronze table, used to parse and reject lines."""
    is_known = col("feed_name").isin([feed.name for feed in FEEDS])
    return lines.withColumn(
        "target", when(is_known, col("feed_name")).otherwise(_NO_TARGET)
    )


def archive_lines(lines: DataFrame, landing_dir: str) -> DataFrame:
    """Write lines to a new landing directory as UTF-8 files and read them back.

    Each line is stored as JSON with its file name and line number. This preserves arbitrary
    content and lets a large source file be archived in parallel. The output is partitioned by
    feed to allow partition pruning.
    """
    with_target(lines).write.options(**_ARCHIVE_OPTIONS).partitionBy("target").json(
        landing_dir
    )
    return lines.sparkSession.read.schema(f"{LINE_SCHEMA}, target string").json(
        landing_dir
    )


def _is_header() -> Column:
    return col("line_no").eqNullSafe(1)


def _is_record_of(feed: Feed) -> Column:
    pattern = rf"\A(?=[^\r\n]*+\z){_FIELD}(?:,{_FIELD}){{{len(feed.columns) - 1}}}\z"
    return (col("target") == feed.name) & col("line_text").rlike(pattern)


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's well-formed lines into its all-string schema, only unquoting the values.

    Fields are extracted with the same regex that validates the line. `from_csv` is unsuitable: it
    silently repairs stray quotes, and drops or fails on some unusual characters.
    """
    fields = regexp_extract_all(concat("line_text", lit(",")), lit(f"({_FIELD}),"))
    values = [_unquote_field(f"fields[{index}]") for index in range(len(feed.columns))]
    return (
        lines.where(~_is_header() & _is_record_of(feed))
        .withColumn("fields", fields)
        .withColumn("record", struct(*values).cast(StructType.fromDDL(feed.csv_schema)))
        .selectExpr(
            "record.*", f"received_at AS {LOAD_DATE}", f"file_name AS {SOURCE_FILE}"
        )
    )


def _unquote_field(field: str) -> Column:
    """Unquote a CSV field. Empty fields become null, whether quoted or not."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that cannot be loaded into Bronze, with a rejection reason."""
    reason = (
        when(isnull("line_text"), "file_passed_over")
        .when(col("target") == _NO_TARGET, "unknown_feed")
        .when(col("line_text") == "", "empty")
        .otherwise("malformed")
    )
    is_valid = isnotnull("line_text") & any_of(_is_record_of(feed) for feed in FEEDS)
    rejected = lines.where(~_is_header() & ~is_valid)
    return rejected.select(
        "feed_name",
        "file_name",
        "line_no",
        "received_at",
        "line_text",
        reason.alias("reason"),
    )
