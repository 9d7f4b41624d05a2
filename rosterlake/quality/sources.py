"""Data quality reports on the raw data, for the owners of the source systems."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from rosterlake.functions.text import is_integer, null_to_empty, parse_int, tidy
from rosterlake.model import silver
from rosterlake.operators.joins import union_all
from rosterlake.sources.feeds import (
    EMPLOYEES,
    FEEDS,
    REQUISITIONS,
    SOURCE_FILE,
    SURVEY,
    Feed,
)

BronzeReader = Callable[[Feed], DataFrame]


def source_prechecks(read_bronze: BronzeReader) -> DataFrame:
    """Run checks 7 to 11 on raw rows, per file, to find violations that cleaning would mask."""
    implied_status = silver.employment_status(col("termination_date"))
    employee_violations = _count_violations_per_file(
        silver.trim_and_cast(read_bronze(EMPLOYEES), EMPLOYEES),
        {
            8: count_if(col("termination_date") < col("hire_date")),
            9: count_if(~implied_status.eqNullSafe(col("employment_status"))),
        },
    )
    requisition_violations = _count_violations_per_file(
        silver.trim_and_cast(read_bronze(REQUISITIONS), REQUISITIONS),
        {11: count_if(col("closed_date") < col("opened_date"))},
    )
    return union_all(
        [employee_violations, requisition_violations, _survey_prechecks(read_bronze)]
    )


def _survey_prechecks(read_bronze: BronzeReader) -> DataFrame:
    category = tidy("category")
    # An integer too large to parse also counts as out of range.
    in_range = coalesce(
        parse_int("score").between(*silver.score_bounds(category)), lit(False)
    )
    out_of_range = is_integer("score") & category.isNotNull() & ~in_range
    # Pre-aggregate by file and employee so a shared login does not become a hot join key.
    grouped = read_bronze(SURVEY).groupBy(
        SOURCE_FILE, trim("employee_id").alias("employee_id")
    )
    counts = grouped.agg(
        count("*").alias("rows"), count_if(out_of_range).alias("off_scale")
    )
    known_ids = silver.record_keys(read_bronze(EMPLOYEES), EMPLOYEES).withColumn(
        "known", lit(True)
    )
    return _count_violations_per_file(
        counts.join(known_ids, "employee_id", "left"),
        {7: F.sum(when(isnull("known"), col("rows"))), 10: F.sum("off_scale")},
        file_rows=F.sum("rows"),
    )


def _count_violations_per_file(
    df: DataFrame,
    violation_counts: Mapping[int, Column],
    file_rows: Column | None = None,
) -> DataFrame:
    by_check = create_map(
        *(lit(part) for item in violation_counts.items() for part in item)
    )
    file_counts = df.groupBy(null_to_empty(SOURCE_FILE).alias("source_file")).agg(
        by_check.alias("by_check"),
        (count("*") if file_rows is None else file_rows).alias("file_rows"),
    )
    check_results = file_counts.select(
        "*", explode("by_check").alias("check_id", "violations")
    )
    return check_results.where("violations > 0").select(
        "check_id", "source_file", "violations", "file_rows"
    )


def repair_audit(read_bronze: BronzeReader) -> DataFrame:
    """Count each column's unchanged, nulled, trimmed and otherwise replaced Silver values."""
    return union_all(_count_repairs(read_bronze(feed), feed) for feed in FEEDS)


def _count_repairs(raw_df: DataFrame, feed: Feed) -> DataFrame:
    outcomes = ("unchanged", "nulled", "trimmed", "replaced")

    def classify_repair(column: str) -> Column:
        raw_value = col(f"raw.{column}")
        clean_value = col(column).cast("string")
        return (
            when(clean_value.eqNullSafe(raw_value), outcomes.index("unchanged"))
            .when(clean_value.isNull(), outcomes.index("nulled"))
            .when(clean_value == trim(raw_value), outcomes.index("trimmed"))
            .otherwise(outcomes.index("replaced"))
        )

    def count_outcomes(column: str) -> Column:
        counts = (
            count_if(col(column) == outcomes.index(name)).alias(name)
            for name in outcomes
        )
        return struct(lit(column).alias("column_name"), *counts)

    latest_records = silver.dedup_latest(raw_df, feed).withColumn(
        "raw", struct(*feed.columns)
    )
    return (
        silver.conform(latest_records, feed)
        .where(silver.is_usable(feed))
        .select(*(classify_repair(column).alias(column) for column in feed.columns))
        .agg(array(*map(count_outcomes, feed.columns)).alias("columns"))
        .select(lit(feed.name).alias("table_name"), inline("columns"))
    )
