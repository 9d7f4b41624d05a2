"""Profile every raw column in a single scan, without shuffling raw rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    spark_partition_id,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from rosterlake.operators.joins import union_all
from rosterlake.sources.feeds import FEEDS, Feed

# Distinct counts have a standard error under 1%, and shares are within 0.5 percentage points.
_DISTINCT_SKETCH_BITS = 14
_TRACKED_VALUES = 500
# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def profile_sources(
    read_bronze: Callable[[Feed], DataFrame], min_share: float = 0.04
) -> DataFrame:
    """Count missing values exactly and estimate each column's cardinality and dominant value.

    The most frequent value is reported as dominant if it accounts for at least `min_share` of
    the rows, which helps identify skewed keys.
    """
    merged_top_k = call_function(
        "approx_top_k_combine", "frequent", lit(_TRACKED_VALUES)
    )
    column_stats = (
        union_all(_build_sketches(read_bronze(feed), feed) for feed in FEEDS)
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "blank_count")
            ),
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("distinct")).alias("distinct_values"),
            # The sketch counts nulls, so take the top two to get the most frequent non-null value.
            call_function("approx_top_k_estimate", merged_top_k, lit(2)).alias("top"),
        )
    )
    top_entry = get(F.filter("top", lambda entry: entry["item"].isNotNull()), 0)
    share = try_divide(top_entry["count"], "row_count")
    return column_stats.withColumns(
        {
            "dominant_value": when(share >= min_share, top_entry["item"]),
            "dominant_share": when(share >= min_share, share),
        }
    ).drop("top")


def _build_sketches(raw_df: DataFrame, feed: Feed) -> DataFrame:
    row_count = count("*")

    def build_column_sketch(column: str) -> Column:
        hashed = when(isnotnull(column), xxhash64(column))
        top_k = call_function("approx_top_k_accumulate", column, lit(_TRACKED_VALUES))
        return struct(
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(column)).alias("null_count"),
            count_if(trim(column) == "").alias("blank_count"),
            F.max(length(column)).alias("max_length"),
            hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS).alias("distinct"),
            top_k.alias("frequent"),
        )

    sketches = array(*map(build_column_sketch, feed.columns)).alias("columns")
    grouped = raw_df.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    # A global aggregate over zero rows yields empty sketches, so empty tables still get a profile.
    empty_df = raw_df.where(lit(False))
    return union_all([grouped.agg(sketches), empty_df.agg(sketches)]).select(
        lit(feed.name).alias("table_name"), inline("columns")
    )
