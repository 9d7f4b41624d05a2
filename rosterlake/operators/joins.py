"""Skew-tolerant lookup joins and helpers for combining aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# Target number of rows per salt bucket of a join key.
ROWS_PER_SLICE = 1_000
MAX_SLICES = 100_000
# Caps the broadcast list of hot keys. Any other key accounts for less than 0.1% of the rows and
# is joined without salting.
MAX_HOT_KEYS = 1_000

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table, which is based on file sizes for stored tables."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame, size_factor: int = 1) -> bool:
    """Whether `times` Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) * size_factor <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join a large table to a lookup table of any size, handling skewed join keys.

    Equivalent to `rows.join(lookup, key, how)`. The lookup is broadcast if it fits the broadcast
    threshold. Otherwise, hot keys are salted and only their lookup rows are replicated.

    Args:
        rows: The large table.
        lookup: The lookup table.
        key: The join column, or a sequence of columns, which are compared null-safely.
        how: "inner", "left", "left_semi" or "left_anti".
        spread_by: A column that distinguishes rows with the same key. Its hash determines the
            salt, so partitioning is deterministic across task retries.
        keys_like: A table with a key distribution similar to `rows` that is cheaper to scan. Used
            to detect hot keys, which can affect partition balance but never the result.
        counted_in: A column of `lookup` with precomputed row counts per key, which avoids
            counting them again.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    if not isinstance(key, str):
        rows, lookup, keys_like = (
            None if table is None else table.withColumn("_key", struct(*key))
            for table in (rows, lookup, keys_like)
        )
        options = {
            "spread_by": spread_by,
            "keys_like": keys_like,
            "counted_in": counted_in,
        }
        return lookup_join(rows, lookup.drop(*key), "_key", how, **options).drop("_key")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    if counted_in:
        key_counts = lookup.select(key, col(counted_in).alias("count"))
    else:
        key_counts = (rows if keys_like is None else keys_like).groupBy(key).count()
    hot_keys = broadcast(_hot_keys(key_counts, key))
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    num_salts = coalesce("_slices", lit(1))
    salted_rows = rows.join(hot_keys, is_hot, "left").select(
        *rows.columns, pmod(xxhash64(spread_by), num_salts).alias("_slice")
    )
    replicated_lookup = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_slice")
    )
    return salted_rows.join(replicated_lookup, [key, "_slice"], how).drop("_slice")


def _hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    num_salts = least(ceil(col("count") / ROWS_PER_SLICE), lit(MAX_SLICES))
    return (
        key_counts.select(col(key).alias("_hot_key"), num_salts.alias("_slices"))
        .where("_slices > 1")
        .orderBy(desc("_slices"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def full_outer_join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join tables that each have one row per key and disjoint non-key columns.

    The join is null-safe and takes one shuffle for any number of tables. With no keys, it combines
    single-row tables.
    """
    if len(tables) == 1:
        return tables[0]
    combined = union_all(tables)
    aggs = [
        F.max(column).alias(column) for column in combined.columns if column not in keys
    ]
    return combined.groupBy(*keys).agg(*aggs)
