"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from rosterlake.operators.sieve import (
    is_large,
    should_use_bloom_filter,
    split_by_bloom_filter,
)
from rosterlake.sources.scratch import materialize

_SALT_BUCKETS_PER_TASK = 16
# Number of keys a single task can count in memory.
KEYS_PER_TASK = 1_000_000
# Hot key sample size as a fraction of KEYS_PER_TASK. Also bounds the size of the hot key list.
_SAMPLE_SHARE = 0.1


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies the window limit before the shuffle, so a hot key shuffles only one row per
    input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where("_position = 1")
        .drop("_position")
    )


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return duplicate keys with their exact `count`. Nulls compare as equal.

    Spark sizes tasks by compressed bytes, and IDs compress so well that tasks would spill while
    counting them. Large tables are therefore repartitioned based on their row count, which is
    computed eagerly unless passed as `row_count`.
    """
    if row_count is None and is_large(rows):
        row_count = rows.count()
    if row_count is None or row_count <= KEYS_PER_TASK:
        return rows.groupBy(*keys).count().where("count > 1")
    partial_counts = (
        _salt_hot_keys(rows.select(*keys), row_count)
        .repartition(row_count // KEYS_PER_TASK + 1, *keys, "_piece")
        .groupBy(*keys, "_piece")
        .count()
        .where("count > 1 OR _piece IS NOT NULL")
    )
    return (
        partial_counts.groupBy(*keys)
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )


def _salt_hot_keys(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a `_piece` salt: the input partition ID for keys duplicated in a sample, otherwise null.

    Sampling can affect partition balance, but never the counts.
    """
    key_hash = xxhash64(*keys.columns)
    sample = keys.sample(_SAMPLE_SHARE * KEYS_PER_TASK / row_count, seed=0)
    hot_keys = (
        sample.groupBy(key_hash.alias("_hot")).count().where("count > 1").select("_hot")
    )
    salt = when(isnotnull("_hot"), spark_partition_id())
    flagged_keys = keys.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
    return flagged_keys.select(*keys.columns, salt.alias("_piece"))


def keep_first_low_shuffle(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate like `keep_first`, but avoid shuffling a large table's rows with unique keys.

    Duplicate keys are found eagerly by shuffling only the key columns. If they account for most
    rows, this falls back to a full shuffle, which leaves the result partitioned by key.
    """
    if not should_use_bloom_filter(rows):
        return keep_first(rows, keys, order)
    row_count = rows.count()
    duplicate_keys = materialize(repeated_keys(rows, keys, row_count), "repeated-keys")
    if 2 * (duplicate_keys.agg(F.sum("count")).first()[0] or 0) > row_count:
        return keep_first(rows, keys, order)
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, duplicate_keys.select(*keys)
    )
    return unique_rows.unionByName(keep_first(possible_duplicates, keys, order))


def mark_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add a boolean column `name` that is true only for the first row of each key.

    All rows are retained, so a plain window would send a hot key to a single task. Instead, rows
    are ranked within salt buckets derived from the hash of `spread_by`, and only the first row of
    each bucket is ranked again across the whole key.
    """
    salts = _SALT_BUCKETS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order)) == 1
    )
    return (
        rows.withColumn("_heat", pmod(xxhash64(spread_by), lit(salts)))
        .withColumn("_heat", when(~is_first, col("_heat")))
        .withColumn(name, col("_heat").isNull() & is_first)
        .drop("_heat")
    )
