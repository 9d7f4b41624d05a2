"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    raise_error,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Layout of the 63-bit key, from most to least significant.
_GENERATION_BITS = 18
_BUCKET_BITS = 29
_RANK_BITS = 16


def assign_surrogate_keys(
    rows: DataFrame, natural_key: Sequence[str], name: str, generation: int = 0
) -> DataFrame:
    """Prepend a unique bigint surrogate key column `name`. Rows must be unique by `natural_key`.

    A plain hash would collide across billions of rows, and a global row number runs in one task.
    Instead, rows are hashed into half a billion buckets and numbered within each. This is unique
    by construction, fully parallel, and deterministic regardless of input partitioning.

    Keys from different generations never collide, so rows can be appended in a later generation
    without reading the table's existing keys.
    """
    if not 0 <= generation < 2**_GENERATION_BITS:
        raise ValueError(f"generation must be from 0 to {2**_GENERATION_BITS - 1}")
    rank = row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    surrogate_key = when(
        col("_rank") < 2**_RANK_BITS,
        shiftleft(col("_bucket") + (generation << _BUCKET_BITS), _RANK_BITS)
        + col("_rank"),
    ).otherwise(raise_error(f"too many rows share a bucket of {name}"))
    return (
        rows.withColumn("_bucket", _bucket(natural_key))
        .withColumn("_rank", rank)
        .select(surrogate_key.alias(name), *rows.columns)
    )


def candidate_surrogate_key(natural_key: Sequence[str]) -> Column:
    """Return a row's generation 0 key, assuming it ranks first in its bucket, as nearly all do."""
    return shiftleft(_bucket(natural_key), _RANK_BITS) + 1


def _bucket(natural_key: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*natural_key), 64 - _BUCKET_BITS)


def preserve_surrogate_keys(
    rows: DataFrame, existing: DataFrame, natural_key: Sequence[str], name: str
) -> DataFrame:
    """Reuse the surrogate key from `existing` for rows with a matching natural key."""
    existing_keys = existing.select(*natural_key, col(name).alias("_earlier_key"))
    return (
        rows.join(existing_keys, list(natural_key), "left")
        .withColumn(name, coalesce("_earlier_key", name))
        .select(rows.columns)
    )
