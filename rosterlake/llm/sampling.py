"""Size-limited sampling for model training. Samples depend only on ids and are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64


def approximate_sample(
    df: DataFrame, id_column: str, n_target: int, n_total: int
) -> DataFrame:
    """Sample about `n_target` of `n_total` rows without a shuffle, or all if within the target."""
    return (
        df
        if n_total <= n_target
        else df.where(_uniform_hash(id_column) < n_target / n_total)
    )


def bounded_sample(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows in a deterministic order.

    Downsample large tables with `approximate_sample` first.
    """
    return df.orderBy(_uniform_hash(id_column), id_column).limit(limit)


def _uniform_hash(id_column: str) -> Column:
    return xxhash64(lit("sample"), id_column) / 2.0**64 + 0.5
