"""Helpers for packing many small records into a few binary rows to reduce shuffle overhead.

A Spark row costs far more than an eight-byte key, so each task sorts its records by destination
shard and emits one packed row per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from rosterlake.llm.arrays import run_offsets, mix64, to_binary


def shard_count(texts: DataFrame, bytes_per_shard: int) -> int:
    """Return the shard count needed for `bytes_per_shard`, at least one per shuffle partition."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, -(-total_bytes // bytes_per_shard))


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition integer keys uniformly across shards."""
    return (((mix64(keys) >> 32) * np.uint64(n_shards)) >> 32).astype(np.int32)


def group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices by shard, the distinct shard ids, and their group offsets."""
    downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    offsets = run_offsets(downcast_ids[order])
    return order, shard_ids[order[offsets[:-1]]], offsets


def pack_by_shard(shard_ids: np.ndarray, **fields: np.ndarray) -> dict[str, pa.Array]:
    """Pack records into Arrow arrays, with one row per `shard` and one binary column per field."""
    order, distinct_shards, offsets = group_by_shard(shard_ids)
    packed = {
        name: to_binary(values[order], offsets) for name, values in fields.items()
    }
    return {"shard": pa.array(distinct_shards), **packed}
