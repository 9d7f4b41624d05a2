"""Bloom filter pruning, to select rows by key from a large table without shuffling the rest.

Keys are added to a size-capped Bloom filter, which is broadcast. It has no false negatives but
some false positives, so an exact check must follow. Too many keys hurt performance, but never
correctness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rosterlake.functions.arithmetic import bit_mask
from rosterlake.operators.joins import estimated_bytes, fits_broadcast
from rosterlake.sources.scratch import has_scratch_space

# Below this on-disk size, shuffling a table is faster than the extra jobs needed to avoid it.
LARGE_BYTES = 8 << 20
# Caps the filter's bit array at 64 MB.
MAX_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
# IDs compress so well that their file size underestimates their broadcast size.
_KEY_EXPANSION = 4


def is_large(rows: DataFrame) -> bool:
    """Return whether a table is large enough to justify extra work to reduce shuffle volume."""
    factor = float(
        rows.sparkSession.conf.get("spark.sql.sources.fileCompressionFactor")
    )
    return estimated_bytes(rows) > LARGE_BYTES * factor


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether a table is large and scratch space is available to materialize its keys."""
    return has_scratch_space(rows.sparkSession) and is_large(rows)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that might match `keys` and those that definitely do not.

    Nulls compare as equal. `keys` is read several times, so it should be materialized.
    """
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    # Equal values have equal hashes only if their types are the same.
    cast_keys = [
        col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    ]
    block_idx, word_idx, mask = _bloom_position(xxhash64(*cast_keys), num_blocks)
    words = [
        bit_or(when(col("word") == i, col("mask")).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom = broadcast(
        keys.select(
            block_idx.alias("_block"), word_idx.alias("word"), mask.alias("mask")
        )
        .groupBy("_block")
        .agg(array(*words).alias("_words"))
    )
    missing_bits = bitwise_not(col("_words")[word_idx]).bitwiseAND(mask)
    might_match = (block_idx == col("_block")) & (missing_bits == 0)
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of `keys`. For large tables, only likely matches are shuffled."""
    if _join_requires_shuffle(rows, keys):
        rows = split_by_bloom_filter(rows, keys)[0]
        keys = keys.hint("merge")
    return rows.join(keys, keys.columns, "left_semi").select(rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of `keys`. For large tables, only likely matches are shuffled."""
    if not _join_requires_shuffle(rows, keys):
        return rows.join(keys, keys.columns, "left_anti").select(rows.columns)
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return unmatched.unionByName(
        candidates.join(keys.hint("merge"), keys.columns, "left_anti")
    )


def _join_requires_shuffle(rows: DataFrame, keys: DataFrame) -> bool:
    return is_large(rows) and not fits_broadcast(keys, _KEY_EXPANSION)


def _bloom_position(key_hash: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, its word index in that block, and a mask of its three bits."""

    def extract_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    bits = [bit_mask(extract_index(shift, 64)) for shift in (1, 7, 13)]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return extract_index(23, num_blocks), extract_index(19, _WORDS_PER_BLOCK), mask
