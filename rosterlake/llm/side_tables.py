"""Join narrow side tables, such as filter results or fingerprints, to the wide documents table.

Three join strategies produce the same rows. The first one that fits the size limits is used.

1. Broadcast the side table.
2. Broadcast its ids as an exact bitmap with 64 consecutive ids per row. Filters then shuffle no
   text, and joins shuffle only matching documents. Sequential ids compress best; random ids do not
   benefit.
3. Shuffle both tables by id, which is not skewed. Documents already bucketed by `doc_id` are not
   shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import IntegralType

from rosterlake.operators.joins import estimated_bytes
from rosterlake.sources.scratch import materialize

# Side tables have their own broadcast thresholds because broadcasting avoids shuffling all text.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 500_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the broadcast byte and row limits."""
    return (
        estimated_bytes(df) <= MAX_BROADCAST_BYTES and df.count() <= MAX_BROADCAST_ROWS
    )


def join_documents(
    docs: DataFrame, side_table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `docs` to a file-backed side table on `doc_id`. `how` must be "inner" or "left"."""
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if is_broadcastable(side_table):
        return docs.join(broadcast(side_table), "doc_id", how)
    bitmap = _try_build_bitmap(docs, side_table)
    if bitmap is None:
        return docs.join(side_table, "doc_id", how)
    joined = _filter_by_bitmap(docs, bitmap, "left_semi").join(side_table, "doc_id")
    if how == "inner":
        return joined
    unmatched = _filter_by_bitmap(docs, bitmap, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, preserving the schema."""
    return _filter_by_id(docs, ids, "left_semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `ids`, preserving the schema."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    materialized_ids = materialize(ids.select("doc_id"), "ids")
    join_condition = docs["doc_id"] == materialized_ids["doc_id"]
    if is_broadcastable(materialized_ids):
        return docs.join(broadcast(materialized_ids), join_condition, how)
    bitmap = _try_build_bitmap(docs, materialized_ids)
    if bitmap is None:
        return docs.join(materialized_ids, join_condition, how)
    return _filter_by_bitmap(docs, bitmap, how)


def _try_build_bitmap(docs: DataFrame, side_table: DataFrame) -> DataFrame | None:
    """Build a (`word`, `bits`) bitmap of the side table's ids.

    Return None if either table has non-integer ids or the bitmap is too large to broadcast.
    """
    if not all(
        isinstance(df.schema["doc_id"].dataType, IntegralType)
        for df in (docs, side_table)
    ):
        return None
    word_index, mask = _bitmap_position(side_table["doc_id"])
    packed = side_table.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    bitmap = materialize(packed, "id-bitmap")
    return bitmap if is_broadcastable(bitmap) else None


def _filter_by_bitmap(docs: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
    word_index, mask = _bitmap_position(docs["doc_id"])
    is_set = (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(mask) != 0)
    return docs.join(broadcast(bitmap), is_set, how)


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the 64-bit word index and bit mask for an id."""
    long_id = doc_id.cast("long")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(long_id, 64).cast("int")
    )
    return shiftright(long_id, 6), mask
