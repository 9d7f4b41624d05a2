"""Find document keys that occur more than once in a corpus.

Most text is unique, so this prefilter narrows deduplication to a small set of candidates. It
shuffles four bytes of each key and no text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.arrays import TextBatch, iter_chunk_groups, from_binary
from rosterlake.llm.parcels import pack_by_shard, shard_count, assign_shards

TEXT_BYTES_PER_SHARD = 16 << 20

_FIELDS = {"key": np.uint32, "doc_id": np.int64, "tag": np.int64, "reported": np.bool_}


class KeyEntries(NamedTuple):
    """Parallel arrays of keys, document ids, identifying tags and flags that force reporting."""

    key: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray
    reported: np.ndarray


def summarize_shared_keys(
    texts: DataFrame,
    extract_entries: Callable[[TextBatch], KeyEntries],
    summarize: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Summarize the entries with duplicate keys, grouped by document.

    There are no false negatives, and the false positive rate is about one in a few thousand. A key
    that repeats within a task is sent to its shard only once, so hot keys do not cause skew.

    Args:
        texts: DataFrame with `doc_id` and binary `text`. Row order must be stable across task
            retries, as it is when reading from files.
        extract_entries: Returns the key entries for a batch of texts.
        summarize: Receives the document ids and tags of all reported entries for a group of
            documents, sorted by id and then tag.
        schema: Output schema of `summarize`.
    """
    n_shards = shard_count(texts, TEXT_BYTES_PER_SHARD)

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in iter_chunk_groups(batches, TEXT_BYTES_PER_SHARD):
            field_chunks = zip(*map(extract_entries, chunks))
            key, doc_id, tag, reported = map(np.concatenate, field_chunks)
            has_earlier, has_later = _duplicate_masks(key)
            shard = assign_shards(
                np.where(has_earlier, doc_id.view(np.uint64), key), n_shards
            )
            reported |= has_earlier | has_later
            truncated_key = np.where(has_earlier, 0, key).astype(np.uint32)
            yield pa.record_batch(
                pack_by_shard(
                    shard, key=truncated_key, doc_id=doc_id, tag=tag, reported=reported
                )
            )

    def filter_candidates(packed: pa.Table) -> pa.Table:
        key, doc_id, tag, reported = (_decode_field(packed, name) for name in _FIELDS)
        mask = reported | np.logical_or(*_duplicate_masks(key))
        return pa.table(
            pack_by_shard(
                assign_shards(doc_id[mask], n_shards),
                doc_id=doc_id[mask],
                tag=tag[mask],
            )
        )

    def summarize_shard(packed: pa.Table) -> pa.Table:
        doc_id = _decode_field(packed, "doc_id")
        tag = _decode_field(packed, "tag")
        order = np.lexsort((tag, doc_id))
        return summarize(doc_id[order], tag[order])

    return (
        texts.mapInArrow(
            shard_entries,
            "shard int, key binary, doc_id binary, tag binary, reported binary",
        )
        .groupBy("shard")
        .applyInArrow(filter_candidates, "shard int, doc_id binary, tag binary")
        .groupBy("shard")
        .applyInArrow(summarize_shard, schema)
    )


def _decode_field(packed: pa.Table, name: str) -> np.ndarray:
    return from_binary(packed[name], _FIELDS[name])[0]


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of keys with an earlier duplicate and with a later one, in a fixed order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    has_earlier, has_later = np.zeros((2, len(keys)), bool)
    has_earlier[order[duplicate_indices + 1]] = True
    has_later[order[duplicate_indices]] = True
    return has_earlier, has_later
