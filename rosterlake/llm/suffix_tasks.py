"""Executor-side batch processing for the repeated-span search.

A fragment is the `text` covered by consecutive windows, beginning at byte offset `start` of
document `doc_id`. `copies` is the number of identical fragments that the row represents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterlake.llm.anchors import MAX_WINDOW_BYTES, find_anchor_runs
from rosterlake.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    run_offsets,
    expand_spans,
    iter_text_chunks,
    to_lists,
)
from rosterlake.llm.deep_shallow import suffix_ranks
from rosterlake.llm.shared_keys import KeyEntries

RANGE_SCHEMA = "doc_id long, begins array<long>, ends array<long>"
FRAGMENT_SCHEMA = "anchor long, text binary, doc_id long, start long, copies long"

_MAX_FRAGMENT_WINDOWS = 1024
_SORT_BATCH_BYTES = 1 << 18
_COUNT_BITS = MAX_WINDOW_BYTES.bit_length()


@dataclass(frozen=True)
class SuffixTasks:
    """Search steps for windows of `window` bytes, anchored by n-grams of `gram` bytes."""

    window: int
    gram: int

    def entries(self, texts: TextBatch) -> KeyEntries:
        """Return one entry per run, keyed by anchor and tagged with its offset and window count."""
        start, count, anchor = find_anchor_runs(texts, self.window, self.gram)
        row = texts.row_at(start)
        tag = (start - texts.offsets[row]) << _COUNT_BITS | count
        return KeyEntries(anchor, texts["doc_id"][row], tag, np.zeros(len(tag), bool))

    def suspect_ranges(self, doc_id: np.ndarray, tag: np.ndarray) -> pa.Table:
        """Decode the tags of repeated anchors into per-document ranges of window offsets."""
        distinct = run_offsets(doc_id, tag)[:-1]
        begins = tag[distinct] >> _COUNT_BITS
        return _range_table(
            doc_id[distinct], begins, begins + (tag[distinct] & MAX_WINDOW_BYTES)
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split text segments into fragments whose windows share the same anchor."""
        for texts in iter_text_chunks(batches):
            start, count, anchor = find_anchor_runs(texts, self.window, self.gram)
            row = texts.row_at(start)
            # Periodic text produces one run per period. Merge these runs up to a length limit.
            group_bounds = run_offsets(row, anchor)
            offset_in_group = start - np.repeat(
                start[group_bounds[:-1]], np.diff(group_bounds)
            )
            fragment_bounds = run_offsets(
                row, anchor, offset_in_group // _MAX_FRAGMENT_WINDOWS
            )
            first = fragment_bounds[:-1]
            last = fragment_bounds[1:] - 1
            begins, ends = start[first], start[last] + count[last] + self.window - 1
            data, row = texts.data.tobytes(), row[first]
            fragments = [
                data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "anchor": anchor[first].view(np.int64),
                    "text": pa.array(fragments, pa.binary()),
                    "doc_id": texts["doc_id"][row],
                    "start": texts["start"][row] + begins - texts.offsets[row],
                    "copies": texts["copies"][row],
                }
            )

    def unique_ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort suffixes and yield the ranges of unique windows. Input must be sorted by anchor."""
        for batch in _rebatch_by_anchor(batches):
            fragments, copies = _deduplicate_fragments(batch)
            n_windows = np.diff(fragments.offsets) - self.window + 1
            bucket_sizes = np.diff(
                lengths_to_offsets(n_windows)[run_offsets(fragments["anchor"])]
            )
            starts = expand_spans(fragments.offsets[:-1], n_windows)
            ranks = suffix_ranks(fragments.data, starts, bucket_sizes, self.window)

            unique_starts = starts[
                np.bincount(ranks, np.repeat(copies, n_windows))[ranks] == 1
            ]
            row = fragments.row_at(unique_starts)
            begins = fragments["start"][row] + unique_starts - fragments.offsets[row]
            yield from _range_table(
                fragments["doc_id"][row], begins, begins + 1
            ).to_batches()


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor in a single batch."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_text_chunks(batches, _SORT_BATCH_BYTES):
        last_bucket_start = int(run_offsets(chunk["anchor"])[-2])
        if last_bucket_start:
            yield pa.concat_batches([*pending, chunk.rows.slice(0, last_bucket_start)])
            pending = []
        pending.append(chunk.rows.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _deduplicate_fragments(fragments: pa.RecordBatch) -> tuple[TextBatch, np.ndarray]:
    """Return the first occurrence of each fragment, in input order, and its total copy count."""
    codes = fragments["text"].dictionary_encode().indices.to_numpy()
    first_rows = np.unique(codes, return_index=True)[1]
    return TextBatch.of(fragments.take(first_rows)), np.bincount(
        codes, fragments["copies"].to_numpy()
    )


def _range_table(doc_id: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge adjacent ranges and return one row per consecutive run of the same `doc_id`."""
    is_boundary = np.ones(len(doc_id) + 1, bool)
    is_boundary[1:-1] = (doc_id[1:] != doc_id[:-1]) | (begins[1:] != ends[:-1])
    doc_id = doc_id[is_boundary[:-1]]
    begins = begins[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    offsets = run_offsets(doc_id)
    return pa.table(
        {
            "doc_id": doc_id[offsets[:-1]],
            "begins": to_lists(begins, offsets),
            "ends": to_lists(ends, offsets),
        }
    )
