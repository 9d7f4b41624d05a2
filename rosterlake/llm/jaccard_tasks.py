"""Executor-side batch processing for the Jaccard join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterlake.llm.arrays import (
    TextBatch,
    from_binary,
    run_offsets,
    expand_spans,
    iter_text_chunks,
    to_binary,
)
from rosterlake.llm.parity_sketch import Similarity, folded_sketches, hamming_distances
from rosterlake.llm.shared_keys import KeyEntries

PROFILE_SCHEMA = "doc_id long, n_shingles long, lone_share double"
SET_SCHEMA = "doc_id long, seniority long, digest binary, shingles binary"
SEGMENT_SCHEMA = (
    "doc_id long, seniority long, size long, band long, spare long, key long"
)
LINK_SCHEMA = "doc_id long, other_id long, jaccard double"

_LINK_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)
_BAND_BITS = 8
_NO_BAND = (1 << _BAND_BITS) - 1


@dataclass(frozen=True)
class JoinTasks:
    """The executor-side join steps for a given similarity configuration."""

    similarity: Similarity

    def entries(self, texts: TextBatch) -> KeyEntries:
        """Emit an entry per segment, tagged with set size and band, and a size entry per set."""
        hashes, offsets = self.similarity.shingle_sets(texts)
        row_idx, band, key = self.similarity.segments(hashes, offsets)
        row_idx = np.concatenate([row_idx, np.arange(len(texts))])
        band = np.concatenate([band, np.full(len(texts), _NO_BAND)])
        key = np.concatenate([key, np.zeros(len(texts), np.uint64)])
        tag = np.diff(offsets)[row_idx] << _BAND_BITS | band
        return KeyEntries(key, texts["doc_id"][row_idx], tag, band == _NO_BAND)

    def profiles(self, doc_id: np.ndarray, tag: np.ndarray) -> pa.Table:
        """Compute each set's size and the fraction of its segments that occur in no other set.

        The fraction is null if the set has too many unique segments to match anything.
        """
        runs = run_offsets(doc_id, tag)
        doc_id, tag = doc_id[runs[:-1]], tag[runs[:-1]]
        size, band = tag >> _BAND_BITS, tag & _NO_BAND
        is_sketch = band != _NO_BAND
        n_segments = self.similarity.segment_count(np.where(is_sketch, band, 0))
        n_unique = np.maximum(n_segments - np.diff(runs), 0)
        can_match = is_sketch & (n_unique <= self.similarity.max_difference(size))
        doc_starts = run_offsets(doc_id)[:-1]
        share = np.minimum.reduceat(
            np.where(can_match, n_unique / n_segments, np.inf), doc_starts
        )
        return pa.table(
            {
                "doc_id": doc_id[doc_starts],
                "n_shingles": np.maximum.reduceat(size, doc_starts),
                "lone_share": pa.array(share, mask=np.isinf(share)),
            }
        )

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each non-empty shingle set with a digest for deduplicating identical sets."""
        for texts in iter_text_chunks(batches):
            hashes, offsets = self.similarity.shingle_sets(texts)
            shingles = to_binary(hashes, offsets)
            digests = [
                hashlib.sha256(value.as_buffer()).digest()[:16] for value in shingles
            ]
            rows = texts.rows.select(["doc_id", "seniority"])
            rows = rows.append_column("digest", pa.array(digests))
            yield rows.append_column("shingles", shingles).filter(np.diff(offsets) > 0)

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a row per segment. `spare` is how many of its sketch's segments can be skipped."""
        renamed = (batch.rename_columns({"shingles": "text"}) for batch in batches)
        for sets in iter_text_chunks(renamed):
            hashes, offsets = from_binary(sets.rows["text"], np.uint64)
            row_idx, band, key = self.similarity.segments(hashes, offsets)
            size = np.diff(offsets)[row_idx]
            n_required = self.similarity.max_difference(size) + 1
            yield pa.record_batch(
                {
                    "doc_id": sets["doc_id"][row_idx],
                    "seniority": sets["seniority"][row_idx],
                    "size": size,
                    "band": band,
                    "spare": self.similarity.segment_count(band) - n_required,
                    "key": key.view(np.int64),
                }
            )

    def links_to_leaders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the document-leader pairs that meet the similarity threshold."""
        for batch in batches:
            pairs = zip(
                batch["doc_id"].to_pylist(),
                batch["leader"].to_pylist(),
                map(
                    self.similarity.jaccard_if_linked,
                    _split_sets(batch["shingles"]),
                    _split_sets(batch["leader_shingles"]),
                ),
            )
            yield from _link_table([pair for pair in pairs if pair[2]]).to_batches()

    def links_in_tile(self, tile: pa.Table, every_link: bool) -> pa.Table:
        """Find matches among sets that share a segment, within one block or between two.

        Unless `every_link` is set, pairs already in the same connected component are skipped.
        """
        ids = tile["doc_id"].to_pylist()
        block = tile["block"].to_numpy()
        labels = tile["component_id"].to_numpy().copy()
        hashes, offsets = from_binary(tile["shingles"], np.uint64)
        sets = np.split(hashes, offsets[1:-1])
        sizes = np.diff(offsets)
        sketches = folded_sketches(hashes, offsets)
        is_single_block = block.min() == block.max()
        links = []
        for row, candidates in enumerate(
            _earlier_rows_sharing_a_key(tile["keys"].combine_chunks())
        ):
            block_mask = is_single_block | (block[candidates] != block[row])
            candidates = candidates[block_mask & (labels[candidates] != labels[row])]
            distance = hamming_distances(sketches[row], sketches[candidates])
            can_match = self.similarity.may_link(
                distance, sizes[candidates] + sizes[row]
            )
            candidates = candidates[can_match][np.argsort(distance[can_match])]
            while len(candidates):
                other, candidates = candidates[0], candidates[1:]
                if jaccard := self.similarity.jaccard_if_linked(sets[row], sets[other]):
                    links.append((*sorted([ids[row], ids[other]]), jaccard))
                    if not every_link:
                        labels[labels == labels[row]] = labels[other]
                        candidates = candidates[labels[candidates] != labels[row]]
        return _link_table(links)


def _split_sets(column: pa.Array) -> list[np.ndarray]:
    hashes, offsets = from_binary(column, np.uint64)
    return np.split(hashes, offsets[1:-1])


def _link_table(links: list[tuple[int, int, float]]) -> pa.Table:
    return (
        pa.table(list(zip(*links)), schema=_LINK_ARROW_SCHEMA)
        if links
        else _LINK_ARROW_SCHEMA.empty_table()
    )


def _earlier_rows_sharing_a_key(key_lists: pa.ListArray) -> Iterator[np.ndarray]:
    keys = key_lists.flatten().to_numpy()
    counts = key_lists.value_lengths().to_numpy()
    order = np.argsort(keys, kind="stable")
    rows_by_key = np.repeat(np.arange(len(counts)), counts)[order]
    bucket_start = np.searchsorted(keys[order], keys)
    n_prior = np.argsort(order) - bucket_start
    for end, count in zip(np.cumsum(counts), counts):
        span = slice(end - count, end)
        yield np.flatnonzero(
            np.bincount(rows_by_key[expand_spans(bucket_start[span], n_prior[span])])
        )
