"""Parity sketches of shingle sets.

Each shingle flips one bit of the sketch, selected by its hash. Shingles shared by two sets cancel
out, so the Hamming distance between two sketches is at most the size of the sets' symmetric
difference. For sets that meet the similarity threshold, that difference has a bound d derived from
their size. When both sketches are split into segments, at most d segments differ.

A segment is a sparse vector of 2^32 bits and is shuffled as a 64-bit digest. To compute distances,
a sketch is folded down to a few bits per shingle, which preserves the bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from rosterlake.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    hash_spans,
    lengths_to_offsets,
    mix64,
    expand_spans,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FOLDED_BITS_PER_SHINGLE = 4


class SketchSegments(NamedTuple):
    """Per-segment arrays: set index (`owner`), size `band`, and a `key` hashing position and bits."""

    owner: np.ndarray
    band: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two texts' shingle sets is at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def shingle_sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
        starts, lengths = texts.words(_IS_WORD_BYTE)
        lowercase_bytes = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        n_words = np.diff(np.searchsorted(starts, texts.offsets))
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padding = self.shingle_words - 1
        padded_offsets = lengths_to_offsets(n_words + padding)
        word_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        word_hashes[expand_spans(padded_offsets[:-1], n_words)] = hash_spans(
            lowercase_bytes, starts, lengths
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + word_hashes[step : step + len(rolling_hashes)]
            )

        counts = np.maximum(n_words - padding, np.minimum(n_words, 1))
        hashes = mix64(rolling_hashes[expand_spans(padded_offsets[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence)
        return hashes[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        """Return 1.5x the segments a band's largest set needs, so frequent ones can be skipped."""
        return (3 * (self.max_difference(1 << band) + 1) + 1) // 2

    def segments(self, hashes: np.ndarray, offsets: np.ndarray) -> SketchSegments:
        """Sketch each set for every size band in which it can be the larger of a matching pair.

        Band b covers sizes in (2^(b - 1), 2^b]. Empty sets get no sketch.
        """
        sizes = np.diff(offsets)
        numerator, denominator = self.threshold.as_integer_ratio()
        min_band = _size_band(-(-sizes * numerator // denominator))
        max_band = _size_band(sizes)
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), n_bands)
        bands = expand_spans(min_band, n_bands)

        n_segments = self.segment_count(bands)
        n_shingles = sizes[set_ids]
        segment_offsets = lengths_to_offsets(n_segments)
        shingles = hashes[expand_spans(offsets[set_ids], n_shingles)]
        # The high 32 bits select the segment, preserving sort order; the low 32 select the bit.
        segment_ids = (
            (shingles >> 32).astype(np.int64) * np.repeat(n_segments, n_shingles)
        ) >> 32
        segment_sizes = np.bincount(
            segment_ids + np.repeat(segment_offsets[:-1], n_shingles),
            minlength=n_segments.sum(),
        )
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(mix64(shingles.astype(np.uint32)), out=prefix_xor[1:])
        boundary_xor = prefix_xor[lengths_to_offsets(segment_sizes)]

        segment_bands = np.repeat(bands, n_segments)
        position_hashes = mix64(
            (expand_spans(0, n_segments) << 8 | segment_bands) << 32
        )
        return SketchSegments(
            np.repeat(set_ids, n_segments),
            segment_bands,
            (boundary_xor[1:] ^ boundary_xor[:-1]) + position_hashes,
        )

    def may_link(self, distance: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether sets with a symmetric difference of at least `distance` can match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return distance * (denominator + numerator) <= size_sum * (
            denominator - numerator
        )

    def jaccard_if_linked(self, left: np.ndarray, right: np.ndarray) -> float | None:
        """Return the exact Jaccard similarity of two sorted sets, or None if below the threshold."""
        candidates = right[np.minimum(np.searchsorted(right, left), len(right) - 1)]
        overlap = int(np.count_nonzero(candidates == left))
        union_size = len(left) + len(right) - overlap
        return overlap / union_size if overlap >= self.threshold * union_size else None


def folded_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's sketch, folded to a common length, as a row of 64-bit words."""
    sizes = np.diff(offsets)
    n_words = int(sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    word_indices = np.repeat(np.arange(len(sizes)) * n_words, sizes) + (
        (hashes >> 6) % n_words
    ).astype(np.int64)
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(-1, n_words)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `sketch` to each folded sketch in `others`."""
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


def _size_band(size: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(size - 1, 0))[1].astype(np.int64)
