"""Content-defined anchors (minimizers) for matching identical byte strings.

A window's anchor is its minimum n-gram hash. Identical windows always share an anchor and adjacent
windows usually do, so a text splits into a few runs of windows with one anchor each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rosterlake.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    sliding_words64,
    run_offsets,
    expand_spans,
)

MAX_WINDOW_BYTES = (1 << 16) - 1

_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 17) - 1)
_NO_WINDOW = ~np.uint64(0)


class AnchorRuns(NamedTuple):
    """Runs of `count` consecutive windows, beginning at `start`, that share an `anchor` n-gram."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(texts: TextBatch, window_size: int, gram_size: int) -> AnchorRuns:
    """Return anchor runs covering every window of `window_size` bytes within a single text.

    Two identical windows never belong to the same run, even if they overlap.
    """
    ends = texts.offsets[1:]
    tail_lengths = np.minimum(np.diff(texts.offsets), window_size - 1)
    invalid_starts = expand_spans(ends - tail_lengths, tail_lengths)
    runs = [
        AnchorRuns(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for block_start in range(0, len(texts.data) - window_size + 1, _STEP):
        hashes = _gram_hashes(
            texts.data[block_start : block_start + _STEP + window_size - 1], gram_size
        )
        # Pack the position into the low bits so ties resolve to the leftmost n-gram.
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minima(sort_keys, window_size - gram_size + 1)
        in_block = slice(
            *np.searchsorted(invalid_starts, [block_start, block_start + len(minima)])
        )
        minima[invalid_starts[in_block] - block_start] = _NO_WINDOW
        offsets = run_offsets(minima)
        is_valid = minima[offsets[:-1]] != _NO_WINDOW
        starts = offsets[:-1][is_valid]
        anchors = hashes[minima[starts] & _POSITION_MASK]
        runs.append(
            AnchorRuns(block_start + starts, np.diff(offsets)[is_valid], anchors)
        )
    return AnchorRuns(*map(np.concatenate, zip(*runs)))


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    covered = min(gram_size, 8)
    hashes = _mix_bits(
        sliding_words64(data)[: len(data) - covered + 1] << 8 * (8 - covered)
    )
    while covered < gram_size:
        step = min(covered, gram_size - covered)
        hashes = _mix_bits(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 32
    values *= GOLDEN_GAMMA
    values ^= values >> 29
    return values


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
