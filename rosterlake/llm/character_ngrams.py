"""Character n-gram presence features.

Each word is padded with a space on either side. Its features are all n-grams of three to five
characters, plus the whole padded word. Words are runs of ASCII letters, digits and non-ASCII
characters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from rosterlake.llm.arrays import (
    TextBatch,
    hash_spans,
    lengths_to_offsets,
    sorted_distinct,
    expand_spans,
)

NGRAM_LENGTHS = (3, 4, 5)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_32_BITS = (1 << 32) - 1


class NgramPresence(NamedTuple):
    """Distinct pairs where text `row[i]` contains the n-gram with hash `vocabulary[feature[i]]`."""

    row: np.ndarray
    feature: np.ndarray
    vocabulary: pd.Index


def ngram_presence(
    texts: TextBatch, vocabulary: pd.Index | None = None
) -> NgramPresence:
    """Extract the distinct n-grams of each text, restricted to `vocabulary` if provided."""
    starts, lengths = texts.words(_IS_WORD_BYTE)
    word_ids, word_hashes = pd.factorize(hash_spans(texts.data, starts, lengths))
    representatives = np.empty(len(word_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    ngram_word_ids, hashes = _word_ngrams(
        texts.data, starts[representatives], lengths[representatives]
    )
    if vocabulary is None:
        vocabulary = pd.Index(pd.unique(hashes))
    feature_ids = vocabulary.get_indexer(hashes)
    ngram_word_ids = ngram_word_ids[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    feature_ids = feature_ids[np.argsort(ngram_word_ids)]
    ngram_counts = np.bincount(ngram_word_ids, minlength=len(word_hashes))

    has_features = ngram_counts[word_ids] > 0
    row_ids, word_ids = _distinct_pairs(
        texts.row_at(starts[has_features]), word_ids[has_features]
    )
    row_features = feature_ids[
        expand_spans(lengths_to_offsets(ngram_counts)[word_ids], ngram_counts[word_ids])
    ]
    return NgramPresence(
        *_distinct_pairs(np.repeat(row_ids, ngram_counts[word_ids]), row_features),
        vocabulary,
    )


def _word_ngrams(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every n-gram in the given words."""
    offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(offsets[-1] + 1, ord(" "), np.uint8)
    padded[expand_spans(offsets[:-1] + 1, lengths)] = data[
        expand_spans(starts, lengths)
    ]
    char_offsets = np.flatnonzero(padded & 0xC0 != 0x80)
    word_boundaries = np.searchsorted(char_offsets, offsets)

    word_ids = np.arange(len(starts))
    ngram_word_ids = [word_ids]
    hashes = [hash_spans(padded, offsets[:-1], lengths + 2)]
    for length in NGRAM_LENGTHS:
        counts = np.maximum(np.diff(word_boundaries) - length + 1, 0)
        start_chars = expand_spans(word_boundaries[:-1], counts)
        start_bytes = char_offsets[start_chars]
        ngram_word_ids.append(np.repeat(word_ids, counts))
        hashes.append(
            hash_spans(
                padded, start_bytes, char_offsets[start_chars + length] - start_bytes
            )
        )
    return np.concatenate(ngram_word_ids), np.concatenate(hashes).view(np.int64)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_distinct(left << 32 | right)
    return pairs >> 32, pairs & _LOW_32_BITS
