"""Deep-shallow sorting of suffix buckets (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes by their first few bytes. Suffixes that remain tied have long
common prefixes, which quicksort would scan repeatedly, so each tied group is sorted with a blind
trie. Each step is vectorized with NumPy across all buckets in a call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rosterlake.llm.arrays import sliding_words64, lengths_to_offsets

SHALLOW_BYTES = 24

_COMPARISON_BATCH_SIZE = 4096


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Rank each suffix by its first `depth` bytes. Tied suffixes share the lowest rank.

    Args:
        data: The input bytes.
        starts: Suffix start offsets, grouped by bucket. Each suffix has at least `depth` bytes.
        bucket_sizes: Number of suffixes in each bucket. Bucket order is preserved.
        depth: Prefix length to compare. Suffixes that match on this many bytes are equal.
    """
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    ranks = _multikey_quicksort(data, starts, bucket_sizes, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and shallow_depth < depth:
        tries = _BlindTries(
            data, starts[tied] + shallow_depth, ranks[tied], depth - shallow_depth
        )
        ranks[tied] += tries.ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by three-way partitioning on 8-byte words.

    Only the partition equal to the pivot advances to the next word.
    """
    words = sliding_words64(data, ">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    ranks, suffix_ids = np.empty(len(starts), np.int64), np.arange(len(starts))
    base_rank = lengths_to_offsets(sizes)[:-1]
    prefix_len = np.zeros(len(sizes), np.int64)
    while True:
        is_active = (sizes > 1) & (prefix_len < depth)
        is_pending = np.repeat(is_active, sizes)
        ranks[suffix_ids[~is_pending]] = np.repeat(
            base_rank[~is_active], sizes[~is_active]
        )
        suffix_ids = suffix_ids[is_pending]
        if not len(suffix_ids):
            return ranks
        sizes = sizes[is_active]
        base_rank = base_rank[is_active]
        prefix_len = prefix_len[is_active]

        offsets = lengths_to_offsets(sizes)[:-1]
        word = words[starts[suffix_ids] + np.repeat(prefix_len, sizes)]
        pivot = np.repeat(
            word[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        below, above = word < pivot, word > pivot
        n_below = np.add.reduceat(below, offsets)
        n_above = np.add.reduceat(above, offsets)
        suffix_ids = np.concatenate(
            [suffix_ids.compress(mask) for mask in (below, below == above, above)]
        )
        base_rank = np.concatenate(
            [base_rank, base_rank + n_below, base_rank + sizes - n_above]
        )
        sizes = np.concatenate([n_below, sizes - n_below - n_above, n_above])
        prefix_len = np.concatenate([prefix_len, prefix_len + 8, prefix_len])


class _BlindTries:
    """One Patricia trie per group of strings. Nodes store only their branching bit position.

    Insertion follows the branching bits to a leaf, then compares the string with that leaf once to
    find the split position. A slot stores a node index or the bitwise complement of a leaf index.
    Node n owns slots 2n and 2n + 1, and the root slots come after all node slots.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
    ):
        count = len(starts)
        self._data = data
        self._starts = starts
        self._length = length
        self._root = 2 * count + groups
        self._slots = np.empty(self._root.max() + 1, np.int64)
        self._branch_bit = np.zeros(count, np.int64)
        self._nodes = 0

        pending = np.random.default_rng(0).permutation(count)
        self._slots[self._root[pending]] = ~pending
        pending = pending[self._slots[self._root[pending]] != ~pending]
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Rank each string within its group by counting the strings left of its trie path."""
        string_ids = np.arange(len(self._starts))
        subtree_sizes = np.zeros(2 * self._nodes, np.int64)
        for _, slot in self._descend(string_ids):
            np.add.at(subtree_sizes, slot, 1)
        ranks = np.zeros(len(string_ids), np.int64)
        for active, slot in self._descend(string_ids):
            ranks[active] += (slot & 1) * subtree_sizes[slot & ~1]
        return ranks

    def _insert(self, strings: np.ndarray) -> np.ndarray:
        """Insert at most one leaf per slot and return the strings deferred to the next pass."""
        split_bit = self._first_different_bit(
            strings, ~self._slots[self._slot_reached(strings)]
        )
        is_new = split_bit < 8 * self._length
        strings = strings[is_new]
        split_bit = split_bit[is_new]
        slot, first_idx = np.unique(
            self._slot_reached(strings, split_bit), return_index=True
        )

        node = self._nodes + np.arange(len(slot))
        side = self._bit(strings[first_idx], split_bit[first_idx])
        self._branch_bit[node] = split_bit[first_idx]
        self._slots[2 * node + side] = ~strings[first_idx]
        self._slots[2 * node + 1 - side] = self._slots[slot]
        self._slots[slot] = node
        self._nodes += len(slot)
        return np.delete(strings, first_idx)

    def _descend(
        self, strings: np.ndarray, stop_bit: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices of the strings still descending and their next slots."""
        active = np.arange(len(strings))
        slot = self._root[strings]
        while len(active):
            node = self._slots[slot]
            can_descend = node >= 0
            if stop_bit is not None:
                can_descend &= self._branch_bit[node] < stop_bit[active]
            active = active[can_descend]
            node = node[can_descend]
            slot = 2 * node + self._bit(strings[active], self._branch_bit[node])
            yield active, slot

    def _slot_reached(
        self, strings: np.ndarray, stop_bit: np.ndarray | None = None
    ) -> np.ndarray:
        final_slots = self._root[strings]
        for active, slot in self._descend(strings, stop_bit):
            final_slots[active] = slot
        return final_slots

    def _bit(self, strings: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return self._data[self._starts[strings] + (bit >> 3)] >> (7 - (bit & 7)) & 1

    def _first_different_bit(
        self, strings: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Return each pair's first differing bit position, or the length in bits if equal."""
        windows = sliding_window_view(self._data, self._length)
        split_bit = np.empty(len(strings), np.int64)
        for start in range(0, len(strings), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            diff = (
                windows[self._starts[strings[batch]]]
                ^ windows[self._starts[others[batch]]]
            )
            byte_idx = (diff != 0).argmax(axis=1)
            byte = diff[np.arange(len(byte_idx)), byte_idx]
            leading_zeros = 8 - np.frexp(byte.astype(np.float32))[1]
            split_bit[batch] = np.where(
                byte > 0, 8 * byte_idx + leading_zeros, 8 * self._length
            )
        return split_bit
