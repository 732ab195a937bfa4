"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for a subset of a text's suffixes.

Multikey quicksort sorts the suffixes up to a shallow depth. Groups that still share a prefix at
that depth are sorted with blind tries, which skip directly to the bytes where suffixes differ.
Each step is vectorized across all groups, so it takes only a few array operations.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from muster.llm.arrays import find_equal_runs, mix_hash
from muster.llm.text import sliding_uint64

SHALLOW_DEPTH = 28

# A quicksort key packs seven bytes of text, followed by how many of them are within the suffix.
_KEY_BYTES = 7
_KEY_MASKS = np.array([((1 << 8 * n) - 1) << (64 - 8 * n) for n in range(8)], np.uint64)
_SYMBOLS = 257


class Suffixes:
    """Suffixes of `data` that begin at `starts`, truncated to `lengths` bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._numbers = sliding_uint64(data)
        self._starts = starts
        self.lengths = lengths

    def keys(self, rows: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return order-preserving integer sort keys for up to seven bytes starting at `depth`."""
        n_bytes = np.minimum(self.lengths[rows] - depth, _KEY_BYTES)
        packed_bytes = (
            self._numbers[self._starts[rows] + depth].byteswap() & _KEY_MASKS[n_bytes]
        )
        return packed_bytes | n_bytes.astype(np.uint64)

    def symbols(self, rows: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the byte at `depth` plus one, or 0 at the end of the suffix."""
        byte = self._numbers[self._starts[rows] + depth].view(np.int64) & 0xFF
        return np.where(depth < self.lengths[rows], byte + 1, 0)

    def common_prefix(
        self, a: np.ndarray, b: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Return each pair's longest common prefix length, given the lower bound `min_lcp`."""
        max_lcp = np.minimum(self.lengths[a], self.lengths[b])
        depth = np.where(a == b, max_lcp, min_lcp)
        starts_a = self._starts[a]
        starts_b = self._starts[b]
        active = np.flatnonzero(depth < max_lcp)
        while len(active):
            offsets = depth[active]
            diff_bits = (
                self._numbers[starts_a[active] + offsets]
                ^ self._numbers[starts_b[active] + offsets]
            )
            offsets += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            depth[active] = offsets
            active = active[(diff_bits == 0) & (offsets < max_lcp[active])]
        return np.minimum(depth, max_lcp)


@dataclass(frozen=True)
class _UnsortedGroups:
    """Ranges of the suffix order that are not yet sorted, stored as one entry per suffix."""

    slots: np.ndarray
    labels: np.ndarray
    depth: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return _UnsortedGroups(self.slots[mask], self.labels[mask], self.depth[mask])


def deep_shallow_sort(suffixes: Suffixes, buckets: np.ndarray) -> np.ndarray:
    """Return the indices that sort the suffixes by bucket and then lexicographically."""
    order = np.argsort(buckets, kind="stable")
    run_starts, sizes = find_equal_runs(buckets[order])
    groups = _UnsortedGroups(
        np.arange(len(order)), np.repeat(run_starts, sizes), np.zeros_like(order)
    )
    groups = groups.where(np.repeat(sizes > 1, sizes))
    deep_labels = np.full(len(order), -1)
    while len(groups.slots):
        groups = _refine_groups(suffixes, order, groups, _quicksort_step)
        is_deep = groups.depth >= SHALLOW_DEPTH
        deep_labels[groups.slots[is_deep]] = groups.labels[is_deep]
        groups = groups.where(~is_deep)
    slots = np.flatnonzero(deep_labels >= 0)
    groups = _UnsortedGroups(
        slots, deep_labels[slots], np.full(len(slots), SHALLOW_DEPTH)
    )
    while len(groups.slots):
        groups = _refine_groups(suffixes, order, groups, _blind_trie_step)
    return order


def _refine_groups(
    suffixes: Suffixes,
    order: np.ndarray,
    groups: _UnsortedGroups,
    partition_fn: Callable,
) -> _UnsortedGroups:
    """Partition each group in place around a pseudorandom pivot and return unsorted subgroups."""
    rows = order[groups.slots]
    run_starts, sizes = find_equal_runs(groups.labels)
    pivot_offsets = (mix_hash(rows[run_starts], sizes) >> 1).view(np.int64) % sizes
    ranks, depth, is_exhausted = partition_fn(
        suffixes, rows, np.repeat(run_starts + pivot_offsets, sizes), groups.depth
    )
    subgroup_keys = groups.labels * (int(ranks.max()) + 1) + ranks
    permutation = np.argsort(subgroup_keys, kind="stable")
    order[groups.slots] = rows[permutation]
    run_starts, sizes = find_equal_runs(subgroup_keys[permutation])
    refined = _UnsortedGroups(
        groups.slots, np.repeat(groups.slots[run_starts], sizes), depth[permutation]
    )
    return refined.where(np.repeat(sizes > 1, sizes) & ~is_exhausted[permutation])


def _quicksort_step(
    suffixes: Suffixes, rows: np.ndarray, pivots: np.ndarray, depth: np.ndarray
):
    """Three-way partition by the next key. Depth advances only for keys equal to the pivot."""
    keys = suffixes.keys(rows, depth)
    is_equal = keys == keys[pivots]
    is_greater = keys > keys[pivots]
    return (
        is_equal + 2 * is_greater,
        depth + _KEY_BYTES * is_equal,
        is_equal & (keys & 0xFF < _KEY_BYTES),
    )


def _blind_trie_step(
    suffixes: Suffixes, rows: np.ndarray, leaves: np.ndarray, depth: np.ndarray
):
    """Partition suffixes by where they branch off the path to one leaf of each trie.

    A node stores only its depth and an edge only its first byte. Suffixes that branch off through
    the same edge form a subtrie. Ranks follow traversal order: subtries with a lower byte by
    increasing depth, then the leaf, then subtries with a higher byte by decreasing depth.
    """
    branch_depth = suffixes.common_prefix(rows, rows[leaves], depth)
    edge = suffixes.symbols(rows, branch_depth)
    leaf_edge = suffixes.symbols(rows[leaves], branch_depth)
    leaf_rank = int(branch_depth.max()) + 1
    traversal_rank = leaf_rank + np.sign(edge - leaf_edge) * (leaf_rank - branch_depth)
    return traversal_rank * _SYMBOLS + edge, branch_depth + 1, edge == 0


@dataclass(frozen=True)
class SuffixArray:
    """Each suffix's `rank` and, by rank, its common prefix length `lcp` with its predecessor."""

    rank: np.ndarray
    lcp: np.ndarray

    @classmethod
    def build(cls, suffixes: Suffixes, buckets: np.ndarray) -> Self:
        """Build the rank and LCP arrays. The LCP of suffixes in different buckets is 0."""
        order = deep_shallow_sort(suffixes, buckets)
        rank = np.empty_like(order)
        lcp = np.zeros(len(order) + 1, np.int32)
        rank[order] = np.arange(len(order))
        same_bucket = np.flatnonzero(buckets[order[1:]] == buckets[order[:-1]]) + 1
        lcp[same_bucket] = suffixes.common_prefix(
            order[same_bucket], order[same_bucket - 1], np.zeros_like(same_bucket)
        )
        return cls(rank, lcp)

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix that each suffix shares with any other."""
        return np.maximum(self.lcp[self.rank], self.lcp[self.rank + 1])

    def prefix_ids(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return group ids that are equal for suffixes sharing their first `length` bytes."""
        return np.cumsum(self.lcp < length)[self.rank[rows]]
