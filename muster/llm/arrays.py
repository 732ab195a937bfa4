"""NumPy helpers for hashing and for ragged arrays (groups stored contiguously in a flat array)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Each `salt` gives an independent hash function."""
    hashes = (
        values.astype(np.uint64, copy=False)
        + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_RATIO_64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per group. Empty groups sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in `sorted_values` and their first positions."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    matched = np.flatnonzero(sorted_values[positions] == queries)
    return matched, positions[matched]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with total weight at most `max_weight`. Oversized rows get their own."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
