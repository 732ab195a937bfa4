"""DartMinHash (Christiani, 2020): batched MinHash signatures for weighted sets.

Each element has a weight-rank plane containing "darts": fixed pseudo-random points from a unit-rate
Poisson process. A dart hits a set if it lies below the element's weight in that set, so the
lowest-ranked dart that hits either of two sets hits both with probability equal to their weighted
Jaccard similarity. Each dart is hashed to one signature coordinate, which keeps the minimum rank.
Only about `size * log(size)` darts are generated per set for a signature of length `size`, instead
of one hash per element and coordinate.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np

from muster.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    mix_hash,
    slice_by_weight,
)

# Poisson(1) CDF scaled to uint64. A unit-area cell has over n darts if its hash exceeds entry n.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)
_DARTS_PER_STEP = 60_000


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return a signature of `n_hashes` 64-bit values for each weighted set, one per row.

    The sets are concatenated, with `sizes[i]` distinct hashed `elements` of positive weight in set
    `i`. The algorithm is fastest for weights near 1. All empty sets get the same signature.
    """
    n_darts = math.ceil(n_hashes * (math.log(n_hashes) + 2))
    min_ranks = np.full((len(sizes), n_hashes), np.inf)
    offsets = sizes_to_offsets(sizes)
    for batch in slice_by_weight(sizes + n_darts, _DARTS_PER_STEP):
        members = slice(offsets[batch.start], offsets[batch.stop])
        _fill_signatures(
            min_ranks[batch], elements[members], weights[members], sizes[batch], n_darts
        )
    # A rank effectively identifies its dart, so its bits can serve as the hash value.
    return min_ranks.view(np.uint64)


def _fill_signatures(
    min_ranks: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    n_darts: int,
) -> None:
    """Fill `min_ranks` with about `n_darts` darts per set, doubling while a coordinate is empty."""
    n_hashes = min_ranks.shape[1]
    set_ids = expand_group_indices(sizes)[0]
    max_ranks = n_darts / np.bincount(set_ids, weights)[set_ids]
    while len(set_ids):
        for element_idx, rank, dart_hash in _generate_darts(
            elements, weights, max_ranks
        ):
            coordinate = (((mix_hash(dart_hash) >> 32) * n_hashes) >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1),
                set_ids[element_idx] * n_hashes + coordinate,
                rank,
            )
        retry_idx = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[set_ids])
        set_ids = set_ids[retry_idx]
        elements = elements[retry_idx]
        weights = weights[retry_idx]
        max_ranks = 2 * max_ranks[retry_idx]


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple]:
    """Yield the element index, rank and hash of darts below each element's weight and max rank.

    Both axes are partitioned at 0, 1, 3, 7, 15 and so on. The region at weight level `v` and rank
    level `r` is a grid of `2**r` by `2**v` unit-area cells, so few cells cover any rectangle.
    """
    active_idx = np.arange(len(elements))
    for v in itertools.count():
        rows = active_idx = active_idx[weights[active_idx] > 2**v - 1]
        if not len(active_idx):
            return
        for r in itertools.count():
            rows = rows[max_ranks[rows] > 2**r - 1]
            if not len(rows):
                break
            cell_width = 2.0 ** (v - r)
            x_max = np.minimum((weights[rows] - (2**v - 1)) / cell_width, 2**r)
            y_max = np.minimum((max_ranks[rows] - (2**r - 1)) * cell_width, 2**v)
            grid_idx, dart_y, dart_hash = _generate_grid_darts(
                mix_hash(elements[rows], 64 * v + r), x_max, y_max
            )
            yield rows[grid_idx], 2**r - 1 + dart_y / cell_width, dart_hash


def _generate_grid_darts(
    seeds: np.ndarray, x_max: np.ndarray, y_max: np.ndarray
) -> tuple:
    """Return the grid index, y coordinate and hash of darts in the first `x_max` by `y_max` cells."""
    n_cols = np.ceil(x_max).astype(np.int64)
    grid_idx, cell_idx = expand_group_indices(n_cols * np.ceil(y_max).astype(np.int64))
    y, x = np.divmod(cell_idx, n_cols[grid_idx])
    cell_hashes = mix_hash(seeds[grid_idx], (y << 32) + x)
    layers = [np.flatnonzero(cell_hashes > _POISSON_CDF[0])]
    while len(layers[-1]) and len(layers) < len(_POISSON_CDF):
        layers.append(layers[-1][cell_hashes[layers[-1]] > _POISSON_CDF[len(layers)]])
    cell_idx = np.concatenate(layers)
    dart_hash = mix_hash(
        cell_hashes[cell_idx],
        np.repeat(np.arange(len(layers)), [len(layer) for layer in layers]),
    )
    grid_idx = grid_idx[cell_idx]
    dart_y = y[cell_idx] + (dart_hash >> 24) * 2.0**-40
    in_bounds = (
        x[cell_idx] + (dart_hash & 0xFFFFFF) * 2.0**-24 < x_max[grid_idx]
    ) & (dart_y < y_max[grid_idx])
    hits = np.flatnonzero(in_bounds)
    return grid_idx[hits], dart_y[hits], dart_hash[hits]
