"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into `m` segments, each with its own hash table. Search step `t` probes segment
`t % m` at radius `t // m`. Any code not found by step `t` differs in more than `t` bits, so a query
can terminate as soon as its kth verified distance is at most `t`.
"""

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    explode,
    isnan,
    isnull,
    lit,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from muster.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    expand_group_indices,
    concat_ranges,
    slice_by_weight,
)
from muster.llm.frames import bucket, deduplicate_by_id
from muster.workspace import materialise

CODES_PER_SHARD = 1 << 20
QUERIES_PER_BLOCK = 1 << 14
MIN_QUERIES_PER_BLOCK = 64

_ROWS_PER_STEP = 500_000


def binarize_vector(vector: Column) -> Column:
    """Encode a vector as one bit per element, set if it is positive, packed 64 bits per bigint.

    Null and NaN elements map to 0. A null or empty vector yields a null code.
    """

    def pack_word(start: Column) -> Column:
        def append_bit(acc: Column, x: Column) -> Column:
            return shiftleft(acc, 1).bitwiseOR(
                when((x > 0) & ~isnan(x), 1).otherwise(0)
            )

        return aggregate(F.slice(vector, start, 64), lit(0).cast("long"), append_bit)

    starts = sequence(lit(1), size(vector), lit(64))
    return when(size(vector) > 0, transform(starts, pack_word))


def find_nearest_codes(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Find the `k` nearest items to each query by Hamming distance, breaking ties by lowest id.

    Both inputs have an integer `id` and a `code`, an array of bigints. Items are partitioned into
    shards and queries into blocks, both of bounded size, and every block searches every shard.

    Returns `query_id`, a 1-based `rank`, `item_id` and `distance`. A query that is also an item is
    its own neighbour. Only codes of the same length are compared, so a query may get fewer than
    `k` rows. Rows are dropped if the id is null or the code is null, empty or contains a null.
    Duplicate ids are resolved by keeping the maximum code, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _prepare_codes(queries)
    items = _prepare_codes(items)
    n_queries = queries.count()
    n_shards = items.count() // CODES_PER_SHARD + 1
    cores_per_shard = items.sparkSession.sparkContext.defaultParallelism // n_shards
    min_blocks = min(cores_per_shard, n_queries // MIN_QUERIES_PER_BLOCK)
    n_blocks = max(n_queries // QUERIES_PER_BLOCK + 1, min_blocks)

    def replicate_to_cells(
        df: DataFrame, first_cell: Column, n_cells: int, stride: int
    ):
        cell_ids = sequence(
            first_cell, first_cell + (n_cells - 1) * stride, lit(stride)
        )
        replicated_df = df.select(explode(cell_ids), size("code"), "id", "code")
        replicated_df = replicated_df.toDF("cell", "width", "id", "code")
        return replicated_df.repartitionById(n_shards * n_blocks, "cell").groupBy(
            "cell", "width"
        )

    shard_top_k = (
        replicate_to_cells(queries, bucket(n_blocks, "id"), n_shards, n_blocks)
        .cogroup(
            replicate_to_cells(items, bucket(n_shards, "id") * n_blocks, n_blocks, 1)
        )
        .applyInArrow(
            partial(_search_shard, k=k), "query_id long, item_id long, distance int"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "item_id")
    )
    ranked_df = shard_top_k.select(
        "query_id", rank.alias("rank"), "item_id", "distance"
    )
    return ranked_df.where(col("rank") <= k)


def _prepare_codes(rows: DataFrame) -> DataFrame:
    codes = rows.select(col("id").cast("long"), col("code").cast("array<long>"))
    valid_codes = materialise(codes).where((size("code") > 0) & ~exists("code", isnull))
    return deduplicate_by_id(valid_codes, "id", "code")


def _search_shard(queries: pa.Table, items: pa.Table, *, k: int) -> pa.Table:
    def to_code_matrix(rows: pa.Table) -> np.ndarray:
        words = rows["code"].combine_chunks().flatten().to_numpy()
        return words.view(np.uint64).reshape(rows.num_rows, -1)

    items = items.sort_by("id")
    distances, rows = np.zeros((2, queries.num_rows, 0), np.int64)
    if queries.num_rows and items.num_rows:
        distances, rows = MultiIndex(
            to_code_matrix(items), min(k, items.num_rows)
        ).search(to_code_matrix(queries))
    return pa.table(
        {
            "query_id": np.repeat(queries["id"].to_numpy(), rows.shape[1]),
            "item_id": items["id"].to_numpy()[rows.ravel()],
            "distance": distances.ravel().astype(np.int32),
        }
    )


class _SegmentIndex:
    """Index of code rows, keyed by the value of a bit range within one 64-bit word."""

    def __init__(self, codes: np.ndarray, word: int, low_bit: int, high_bit: int):
        self._word = word
        self._low = low_bit
        self._mask = (1 << high_bit - low_bit) - 1
        values = self.values(codes)
        self.rows = np.argsort(values, kind="stable").astype(np.int32)
        self.bounds = sizes_to_offsets(
            np.bincount(values, minlength=self._mask + 1)
        ).astype(np.int32)

    def values(self, codes: np.ndarray) -> np.ndarray:
        return ((codes[:, self._word] >> self._low) & self._mask).view(np.int64)

    def flips(self, radius: int) -> np.ndarray:
        return np.flatnonzero(np.bitwise_count(np.arange(self._mask + 1)) == radius)


class MultiIndex:
    """A k-nearest-neighbour index over binary codes, given as rows of 64-bit words."""

    def __init__(self, codes: np.ndarray, k: int):
        # Ties are broken by row order, so only the first k copies of a code can be in a result.
        order = np.lexsort(codes.T)
        self._rows = np.sort(
            order[expand_group_indices(find_equal_runs(*codes[order].T)[1])[1] < k]
        )
        self._codes, self._k = codes[self._rows], k
        segments_per_word = math.ceil(64 / max(4, math.log2(len(self._rows))))
        bit_ranges = list(
            itertools.pairwise(
                64 * n // segments_per_word for n in range(segments_per_word + 1)
            )
        )
        words = range(codes.shape[1])
        self._segments = [
            _SegmentIndex(self._codes, word, *bits)
            for word in words
            for bits in bit_ranges
        ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's neighbours, nearest first."""
        n_codes = len(self._codes)
        n_bits = 64 * queries.shape[1]
        # Encode each neighbour as distance * n_codes + row, which sorts by distance and then row.
        best = np.full((len(queries), self._k), (n_bits + 1) * n_codes)
        active_queries = np.arange(len(queries))
        for step in range(n_bits + 1):
            radius, segment_index = divmod(step, len(self._segments))
            segment = self._segments[segment_index]
            flip_masks = segment.flips(radius)
            for query_batch in slice_by_weight(
                np.full(len(active_queries), len(flip_masks)), _ROWS_PER_STEP
            ):
                query_indices = np.repeat(active_queries[query_batch], len(flip_masks))
                probe_keys = (
                    segment.values(queries[active_queries[query_batch]])[:, None]
                    ^ flip_masks
                ).ravel()
                starts = segment.bounds[probe_keys]
                sizes = segment.bounds[probe_keys + 1] - starts
                for probe_batch in slice_by_weight(sizes, _ROWS_PER_STEP):
                    rows = segment.rows[
                        concat_ranges(starts[probe_batch], sizes[probe_batch])
                    ]
                    self._verify(
                        queries,
                        np.repeat(query_indices[probe_batch], sizes[probe_batch]),
                        rows,
                        best,
                    )
            active_queries = active_queries[best[active_queries, -1] // n_codes > step]
            if not len(active_queries):
                break
        return best // n_codes, self._rows[best % n_codes]

    def _verify(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        rows: np.ndarray,
        best: np.ndarray,
    ):
        """Compute the candidates' full Hamming distances and merge the closer ones into `best`."""
        distances = np.bitwise_count(queries[query_indices] ^ self._codes[rows]).sum(
            1, dtype=np.int64
        )
        candidates = distances * len(self._codes) + rows
        closer = np.flatnonzero(candidates < best[query_indices, -1])
        closer = closer[
            ~(best[query_indices[closer]] == candidates[closer, None]).any(axis=1)
        ]
        improved = np.unique(query_indices[closer])
        query_indices = np.concatenate(
            [query_indices[closer], np.repeat(improved, self._k)]
        )
        candidates = np.concatenate([candidates[closer], best[improved].ravel()])
        order = np.lexsort((candidates, query_indices))
        best[improved] = candidates[
            order[
                find_equal_runs(query_indices[order])[0][:, None] + np.arange(self._k)
            ]
        ]
