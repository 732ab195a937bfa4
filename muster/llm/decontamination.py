"""Benchmark decontamination of training documents using greedy string tiling (Wise, 1993).

A tile is a contiguous word sequence shared by a benchmark item and a document. Tiles are matched
longest first and never overlap, so an item is still detected when its sentences are reordered or
a few words are changed, while a phrase repeated in a document counts only once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from muster.llm.arrays import find_equal_runs, find, concat_ranges
from muster.llm.bloom import filter_by_id
from muster.llm.frames import (
    broadcast_model,
    bucket,
    select_id_and_text,
    deduplicate_by_id,
)
from muster.llm.text import (
    RollingHash,
    clean_text,
    tokenize_lowercase,
    iter_text_chunks,
)

_FILTER_BITS = 24
_FIRST_SEARCH_LENGTH = 32
_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_OVERLAPS_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        item_id=pa.int64(),
        coverage=pa.float64(),
        tiles=pa.list_(_TILE_TYPE),
    )
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile: int = 4,
    long_tile: float = math.inf,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find (document, item) pairs where tiles cover at least `min_coverage` of the item's words.

    `benchmark` has an integer `item_id` and a `text`. Case and punctuation are ignored. A tile has
    at least `min_tile` words, so shorter, empty and null texts never match. The benchmark is split
    by size and broadcast in blocks of about `block_bytes`; each block costs one scan of the
    documents, which are never shuffled. A single tile of at least `long_tile` words counts as a
    match regardless of coverage, which catches excerpts of long items.

    Returns `doc_id`, `item_id`, `coverage` and the `tiles` as word offsets. In both inputs, rows
    with a null id are dropped, duplicate ids are resolved by keeping the maximum text, and other
    columns are ignored.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1."
        )
    corpus = deduplicate_by_id(select_id_and_text(docs))
    items = benchmark.select(
        col("item_id").cast("long"), clean_text("text").alias("text")
    )
    items = deduplicate_by_id(items, "item_id")
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)

    def scan_block(block: int) -> DataFrame:
        index = _SeedIndex(
            items.where(bucket(n_blocks, "item_id") == block).toArrow(), min_tile
        )
        broadcast_index = broadcast_model(docs.sparkSession, index)
        tile_batches = partial(
            _tile_documents, broadcast_index, min_coverage, long_tile
        )
        return corpus.mapInArrow(tile_batches, from_arrow_schema(_OVERLAPS_SCHEMA))

    return reduce(DataFrame.union, map(scan_block, range(n_blocks)))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return one row per document, flagging those that `find_overlaps` matches to an item.

    Returns `doc_id`, `contaminated`, the sorted `item_ids` and their maximum `coverage`, which is 0
    for a clean document.
    """
    overlaps = find_overlaps(docs, benchmark, **kwargs).groupBy("doc_id")
    overlaps = overlaps.agg(
        collect_list("item_id").alias("items"), F.max("coverage").alias("coverage")
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(overlaps.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        sort_array(coalesce("items", array().cast("array<long>"))).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Filter out the documents matched by `find_overlaps`, preserving all columns."""
    unique_docs = deduplicate_by_id(docs)
    return filter_by_id(
        unique_docs, find_overlaps(unique_docs, benchmark, **kwargs), keep=False
    )


def greedy_string_tiling(
    a: np.ndarray, b: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two token hash sequences, returning (start in `a`, start in `b`, length) per tile.

    The search length is halved until it reaches `min_tile`. At each length, Karp-Rabin hashes of
    unmarked windows seed the maximal matches, which are marked longest first, with ties broken by
    earliest position. The remainder of a partially occluded match is found by the next scan.
    """
    hashes = RollingHash(a), RollingHash(b)
    unmarked = np.ones(len(a), bool), np.ones(len(b), bool)
    tiles = []
    search_length = max(min_tile, _FIRST_SEARCH_LENGTH)
    while True:
        longest_occluded = 0
        for length, i, j in _find_maximal_matches(
            a, b, hashes, unmarked, search_length
        ):
            if length < longest_occluded:
                break
            if unmarked[0][i : i + length].all() and unmarked[1][j : j + length].all():
                unmarked[0][i : i + length] = unmarked[1][j : j + length] = False
                tiles.append((i, j, length))
            else:
                longest_occluded = length
        if not longest_occluded:
            if search_length == min_tile:
                return sorted(tiles)
            search_length = max(min_tile, search_length // 2)


def _find_maximal_matches(
    a: np.ndarray, b: np.ndarray, hashes: tuple, unmarked: tuple, search_length: int
) -> list[tuple[int, int, int]]:
    """Return the length and starts of maximal unmarked matches of at least `search_length`."""
    starts_a, starts_b = (
        _find_unmarked_windows(mask, search_length) for mask in unmarked
    )
    keys_a = hashes[0].windows(search_length)[starts_a]
    keys_b = hashes[1].windows(search_length)[starts_b]
    starts_by_key = defaultdict(list)
    for n in find(np.sort(keys_a), keys_b)[0]:
        starts_by_key[keys_b[n]].append(starts_b[n])
    starts_by_key = {key: np.array(starts) for key, starts in starts_by_key.items()}
    matches = []
    for i, key in zip(starts_a.tolist(), keys_a):
        if (candidates := starts_by_key.get(key)) is None:
            continue
        if i and unmarked[0][i - 1]:
            candidates = candidates[
                (candidates == 0)
                | ~unmarked[1][candidates - 1]
                | (b[candidates - 1] != a[i - 1])
            ]
        for j in candidates.tolist():
            n = min(len(a) - i, len(b) - j)
            equal = (
                (a[i : i + n] == b[j : j + n])
                & unmarked[0][i : i + n]
                & unmarked[1][j : j + n]
            )
            if (length := n if equal.all() else int(equal.argmin())) >= search_length:
                matches.append((length, i, j))
    return sorted(matches, key=lambda match: -match[0])


def _find_unmarked_windows(unmarked: np.ndarray, width: int) -> np.ndarray:
    n_marked = np.append(0, np.cumsum(~unmarked))
    return np.flatnonzero(n_marked[width:] == n_marked[:-width])


class _SeedIndex:
    """Index of the seeds (`width`-word n-grams) in a block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, width: int):
        words = tokenize_lowercase(items["text"].combine_chunks())
        self.width = width
        self.ids = items["item_id"].to_numpy()
        self.words = words.hashes()
        self.bounds = words.bounds
        self.owners = words.owners()
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts() - width + 1, 0)
        )
        seeds = RollingHash(self.words).windows(width)[positions]
        order = np.argsort(seeds, kind="stable")
        self.first, self.counts = find_equal_runs(seeds[order])
        self.seeds = seeds[order[self.first]]
        self.places = positions[order]
        self.shift = 64 - min(_FILTER_BITS, len(seeds).bit_length() + 6)
        self.may_hold = np.zeros(1 << 64 - self.shift, bool)
        self.may_hold[self.seeds >> self.shift] = True

    def join(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `word_hashes` that match a seed, and the matching seed indices."""
        windows = RollingHash(word_hashes).windows(self.width)
        candidate_positions = np.flatnonzero(
            self.may_hold[(windows >> self.shift).view(np.int64)]
        )
        matched, seed_indices = find(self.seeds, windows[candidate_positions])
        return candidate_positions[matched], seed_indices

    def candidates(
        self, seed_indices: np.ndarray, min_coverage: float, long_tile: float
    ) -> np.ndarray:
        """Return the items with enough seed coverage, which is an upper bound on tile coverage."""
        seed_indices = np.unique(seed_indices)
        positions = np.sort(
            self.places[
                concat_ranges(self.first[seed_indices], self.counts[seed_indices])
            ]
        )
        n_new_words = np.minimum(
            np.diff(positions, append=len(self.words) + self.width), self.width
        )
        run_starts, _ = find_equal_runs(self.owners[positions])
        items = self.owners[positions[run_starts]]
        lengths = self.bounds[items + 1] - self.bounds[items]
        n_covered = np.add.reduceat(n_new_words, run_starts)
        return items[(n_covered / lengths >= min_coverage) | (n_covered >= long_tile)]


def _tile_documents(
    index: Broadcast,
    min_coverage: float,
    long_tile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seed_index: _SeedIndex = index.value
    for chunk in iter_text_chunks(batches):
        words = tokenize_lowercase(chunk["text"])
        rows = []
        hashes = words.hashes()
        positions, seeds = seed_index.join(hashes)
        hit_offsets = np.searchsorted(positions, words.bounds)
        for doc in np.flatnonzero(np.diff(hit_offsets)):
            doc_hashes = hashes[words.bounds[doc] : words.bounds[doc + 1]]
            for item in seed_index.candidates(
                seeds[hit_offsets[doc] : hit_offsets[doc + 1]], min_coverage, long_tile
            ):
                item_hashes = seed_index.words[
                    seed_index.bounds[item] : seed_index.bounds[item + 1]
                ]
                tiles = greedy_string_tiling(item_hashes, doc_hashes, seed_index.width)
                lengths = [0, *(length for _, _, length in tiles)]
                coverage = sum(lengths) / len(item_hashes)
                if coverage >= min_coverage or max(lengths) >= long_tile:
                    row = (
                        chunk["doc_id"][doc].as_py(),
                        seed_index.ids[item],
                        coverage,
                        tiles,
                    )
                    rows.append(dict(zip(_OVERLAPS_SCHEMA.names, row)))
        yield pa.RecordBatch.from_pylist(rows, _OVERLAPS_SCHEMA)
