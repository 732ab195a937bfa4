"""Exact substring deduplication across a corpus, using sparse suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is its short substring
with the lowest hash, so equal windows have equal anchors at equal offsets, and adjacent windows
usually share one. Only suffixes that start at an anchor's midpoint are sorted, once forwards and
once backwards. Two windows are equal if and only if they match far enough in both directions.
Hashes only select the suffixes to compare: every removal is verified by byte comparison.

1. Partition documents into shards of bounded size. Count anchors per shard, then shuffle the counts
   to find the anchors that occur more than once in the corpus.
2. In each shard, sort the suffixes at those anchors and mark local duplicates. Only the first copy
   of a passage is emitted as a candidate, however many the shard contains.
3. Shuffle the candidates by anchor and sort again. To avoid skew, windows of a hot anchor are keyed
   individually by a hash of all their bytes, so bucket size does not grow with anchor frequency.
4. Shuffle the marked spans back to their shards and remove them from the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from muster.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    find,
    group_sums,
    to_list_array,
    mix_hash,
    concat_ranges,
    slice_by_weight,
)
from muster.llm.frames import bucket, deduplicate_by_id, get_shuffle_partitions
from muster.llm.suffix_sort import SuffixArray, Suffixes
from muster.llm.text import TextBuffer, hash_spans

SHARD_BYTES = 16 << 20
MIN_SHARD_BYTES = 1 << 20
MIN_CROWD, MAX_CROWD = 256, 50_000

_WINDOWS_PER_BLOCK = 1 << 16
_SITES_PER_SORT = 100_000
_SITES_PER_BATCH = 10_000
_SITE_SCHEMA = (
    "key long, doc_id long, middle int, before int, after int, context binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap but never cross documents, and are all matched on the original input.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets
    with exclusive ends, and the remaining bytes in `kept`. That column is binary because a removal
    may split a character. Nothing is removed from null, empty or short texts. Rows with a null id
    are dropped, duplicate ids keep their greatest text, and other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    spark = docs.sparkSession
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    corpus = deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))
    n_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 1
    min_shards = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / MIN_SHARD_BYTES)
    )
    n_shards = max(min_shards, math.ceil(n_bytes / SHARD_BYTES))
    n_partitions = max(n_shards, get_shuffle_partitions(spark))
    processor = _WindowProcessor(min_bytes)
    anchors_per_partition = 2 * n_bytes / processor.n_offsets / n_partitions
    hot_key_threshold = min(max(anchors_per_partition / 8, MIN_CROWD), MAX_CROWD)

    def group_by_shard(rows: DataFrame):
        return rows.repartitionById(n_shards, "shard").groupBy("shard")

    shard_id = bucket(n_shards, "doc_id")

    def shard_corpus():
        # Every call builds the same plan, so Spark reuses one shuffle for all three reads.
        return group_by_shard(
            corpus.withColumn("shard", shard_id).toDF("doc_id", "text", "shard")
        )

    shared_anchors = (
        shard_corpus()
        .applyInArrow(
            lambda texts: processor.count_anchors(texts), "key long, shard int, n int"
        )
        .repartition(n_partitions, "key")
        .withColumn("n", F.sum("n").over(Window.partitionBy("key")))
        .where("n > 1")
        .select("shard", "key", (col("n") > hot_key_threshold).alias("crowded"))
    )
    spans = (
        shard_corpus()
        .cogroup(group_by_shard(shared_anchors))
        .applyInArrow(
            lambda texts, keys: processor.mark_within_shard(texts, keys), _SITE_SCHEMA
        )
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key", "doc_id", "middle")
        .mapInArrow(processor.mark_across_shards, "doc_id long, start long, end long")
    )
    docs_with_spans = shard_corpus().cogroup(
        group_by_shard(spans.withColumn("shard", shard_id))
    )
    return docs_with_spans.applyInArrow(_remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _AnchorSites:
    """Anchor occurrences, each covering the windows in `[middle - before, middle + after)`."""

    key: np.ndarray
    middle: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def __getitem__(self, rows) -> Self:
        return _AnchorSites(
            self.key[rows], self.middle[rows], self.before[rows], self.after[rows]
        )

    @classmethod
    def concat(cls, parts: list[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))


@dataclass(frozen=True)
class _Shard:
    """A shard's texts sorted by document id, so a smaller offset means an earlier occurrence."""

    ids: np.ndarray
    texts: TextBuffer

    @classmethod
    def of(cls, docs: pa.Table) -> Self:
        docs = docs.sort_by("doc_id")
        return cls(
            docs["doc_id"].to_numpy(), TextBuffer.of(docs["text"].combine_chunks())
        )

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.bounds, offsets, "right") - 1

    def rows(self, sites: _AnchorSites, *, settled: bool) -> pa.RecordBatch:
        """Convert sites to shuffle rows. Confirmed duplicates (`settled`) get a null context."""
        doc_indices = self.owners(sites.middle)
        sizes = sites.before + sites.after
        context = pa.nulls(len(doc_indices), pa.binary())
        if not settled:
            context = _to_binary_array(
                self.texts.data[concat_ranges(sites.middle - sites.before, sizes)],
                sizes,
            )
        return pa.record_batch(
            {
                "key": sites.key,
                "doc_id": self.ids[doc_indices],
                "middle": (sites.middle - self.texts.bounds[doc_indices]).astype(
                    np.int32
                ),
                "before": sites.before.astype(np.int32),
                "after": sites.after.astype(np.int32),
                "context": context,
            }
        )


class _WindowProcessor:
    """Executor-side duplicate detection for windows of `length` bytes."""

    def __init__(self, length: int):
        self.length = length
        self.anchor = min(32, 1 << (length // 2).bit_length() - 1)
        self.n_offsets = length - self.anchor + 1

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the occurrences of each anchor in a shard."""
        key_blocks = [
            np.zeros(0, np.int64),
            *(sites.key for sites in self._sites(_Shard.of(docs))),
        ]
        keys, counts = np.unique(np.concatenate(key_blocks), return_counts=True)
        shard_ids = pa.repeat(docs["shard"][0], len(keys))
        return pa.table({"key": keys, "shard": shard_ids, "n": counts.astype(np.int32)})

    def mark_within_shard(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return a shard's local duplicate spans and the sites to check against other shards."""
        shard = _Shard.of(docs)
        keys = shared_anchors["key"].to_numpy()
        hot_keys = keys[shared_anchors["crowded"].to_numpy()]
        batches = [shard.rows(_AnchorSites(*np.zeros((4, 0), np.int64)), settled=True)]
        for sites in self._shared_sites(shard, np.sort(keys)):
            _, duplicates, has_new_window = self._repeats(shard.texts.data, sites)
            starts, ends = _merge_spans(
                duplicates.middle - duplicates.before,
                duplicates.middle + duplicates.after,
            )
            shuffle_keys = mix_hash(starts, shard.ids[0]).view(np.int64)
            spans = _AnchorSites(
                shuffle_keys, starts, np.zeros_like(starts), ends - starts
            )
            batches.append(shard.rows(spans, settled=True))
            for candidates in self._routed(shard, sites[has_new_window], hot_keys):
                batches.append(shard.rows(candidates, settled=False))
        return pa.Table.from_batches(batches)

    def mark_across_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans among sites sorted by key and then by corpus position.

        Sites of a batch's last key that contain a new window are carried over to the next batch.
        """
        carryover = []
        for batch in batches:
            confirmed = batch.filter(batch["context"].is_null())
            yield _sites_to_span_batch(confirmed, _sites_from_rows(confirmed))
            rows = pa.concat_batches([*carryover, batch.drop_null()])
            if not rows.num_rows:
                continue
            sites = _sites_from_rows(rows)
            context = TextBuffer.of(rows["context"])
            sites = _AnchorSites(
                sites.key, context.bounds[:-1] + sites.before, sites.before, sites.after
            )
            duplicate_rows, duplicates, has_new_window = self._repeats(
                context.data, sites
            )
            yield _sites_to_span_batch(
                rows.select(["doc_id", "middle"]).take(duplicate_rows), duplicates
            )
            carryover = [rows.filter(has_new_window & (sites.key == sites.key[-1]))]

    def _sites(self, shard: _Shard) -> Iterator[_AnchorSites]:
        """Yield, block by block, anchor sites that together cover every window of the shard."""
        for block_start in range(
            0, len(shard.texts.data) - self.length + 1, _WINDOWS_PER_BLOCK
        ):
            block = shard.texts.data[
                block_start : block_start + _WINDOWS_PER_BLOCK + self.length - 1
            ]
            anchors, first_window, last_window = self._anchors(block)
            keys = hash_spans(block, anchors, np.full(len(anchors), self.anchor)).view(
                np.int64
            )
            middle = block_start + anchors + self.anchor // 2
            doc_indices = shard.owners(middle)
            start = np.maximum(
                block_start + first_window, shard.texts.bounds[doc_indices]
            )
            end = np.minimum(
                block_start + last_window + self.length,
                shard.texts.bounds[doc_indices + 1],
            )
            yield _AnchorSites(keys, middle, middle - start, end - middle)[
                end - start >= self.length
            ]

    def _anchors(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets of each anchor and of the first and last window selecting it."""
        hashes = np.ndarray(len(block) - 3, "<u4", block, strides=(1,)).copy()
        width = 4
        while True:
            hashes *= np.uint32(0x9E3779B1)
            if width == self.anchor:
                break
            hashes = (hashes ^ (hashes >> 15))[:-width] + hashes[width:]
            width = 2 * width
        minimizers = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
        n_covered = 1
        while n_covered < self.n_offsets:
            step = min(n_covered, self.n_offsets - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        last_window = np.append(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]), len(minimizers) - 1
        )
        return (
            minimizers[last_window] & 0x7FFFFFFF,
            np.append(0, last_window[:-1] + 1),
            last_window,
        )

    def _shared_sites(
        self, shard: _Shard, shared_keys: np.ndarray
    ) -> Iterator[_AnchorSites]:
        parts, n_sites = [], 0
        for sites in self._sites(shard):
            parts.append(sites[find(shared_keys, sites.key)[0]])
            n_sites += len(parts[-1].key)
            if n_sites >= _SITES_PER_SORT:
                yield _AnchorSites.concat(parts)
                parts, n_sites = [], 0
        if n_sites:
            yield _AnchorSites.concat(parts)

    def _repeats(
        self, data: np.ndarray, sites: _AnchorSites
    ) -> tuple[np.ndarray, _AnchorSites, np.ndarray]:
        """Find the windows that also occur in an earlier site with the same key.

        Returns the indices of the sites with duplicate windows, those sites trimmed to the bytes
        the duplicates cover, and a mask over all sites of those with a window not seen earlier.
        """
        n_sites = len(sites.key)
        forward = SuffixArray.build(
            Suffixes(data, sites.middle, sites.after), sites.key
        )
        reversed_suffixes = Suffixes(data[::-1], len(data) - sites.middle, sites.before)
        backward = SuffixArray.build(reversed_suffixes, sites.key)
        max_match_before = backward.longest_matches()
        max_match_after = forward.longest_matches()
        n_duplicates, before, after = np.zeros((3, n_sites), np.int64)
        for left in range(self.anchor // 2, self.length - self.anchor // 2 + 1):
            right = self.length - left
            rows = np.flatnonzero(
                (max_match_before >= left) & (max_match_after >= right)
            )
            window_ids = backward.prefix_ids(rows, left) * (
                n_sites + 1
            ) + forward.prefix_ids(rows, right)
            matched_rows = np.delete(rows, np.unique(window_ids, return_index=True)[1])
            n_duplicates[matched_rows] += 1
            before[matched_rows], after[matched_rows] = left, np.maximum(
                after[matched_rows], right
            )
        duplicate_rows = np.flatnonzero(n_duplicates)
        duplicates = _AnchorSites(sites.key, sites.middle, before, after)[
            duplicate_rows
        ]
        return duplicate_rows, duplicates, n_duplicates < self._n_windows(sites)

    def _n_windows(self, sites: _AnchorSites) -> np.ndarray:
        return sites.before + sites.after - self.length + 1

    def _routed(
        self, shard: _Shard, sites: _AnchorSites, hot_keys: np.ndarray
    ) -> Iterator[_AnchorSites]:
        """Yield sites in batches, splitting those of hot anchors into single rekeyed windows."""
        is_hot = np.isin(sites.key, hot_keys)
        regular_sites = sites[~is_hot]
        hot_sites = sites[is_hot]
        for start in range(0, len(regular_sites.key), _SITES_PER_BATCH):
            yield regular_sites[start : start + _SITES_PER_BATCH]
        for chunk in slice_by_weight(self._n_windows(hot_sites), _SITES_PER_BATCH):
            site_indices, shift = expand_group_indices(
                self._n_windows(hot_sites[chunk])
            )
            middle = hot_sites.middle[chunk][site_indices]
            before = hot_sites.before[chunk][site_indices] - shift
            keys = hash_spans(
                shard.texts.data,
                middle - before,
                np.full(len(site_indices), self.length),
            )
            yield _AnchorSites(
                keys.view(np.int64), middle, before, self.length - before
            )


def _sites_from_rows(rows: pa.RecordBatch) -> _AnchorSites:
    columns = ("key", "middle", "before", "after")
    return _AnchorSites(
        *(rows[column].to_numpy().astype(np.int64) for column in columns)
    )


def _sites_to_span_batch(rows: pa.RecordBatch, sites: _AnchorSites) -> pa.RecordBatch:
    middle = rows["middle"].to_numpy()
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "start": middle - sites.before,
            "end": middle + sites.after,
        }
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray, merge_adjacent: bool = False):
    """Merge overlapping spans, and also adjacent ones if `merge_adjacent` is set."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1] + merge_adjacent
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    shard = _Shard.of(docs)
    data = shard.texts.data
    bounds = shard.texts.bounds
    # Pack the document index into the high bits so spans of different documents never merge.
    doc_bits = np.searchsorted(shard.ids, spans["doc_id"].to_numpy()) << 32
    starts, ends = _merge_spans(
        doc_bits + spans["start"].to_numpy(), doc_bits + spans["end"].to_numpy(), True
    )
    doc_indices = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    n_spans = np.bincount(doc_indices, minlength=len(shard.ids))
    split_points = (np.column_stack([starts, ends]) + bounds[doc_indices, None]).ravel()
    segment_lengths = np.diff(split_points, prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_bytes = np.diff(bounds)
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": shard.ids,
            "n_bytes": n_bytes,
            "spans": to_list_array(removed_spans, n_spans),
            "kept": _to_binary_array(
                kept_bytes,
                n_bytes - group_sums(ends - starts, sizes_to_offsets(n_spans)),
            ),
        }
    )
