"""Near-duplicate clustering using DartMinHash LSH banding and exact verification.

1. Compute a fingerprint and LSH band hashes for each document in a single scan. Documents with
   equal fingerprints are exact duplicates, and only the one with the smallest id is processed further.
2. Merge LSH buckets that share a minimum document id (the *pivot*) into a neighbourhood, so every
   candidate pair falls within one neighbourhood. Split each neighbourhood into bounded-size tiles
   that all include the pivot. Each tile computes exact similarities and emits at most one edge per
   document instead of all similar pairs.
3. Step 2 resolves single-tile neighbourhoods and connects large duplicate groups in linear time.
   If a large neighbourhood still has multiple components, compare the members that could connect
   them in cross-block tiles. A candidate pair is skipped only if it cannot affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from muster.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    expand_group_indices,
    group_sums,
    to_list_array,
    mix_hash,
)
from muster.llm.bloom import bloom_inner_join, filter_by_id
from muster.llm.dart_minhash import compute_signatures
from muster.llm.frames import (
    bucket,
    freeing_shuffles,
    select_id_and_text,
    deduplicate_by_id,
    salted_join,
)
from muster.llm.text import (
    TextBuffer,
    tokenize_lowercase,
    hash_shingles,
    hash_spans,
    iter_text_chunks,
)
from muster.operators.components import EDGES_PER_CHUNK, connected_components
from muster.operators.joins import KEY_ROWS, Lookup
from muster.workspace import materialise

DOCS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 500_000

_FINGERPRINT_COLUMNS = ["hash_1", "hash_2"]
_MAX_MATRIX_CELLS = 4_000_000
_MAX_DOC_FREQUENCY = 64
_EPSILON = 1e-12


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Two documents are similar if the weighted Jaccard similarity of their lowercased word shingles,
    weighted by frequency, is at least `threshold`. Every edge is verified exactly. LSH misses a
    pair with similarity `s` with probability `(1 - s ** band_size) ** n_bands`, which with the
    defaults is 6e-5 at 0.8 and 3e-11 at 0.9.

    Returns one row per document: `doc_id`, `class_id` (the smallest id in its cluster), `class_size`
    and `is_duplicate` (whether `doc_id` differs from `class_id`). A text shorter than a shingle is
    treated as a single shingle. Texts without words match only if identical, and null is treated as
    empty. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the maximum
    text, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    measure = _Measure(threshold, shingle_words, n_bands, band_size)
    corpus = deduplicate_by_id(select_id_and_text(docs))
    with freeing_shuffles(docs.sparkSession):
        sketch_schema = (
            "doc_id long, hash_1 long, hash_2 long, weight long, bands array<long>"
        )
        sketches = materialise(corpus.mapInArrow(measure.sketch, sketch_schema))
        canonical_ids = Lookup.aggregate(
            sketches, _FINGERPRINT_COLUMNS, F.min("doc_id").alias("node"), min_rows=2
        )
        exact_duplicates = materialise(
            bloom_inner_join(canonical_ids, sketches).select("doc_id", "node")
        )
        unique_sketches = filter_by_id(
            sketches, exact_duplicates.where("doc_id <> node"), keep=False
        )
        members = _build_neighbourhoods(unique_sketches)
        texts = materialise(filter_by_id(corpus, members, keep=True))
        class_lookup = _build_class_lookup(
            exact_duplicates, _cluster_neighbourhoods(members, texts, measure)
        )
    nodes = sketches.select("doc_id").join(exact_duplicates, "doc_id", "left")
    class_id = coalesce("class_id", "doc_id")
    return class_lookup.attach(
        nodes.withColumn("node", coalesce("node", "doc_id")), "doc_id"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (class_id != col("doc_id")).alias("is_duplicate"),
    )


def remove_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the lowest-id document of each `cluster_near_duplicates` cluster, with all its columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = cluster_near_duplicates(unique_docs, **settings).where("is_duplicate")
    return filter_by_id(unique_docs, duplicates, keep=False)


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per `pivot` and member, with the neighbourhood's block count as `n_blocks`."""
    bands = sketches.select("doc_id", "weight", explode("bands").alias("band"))
    buckets = Lookup.aggregate(
        bands, ["band"], F.min("doc_id").alias("pivot"), min_rows=2
    )
    members = materialise(bloom_inner_join(buckets, bands).drop("band").distinct())
    n_blocks = _block_count(count("*"), F.sum("weight")).alias("n_blocks")
    return materialise(
        Lookup.aggregate(members, ["pivot"], n_blocks).attach(members, "doc_id")
    )


def _block_count(n_docs: Column, weight: Column) -> Column:
    required_blocks = ceil(
        greatest(n_docs / DOCS_PER_BLOCK, weight / SHINGLES_PER_BLOCK)
    )
    return least(required_blocks, n_docs).cast("int")


def _cluster_neighbourhoods(
    members: DataFrame, texts: DataFrame, measure: "_Measure"
) -> DataFrame:
    """Return the `component` of each `node` that is similar to another neighbourhood member."""
    assignments = members.select(
        "pivot", bucket(col("n_blocks"), "pivot", "doc_id"), "doc_id"
    )
    assignments = assignments.toDF("pivot", "block", "doc_id").where("doc_id <> pivot")
    pivots = (
        assignments.select("pivot", "block")
        .distinct()
        .withColumn("doc_id", col("pivot"))
    )
    tiles = assignments.union(pivots).select(
        xxhash64("pivot", "block").alias("tile"), "doc_id"
    )
    edges = _verify(tiles, texts, measure)
    components = _compute_components(edges)
    multi_block = members.where("n_blocks > 1")
    if multi_block.isEmpty():
        return components
    multi_block = multi_block.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    unresolved = _find_multi_component_neighbourhoods(
        multi_block.withColumn("component", coalesce("component", "doc_id"))
    )
    if not unresolved.isEmpty():
        isolated = _find_isolated_members(unresolved, texts, measure)
        unresolved = _find_multi_component_neighbourhoods(
            filter_by_id(unresolved, isolated, keep=False)
        )
    if unresolved.isEmpty():
        return components
    return _compute_components(
        edges.union(_verify(_build_cross_block_tiles(unresolved), texts, measure))
    )


def _verify(tiles: DataFrame, texts: DataFrame, measure: "_Measure") -> DataFrame:
    tile_texts = salted_join(tiles, texts, ["doc_id"], ["tile"]).repartition("tile")
    sorted_tiles = tile_texts.sortWithinPartitions("tile", "doc_id")
    return materialise(
        sorted_tiles.mapInArrow(measure.link_tiles, "a long, b long").distinct()
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    # Coalesce first: graph contraction needs fewer passes over full chunks than many small ones.
    return connected_components(edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1))


def _find_multi_component_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that contain more than one component.

    `core` is the largest component. `n_core` and `n_loose` are the block counts for the core and
    non-core members respectively.
    """
    members = materialise(members.select("pivot", "doc_id", "weight", "component"))
    component_stats = members.groupBy("pivot", "component").agg(
        count("*").alias("n"), F.sum("weight").alias("weight")
    )
    core = F.max(struct("n", "weight", "component"))
    layouts = component_stats.groupBy("pivot").agg(
        F.sum("n").alias(KEY_ROWS),
        core["component"].alias("core"),
        _block_count(core["n"], core["weight"]).alias("n_core"),
        _block_count(F.sum("n") - core["n"], F.sum("weight") - core["weight"]).alias(
            "n_loose"
        ),
    )
    members_with_layout = Lookup.store(layouts, ["pivot"]).attach(members, "doc_id")
    return materialise(members_with_layout.where("n_loose > 0"))


def _find_isolated_members(
    members: DataFrame, texts: DataFrame, measure: "_Measure"
) -> DataFrame:
    """Return members that share too few shingles with other components to reach the threshold.

    This prunes, in linear time, the many candidates that collide only because of shared boilerplate.
    """
    docs = materialise(members.select("doc_id", "weight", "component").distinct())
    n_slices = math.ceil(docs.agg(F.sum("weight")).first()[0] / SHINGLES_PER_BLOCK)
    entry_type = "struct<shingle:long,doc_id:long,component:long,shared:boolean>"
    schema = f"slice long, rows array<{entry_type}>"
    exclusive_counts = (
        texts.join(docs.hint("shuffle_hash"), "doc_id")
        .mapInArrow(partial(measure.deal_shingles, n_slices=n_slices), schema)
        .groupBy("slice")
        .applyInArrow(_count_exclusive_shingles, "doc_id long, confined long")
        .groupBy("doc_id")
        .agg(F.sum("confined").alias("confined"))
    )
    max_similarity = 1 - col("confined") / col("weight")
    return docs.join(exclusive_counts, "doc_id").where(
        max_similarity < measure.threshold - 2 * _EPSILON
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core block with every non-core block and every core block."""
    in_core = col("component") == col("core")
    n_loose = col("n_loose")
    core_block = n_loose + bucket(col("n_core"), "doc_id")
    block = when(in_core, core_block).otherwise(bucket(n_loose, "doc_id"))
    n_partners = when(in_core, n_loose).otherwise(n_loose + col("n_core"))
    partner = explode(sequence(lit(0), n_partners - 1)).alias("partner")
    block_pairs = members.select("pivot", "doc_id", block.alias("block"), partner)
    tile = xxhash64("pivot", least("block", "partner"), greatest("block", "partner"))
    return block_pairs.select(tile.alias("tile"), "doc_id")


def _build_class_lookup(exact_duplicates: DataFrame, components: DataFrame) -> Lookup:
    """Build a lookup from `node` to `class_id` and `class_size`, excluding singleton clusters."""
    nodes = materialise(
        exact_duplicates.groupBy("node")
        .count()
        .join(components, "node", "full")
        .selectExpr(
            "node", "coalesce(count, 1) AS n", "coalesce(component, node) AS component"
        )
    )
    aggregations = F.min("node").alias("class_id"), F.sum("n").alias("class_size")
    clustered_nodes = Lookup.aggregate(nodes, ["component"], *aggregations).attach(
        nodes, "node"
    )
    return Lookup.store(
        clustered_nodes.drop("component").withColumnRenamed("n", KEY_ROWS), ["node"]
    )


@dataclass(frozen=True)
class _Measure:
    """Executor-side logic for sketching and comparing weighted shingle sets."""

    threshold: float
    shingle_words: int
    n_bands: int
    band_size: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's 128-bit fingerprint, total weight and LSH band hashes."""
        signature_size = self.n_bands * self.band_size
        for chunk in iter_text_chunks(batches):
            elements, weights, sizes = self._weighted_sets(chunk["text"])
            offsets, has_words = sizes_to_offsets(sizes), sizes > 0
            hashes = mix_hash(
                compute_signatures(elements, weights, sizes, signature_size)[has_words],
                np.arange(signature_size),
            )
            bands = hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
            buffer = TextBuffer.of(chunk["text"])
            fallback_hashes = hash_spans(
                buffer.data, buffer.bounds[:-1], np.diff(buffer.bounds) * ~has_words
            )
            fingerprint = {
                name: (
                    group_sums(mix_hash(elements, sign * weights), offsets)
                    + fallback_hashes
                ).view(np.int64)
                for name, sign in zip(_FINGERPRINT_COLUMNS, (1, -1))
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **fingerprint,
                    "weight": group_sums(weights, offsets),
                }
                | {"bands": to_list_array(bands, has_words * self.n_bands)}
            )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the similar documents in each tile. Input must be sorted by tile."""
        current_tile, doc_ids, shingle_sets = None, [], []
        for chunk in iter_text_chunks(batches):
            occurrences, offsets = self._occurrences(chunk["text"])
            rows = zip(chunk["tile"].to_pylist(), chunk["doc_id"].to_pylist())
            edges = []
            for i, (tile, doc_id) in enumerate(rows):
                if tile != current_tile:
                    edges += self._links(doc_ids, shingle_sets)
                    current_tile, doc_ids, shingle_sets = tile, [], []
                doc_ids.append(doc_id)
                shingle_sets.append(occurrences[offsets[i] : offsets[i + 1]])
            yield _links_to_batch(edges)
        yield _links_to_batch(self._links(doc_ids, shingle_sets))

    def deal_shingles(
        self, batches: Iterator[pa.RecordBatch], n_slices: int
    ) -> Iterator[pa.RecordBatch]:
        """Hash-partition each chunk's shingles into slices, deduplicating those flagged as shared."""
        for chunk in iter_text_chunks(batches):
            occurrences, offsets = self._occurrences(chunk["text"])
            shingles = occurrences.view(np.int64)
            doc_indices = expand_group_indices(np.diff(offsets))[0]
            components = chunk["component"].to_numpy()[doc_indices]
            is_shared, is_first = _shared(
                shingles, components, np.zeros(len(doc_indices), bool)
            )
            selected = np.flatnonzero(is_first | ~is_shared)
            selected = selected[
                np.argsort(shingles[selected] % n_slices, kind="stable")
            ]
            run_starts, run_lengths = find_equal_runs(shingles[selected] % n_slices)
            columns = (
                shingles,
                chunk["doc_id"].to_numpy()[doc_indices],
                components,
                is_shared,
            )
            entries = pa.StructArray.from_arrays(
                [values[selected] for values in columns],
                ["shingle", "doc_id", "component", "shared"],
            )
            yield pa.record_batch(
                {
                    "slice": shingles[selected[run_starts]] % n_slices,
                    "rows": to_list_array(entries, run_lengths),
                }
            )

    def _sorted_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return shingle hashes sorted within each text, per-text offsets and runs of equal hashes."""
        hashes, sizes = hash_shingles(tokenize_lowercase(texts), self.shingle_words)
        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        return (
            hashes,
            offsets,
            find_equal_runs(hashes, np.repeat(np.arange(len(sizes)), sizes)),
        )

    def _weighted_sets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets, (run_starts, counts) = self._sorted_shingles(texts)
        return hashes[run_starts], counts, np.diff(np.searchsorted(run_starts, offsets))

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash shingles with their occurrence index, so plain Jaccard equals weighted Jaccard."""
        hashes, offsets, (_, counts) = self._sorted_shingles(texts)
        return mix_hash(hashes, expand_group_indices(counts)[1]), offsets

    def _links(
        self, doc_ids: list[int], shingle_sets: list[np.ndarray]
    ) -> list[tuple[int, int]]:
        """Return edges linking each document in a tile to the first in its connected component."""
        if len(doc_ids) < 2:
            return []
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets)
        is_similar = intersections >= (self.threshold - _EPSILON) * (
            sizes[:, None] + sizes - intersections
        )
        roots = np.arange(len(doc_ids))
        while not np.array_equal(
            roots, min_roots := np.where(is_similar, roots, roots[:, None]).min(1)
        ):
            roots = min_roots[min_roots]
        return [
            (doc_ids[root], doc_ids[i])
            for i, root in enumerate(roots.tolist())
            if root != i
        ]


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes via incidence matrix products.

    Only the off-diagonal entries are valid.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    _, counts = find_equal_runs(elements[order])
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    set_indices = set_indices[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    intersections = np.zeros((len(sets), len(sets)))
    offsets = sizes_to_offsets(counts)
    chunk_width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, len(counts), chunk_width):
        columns = expand_group_indices(counts[start : start + chunk_width])[0]
        incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start] + len(columns)], columns
        ] = 1
        intersections += incidence @ incidence.T
    return intersections


def _links_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": src.copy(), "b": dst.copy()})


def _shared(
    shingles: np.ndarray, components: np.ndarray, known_shared: np.ndarray
) -> np.ndarray:
    """Return two masks: shingles that may span multiple components, and one entry per shingle.

    Shingles with a high document frequency are assumed to be shared. This is conservative, as it
    never prunes a candidate, and it bounds how often a shingle is emitted per chunk.
    """
    order = np.argsort(shingles)
    run_starts, run_lengths = find_equal_runs(shingles[order])
    is_cross_component = known_shared[order] | (
        components[order] != np.repeat(components[order[run_starts]], run_lengths)
    )
    n_cross_component = group_sums(is_cross_component, sizes_to_offsets(run_lengths))
    flags = np.zeros((2, len(order)), bool)
    flags[0, order] = np.repeat(
        (n_cross_component > 0) | (run_lengths > _MAX_DOC_FREQUENCY), run_lengths
    )
    flags[1, order[run_starts]] = True
    return flags


def _count_exclusive_shingles(rows: pa.Table) -> pa.Table:
    """Count, per document, the shingles in one slice that occur only in that document's component."""
    fields = rows["rows"].combine_chunks().flatten().flatten()
    shingles, doc_ids, components, known_shared = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    is_shared, _ = _shared(shingles, components, known_shared)
    unique_ids, counts = np.unique(doc_ids[~is_shared], return_counts=True)
    return pa.table({"doc_id": unique_ids, "confined": counts})
