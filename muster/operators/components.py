"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from muster.operators.joins import KEY_ROWS, Lookup
from muster.workspace import materialise

EDGES_PER_CHUNK = 1_000_000


def add_component_ids(
    df: DataFrame, id_col: str, key: str, other_key: str
) -> DataFrame:
    """Add a `component` id shared by rows that are transitively connected through either key.

    `key` must be non-null; a null `other_key` creates no edge. The graph has one node per `key`
    value, identified by its minimum id. Nodes sharing an `other_key` are linked to the smallest of
    them, so there is at most one edge per row regardless of group size.
    """
    nodes = Lookup.aggregate(df, [key], F.min(id_col).alias("node"))
    memberships = materialise(
        nodes.attach(df.dropna(subset=[other_key]), id_col)
        .select("node", other_key)
        .distinct()
    )
    hubs = Lookup.aggregate(
        memberships, [other_key], F.min("node").alias("hub"), min_rows=2
    )
    edges = hubs.attach(memberships, "node").selectExpr("node AS a", "hub AS b")
    components = nodes.table.join(connected_components(edges), "node", "left").select(
        key, KEY_ROWS, coalesce("component", "node").alias("component")
    )
    return Lookup.store(components, [key]).attach(df, id_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`, given bigint edge columns `a` and `b`.

    A component's id is one of its node ids. Each pass merges every node into a connected node with
    a lower random priority and drops the resulting self-loops. The node count falls geometrically,
    so paths of any length take a logarithmic number of progressively smaller passes.
    """
    remaining = materialise(edges.select("a", "b").where("a <> b"))
    merge_maps: list[Lookup] = []
    while not remaining.isEmpty():
        merge_maps.append(_choose_merge_targets(remaining, pass_no=len(merge_maps)))
        remaining = materialise(_contract_edges(remaining, merge_maps[-1]))
    if not merge_maps:
        return remaining.toDF("node", "component")
    # Compose the mappings in reverse order so that each large table is joined only once.
    composed = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        mapping = merge_map.table.withColumnRenamed("node", "origin")
        resolved = _relabel_nodes(
            mapping.withColumnRenamed("target", "via"), "via", composed, "origin"
        )
        composed = Lookup.store(
            resolved.withColumnsRenamed({"origin": "node", "via": "target"}), ["node"]
        )
    return composed.table.select("node", col("target").alias("component"))


def _choose_merge_targets(edges: DataFrame, pass_no: int) -> Lookup:
    """Map each node to the lowest-priority node reachable within any single chunk of edges."""

    def priority(node_col: str) -> Column:
        return xxhash64(lit(pass_no), node_col)

    prioritised = edges.withColumns(
        {"priority_a": priority("a"), "priority_b": priority("b")}
    )
    candidates = prioritised.mapInArrow(
        _propose_merge_targets, "node long, target long, degree long"
    )
    targets = candidates.groupBy("node").agg(
        F.sum("degree").alias(KEY_ROWS),
        min_by("target", priority("target")).alias("target"),
    )
    return Lookup.store(targets, ["node"])


def _contract_edges(edges: DataFrame, merge_map: Lookup) -> DataFrame:
    relabelled = edges.withColumn("edge", xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        relabelled = _relabel_nodes(relabelled, endpoint, merge_map, "edge")
    return (
        relabelled.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, merge_map: Lookup, id_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its merge target, if it has one."""
    joined = merge_map.attach(df.withColumnRenamed(node_col, "node"), id_col)
    return joined.withColumn(node_col, coalesce("target", "node")).drop(
        "node", "target"
    )


def _propose_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        size += batch.num_rows
        if size >= EDGES_PER_CHUNK:
            yield _compute_chunk_targets(pa.Table.from_batches(chunk))
            chunk, size = [], 0
    if size:
        yield _compute_chunk_targets(pa.Table.from_batches(chunk))


def _compute_chunk_targets(chunk: pa.Table) -> pa.RecordBatch:
    """Find one chunk's components by hooking and pointer jumping, with nodes in priority order."""
    a, b, priority_a, priority_b = (values.to_numpy() for values in chunk.columns)
    _, first_idx, endpoints, degree = np.unique(
        np.concatenate([priority_a, priority_b]),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    nodes = np.concatenate([a, b])[first_idx]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "target": nodes[parent], "degree": degree})
