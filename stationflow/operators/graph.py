"""Connected components and tree roots, each computed in O(log n) iterations for a graph of size n."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

# How many edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add each node's connected ``component`` id, given the undirected ``edges (a, b)``. Ids are longs."""
    labels = _contract_components(
        edges.select("a", "b").filter(col("a") != col("b")), chunk_size, depth=0
    )
    labelled = look_up(df, labels.withColumnRenamed("node", node_col), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def find_tree_roots(parent_links: DataFrame) -> DataFrame:
    """For a forest of ``(node, parent)`` rows, add each node's ``root`` and the number of ``hops`` to it.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling the distance covered.
    Nodes that have reached their root are not updated again.
    """
    is_root = col("parent").isNull()
    initial_cols = {
        "root": coalesce("parent", "node"),
        "hops": (~is_root).cast("int"),
        "arrived": is_root,
    }
    nodes = materialize(parent_links.withColumns(initial_cols), "ancestors")
    while not (active_nodes := nodes.filter(~col("arrived"))).isEmpty():
        ancestors = nodes.select(
            col("node").alias("root"), struct("root", "hops", "arrived").alias("above")
        )
        jump_cols = {
            "root": col("above.root"),
            "hops": col("hops") + col("above.hops"),
            "arrived": col("above.arrived"),
        }
        updated_nodes = (
            look_up(active_nodes, ancestors, "root")
            .withColumns(jump_cols)
            .drop("above")
        )
        nodes = materialize(
            nodes.filter("arrived").unionByName(updated_nodes), "ancestors"
        )
    return nodes.drop("arrived")


def _contract_components(edges: DataFrame, chunk_size: int, depth: int) -> DataFrame:
    """Return ``(node, component)`` for ``edges``, using randomised contraction (Bögeholz, Brand and Todor, 2020).

    Nodes are ranked by a new hash at each depth. Every node is merged into the lowest-ranked node known to be connected
    to it, and the contracted graph is solved recursively. Each task first finds the components of its local edges, so
    merges reach well beyond direct neighbours. A high-degree node's edges are never collected in one task.
    """
    ranked = edges.select(
        "a", "b", *(xxhash64(lit(depth), end).alias(f"rank_{end}") for end in "ab")
    )
    local_components = ranked.mapInArrow(
        lambda batches: map(_find_local_components, _chunks(batches, chunk_size)),
        "node long, hub long, rank long",
    )
    local_components = materialize(local_components, "stars")
    leaders = local_components.groupBy("node").agg(
        min_by("hub", "rank").alias("leader")
    )
    leader_edges = local_components.join(
        leaders.withColumnRenamed("leader", "a"), "node"
    )
    contracted_edges = materialize(
        look_up(
            leader_edges,
            leaders.select(col("node").alias("hub"), col("leader").alias("b")),
            "hub",
        )
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    if contracted_edges.isEmpty():
        return leaders.withColumnRenamed("leader", "component")
    leader_components = _contract_components(
        contracted_edges, chunk_size, depth + 1
    ).withColumnRenamed("node", "leader")
    return look_up(leaders, leader_components, "leader", "left").select(
        "node", coalesce("component", "leader").alias("component")
    )


def _chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += len(buffer[-1])
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-ranked node connected to it within that chunk."""
    node_ids = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    all_ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    # Hashing a single long is one-to-one, so ranks uniquely identify nodes.
    ranks, first_indices, inverse_indices = np.unique(
        all_ranks, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    left, right = np.split(inverse_indices, 2)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    nodes = node_ids[first_indices]
    return pa.record_batch(
        [nodes, nodes[parent], ranks[parent]], names=["node", "hub", "rank"]
    )
