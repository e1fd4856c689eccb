"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration assigns
new pseudo-random ranks, maps every node to its lowest-ranked neighbour, and contracts the graph to those
representatives. The graph shrinks by a constant factor per iteration regardless of topology, so even long chains
converge in a logarithmic number of iterations. Before the shuffle, each task contracts its local edges, like a
map-side combiner. No adjacency list or component ever has to fit in a single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from clinlake.operators.joins import lookup_join
from clinlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a partition's record batches into tables of at most `size` rows."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of `root` by vectorised union-find, returning each node's smallest connected node."""
    root = root.copy()
    while ((left := root[left]) != (right := root[right])).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through `edges`."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[indices] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    left, right = np.split(np.argsort(rank_order)[indices], 2)

    roots = rank_order[merge_roots(np.arange(len(nodes)), left, right)]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "leader": nodes.take(roots),
            "rank": ranks[roots],
        }
    )


def _choose_representatives(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_contract_edges, _iter_chunks(batches, chunk_size))

    ranked_df = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates_df = ranked_df.mapInArrow(
        contract_chunks, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _relabel_nodes(rows: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        rows,
        mapping_df.select(col("node").alias(column), col("leader").alias("_next")),
        column,
    )
    return joined_df.withColumn(column, coalesce("_next", column)).drop("_next")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_df = edges.filter(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def label_components(
    nodes: DataFrame, node: str, edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a `component` column to `nodes` that identifies each node's connected component.

    `edges` has two columns of the node's type; direction, duplicates and edges with null endpoints are ignored. The
    label is an arbitrary member of the component. `chunk_size` limits the number of edges a task holds in memory.
    """
    remaining_edges = _normalize_edges(edges.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while not (remaining_edges := materialize(remaining_edges, "edges")).isEmpty():
        mapping_df = materialize(
            _choose_representatives(remaining_edges, len(mappings), chunk_size),
            "leaders",
        )
        mappings.append(mapping_df)
        remaining_edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "a", mapping_df), "b", mapping_df
            )
        )

    labelled_df = nodes.withColumn("component", col(node))
    if not mappings:
        return labelled_df
    # Compose from the last (smallest) mapping to keep the total work proportional to the first iteration.
    composed_df = mappings.pop()
    while mappings:
        composed_df = _relabel_nodes(mappings.pop(), "leader", composed_df)
    return _relabel_nodes(labelled_df, "component", composed_df)
