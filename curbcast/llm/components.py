"""Find the connected components of a graph with 64-bit node ids using randomized contraction.

In each iteration, every task reduces its edges to star graphs. Each node is then merged into whichever of its
star centers ranks first in a pseudo-random order, so even a long chain shrinks by a constant fraction
(based on Bögeholz et al., "In-database connected component analysis"). It usually converges in a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from curbcast.sources.scratch import broadcast_if_small, materialize, short_lived_tables

EDGE_SCHEMA = "node long, other long"

_MAX_EDGES_IN_MEMORY = 500_000


def build_spanning_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to its component's smallest node."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(node_ids))
    left, right = endpoints.reshape(2, -1)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = node_ids != node_ids[parent]
    return pa.record_batch(
        {"node": node_ids[is_leaf], "other": node_ids[parent[is_leaf]]}
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_spanning_stars(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield build_stars(buffer)
            buffer = []
    if buffer:
        yield build_stars(buffer)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value in `column` with its label from `labels` (node, label), leaving unmatched values as is."""
    joined = df.join(labels.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def _label_by_contraction(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame], seed: int
) -> DataFrame:
    """Merge each node into a neighbor, recursively label the contracted graph, and propagate its labels back."""
    stars = store(edges.distinct().mapInArrow(_merge_partition_edges, EDGE_SCHEMA))
    endpoints = stars.select(explode(array("node", "other")).alias("node"), "other")
    labels = store(
        endpoints.groupBy("node").agg(
            min_by("other", xxhash64("other", lit(seed))).alias("label")
        )
    )
    lookup = broadcast_if_small(labels)
    contracted = store(
        _relabel_nodes(_relabel_nodes(stars, "node", lookup), "other", lookup).filter(
            "node != other"
        )
    )
    if not contracted.count():
        return labels
    return _relabel_nodes(
        labels,
        "label",
        broadcast_if_small(store(_label_by_contraction(contracted, store, seed + 1))),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized (node, label) table in which nodes connected by `edges` (node, other) share a label.

    Edges are undirected and may be duplicated. Nodes with only self-loops are omitted.
    """
    with short_lived_tables(edges.sparkSession, "components") as store:
        return materialize(_label_by_contraction(edges, store, 0), "components")
