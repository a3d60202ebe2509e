"""Compute connected components for a graph of any size and shape.

Edges are rewritten until every component is a star rooted at its smallest node. Each iteration
points nodes at their grandparents (pointer jumping), so the iteration count is logarithmic in the
longest path. Between iterations, each task contracts a bounded number of edges locally, which
eliminates most iterations.
"""

from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common.batches import Batches, map_batches
from ringworthy.runtime.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000

_MAX_BUFFERED_BATCHES = 100


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return ``EDGE_SCHEMA`` rows linking each non-root node to the smallest in its component."""
    nodes, node_indexes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indexes.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _contract_edges(batches: Batches) -> Batches:
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        yield build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a root and another edge, plus its minimum root as ``lowest``."""
    endpoints = edges.unionByName(
        edges.select(F.col("root").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("root").alias("lowest"), F.count("*").alias("links"))
        .filter(F.isnotnull("lowest") & (F.col("links") > 1))
        .drop("links")
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest in its component (``root``).

    Root nodes have no row of their own. Every iteration is materialized, so losing an executor only
    reruns that executor's tasks. Both sides of each join are plain tables, which lets adaptive
    query execution split the skewed partition of a high-degree node.
    """
    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        edges = materialize(
            map_batches(edges.repartition(num_partitions), _contract_edges, EDGE_SCHEMA)
        )
        unconverged = materialize(
            _find_unconverged_nodes(edges).coalesce(num_partitions)
        )
        if unconverged.isEmpty():
            return edges
        is_non_min_root = F.col("root") != F.col("lowest")
        edges = (
            edges.join(unconverged, "node", "left")
            .join(unconverged.toDF("root", "above_root"), "root", "left")
            .select(
                F.when(is_non_min_root, F.col("lowest"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.coalesce("above_root", "root").alias("root"),
            )
        )
