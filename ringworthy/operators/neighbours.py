"""Exact k-nearest-neighbour join between two potentially large tables.

A k-d tree partitions the space into cells of a few thousand points each. A query first searches
its own cell to get an upper bound on its neighbours' distance, then only the other cells within
that radius. Points and queries are cogrouped by cell, and cells with many queries are salted across
several tasks. Each task returns only the top candidates for each query.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.draws import uniform
from ringworthy.runtime.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 2048
QUERIES_PER_TASK = 20_000

# The tree has at most 2**16 cells, fitted on 24 sampled points each. Past that, cells get larger.
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 24
_DISTANCE_BATCH_SIZE = 2**19
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KDTree:
    """Array-backed k-d tree. Node i routes points above its split value to 2i + 1, others to 2i."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int, min_leaf_size: int) -> KDTree:
        """Fit a tree to ``sample``, splitting near the medians of high-variance axes.

        Each split leaves at least ``min_leaf_size`` points on either side.
        """
        split_axes = np.zeros(2**depth, dtype=int)
        split_values = np.full(2**depth, np.inf)
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node >= 2 ** depth or len(points) < 2 * min_leaf_size:
                continue
            sorted_coords = np.sort(points, axis=0)
            left_size = np.arange(1, len(points))
            smaller_size = np.minimum(left_size, len(points) - left_size)[:, None]
            is_valid_split = (sorted_coords[1:] > sorted_coords[:-1]) & (
                smaller_size >= min_leaf_size
            )
            scores = is_valid_split * smaller_size * points.std(axis=0)
            if scores.any():
                split_idx, axis = np.unravel_index(scores.argmax(), scores.shape)
                split_axes[node], split_values[node] = (
                    axis,
                    sorted_coords[split_idx, axis],
                )
                is_above = points[:, axis] > split_values[node]
                stack += [
                    (2 * node, points[~is_above]),
                    (2 * node + 1, points[is_above]),
                ]
        return cls(depth, split_axes, split_values)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        row_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[row_idx, self.axes[node]] > self.cuts[node])
        return node

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired arrays of point indices and cells, for all cells within each radius."""
        row_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.axes[node]
            split_offset = points[row_idx, axis] - self.cuts[node]
            near_child = 2 * node + (split_offset > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(row_idx)), axis] = split_offset
            far_in_range = (
                np.linalg.norm(far_offsets, axis=1)
                < radii[row_idx] + _ROUNDING_TOLERANCE
            )
            row_idx = np.concatenate([row_idx, row_idx[far_in_range]])
            node = np.concatenate([near_child, near_child[far_in_range] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[far_in_range]])
        return row_idx, node


def _find_nearest_in_cell(
    queries: pd.DataFrame, points: pd.DataFrame, coord_cols: list[str], count: int
) -> Iterator[pd.DataFrame]:
    """Yield each query's ``count`` nearest other points within its ``radius``, including ties."""
    point_coords = points[coord_cols].to_numpy()
    point_ids = points["id"].to_numpy()
    half_sq_norms = (point_coords**2).sum(axis=1) / 2
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(point_coords))
    for start in range(0, len(queries), batch_size):
        batch = queries.iloc[start : start + batch_size]
        query_coords, query_ids, radii = (
            batch[name].to_numpy() for name in (coord_cols, "id", "radius")
        )
        # Rank points by distance with one matrix product, then compute exact distances only for
        # the top candidates. Keep one extra candidate in case the query matches itself.
        scores = half_sq_norms - query_coords @ point_coords.T
        kth = min(count, len(point_coords) - 1)
        threshold = np.partition(scores, kth, axis=1)[:, [kth]] + _ROUNDING_TOLERANCE
        query_idx, point_idx = np.nonzero(scores <= threshold)
        distance = np.linalg.norm(
            query_coords[query_idx] - point_coords[point_idx], axis=1
        )
        candidates = pd.DataFrame(
            {
                "id": query_ids[query_idx],
                "neighbour": point_ids[point_idx],
                "distance": distance,
            }
        )
        yield candidates[
            (candidates["id"] != candidates["neighbour"])
            & (distance <= radii[query_idx])
        ]


def _search_cells(
    cell_queries: DataFrame, cell_points: DataFrame, coord_cols: list[str], count: int
) -> DataFrame:
    """Cogroup queries and points by salted cell and find candidate neighbours in each group."""

    def search_group(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame()
        return pd.concat(_find_nearest_in_cell(queries, points, coord_cols, count))

    cell_queries = materialize(cell_queries)
    # Safe to broadcast: one row per cell, so at most 2**_MAX_DEPTH rows.
    salt_counts = F.broadcast(
        cell_queries.groupBy("cell").agg(
            F.ceil(F.count("*") / QUERIES_PER_TASK).alias("shares")
        )
    )
    salted_queries = cell_queries.join(salt_counts, "cell").withColumn(
        "share", F.pmod(F.xxhash64("id"), "shares")
    )
    replicated_points = materialize(cell_points.join(salt_counts, "cell")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    return (
        salted_queries.groupBy("cell", "share")
        .cogroup(replicated_points.groupBy("cell", "share"))
        .applyInPandas(search_group, "id bigint, neighbour bigint, distance double")
    )


def _assign_cells(
    rows: DataFrame, tree: KDTree, coord_cols: list[str], abroad: bool
) -> DataFrame:
    """Assign each row its own ``cell`` or, if ``abroad``, every other one within its ``radius``."""

    def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coords = batch[coord_cols].to_numpy()
            own_cell = tree.home(coords)
            if abroad:
                row_idx, cell = tree.within(coords, batch["radius"].to_numpy())
                yield batch.iloc[row_idx].assign(cell=cell)[cell != own_cell[row_idx]]
            else:
                yield batch.assign(cell=own_cell)

    # Use explode because a plain literal would turn joins on the cell into nested loop joins.
    single_cell_rows = rows.withColumn(
        "cell", F.explode(F.array(F.lit(1).cast("long")))
    )
    return (
        rows.mapInPandas(assign_batches, single_cell_rows.schema)
        if tree.depth
        else single_cell_rows
    )


def _build_kd_tree(
    points: DataFrame, coord_cols: list[str], count: int, points_per_cell: int
) -> KDTree:
    num_points = points.count()
    depth = min(math.ceil(math.log2(max(num_points / points_per_cell, 1))), _MAX_DEPTH)
    sample_size = max(_SAMPLES_PER_CELL, 4 * (count + 1)) * 2**depth if depth else 0
    sample = points.where(uniform(0, "cells", "id") * num_points < sample_size).limit(
        2 * sample_size
    )
    return KDTree.around(
        sample.select(coord_cols).toArrow().to_pandas().to_numpy(), depth, count + 1
    )


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    coord_cols: Sequence[str],
    count: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``count`` nearest points to each query, excluding the point with the same id.

    Both tables must have a unique bigint ``id`` and non-null double ``coord_cols``. The result has
    ``id``, ``rank``, ``neighbour`` and the Euclidean ``distance``; ties are broken by lowest id.
    """
    coord_cols = list(coord_cols)
    # Among points with identical coordinates, only the lowest ids can be nearest neighbours. Spark
    # also applies this limit before the shuffle, so duplicate coordinates cannot overload a task.
    duplicate_rank = F.row_number().over(Window.partitionBy(coord_cols).orderBy("id"))
    points = materialize(
        points.select("id", *coord_cols, duplicate_rank.alias("place"))
        .where(F.col("place") <= count + 1)
        .drop("place")
    )
    tree = _build_kd_tree(points, coord_cols, count, points_per_cell)
    cell_points = _assign_cells(points, tree, coord_cols, abroad=False)
    queries = queries.select("id", *coord_cols)
    unbounded = queries.withColumn("radius", F.lit(math.inf))
    candidates = _search_cells(
        _assign_cells(unbounded, tree, coord_cols, abroad=False),
        cell_points,
        coord_cols,
        count,
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    if tree.depth:
        candidates = materialize(candidates)
        radii = (
            candidates.withColumn("rank", rank)
            .where(F.col("rank") == count)
            .select("id", F.col("distance").alias("radius"))
        )
        cell_queries = _assign_cells(
            queries.join(radii, "id"), tree, coord_cols, abroad=True
        )
        candidates = candidates.unionByName(
            _search_cells(cell_queries, cell_points, coord_cols, count)
        )
    ranked = candidates.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.select("id", F.col("rank").cast("long"), "neighbour", "distance")
