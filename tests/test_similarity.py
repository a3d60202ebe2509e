"""Tests of nearest-neighbour search and clustering against brute-force reference results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringworthy.models import similarity
from ringworthy.operators import neighbours
from ringworthy.statements import load_statement
from tests.helpers import to_pandas, query_duckdb_pandas, write_bank_extracts


def find_neighbours_brute_force(
    queries: pd.DataFrame, points: pd.DataFrame, k: int
) -> np.ndarray:
    """Return (id, rank, neighbour id, distance) rows. Both inputs are coordinates indexed by id."""
    rows = []
    for query_id, query_point in queries.sort_index().iterrows():
        candidates = points.drop(query_id, errors="ignore")
        nearest = sorted(
            zip(np.linalg.norm(candidates - query_point, axis=1), candidates.index)
        )[:k]
        rows += [
            (query_id, i + 1, neighbour_id, distance)
            for i, (distance, neighbour_id) in enumerate(nearest)
        ]
    return np.array(rows)


def assert_same_neighbours(result_df, expected: np.ndarray) -> None:
    actual = to_pandas(result_df).sort_values(result_df.columns[:2]).to_numpy()
    assert np.array_equal(actual[:, :3], expected[:, :3])
    assert np.allclose(actual[:, 3], expected[:, 3], rtol=0, atol=1e-9)


def load_standardised_points(data_dir: str) -> pd.DataFrame:
    features = query_duckdb_pandas(
        data_dir, load_statement("customer_features")
    ).set_index("customer_id")
    points = features[["digital_share"]].join(
        np.log1p(features[list(similarity.SIMILARITY_FEATURES[1:])])
    )
    return (points - points.mean()) / points.std(ddof=0)


@pytest.mark.parametrize("points_per_cell", [12, 100, 10_000])
def test_knn_is_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, points_per_cell
):
    rng = np.random.default_rng(5)
    duplicates = np.zeros((300, 3))
    lattice = rng.integers(0, 4, (300, 3))
    heavy_tailed = rng.standard_cauchy((300, 3))
    all_points = pd.DataFrame(
        rng.permutation(np.vstack([duplicates, lattice, heavy_tailed])),
        columns=list("xyz"),
    )
    queries = all_points[:600]
    points = all_points[400:]
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 50)
    input_dfs = [
        spark.createDataFrame(pa.table(pdf.reset_index(names="id")))
        for pdf in (queries, points)
    ]
    result_df = neighbours.find_nearest_neighbours(
        *input_dfs, "xyz", 4, points_per_cell
    )
    assert_same_neighbours(result_df, find_neighbours_brute_force(queries, points, 4))


def test_knn_returns_all_other_points_when_fewer_than_k(spark):
    points = pd.DataFrame({"x": [0.0, 1.0, 3.0, 9.0]})
    points_df = spark.createDataFrame(pa.table(points.reset_index(names="id")))
    result_df = neighbours.find_nearest_neighbours(
        points_df, points_df.where("id < 2"), ["x"], 5
    )
    assert_same_neighbours(
        result_df, find_neighbours_brute_force(points, points[:2], 5)
    )


def test_lookalikes_are_nearest_converted_customers(spark, sample_dir):
    points = load_standardised_points(sample_dir)
    contactable_ids = query_duckdb_pandas(
        sample_dir, load_statement("contactable")
    ).customer_id
    converted_ids = query_duckdb_pandas(
        sample_dir,
        "FROM campaign_members WHERE success AND reason IN ('IDLE_CASH', 'CROSS_SELL')",
    ).customer_id
    expected = find_neighbours_brute_force(
        points.loc[contactable_ids], points[points.index.isin(converted_ids)], 5
    )
    assert_same_neighbours(similarity.lookalike_customers(spark, sample_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_clusters_are_compact_converged_and_numbered_by_size(
    spark, warehouse, request, folder
):
    data_dir = request.getfixturevalue(folder)
    points = load_standardised_points(data_dir)
    result_df = similarity.behaviour_clusters(spark, data_dir, warehouse.folder.root)
    clusters = to_pandas(result_df).set_index("customer_id").loc[points.index]
    sizes = clusters.groupby("cluster_no").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing

    centroids = points.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_centroid_distances = distances[
        np.arange(len(points)), clusters.cluster_no - 1
    ]
    assert np.allclose(clusters.distance, assigned_centroid_distances)
    assert (distances.argmin(axis=1) + 1 == clusters.cluster_no).mean() >= 0.995
    assert (clusters.distance**2).sum() < 0.5 * (points**2).to_numpy().sum()
    assert np.allclose(
        pd.DataFrame(warehouse.recall("models/behaviour_clusters")["means"]), centroids
    )


@pytest.mark.parametrize("rows", [1, 30])
def test_clustering_handles_fewer_than_k_points_differing_in_all_features(spark, rows):
    feature_value = F.col("customer_id") % 3 + 1.0
    points_df = (
        spark.range(rows)
        .toDF("customer_id")
        .withColumns(dict.fromkeys(similarity.SIMILARITY_FEATURES, feature_value))
    )
    clusters = to_pandas(similarity.assign_clusters(points_df, 5, seed=1)[0])
    assert (clusters.cluster_no == clusters.customer_id % 3 + 1).all()


@pytest.mark.parametrize(
    "balances", [[7], [1, 2, 900], [1000, 1001, 1002, 1003, 90_000_000]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, balances):
    customers = list(enumerate(balances + balances[:1] * 40))
    data_dir = write_bank_extracts(
        tmp_path,
        bank_customers=[
            {"customer_id": n, "joined_date": date(2020, 1, 1)} for n, _ in customers
        ],
        bank_accounts=[
            {
                "account_id": n,
                "customer_id": n,
                "current_balance": Decimal(balance),
                "status": "open",
            }
            for n, balance in customers
        ],
    )
    clusters = to_pandas(similarity.behaviour_clusters(spark, data_dir)).sort_values(
        "customer_id"
    )
    assert list(clusters.cluster_no) == [*range(1, len(balances) + 1), *[1] * 40]
    assert np.allclose(clusters.distance, 0)
