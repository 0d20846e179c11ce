"""Test k-means, silhouette scores and PCA against brute-force NumPy implementations."""

import numpy as np
import pandas as pd
import pytest
from airlag.errors import InsufficientDataError
from airlag.queries import clusters
from tests.sample_data import (
    AIRPORTS,
    flight,
    numbered,
    random_flights,
    with_dirty_data,
    write_tables,
)
from tests.support import (
    squared_distances_to_centroids,
    best_kmeans_inertia,
    run_sql,
    silhouettes,
    standardize,
    collect_tuples,
)


def make_blobs(*sizes: int, spread: float) -> tuple[np.ndarray, np.ndarray]:
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centers = np.column_stack([np.cos(2 * labels), np.sin(2 * labels)])
    return np.random.default_rng(0).normal(centers, spread), labels


def assert_good_clustering(clustered_pdf: pd.DataFrame, features, k: int) -> np.ndarray:
    """Assert non-empty clusters, nearest-centroid assignment and inertia within 5% of the best of many restarts."""
    points = standardize(clustered_pdf, features)
    distances = squared_distances_to_centroids(points, clustered_pdf.cluster)
    assert sorted(set(clustered_pdf.cluster)) == list(range(k))
    assert list(distances.argmin(axis=1)) == list(clustered_pdf.cluster)
    assert distances.min(axis=1).sum() <= 1.05 * best_kmeans_inertia(points, k)
    return distances.min(axis=1)


@pytest.fixture(scope="module")
def profiles(small_dir) -> pd.DataFrame:
    features_pdf = run_sql(clusters.AIRPORT_FEATURES_SQL, small_dir).to_pandas()
    return features_pdf.set_index("origin_airport").sort_index()


def index_by_origin(df) -> pd.DataFrame:
    return df.toPandas().set_index("origin_airport").sort_index()


def test_k_sweep_profiles_and_busiest_airports_are_consistent(spark, odd_dir):
    airports_pdf = run_sql(clusters.AIRPORT_FEATURES_SQL, odd_dir).to_pandas()
    (chosen,) = clusters.cluster_k_sweep(spark, odd_dir).where("is_chosen").collect()
    profile_rows = clusters.cluster_profiles(spark, odd_dir).collect()
    assert [row.cluster for row in profile_rows] == list(range(chosen.k))
    assert all(
        row.members == sorted(row.members) and row.airports == len(row.members)
        for row in profile_rows
    )
    assert (
        sum(row.airports for row in profile_rows)
        == chosen.airports
        == len(airports_pdf)
    )

    cluster_by_code = {
        code: row.cluster for row in profile_rows for code in row.members
    }
    ranked = airports_pdf.sort_values(
        ["total_flights", "origin_airport"], ascending=[False, True]
    ).origin_airport
    top_df = clusters.busiest_clustered_airports(spark, odd_dir).select(
        "place", "origin_airport", "cluster"
    )
    assert collect_tuples(top_df) == [
        (rank, code, cluster_by_code[code]) for rank, code in enumerate(ranked[:15], 1)
    ]


def test_two_airports_in_one_state_are_insufficient_for_clustering_and_pca(
    spark, tmp_path
):
    rows = numbered([flight(), flight(origin_airport="AAA", distance=900)])
    data_dir = write_tables(tmp_path, flights=rows, airports=AIRPORTS)
    assert clusters.cluster_k_sweep(spark, data_dir).count() == 0
    assert collect_tuples(clusters.state_grouping_quality(spark, data_dir)) == [
        ("N1", 2, 2, None, None)
    ]
    for query in (
        clusters.airport_clustering_job,
        clusters.airport_kmeans,
        clusters.airport_pca,
    ):
        with pytest.raises(InsufficientDataError):
            query(spark, data_dir)


def test_empty_input_returns_no_clustering_metrics(spark, empty_dir):
    assert clusters.cluster_k_sweep(spark, empty_dir).count() == 0
    assert clusters.state_grouping_quality(spark, empty_dir).count() == 0
