"""Result comparison helpers and single-node reference implementations of the Spark computations."""

import csv
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.sample_data import TABLE_SCHEMAS


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def read_report(report_dir: str) -> list[dict]:
    """Read all rows from a directory of CSV files, preserving write order."""
    rows = []
    for path in sorted(Path(report_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order, with a tolerance for doubles."""
    actual, expected = result_df.toArrow(), run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.schema.names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in double_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
        )


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def rank_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC from the rank sum of the positives, for inputs too large for pairwise comparison."""
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def standardize(pdf: pd.DataFrame, features) -> np.ndarray:
    values = pdf[list(features)].to_numpy(float)
    return (values - values.mean(axis=0)) / np.where(
        values.std(axis=0) > 0, values.std(axis=0), 1
    )


def silhouettes(points: np.ndarray, labels) -> np.ndarray:
    """Compute each point's silhouette coefficient by brute force."""
    _, clusters, sizes = np.unique(
        np.asarray(labels), return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for index, (point, cluster) in enumerate(zip(points, clusters)):
        if sizes[cluster] > 1:
            dist_sums = np.bincount(clusters, np.linalg.norm(points - point, axis=1))
            intra_dist = dist_sums[cluster] / (sizes[cluster] - 1)
            nearest_dist = np.delete(dist_sums / sizes, cluster).min()
            scores[index] = (nearest_dist - intra_dist) / (
                max(intra_dist, nearest_dist) or 1
            )
    return scores


def squared_distances_to_centroids(points: np.ndarray, labels) -> np.ndarray:
    """Compute the squared Euclidean distance from each point to each cluster centroid."""
    labels = np.asarray(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 60) -> float:
    """Return the lowest inertia over `n_init` runs of Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        distances = ((points - rng.choice(points)) ** 2).sum(axis=1, keepdims=True)
        while distances.shape[1] < k:
            centroid = rng.choice(
                points, p=distances.min(axis=1) / distances.min(axis=1).sum()
            )
            distances = np.column_stack(
                [distances, ((points - centroid) ** 2).sum(axis=1)]
            )
        labels = None
        while not np.array_equal(labels, labels := distances.argmin(axis=1)):
            distances = squared_distances_to_centroids(points, labels)
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia
