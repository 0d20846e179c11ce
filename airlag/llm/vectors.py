"""Shared helpers for both vector searches: input validation, pivot sampling, distances and top-k merging."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, row_number, xxhash64

from airlag.llm import arrays


def select_valid_vectors(
    embeddings: DataFrame, *, allow_zero: bool = True
) -> DataFrame:
    """Convert ``vec_id, embedding`` to ``vec_id, vector`` in double precision, ignoring other columns.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. The rest are deduplicated
    by ID, keeping the vector that sorts first.
    """
    df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < float("inf"))
    )
    if not allow_zero:
        df = df.filter(exists("vector", lambda x: x != 0))
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_pivots(vectors: DataFrame, max_pivots: int, seed: int) -> pa.ChunkedArray:
    """Collect a hash-based sample of at most ``max_pivots`` distinct vectors from a materialized table."""
    is_sampled = (
        pmod(xxhash64("vec_id", lit(seed)), lit(max(vectors.count(), 1)))
        < 2 * max_pivots + 64
    )
    candidates = vectors.filter(is_sampled).select("vector").distinct()
    return (
        candidates.orderBy(xxhash64("vector", lit(seed)))
        .limit(max_pivots)
        .toArrow()["vector"]
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with ``width`` columns, zero-padding shorter vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < arrays.list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between two sets of rows, accurate to about 1e-7 of their norms."""
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(min=0))


def top_k_per_query(candidates: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` rows by ``order_by``.

    Ties are broken by ascending ID. Spark limits each task's output to ``k`` rows per query before the shuffle.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
