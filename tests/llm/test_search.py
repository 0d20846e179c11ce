"""Test exact and approximate vector search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from airlag.llm import queries
from airlag.llm.exact_search import JoinPlan, Sphere, exact_top_k
from airlag.llm.permutation_index import PermutationIndex, recall
from airlag.sources.tables import read_table
from tests.llm.support import sql_rows, table, with_conflicting_columns
from tests.support import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
]


def clustered_vectors(count: int, dim: int) -> list[tuple]:
    """Generate tightly clustered vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(dim)
    vectors = (
        rng.normal(size=(12, dim))[rng.integers(12, size=count)]
        + rng.normal(size=(count, dim)) / 50
    )
    vectors[::3] = vectors[0]
    vectors[7] = 0
    return list(enumerate(vectors.tolist()))


def brute_force_top_k(rows: list[tuple], step: int, k: int) -> list[tuple]:
    quantized = np.floor(np.array([vector for _, vector in rows]) * 1024).astype(
        np.int64
    )
    results = []
    for query_id in range(0, len(rows), step):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((quantized @ quantized[query_id]).tolist())
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def brute_force_nearest(vectors: np.ndarray, step: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), step):
        ranked_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        results += [
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:10].tolist()
        ]
    return results


@pytest.mark.parametrize(
    ("width", "tuning"),
    [
        (3, {}),
        (2, {"pivots": 40, "block_queries": 20, "slice_rows": 150}),
        (32, {"pivots": 1}),
    ],
)
def test_exact_search_matches_brute_force(spark, width, tuning):
    rows = clustered_vectors(900, width)
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = exact_top_k(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 10, **tuning
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(rows, 7, 10)


def test_exact_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.highest_inner_products(spark, medium_dir)
    assert sorted(collect_tuples(result_df)) == sql_rows(
        queries.HIGHEST_INNER_PRODUCTS_SQL, medium_dir
    )


def test_join_plan_prunes_distant_cluster(spark):
    points = [
        [1000.0 * sign, float(offset)] for sign in (1, -1) for offset in range(20)
    ]
    batch = pa.record_batch({"vec_id": range(40), "vector": points})
    sphere = Sphere(2, 1001.0, np.array([[1001.0, 0, 0], [-1001.0, 0, 0]]))
    data_df = spark.createDataFrame(pa.table(sphere.place(batch, is_query=False)))
    query_df = spark.createDataFrame(pa.table(sphere.place(batch[:5], is_query=True)))
    assert (
        JoinPlan.of(sphere, data_df, query_df, 10, 100)
        .route(batch)["groups"]
        .to_pylist()
        == [[0]] * 20 + [[]] * 20
    )


def test_exact_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (1, [2.0]),
        (2, [0.0, 2.0]),
        (3, []),
        (4, [-0.0001, 0.0]),
        (5, [2.0**40, 0.001]),
        (6, [1e30, 1e30]),
        *INVALID_VECTORS,
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = exact_top_k(
        vectors_df.where("vec_id IN (0, 90, 91, 92)"), vectors_df
    ).orderBy("rank")
    assert collect_tuples(result_df.select("vec_id", "score")) == [
        (6, 2**63 - 1),
        (5, 2**60 + 1024),
        (1, 2**21),
        (2, 2**21),
        (3, 0),
        (4, -1024),
    ]


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(0, [1.0])]])
def test_search_returns_empty_result_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    query_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    for result_df in (
        exact_top_k(vectors_df, vectors_df),
        PermutationIndex.build(vectors_df).search(query_df),
    ):
        assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
        assert result_df.collect() == []


def test_index_reaches_90_percent_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 100 = 0"), block_queries=50
    )
    assert (
        recall(
            result_df,
            table(
                spark, brute_force_nearest(vectors, 100), "query_id long, vec_id long"
            ),
        )
        >= 0.9
    )


def test_index_reaches_90_percent_recall_on_clustered_vectors(spark):
    rows = [
        (vec_id, vector if any(vector) else [1.0] * 32)
        for vec_id, vector in clustered_vectors(6000, 32)
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    ground_truth = brute_force_nearest(np.array([vector for _, vector in rows]), 50)
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 50 = 0")
    )
    assert (
        recall(result_df, table(spark, ground_truth, "query_id long, vec_id long"))
        >= 0.9
    )


def test_index_returns_same_results_after_save_and_load(spark, output):
    vectors_df = table(spark, clustered_vectors(500, 8), VECTOR_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_rows=200)
    query_df = vectors_df.where("vec_id < 20")
    index.save(output)
    assert set(collect_tuples(PermutationIndex.load(output).search(query_df))) == set(
        collect_tuples(index.search(query_df))
    )


def test_approximate_query_returns_sorted_exact_distances(spark, medium_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, medium_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    result_pdf = (
        queries.nearest_neighbours(spark, medium_dir)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    np.testing.assert_allclose(
        result_pdf.score,
        np.linalg.norm(
            vectors[result_pdf.query_id] - vectors[result_pdf.vec_id], axis=1
        ),
        rtol=1e-14,
    )
    assert result_pdf.groupby("query_id").score.is_monotonic_increasing.all()
    ground_truth = brute_force_nearest(vectors, 100)
    assert len(
        set(zip(result_pdf.query_id, result_pdf.vec_id)) & set(ground_truth)
    ) >= 0.9 * len(ground_truth)
    assert len(result_pdf) == len(ground_truth)


def test_index_handles_edge_case_rows(spark):
    rows = [
        (0, [3.0, 4.0]),
        (2, [3.0]),
        (2, [3.0]),
        (1, [3.0, 8.0]),
        (3, [3.0, 4.0]),
        (4, [0.0, 0.0]),
        (5, []),
        *INVALID_VECTORS,
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.where("vec_id IN (0, 4, 90, 91)"))
        .orderBy("rank")
    )
    assert collect_tuples(result_df) == [(0, 1, 3, 0), (0, 2, 1, 4), (0, 3, 2, 4)]
