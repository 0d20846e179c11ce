"""Exact top-k search by integer inner product, implemented as a Voronoi kNN join.

An extra dimension maps all candidates onto a sphere, reducing maximum inner product search to nearest
neighbour search. Candidates and queries are then assigned to their nearest pivots. Per-cell statistics bound
the distance to the k-th neighbour of any query in a cell, and a candidate is replicated only to the query
groups whose bound it falls within (Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor
Joins using MapReduce", 2012). Groups and their candidates are partitioned into blocks of bounded size.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from airlag.llm import arrays
from airlag.llm.tasks import (
    Columns,
    explode_range,
    map_batches,
    map_group_pairs,
    broadcast_value,
)
from airlag.llm.vectors import (
    top_k_per_query,
    pairwise_distances,
    to_padded_matrix,
    sample_pivots,
    select_valid_vectors,
)
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.session import create_small_df

_CELL_ASSIGNMENT_SCHEMA = "vec_id long, vector array<double>, cell int, distance double"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_TASK_KEYS = ["group", "block", "slice"]
_INT64_INFO = np.iinfo(np.int64)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    pivots: int = 256,
    block_queries: int = 1024,
    slice_rows: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding the query's own ``vec_id``.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``, so scores are exact, except that
    they are clamped to the range of a long. Returns ``query_id, rank, vec_id, score`` with ties broken by the
    smaller id, and all candidates if there are fewer than ``k``. Both inputs have ``vec_id, embedding`` and
    are filtered by :func:`airlag.llm.vectors.select_valid_vectors`. Shorter vectors are zero-padded.

    ``pivots`` bounds the data collected to the driver. Each task scores about ``block_queries`` queries against
    ``slice_rows`` candidates. These parameters and the seed affect only performance.
    """
    spark = candidates.sparkSession
    with Workspace(spark, "exact-search") as workspace:
        candidate_df, query_df = (
            workspace.store(_quantize_embeddings(df, scale))
            for df in (candidates, queries)
        )
        if candidate_df.isEmpty() or query_df.isEmpty():
            return top_k_per_query(
                create_small_df(spark, [], _SEARCH_RESULT_SCHEMA), k, desc("score")
            )
        sphere = broadcast_value(
            spark, Sphere.around(candidate_df, query_df, pivots, seed)
        )
        candidate_df = workspace.store(
            map_batches(
                candidate_df,
                lambda batch: sphere.value.place(batch, is_query=False),
                _CELL_ASSIGNMENT_SCHEMA,
            )
        )
        query_df = workspace.store(
            map_batches(
                query_df,
                lambda batch: sphere.value.place(batch, is_query=True),
                _CELL_ASSIGNMENT_SCHEMA,
            )
        )
        plan = broadcast_value(
            spark, JoinPlan.of(sphere.value, candidate_df, query_df, k, block_queries)
        )

        routed_df = workspace.store(
            map_batches(
                candidate_df,
                lambda batch: plan.value.route(batch),
                f"{_CELL_ASSIGNMENT_SCHEMA}, groups array<int>",
            )
        )
        routed_df = routed_df.withColumn("group", explode("groups")).drop("groups")
        # There are no more cells or groups than pivots, which bounds the size of both broadcasts.
        cell_groups = create_small_df(
            spark, plan.value.cell_groups(), "cell int, group int"
        )
        query_df = query_df.join(broadcast(cell_groups), "cell")
        partition_counts = _count_partitions_per_group(
            routed_df, slice_rows, "slices"
        ).join(_count_partitions_per_group(query_df, block_queries, "blocks"), "group")
        partition_counts = broadcast(workspace.store(partition_counts))
        query_df = _partition_and_replicate(
            query_df.join(partition_counts, "group"), own="block", other="slice"
        )
        routed_df = _partition_and_replicate(
            routed_df.join(partition_counts, "group"), own="slice", other="block"
        )
        partial_results = map_group_pairs(
            query_df,
            routed_df,
            _TASK_KEYS,
            partial(_search_cells, sphere, k),
            _SEARCH_RESULT_SCHEMA,
        )
        return checkpoint_eagerly(top_k_per_query(partial_results, k, desc("score")))


@dataclass(frozen=True)
class Sphere:
    """The sphere that vectors are mapped onto, and the pivots that define its Voronoi cells."""

    width: int
    radius: float
    pivots: np.ndarray

    @classmethod
    def around(cls, data: DataFrame, asked: DataFrame, pivots: int, seed: int) -> Self:
        """Build the smallest origin-centred sphere enclosing all candidates (``data``) and queries (``asked``)."""
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        width, max_squared_norm = (
            data.union(asked).agg(F.max(size("vector")), F.max(squared_norm)).first()
        )
        radius = max(math.sqrt(max_squared_norm), 1)
        return cls(
            width,
            radius,
            _lift_to_sphere(
                to_padded_matrix(sample_pivots(data, pivots, seed), width), radius
            ),
        )

    @property
    def margin(self) -> float:
        """Tolerance added to every bound, well above the rounding error in a sum of a few distances."""
        return self.radius * 1e-4

    def points(self, vectors: np.ndarray, *, is_query: bool) -> np.ndarray:
        """Map candidates onto the sphere via the extra dimension, and queries by scaling, which preserves rankings."""
        if not is_query:
            return _lift_to_sphere(vectors, self.radius)
        scale = self.radius / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
        return np.pad(vectors * scale, [(0, 0), (0, 1)])

    def place(self, batch: pa.RecordBatch, *, is_query: bool) -> Columns:
        """Add each vector's cell and its distance from that cell's pivot."""
        distances = pairwise_distances(
            self.points(
                to_padded_matrix(batch["vector"], self.width), is_query=is_query
            ),
            self.pivots,
        )
        return {
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
            "cell": distances.argmin(1),
            "distance": distances.min(1),
        }


@dataclass(frozen=True)
class JoinPlan:
    """The cells that contain queries, ordered by group, and the search radius around each cell's pivot."""

    sphere: Sphere
    cells: np.ndarray
    reach: np.ndarray
    group_sizes: np.ndarray

    @classmethod
    def of(
        cls,
        sphere: Sphere,
        data: DataFrame,
        asked: DataFrame,
        k: int,
        block_queries: int,
    ) -> Self:
        """Build the plan from each cell's query radius and the candidates nearest its pivot."""
        query_stats = asked.groupBy("cell").agg(
            count("*").alias("queries"), F.max("distance").alias("extent")
        )
        cells, query_counts, query_radii = arrays.numbers(
            query_stats.toArrow().sort_by("cell"), "cell", "queries", "extent"
        )
        distance_rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance")
        )
        nearest_candidates = data.select(
            "cell", "distance", distance_rank.alias("place")
        ).filter(col("place") <= k + 1)
        candidate_cells, candidate_distances = arrays.numbers(
            nearest_candidates.toArrow(), "cell", "distance"
        )

        # By the triangle inequality, k + 1 candidates (k excluding the query itself) lie within knn_bound of a pivot.
        # Adding the query radius bounds their distance from a query; adding it again bounds the pivot-to-neighbour distance.
        pivot_distances = pairwise_distances(sphere.pivots[cells], sphere.pivots)
        knn_bound = (
            np.partition(
                pivot_distances[:, candidate_cells] + candidate_distances, k, axis=1
            )[:, k]
            if len(candidate_cells) > k
            else np.inf
        )
        tour = _nearest_neighbour_tour(pivot_distances[:, cells])
        group_sizes = [
            chunk.stop - chunk.start
            for chunk in arrays.iter_weighted_slices(query_counts[tour], block_queries)
        ]
        return cls(
            sphere,
            cells[tour],
            (knn_bound + 2 * query_radii + sphere.margin)[tour],
            np.array(group_sizes),
        )

    def cell_groups(self) -> list[tuple[int, int]]:
        """Return the ``(cell, group)`` pairs."""
        return list(
            zip(
                self.cells.tolist(),
                arrays.lengths_to_row_indices(self.group_sizes).tolist(),
            )
        )

    def route(self, batch: pa.RecordBatch) -> Columns:
        """Add the query groups that each candidate must be replicated to."""
        points = self.sphere.points(
            to_padded_matrix(batch["vector"], self.sphere.width), is_query=False
        )
        in_range = (
            pairwise_distances(points, self.sphere.pivots[self.cells]) <= self.reach
        )
        group_mask = np.logical_or.reduceat(
            in_range, arrays.lengths_to_offsets(self.group_sizes)[:-1], axis=1
        )
        return batch.append_column(
            "groups",
            arrays.list_array(np.nonzero(group_mask)[1], group_mask.sum(axis=1)),
        )


def _quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    quantized = transform("vector", lambda x: floor(x * float(scale)).cast("double"))
    return select_valid_vectors(embeddings).withColumn("vector", quantized)


def _lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt((radius**2 - (vectors**2).sum(axis=1)).clip(min=0))]
    )


def _nearest_neighbour_tour(distances: np.ndarray) -> np.ndarray:
    """Order cells by a greedy nearest-neighbour tour, so that consecutive cells need similar candidates."""
    tour = [0]
    unvisited = np.arange(len(distances)) > 0
    while unvisited.any():
        tour.append(np.where(unvisited, distances[tour[-1]], np.inf).argmin())
        unvisited[tour[-1]] = False
    return np.array(tour)


def _count_partitions_per_group(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return df.groupBy("group").agg(
        ceil(count("*") / rows_per_partition).cast("int").alias(output_col)
    )


def _partition_and_replicate(df: DataFrame, own: str, other: str) -> DataFrame:
    """Hash-partition one side of the join, and replicate each row for every partition of the other side."""
    partition_id = pmod(xxhash64("vec_id"), f"{own}s").cast("int")
    return (
        df.withColumn(own, partition_id)
        .withColumn(other, explode_range(col(f"{other}s")))
        .drop(f"{own}s", f"{other}s")
    )


def _search_cells(
    shared: Broadcast, k: int, asked: pa.Table, data: pa.Table
) -> Columns:
    """Find each query's top k cell by cell, pruning cells that cannot reach its current k-th best score."""
    sphere: Sphere = shared.value
    data = data.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    query_ids = asked["vec_id"].to_numpy()
    candidate_ids, cells, candidate_distances = arrays.numbers(
        data, "vec_id", "cell", "distance"
    )
    queries = to_padded_matrix(asked["vector"], sphere.width)
    candidates = to_padded_matrix(data["vector"], sphere.width)
    query_norms = np.linalg.norm(queries, axis=1)
    cell_sizes = arrays.run_lengths(arrays.run_starts(cells))
    offsets = arrays.lengths_to_offsets(cell_sizes)
    pivot_distances = pairwise_distances(
        sphere.points(queries, is_query=True), sphere.pivots[cells[offsets[:-1]]]
    )
    min_distances = (
        pivot_distances
        - arrays.reduce_rows(candidate_distances, cell_sizes, np.maximum)
        - sphere.margin
    ).clip(min=0)
    upper_bounds = query_norms[:, None] * (
        sphere.radius - min_distances**2 / (2 * sphere.radius) + sphere.margin
    )

    top_k = _TopKAccumulator(len(queries), k)
    for cell in np.argsort(pivot_distances.mean(axis=0)):
        query_indices = top_k.improvable(upper_bounds[:, cell])
        rows = slice(offsets[cell], offsets[cell + 1])
        if len(query_indices):
            scores = _inner_products(
                queries[query_indices],
                candidates[rows],
                query_norms.max() * sphere.radius,
            )
            top_k.offer(
                query_indices,
                scores,
                candidate_ids[rows],
                query_ids[query_indices, None] != candidate_ids[rows],
            )
    return {
        "query_id": np.broadcast_to(query_ids[:, None], top_k.filled.shape)[
            top_k.filled
        ],
        "vec_id": top_k.ids[top_k.filled],
        "score": top_k.scores[top_k.filled],
    }


class _TopKAccumulator:
    """The running top-k candidates for each query in a task, in descending score order."""

    _CELLS_AT_ONCE = 2**19

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores, self.ids = np.zeros((2, num_queries, k), np.int64)
        self.filled = np.zeros((num_queries, k), bool)

    def improvable(self, upper_bounds: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            ~self.filled[:, -1]
            | (self.scores[:, -1] <= upper_bounds.clip(min=_INT64_INFO.min))
        )

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        valid_mask: np.ndarray,
    ) -> None:
        can_improve = ~self.filled[query_indices, -1] | (
            scores.max(axis=1) >= self.scores[query_indices, -1]
        )
        query_indices, scores, valid_mask = (
            query_indices[can_improve],
            scores[can_improve],
            valid_mask[can_improve],
        )
        for chunk in arrays.iter_weighted_slices(
            np.full(len(query_indices), len(ids)), self._CELLS_AT_ONCE
        ):
            buffers = self.scores, self.ids, self.filled
            incoming = np.broadcast_arrays(scores[chunk], ids, valid_mask[chunk])
            merged = [
                np.hstack([buffer[query_indices[chunk]], new])
                for buffer, new in zip(buffers, incoming)
            ]
            order = np.lexsort((merged[1], ~merged[0], ~merged[2]))[
                :, : self.ids.shape[1]
            ]
            for buffer, values in zip(buffers, merged):
                buffer[query_indices[chunk]] = np.take_along_axis(values, order, axis=1)


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, bound: float
) -> np.ndarray:
    """Compute exact integer inner products, in doubles if every partial sum is representable, else in Python ints."""
    if bound < 2**52:
        return (queries @ candidates.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(queries) @ to_int(candidates).T)
        .clip(int(_INT64_INFO.min), int(_INT64_INFO.max))
        .astype(np.int64)
    )
