"""Approximate nearest neighbour search using a permutation index.

Each vector is represented by its nearest pivots, ranked by distance; nearby vectors have similar rankings.
Each pivot has a posting list (inverted file) of the vectors that rank it, with its position in each ranking.
A query scans the posting lists of its nearest pivots, ranks vectors by Spearman's footrule, and computes exact
distances only for the top candidates (Amato and Savino, "Approximate Similarity Search in Metric Spaces using
Inverted Files", 2008). The index is sharded by id, so frequently used pivots or vectors do not cause task skew.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, lit, pmod, size, try_divide, xxhash64

from airlag.errors import MissingInputError
from airlag.llm import arrays
from airlag.llm.tasks import (
    Columns,
    explode_range,
    map_batches,
    map_group_pairs,
    map_groups,
)
from airlag.llm.vectors import (
    top_k_per_query,
    pairwise_distances,
    to_padded_matrix,
    sample_pivots,
    select_valid_vectors,
)
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.sources.outputs import OutputFolder

# Each shard stores its vectors sorted by id, and its postings (vector slot and pivot position) grouped by pivot.
_SHARD_SCHEMA = """shard int, ids array<long>, vectors array<array<double>>, file_sizes array<int>, slots array<int>,
    positions array<short>"""


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded inverted index, stored as broadcast pivots and a table with one row per shard."""

    pivots: Broadcast
    depth: int
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        pivots: int = 2048,
        depth: int = 128,
        shard_rows: int = 4096,
        seed: int = 42,
    ) -> Self:
        """Index every valid, non-zero vector in a ``vec_id, embedding`` table by its ``depth`` nearest pivots.

        At most ``pivots`` vectors are sampled as pivots; nothing else is fitted or collected to the driver.
        See :func:`airlag.llm.vectors.select_valid_vectors` for which rows are indexed. Shorter vectors are
        zero-padded.
        """
        spark = embeddings.sparkSession
        with Workspace(spark, "permutation-index") as workspace:
            vectors = workspace.store(
                select_valid_vectors(embeddings, allow_zero=False)
            )
            num_vectors, dimension = vectors.agg(
                count("*"), F.max(size("vector"))
            ).first()
            broadcast_pivots = spark.sparkContext.broadcast(
                to_padded_matrix(sample_pivots(vectors, pivots, seed), dimension or 0)
            )
            depth, shard_count = min(depth, len(broadcast_pivots.value)), max(
                math.ceil(num_vectors / shard_rows), 1
            )
            sharded_vectors = vectors.withColumn(
                "shard", pmod(xxhash64("vec_id"), lit(shard_count)).cast("int")
            )
            shards = map_groups(
                sharded_vectors,
                ["shard"],
                partial(_build_inverted_index, broadcast_pivots, depth),
                _SHARD_SCHEMA,
            )
            return cls(broadcast_pivots, depth, checkpoint_eagerly(shards), shard_count)

    def save(self, folder: OutputFolder) -> None:
        """Write the index. The manifest is cleared first so that a partially overwritten index cannot be loaded."""
        folder.write_document("manifest", {})
        folder.write_table("shards", self.shards)
        metadata = {"depth": self.depth, "shard_count": self.shard_count}
        folder.write_document(
            "manifest", metadata | {"pivots": self.pivots.value.tolist()}
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a saved index, including its vectors."""
        if not (manifest := folder.read_document("manifest")):
            raise MissingInputError(
                f"The index at {folder.root} was not saved completely."
            )
        pivots = folder.spark.sparkContext.broadcast(
            np.array(manifest["pivots"], ndmin=2)
        )
        return cls(
            pivots,
            manifest["depth"],
            folder.read_table("shards"),
            manifest["shard_count"],
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        rerank_share: float = 0.05,
        rerank_per_result: int = 15,
        block_queries: int = 2048,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid, non-zero query, excluding its own ``vec_id``.

        Returns ``query_id, rank, vec_id, score``, where the score is the Euclidean distance between the original
        vectors and ties go to the smaller id. If the index has fewer than ``k`` other vectors, all are returned.
        Each shard reranks the top ``rerank_share`` of its vectors by footrule, plus ``rerank_per_result * k`` more;
        raising either trades speed for recall. Shards are searched in blocks of about ``block_queries`` queries.
        """
        pivots, depth = self.pivots, self.depth

        def with_permutations(batch: pa.RecordBatch) -> Columns:
            nearest = _nearest_pivots(batch["vector"], pivots.value, depth)
            return batch.append_column(
                "pivots",
                arrays.list_array(nearest.ravel(), np.full(len(nearest), depth)),
            )

        valid_queries = select_valid_vectors(queries, allow_zero=False)
        valid_queries = checkpoint_eagerly(
            map_batches(
                valid_queries,
                with_permutations,
                "vec_id long, vector array<double>, pivots array<int>",
            )
        )
        num_blocks = max(math.ceil(valid_queries.count() / block_queries), 1)
        block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        shard_results = map_group_pairs(
            valid_queries.select(
                "*",
                block.alias("block"),
                explode_range(self.shard_count).alias("shard"),
            ),
            self.shards.withColumn("block", explode_range(num_blocks)),
            ["shard", "block"],
            partial(_search_shard, k, rerank_share, max(rerank_per_result, 1) * k + 1),
            "query_id long, vec_id long, score double",
        )
        return top_k_per_query(shard_results, k, asc("score"))


def recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of ground-truth ``query_id, vec_id`` pairs retrieved, or None if there is no ground truth."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(try_divide(count("hit"), count("*"))).first()[0]


def _max_vector_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(column)).as_py() for column in columns)


def _nearest_pivots(
    vectors: pa.Array | pa.ChunkedArray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    # Truncate to the pivot dimension: extra components add a constant to each squared distance and preserve order.
    points = to_padded_matrix(
        vectors, max(_max_vector_dimension(vectors), pivots.shape[1])
    )[:, : pivots.shape[1]]
    nearest = np.zeros((len(points), depth), np.int32)
    for chunk in (
        arrays.iter_weighted_slices(np.full(len(points), len(pivots)), 2**19)
        if depth
        else ()
    ):
        distances = pairwise_distances(points[chunk], pivots)
        top_indices = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        nearest[chunk] = np.take_along_axis(
            top_indices,
            np.take_along_axis(distances, top_indices, axis=1).argsort(axis=1),
            axis=1,
        )
    return nearest


def _build_inverted_index(pivots: Broadcast, depth: int, rows: pa.Table) -> Columns:
    rows = rows.sort_by("vec_id")
    pivot_ids = _nearest_pivots(rows["vector"], pivots.value, depth).ravel()
    slots, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), depth)
    columns = {
        "ids": rows["vec_id"].combine_chunks(),
        "vectors": rows["vector"].combine_chunks(),
        "file_sizes": np.bincount(pivot_ids, minlength=len(pivots.value)),
        "slots": slots,
        "positions": positions,
    }
    return {"shard": rows["shard"][:1]} | {
        name: arrays.list_array(values, [len(values)])
        for name, values in columns.items()
    }


def _search_shard(
    k: int, share: float, extra: int, asked: pa.Table, shard: pa.Table
) -> Columns:
    ids, file_sizes, slots, positions = (
        shard[name][0].values.to_numpy()
        for name in ("ids", "file_sizes", "slots", "positions")
    )
    shard_vectors = shard["vectors"][0].values
    file_offsets = arrays.lengths_to_offsets(file_sizes)
    dimension = _max_vector_dimension(shard_vectors, asked["vector"])
    vectors = to_padded_matrix(shard_vectors, dimension)
    rerank_count = min(math.ceil(share * len(ids)) + extra, len(ids))

    results = []
    for query, query_id, query_pivots in zip(
        to_padded_matrix(asked["vector"], dimension),
        *arrays.numbers(asked, "vec_id", "pivots"),
    ):
        # A pivot missing from a ranking is assigned position depth, just past the end. Each shared pivot then
        # reduces the footrule from its maximum by 2 * (depth - the larger of its two positions).
        postings = arrays.concat_ranges(
            file_offsets[query_pivots], file_sizes[query_pivots]
        )
        max_positions = np.maximum(
            positions[postings], arrays.lengths_to_row_indices(file_sizes[query_pivots])
        )
        footrule = len(query_pivots) * (len(query_pivots) + 1) - 2 * np.bincount(
            slots[postings], len(query_pivots) - max_positions, len(ids)
        )
        candidates = np.argpartition(
            footrule * len(ids) + np.arange(len(ids)), rerank_count - 1
        )[:rerank_count]
        candidates = candidates[ids[candidates] != query_id]
        scores = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((candidates, scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )
