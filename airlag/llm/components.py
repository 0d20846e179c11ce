"""Compute connected components by iterative graph contraction."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from airlag.llm.arrays import numbers
from airlag.llm.tasks import Columns, map_partitions
from airlag.llm.workspace import Workspace
from airlag.operators.lookup import Lookup, left_join
from airlag.session import rows_per_slice


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, component`` for every node in an edge list given as two long columns.

    Each component is identified by one of its node ids. Every iteration merges each node into the neighbour with
    the lowest random priority, which shrinks any graph, including chains, by a constant factor. Iteration stops
    once the remaining edges fit in a single task (``spark.airlag.rowsPerSlice``).
    """
    edges_df, max_edges = workspace.store(
        edges_df.toDF("a", "b").distinct()
    ), rows_per_slice(edges_df.sparkSession)
    contractions = []
    while edges_df.count() > max_edges:
        contractions.append(
            workspace.store(_select_leaders(edges_df, seed=len(contractions)))
        )
        merged_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", contractions[-1]), "b", contractions[-1]
        ).filter("a != b")
        edges_df = workspace.store(
            merged_df.select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
    labels_df = workspace.store(
        map_partitions(
            edges_df.coalesce(1),
            _label_remaining_components,
            "node long, component long",
        )
    )
    for leaders_df in reversed(contractions):
        labels_df = workspace.store(_relabel_nodes(leaders_df, "component", labels_df))
    return labels_df


def find_min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory undirected graph, numbered from 0."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(name, lit(seed)).alias("priority"), col(name).alias("end"))
        for name in "ab"
    ]
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer.end", "offer.priority").alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    joined_df = left_join(
        df, Lookup.measured(labels_df.toDF(node_col, "label"), node_col)
    )
    return joined_df.withColumn(node_col, coalesce("label", node_col)).drop("label")


def _label_remaining_components(batches: Iterable[pa.RecordBatch]) -> list[Columns]:
    batches = list(batches)
    if not batches:
        return []
    nodes, endpoints = np.unique(
        np.stack(numbers(pa.Table.from_batches(batches), "a", "b")), return_inverse=True
    )
    return [
        {
            "node": nodes,
            "component": nodes[
                find_min_reachable_nodes(len(nodes), *endpoints.reshape(2, -1))
            ],
        }
    ]
