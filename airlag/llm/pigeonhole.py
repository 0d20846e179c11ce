"""Inverted index that generates candidates for the Jaccard join.

The shingle universe is hash-partitioned into segments, which split every set into subsets. If two sets have
different subsets in a segment, they differ in at least one shingle. If the subsets still differ after any single
deletion, they differ in at least two. Each segment therefore offers two mismatch checks, and a set that needs
``n`` mismatches to rule out a match may choose any ``n`` checks: every matching set must collide with it on one,
and is found in the posting list of that subset or deletion (Deng, Li, Wen and Feng, "An Efficient Partition
Based Method for Exact Set Similarity Joins", 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    when,
    xxhash64,
)

from airlag.llm import arrays
from airlag.llm.documents import broadcast_if_small
from airlag.llm.shingles import SizeBands, Subsets, hash_shingle_sets
from airlag.llm.tasks import Columns, map_batches
from airlag.llm.workspace import Workspace

_MEMBERSHIP_KEYS = ["set_id", "band"]
_POSTING_SCHEMA = "set_id long, band int, spare int, segment int, key long, whole boolean, vacant boolean"
# An empty subset's posting list joins unrelated sets and grows with the corpus, so probe it only as a last resort.
_VACANT_COST = 1e15


@dataclass(frozen=True)
class SignatureScheme:
    """Generates index keys from texts."""

    width: int
    bands: SizeBands

    def subset_keys(self, batch: pa.RecordBatch) -> Columns:
        """Return the keys of each text's non-empty subsets, for every band the text belongs to."""
        shingles, sizes = hash_shingle_sets(batch["text"], self.width)
        band_ids, band_counts = self.bands.memberships(sizes)
        text_indices = arrays.lengths_to_row_indices(band_counts)
        shingles = shingles[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sizes)[text_indices], sizes[text_indices]
            )
        ]
        subsets = Subsets.cut(shingles, sizes[text_indices], band_ids, self.bands)
        non_empty = subsets.sizes > 0
        rows = subsets.rows[non_empty]
        return {
            "set_id": batch["set_id"].take(text_indices[rows]),
            "band": band_ids[rows],
            "key": subsets.keys[non_empty],
        }

    def postings(self, batch: pa.RecordBatch) -> Columns:
        """Return postings for all subsets (``whole``) and one-deletion neighbours of each text in its given band."""
        shingles, sizes = hash_shingle_sets(batch["text"], self.width)
        set_ids, band_ids = arrays.numbers(batch, *_MEMBERSHIP_KEYS)
        subsets = Subsets.cut(shingles, sizes, band_ids, self.bands)
        parent_indices = arrays.lengths_to_row_indices(subsets.sizes)
        subset_indices = np.concatenate([np.arange(len(subsets.keys)), parent_indices])
        is_whole = np.arange(len(subset_indices)) < len(subsets.keys)
        rows = subsets.rows[subset_indices]
        return {
            "set_id": set_ids[rows],
            "band": band_ids[rows],
            "spare": (
                2 * self.bands.segments[band_ids]
                - self.bands.proofs_needed(sizes, band_ids)
            )[rows],
            "segment": subsets.segments[subset_indices],
            "key": np.concatenate(
                [subsets.keys, subsets.keys[parent_indices] - subsets.terms]
            ),
            "whole": is_whole,
            "vacant": subsets.sizes[subset_indices] + is_whole == 1,
        }


def find_candidate_memberships(
    texts: DataFrame, memberships: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Filter ``set_id, band, needed`` memberships to the ``set_id, band`` pairs that may have a match.

    A subset unique to one set guarantees a mismatch with every other set without probing the index. Most sets
    are pruned by their unique subsets alone, so their far more numerous deletions are never indexed.
    """
    keys = map_batches(
        texts.select("set_id", "text"),
        scheme.subset_keys,
        "set_id long, band int, key long",
    )
    key_counts = keys.groupBy("key").agg(
        count("*").alias("sets"), *[F.min(c).alias(c) for c in _MEMBERSHIP_KEYS]
    )
    unique_subsets = key_counts.filter("sets = 1").select(
        *_MEMBERSHIP_KEYS, lit(-1).alias("needed")
    )
    remaining = (
        memberships.unionByName(unique_subsets)
        .groupBy(*_MEMBERSHIP_KEYS)
        .agg(F.sum("needed").alias("needed"))
    )
    return remaining.filter("needed > 0").drop("needed")


def build_candidate_lists(
    candidates: DataFrame, scheme: SignatureScheme, workspace: Workspace
) -> DataFrame:
    """Build ``set_id, lists`` from ``set_id, band, text`` so that any two matching sets share a posting list.

    List lengths are computed before the join, and adaptive query execution handles the skew from long lists.
    """
    postings = map_batches(candidates, scheme.postings, _POSTING_SCHEMA)
    list_lengths = postings.groupBy("key").agg(
        count_if("whole").alias("subsets"), count_if(~col("whole")).alias("deletions")
    )
    shared_keys = workspace.store(
        list_lengths.filter("subsets > 0 AND subsets + deletions > 1")
    )
    hits = workspace.store(postings.join(shared_keys, "key"))
    probes = workspace.store(_select_cheapest_probes(hits))
    probed_lists = broadcast_if_small(workspace.store(probes.select("list").distinct()))
    entries = hits.select(_posting_list_id(col("whole")), "set_id").join(
        probed_lists, "list"
    )
    return workspace.store(
        entries.unionByName(probes)
        .groupBy("set_id")
        .agg(collect_set("list").alias("lists"))
    )


def _posting_list_id(is_whole: Column) -> Column:
    """Return the id of one of a key's two posting lists: whole subsets or one-deletion neighbours."""
    return xxhash64("key", is_whole).alias("list")


def _select_cheapest_probes(hits: DataFrame) -> DataFrame:
    """Allocate 0, 1 or 2 mismatch checks to each segment of a set, minimizing the length of the lists it reads."""
    is_whole = col("whole")
    probes = hits.withColumn(
        "proof", explode(when(is_whole, lit([1, 2])).otherwise(lit([2])))
    )
    is_first_check = col("proof") == 1
    reads_subsets = is_first_check | ~is_whole
    n_candidates = when(reads_subsets, col("subsets") - is_whole.cast("int")).otherwise(
        col("deletions")
    )
    cost = n_candidates + when(col("vacant"), _VACANT_COST).otherwise(0)

    # The second check requires the first, so if the second is cheaper, assign both their mean cost.
    segment_window = Window.partitionBy(*_MEMBERSHIP_KEYS, "segment")
    first_cost = F.sum(when(is_first_check, cost).otherwise(0)).over(segment_window)
    total_cost = F.sum(cost).over(segment_window)
    adjusted_first_cost = least(first_cost, total_cost / 2)
    adjusted_cost = when(is_first_check, adjusted_first_cost).otherwise(
        total_cost - adjusted_first_cost
    )
    probe_costs = probes.repartition(*_MEMBERSHIP_KEYS).withColumn(
        "price", adjusted_cost
    )

    # Checks with no hits cost nothing and are selected implicitly. Drop the surplus checks, most expensive first.
    cost_window = Window.partitionBy(*_MEMBERSHIP_KEYS).orderBy(
        desc("price"), "segment", desc("proof")
    )
    selected = probe_costs.withColumn("rank", dense_rank().over(cost_window)).filter(
        col("rank") > col("spare")
    )
    return selected.filter(n_candidates > 0).select(
        _posting_list_id(reads_subsets), "set_id"
    )
