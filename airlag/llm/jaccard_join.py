"""Group documents by an exact Jaccard self-join on their word shingles.

1. Identical shingle sets are deduplicated.
2. The pigeonhole index (:mod:`airlag.llm.pigeonhole`) assigns sets that may match to shared candidate lists.
3. Sets connected through candidate lists form a family, which is partitioned into blocks of bounded size.
4. Each task verifies a tile (one or two blocks) on the actual words and returns a row per set, not per pair.
5. Connected components are computed from the verified links.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airlag.llm import arrays
from airlag.llm.components import connected_components, find_min_reachable_nodes
from airlag.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    broadcast_if_small,
    select_with_doc_key,
    with_result_columns,
)
from airlag.llm.pigeonhole import (
    SignatureScheme,
    build_candidate_lists,
    find_candidate_memberships,
)
from airlag.llm.shingles import SizeBands, hash_shingle_sets, compute_overlap_matrix
from airlag.llm.similarity import JaccardThreshold
from airlag.llm.tasks import Columns, map_batches, map_groups
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join

_SIGNATURE_SCHEMA = """id long, variant int, doc_id long, n_shingles long, digest binary,
    memberships array<struct<band: int, needed: int>>"""
# Each task builds a square matrix over its sets, so cap a block at about this many, however small they are.
_SETS_PER_BLOCK = 1000
_ROW_BATCH_SIZE = 128
_BUNDLE_SIZE = 1000
# Sentinel component for a block whose sets are not known to be connected. Set ids are never negative.
_MIXED = -1


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Words are compared after ASCII lowercasing. A text shorter than ``width`` is one shingle. A null text or one
    without words has an empty set and matches nothing. No match is missed, and none relies on a hash alone,
    except that identical sets are detected by a 128-bit digest of their shingle hashes.

    Returns the rows of ``docs`` with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the
    document's connected component; it is null only if all those ids are null. Duplicate rows match each
    other. For null ids and other columns see :mod:`airlag.llm.documents`.

    ``count_links`` adds ``n_links``, the number of other rows that match. This compares all sets in a
    family of near-duplicates, whereas components alone need no comparison between sets already connected.
    ``block_shingles`` is the size of the blocks that a task verifies, and affects only performance.
    """
    results = _compute_duplicate_groups(
        docs, width, threshold, count_links, block_shingles
    )
    columns = ["n_shingles", "component_id", *(["n_links"] if count_links else [])]
    return with_result_columns(docs, results.select(*DOC_KEY_COLUMNS, *columns), "text")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`jaccard_groups`.

    Documents without words belong to no group and are kept. Duplicate rows are reduced to one.
    """
    results = _compute_duplicate_groups(docs, width, threshold, False, block_shingles)
    duplicates = results.filter("NOT leads OR repeats > 1").select(
        *DOC_KEY_COLUMNS, "leads"
    )
    joined_df, result_col = join_results(docs, duplicates, "text")
    deduplicated_df = joined_df.filter(col(result_col).isNull())
    if not duplicates.filter("leads").isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter(col(result_col)["leads"]).dropDuplicates([result_col])
        )
    return deduplicated_df.drop(result_col)


def _compute_duplicate_groups(
    docs: DataFrame, width: int, threshold: float, count_links: bool, block: int
) -> DataFrame:
    if width < 1:
        raise ValueError(f"A shingle needs at least one word, not {width}.")
    scheme = SignatureScheme(width, SizeBands.of(JaccardThreshold.of(threshold)))
    keyed_docs = select_with_doc_key(docs, "text")
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        signatures = workspace.store(
            map_batches(
                keyed_docs, partial(_compute_signatures, scheme), _SIGNATURE_SCHEMA
            )
        )
        first_doc = F.min(
            struct(*DOC_KEY_COLUMNS, "doc_id", "n_shingles", "memberships")
        ).alias("first")
        sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc, count("*").alias("copies"))
        )
        sets = workspace.store(
            sets.select(
                monotonically_increasing_id().alias("set_id"),
                "digest",
                "copies",
                "first.*",
            )
        )

        texts = keyed_docs.join(
            broadcast_if_small(sets.select(*DOC_KEY_COLUMNS, "set_id")), DOC_KEY_COLUMNS
        )
        candidates = find_candidate_memberships(
            texts, sets.select("set_id", inline("memberships")), scheme
        )
        candidates = candidates.groupBy("set_id").agg(
            collect_list("band").alias("bands")
        )
        candidates = workspace.store(
            candidates.join(
                sets.select("set_id", *DOC_KEY_COLUMNS, "n_shingles", "copies"),
                "set_id",
            )
        )
        texts = keyed_docs.join(broadcast_if_small(candidates), DOC_KEY_COLUMNS).drop(
            *DOC_KEY_COLUMNS, "doc_id"
        )
        texts = workspace.store(texts.dropDuplicates(["set_id"]))

        candidate_lists = build_candidate_lists(
            texts.select("set_id", explode("bands").alias("band"), "text"),
            scheme,
            workspace,
        )
        verifier = _CandidateVerifier(texts, candidate_lists, scheme, block, workspace)
        labels = (
            verifier.components_and_links() if count_links else verifier.components()
        )
        return checkpoint_eagerly(
            _assign_document_groups(signatures, sets, labels, workspace)
        )


def _compute_signatures(scheme: SignatureScheme, batch: pa.RecordBatch) -> Columns:
    shingles, sizes = hash_shingle_sets(batch["text"], scheme.width)
    bands, band_counts = scheme.bands.memberships(sizes)
    required_counts = scheme.bands.proofs_needed(np.repeat(sizes, band_counts), bands)
    memberships = pa.StructArray.from_arrays(
        [bands, required_counts], ["band", "needed"]
    )
    return {name: batch[name] for name in (*DOC_KEY_COLUMNS, "doc_id")} | {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
        ],
        "memberships": arrays.list_array(memberships, band_counts),
    }


class _CandidateVerifier:
    """Verifies candidate lists by exact Jaccard similarity, producing ``set_id, component, links``."""

    def __init__(
        self,
        texts: DataFrame,
        candidate_lists: DataFrame,
        scheme: SignatureScheme,
        block: int,
        workspace: Workspace,
    ) -> None:
        self.texts = texts
        self.lists = candidate_lists
        self.scheme = scheme
        self.work = workspace
        postings = candidate_lists.select("set_id", explode("lists").alias("list"))
        min_set_ids = postings.groupBy("list").agg(F.min("set_id").alias("hub"))
        edges = postings.join(workspace.store(min_set_ids), "list").select(
            "set_id", "hub"
        )
        families = connected_components(edges, workspace).toDF("set_id", "family")
        block_fraction = greatest(col("n_shingles") / block, lit(1 / _SETS_PER_BLOCK))
        self.members = families.join(
            texts.select("set_id", least(block_fraction, lit(1.0)).alias("share")),
            "set_id",
        )

    def components_and_links(self) -> DataFrame:
        """Compute components and link counts by verifying every pair of blocks that share a candidate list."""
        unconnected = self.members.withColumn("component", lit(_MIXED))
        verified = self._verify(
            self._tiles_sharing_lists(self._cut(unconnected, "family"))
        )
        return self._close(verified).join(
            verified.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id"
        )

    def components(self) -> DataFrame:
        """Compute components by verifying adjacent blocks, then only the pairs that could still merge components."""
        blocks = self._cut(self.members, "family")
        adjacent_parts = array_distinct(array("part", (col("part") + 1) % col("parts")))
        tiles = blocks.select(
            "set_id",
            "block",
            col("family").alias("low"),
            explode(adjacent_parts).alias("high"),
        )
        labels = self._close(self._verify(tiles))
        large_families = blocks.filter("parts > 2").select("set_id", "family", "share")
        if not large_families.isEmpty():
            verified = self._verify(
                self._tiles_sharing_lists(
                    self._cut_by_component(large_families.join(labels, "set_id"))
                )
            )
            labels = self._close(verified.select("set_id", "component").union(labels))
        return labels.withColumn("links", lit(0))

    def _cut(self, members: DataFrame, *keys: str) -> DataFrame:
        """Group sets by ``keys`` and hash-partition each group into as many blocks as its size requires."""
        block_counts = self.work.store(
            members.groupBy(*keys)
            .agg(ceil(F.sum("share")).alias("parts"))
            .filter("parts > 1")
        )
        assignments = left_join(members, Lookup.measured(block_counts, *keys)).fillna(
            {"parts": 1}
        )
        assignments = assignments.withColumn("part", pmod(xxhash64("set_id"), "parts"))
        return self.work.store(assignments.withColumn("block", xxhash64(*keys, "part")))

    def _cut_by_component(self, members: DataFrame) -> DataFrame:
        """Assign large components to dedicated blocks, and the remaining sets of each family to mixed blocks."""
        large_components = (
            members.groupBy("component")
            .agg((F.sum("share") > 0.5).alias("large"))
            .filter("large")
        )
        members = left_join(
            members, Lookup.measured(self.work.store(large_components), "component")
        )
        component = when(col("large"), col("component")).otherwise(_MIXED)
        return self._cut(
            members.withColumn("component", component), "family", "component"
        )

    def _tiles_sharing_lists(self, blocks: DataFrame) -> DataFrame:
        """Pair each set with every block it shares a candidate list with, unless both are in the same component."""
        postings = self.lists.join(
            blocks.select("set_id", "block", "part", "component"), "set_id"
        )
        postings = postings.withColumn("list", explode("lists"))
        # Bundle blocks before the join, so that a set can skip many blocks of its own component at once.
        bundle_keys = col("component").alias("its_component"), floor(
            col("part") / _BUNDLE_SIZE
        ).alias("bundle")
        bundles = postings.groupBy("list", *bundle_keys).agg(
            sort_array(collect_set("block")).alias("others")
        )
        needs_comparison = (col("component") != col("its_component")) | (
            col("component") == _MIXED
        )
        pairs = postings.join(self.work.store(bundles), "list").filter(needs_comparison)
        pairs = pairs.select("set_id", "block", "others").distinct()
        pairs = pairs.withColumn("other", explode("others"))
        low = least("block", "other").alias("low")
        high = greatest("block", "other").alias("high")
        return pairs.select("set_id", "block", low, high).distinct()

    def _verify(self, tiles: DataFrame) -> DataFrame:
        tiles_with_text = tiles.join(
            self.texts.select("set_id", "copies", "text"), "set_id"
        )
        verify = partial(_verify_tile, self.scheme)
        return self.work.store(
            map_groups(
                tiles_with_text,
                ["low", "high"],
                verify,
                "set_id long, component long, links long",
            )
        )

    def _close(self, edges: DataFrame) -> DataFrame:
        return connected_components(
            edges.select("set_id", "component"), self.work
        ).toDF("set_id", "component")


def _verify_tile(scheme: SignatureScheme, tile: pa.Table) -> Columns:
    """Return each set's local component and matching row count; two-block tiles count only cross-block matches."""
    set_ids, blocks, copies = arrays.numbers(tile, "set_id", "block", "copies")
    overlaps = compute_overlap_matrix(tile["text"].combine_chunks(), scheme.width)
    sizes = overlaps.diagonal().astype(np.int64)
    is_single_block = (blocks == blocks[0]).all()
    np.fill_diagonal(overlaps, 0)
    roots = np.arange(len(sizes))
    link_counts = np.zeros(len(sizes), np.int64)
    for start in range(0, len(sizes), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        is_match = scheme.bands.rule.met_by(
            overlaps[rows].astype(np.int64), sizes[rows, None] + sizes
        )
        link_counts[rows] = (
            is_match & (is_single_block | (blocks[rows, None] != blocks))
        ) @ copies
        src, dst = np.nonzero(is_match)
        roots = find_min_reachable_nodes(len(roots), roots[src + start], roots[dst])[
            roots
        ]
    return {"set_id": set_ids, "component": set_ids[roots], "links": link_counts}


def _assign_document_groups(
    signatures: DataFrame, sets: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Label each component with its first document's id, and propagate the label to all its documents."""
    doc_key = struct(*DOC_KEY_COLUMNS, "doc_id")
    labelled = sets.join(labels, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    canonical_docs = workspace.store(
        sets.join(labels, "set_id")
        .groupBy("component")
        .agg(F.min(doc_key).alias("leader"))
    )
    grouped = left_join(labelled, Lookup.measured(canonical_docs, "component")).filter(
        "leader IS NOT NULL OR copies > 1"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    grouped = grouped.select(
        "digest", coalesce("leader", doc_key).alias("leader"), n_links.alias("n_links")
    )

    docs = signatures.groupBy(*DOC_KEY_COLUMNS, "doc_id", "n_shingles", "digest").agg(
        count("*").alias("repeats")
    )
    docs = left_join(docs, Lookup.measured(workspace.store(grouped), "digest")).fillna(
        {"n_links": 0}
    )
    canonical_key = coalesce("leader", doc_key)
    result_cols = [
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("leads"),
    ]
    return docs.select(
        *DOC_KEY_COLUMNS, "n_shingles", "n_links", "repeats", *result_cols
    )
