"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from airlag.llm.components import connected_components
from airlag.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from airlag.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from airlag.llm.shingles import hash_shingle_sets, compute_overlap_matrix
from airlag.llm.workspace import Workspace
from tests.llm.support import (
    conflicting_columns_preserved,
    apply_random_edits,
    split_lowercase_words,
    random_words,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(docs: list[tuple], width: int, threshold: float) -> list[tuple]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in docs}

    def is_similar(left: set, right: set) -> bool:
        return bool(left) and denominator * len(left & right) >= numerator * len(
            left | right
        )

    neighbors = {
        a: [b for b in shingles if b != a and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    components = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingles)
    ]


def near_duplicate_chains(seed: int) -> list[tuple]:
    """Generate chains of near-duplicate documents of varying length, some sharing a common passage.

    Pairwise similarities fall on both sides of any threshold.
    """
    rng = random.Random(seed)
    passage = random_words(rng, 60)
    texts = [
        random_words(rng, length)
        for length in (1, 3, 4, 5, 8, 12, 17, 24, 33, 50, 80, 110, 160, 260)
    ]
    texts += [passage + random_words(rng, length) for length in range(0, 60, 3)]
    while len(texts) < 450:
        original = rng.choice(texts)
        prefix = original[: len(original) - rng.randrange(1 + len(original) // 4)]
        texts.append(
            prefix
            if rng.random() < 0.3
            else apply_random_edits(
                rng, original, rng.randrange(2 + len(original) // 25)
            )
        )
    rng.shuffle(texts)
    return [(doc_id - 9, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(4, 0.85, 400_000), (5, 0.8, 300), (1, 0.5, 500)]
)
def test_components_match_brute_force(spark, width, threshold, block):
    docs = near_duplicate_chains(seed=width)
    grouped = jaccard_groups(table(spark, docs), width, threshold, block_shingles=block)
    assert sorted(collect_tuples(grouped.drop("text"))) == [
        row[:3] for row in brute_force_groups(docs, width, threshold)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(4, 0.85, 400_000), (2, 0.7, 400)]
)
def test_link_counts_match_brute_force(spark, width, threshold, block):
    docs = near_duplicate_chains(seed=10 + width)
    grouped = jaccard_groups(
        table(spark, docs), width, threshold, count_links=True, block_shingles=block
    )
    assert sorted(collect_tuples(grouped.drop("text"))) == brute_force_groups(
        docs, width, threshold
    )


def test_similar_documents_query_matches_reference_sql(spark, medium_dir):
    assert sorted(collect_tuples(similar_documents(spark, medium_dir))) == sql_rows(
        SIMILAR_DOCUMENTS_SQL, medium_dir
    )


LONG_TEXT = " ".join(f"x{number}" for number in range(60_000))
EDGE_CASE_DOCUMENTS = [
    (None, "A  b"),
    (1, None),
    (2, " \n"),
    (3, ""),
    (4, "a b"),
    (5, "É"),
    (6, "é"),
    (7, "twice"),
    (7, "twice"),
    (8, LONG_TEXT),
    (9, f"{LONG_TEXT} more"),
]


def test_handles_edge_case_documents(spark, tight_limits):
    rows = (
        jaccard_groups(with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [4, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8]
    assert [row.n_shingles for row in rows] == [
        1,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        59_996,
        59_997,
    ]
    assert conflicting_columns_preserved(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(table(spark, EDGE_CASE_DOCUMENTS))
    assert deduplicated.columns == ["doc_id", "text"]
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(table(spark, [])).collect() == []


def test_shingle_overlaps_and_sizes_match_python_sets():
    texts = [text for _, text in near_duplicate_chains(seed=3)] + [None, ""]
    shingles = [shingle_set(text, 3) for text in texts]
    assert compute_overlap_matrix(pa.array(texts), 3).tolist() == [
        [len(a & b) for b in shingles] for a in shingles
    ]
    assert hash_shingle_sets(pa.array(texts), 3)[1].tolist() == list(map(len, shingles))


def test_connected_components_handles_long_chain_large_star_and_isolated_edges(
    spark, tight_limits
):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, node) for node in range(1001, 1300)]
    isolated = [(node, node + 1) for node in range(2000, 2100, 2)]
    with Workspace(spark, "test") as workspace:
        labels = connected_components(
            table(spark, chain + star + isolated, "a long, b long"), workspace
        ).toPandas()
    groups = sorted(sorted(nodes) for _, nodes in labels.groupby("component").node)
    assert groups == [
        list(range(401)),
        list(range(1000, 1300)),
        *np.array(isolated).tolist(),
    ]
