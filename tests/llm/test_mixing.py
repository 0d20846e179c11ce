"""Test source mixing targets and pivotal rounding invariants. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from airlag.llm.mixing import mix_sources, pivotal_rounding, plan_mix
from airlag.llm.queries import source_mix
from airlag.sources.tables import read_table
from tests.llm.support import (
    conflicting_columns_preserved,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes: dict) -> dict:
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: weight * scale for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def assert_meets_targets(plan: list, docs: list[tuple]) -> None:
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = expected_targets(sizes)
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (i, len(split_words(text))) for i, text, _ in docs
    )
    for row in plan:
        sampled_sizes[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.size == 0
            or abs(row.taken / row.size - row.target / row.source_size) < 1
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def docs_with_skewed_sources() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["B"] * 3
        + ["a"] * 600
        + ["é"] * 40
        + ["\uffff"] * 200
        + ["\U0001f600"] * 300
        + [None] * 100
    )
    return [
        (doc_id, "w " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("fan_in", [20_000, 5])
def test_each_source_is_within_half_a_document_of_target(spark, fan_in):
    docs = docs_with_skewed_sources()
    assert_meets_targets(
        plan_mix(
            table(spark, docs, DOCUMENT_SCHEMA), (5, 2, 1), fan_in=fan_in
        ).collect(),
        docs,
    )


def test_source_mix_query_meets_targets(spark, medium_dir):
    docs = collect_tuples(
        read_table(spark, medium_dir, "documents").select("doc_id", "text", "source")
    )
    assert_meets_targets(source_mix(spark, medium_dir).collect(), docs)


def test_mix_matches_plan_regardless_of_partitioning(spark, tight_limits):
    docs = docs_with_skewed_sources()
    plan = plan_mix(
        table(spark, docs, DOCUMENT_SCHEMA, partitions=1), (5, 2, 1), fan_in=50
    ).collect()
    mixed = mix_sources(
        table(spark, docs[::-1], DOCUMENT_SCHEMA, partitions=7), (5, 2, 1), fan_in=50
    )
    assert Counter(collect_tuples(mixed)) == Counter(
        {tuple(row)[:3]: row.copies for row in plan}
    )


def test_pivotal_rounding_preserves_inclusion_probabilities_and_weighted_sum():
    rng = np.random.default_rng(0)
    probabilities = rng.random(9)
    sizes = rng.integers(1, 50, 9)
    samples = np.array(
        [pivotal_rounding(probabilities, sizes, rng) for _ in range(5000)]
    )
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.03)
    np.testing.assert_allclose(samples @ sizes, probabilities @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1


def test_handles_edge_case_documents_with_weights_table(spark):
    docs = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, "", "y"),
        (3, "c", "x"),
        (3, "c", "x"),
        (4, "w " * 300_000, "unlisted"),
    ]
    weights = table(spark, [("x", 1.0), ("y", 1.0)], "source string, weight double")
    rows = (
        plan_mix(with_conflicting_columns(table(spark, docs, DOCUMENT_SCHEMA)), weights)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.target, row.taken) for row in rows] == [
        (12, 6),
        (12, 0),
        (0, 0),
        (12, 3),
        (12, 3),
        (0, 0),
    ]
    assert conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], DOCUMENT_SCHEMA), (1,)).collect() == []
