"""Test line deduplication against a brute-force comparison with all earlier lines. All texts are synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from airlag.llm.line_dedup import _LineJoin, dedup_lines
from airlag.llm.queries import deduplicated_lines
from airlag.llm.words import approximate_word_hashes
from airlag.sources.tables import read_table
from tests.llm.support import (
    conflicting_columns_preserved,
    apply_random_edits,
    split_lowercase_words,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def brute_force_dedup(docs: list[tuple], threshold: float) -> dict[int, str]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, cleaned = set(), {}
    for doc_id, text in sorted(docs):
        kept_lines = []
        for line in text.split("\n"):
            words = frozenset(split_lowercase_words(line))
            if not (
                words
                and any(
                    denominator * len(words & other) >= numerator * len(words | other)
                    for other in seen
                )
            ):
                kept_lines.append(line)
            seen.add(words)
        cleaned[doc_id] = "\n".join(kept_lines)
    return cleaned


def docs_with_near_duplicate_lines(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    originals = [
        random_words(rng, length) for length in (1, 2, 4, 5, 9, 10, 20, 20, 45, 90, 700)
    ]

    def generate_line() -> str:
        original = rng.choice(originals)
        return " ".join(
            apply_random_edits(rng, original, rng.randrange(2 + len(original) // 3))
        )

    return [
        (doc_id - 50, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for doc_id in range(200)
    ]


@pytest.mark.parametrize(
    ("threshold", "tuning"),
    [
        (0.8, {}),
        (0.8, {"list_rows": 4, "count_cells": 7}),
        (0.55, {"list_rows": 30}),
        (1.0, {}),
    ],
)
def test_removes_only_near_duplicates_of_earlier_lines(spark, threshold, tuning):
    docs = docs_with_near_duplicate_lines(seed=len(tuning))
    cleaned = dedup_lines(table(spark, docs), threshold, **tuning)
    assert dict(collect_tuples(cleaned.select("doc_id", "text"))) == brute_force_dedup(
        docs, threshold
    )


def test_matches_brute_force_with_shuffle_joins_and_small_batches(
    spark, tight_limits, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    docs = docs_with_near_duplicate_lines(seed=7)
    cleaned = dedup_lines(table(spark, docs), list_rows=20, count_cells=1000)
    assert dict(collect_tuples(cleaned.select("doc_id", "text"))) == brute_force_dedup(
        docs, 0.8
    )


def test_keeps_only_first_line_of_cluster_spanning_many_posting_list_shards(spark):
    shared_prefix = " ".join(f"w{i}" for i in range(20))
    docs = table(
        spark, [(doc_id, f"{shared_prefix} own{doc_id}") for doc_id in range(20_000)]
    )
    assert collect_tuples(
        dedup_lines(docs, drop_emptied=True, list_rows=20).select("doc_id")
    ) == [(0,)]


def lines_of_common_words(count: int, vocabulary: int) -> list[tuple]:
    """Generate unrelated lines with no rare words, plus a near-duplicate of every hundredth line."""
    rng = random.Random(count)
    lines = [
        [f"w{word_id}" for word_id in rng.sample(range(vocabulary), 15)]
        for _ in range(count)
    ]
    lines += [rng.sample(line, 12) for line in lines[::100]]
    rng.shuffle(lines)
    return list(enumerate(map(" ".join, lines)))


@pytest.fixture
def joined_entries(monkeypatch) -> list[int]:
    """Record, per run, how many rows the unresolved entries contribute to the join against full posting lists."""
    row_counts = []
    original_all_candidates = _LineJoin._all_candidates

    def spy_all_candidates(self, unresolved, *args):
        row_counts.append(unresolved.selectExpr("nvl(sum(salts), 0)").first()[0])
        return original_all_candidates(self, unresolved, *args)

    monkeypatch.setattr(_LineJoin, "_all_candidates", spy_all_candidates)
    return row_counts


def test_prunes_unrelated_lines_of_common_words_before_join(spark, joined_entries):
    docs = lines_of_common_words(2500, vocabulary=50)
    cleaned = dedup_lines(table(spark, docs))
    assert joined_entries[0] < len(docs) / 10
    assert dict(collect_tuples(cleaned.select("doc_id", "text"))) == brute_force_dedup(
        docs, 0.8
    )


def test_lines_are_not_replicated_to_every_posting_list_shard(spark, joined_entries):
    docs = lines_of_common_words(1500, vocabulary=200)
    cleaned = dedup_lines(table(spark, docs), list_rows=40)
    assert joined_entries[0] < len(docs) / 10
    assert dict(collect_tuples(cleaned.select("doc_id", "text"))) == brute_force_dedup(
        docs, 0.8
    )


def test_matches_lines_sharing_single_word_in_sharded_posting_list(spark):
    docs = [(doc_id, f"shared own{doc_id}") for doc_id in range(8)]
    assert collect_tuples(
        dedup_lines(table(spark, docs), 0.3, drop_emptied=True, list_rows=4).select(
            "doc_id"
        )
    ) == [(0,)]


def test_deduplicated_lines_query_matches_brute_force(spark, small_dir):
    docs = collect_tuples(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    cleaned = deduplicated_lines(spark, small_dir)
    assert dict(collect_tuples(cleaned.select("doc_id", "text"))) == brute_force_dedup(
        docs, 0.8
    )


def test_handles_edge_case_documents(spark):
    long_line = " ".join(f"x{i}" for i in range(100_000))
    docs = [
        (1, "a b c d\n\n \t\nA b c d e\nb c d e"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
        (None, "d c b a\nlast"),
        (5, long_line),
        (6, f"{long_line} more\n" + "again\n" * 30_000),
    ]
    rows = (
        dedup_lines(with_conflicting_columns(table(spark, docs)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.text, row.n_lines, len(row.removed_lines)) for row in rows
    ] == [
        (None, "last", 2, 1),
        (1, "a b c d\n\n \t", 5, 2),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, "twice", 1, 0),
        (4, "twice", 1, 0),
        (5, long_line, 1, 0),
        (6, "again\n", 30_002, 30_000),
    ]
    assert conflicting_columns_preserved(rows)


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = table(spark, [(1, "a b"), (2, "b a\n"), (3, None), (4, " "), (5, "a b\nc")])
    assert sorted(
        row.doc_id for row in dedup_lines(docs, drop_emptied=True).collect()
    ) == [1, 3, 4, 5]


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, " \n")]])
def test_empty_null_and_blank_input_is_unchanged(spark, docs):
    assert (
        collect_tuples(dedup_lines(table(spark, docs)).select("doc_id", "text")) == docs
    )


def test_approximate_word_hash_is_independent_of_context():
    words = ["a", "\0", "é", "1234567", "12345678", "123456789", "x" * 40]
    hashes = approximate_word_hashes(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert (
        approximate_word_hashes(
            pa.array([None, "\t".join(words), "", " \n".join(words)])
        ).tolist()
        == hashes * 2
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(table(spark, []), 0)
