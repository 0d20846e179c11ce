"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airlag.llm.queries import BPE_FILE
from airlag.llm.tokenizer_files import tokenizer_file
from airlag.scratch import get_scratch_dir
from tests.llm.support import table, with_conflicting_columns


def run_pipeline(
    spark, data_dir: Path, documents: pa.Table, labels: pa.Table
) -> dict[str, list[dict]]:
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: pq.read_table(data_dir / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }


def test_pipeline_applies_every_stage(spark, medium_dir, tmp_path):
    documents, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality = {row["doc_id"]: row["quality"] for row in labels.to_pylist()}
    line_counts = Counter(
        line for text in documents["text"].to_pylist() for line in text.split("\n")
    )
    original = next(
        row
        for row in documents.to_pylist()
        if quality.get(row["doc_id"]) and row["text"].count("\n") > 4
        if all(line_counts[line] == 1 for line in row["text"].split("\n"))
    )
    # Synthetic rows: an exact duplicate, a near-duplicate with its lines joined to pass line dedup, and edge cases.
    injected_rows = [
        original | {"doc_id": 9001},
        original | {"doc_id": 9002, "text": original["text"].replace("\n", " ")},
        {"doc_id": 9003},
        {"text": "nothing else is known about this row"},
    ]
    existing_paths = set(Path(urlparse(get_scratch_dir(spark)).path).iterdir())
    outputs = run_pipeline(
        spark,
        tmp_path,
        pa.concat_tables(
            [documents, pa.Table.from_pylist(injected_rows, documents.schema)]
        ),
        labels,
    )
    filtered, cleaned, deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in outputs.values()
    )

    assert sum(
        (doc_id in filtered) == bool(label) for doc_id, label in quality.items()
    ) >= 0.99 * len(quality)
    tracked_ids = (9003, 9001, 9002, original["doc_id"], None)
    assert [
        [doc_id in stage_ids for stage_ids in (filtered, cleaned, deduped)]
        for doc_id in tracked_ids
    ] == [
        [False, False, False],
        [True, False, False],
        [True, True, False],
        [True, True, True],
        [True, True, True],
    ]
    assert all(
        row["n_chars"] in (len(row["text"]), None) for row in outputs["line_dedup"]
    )
    assert set(mixed) < set(deduped)
    assert 1 < max(mixed.values()) <= 3
    assert encoded == mixed
    assert all(
        list(rows[0]) == documents.column_names for rows in list(outputs.values())[:-1]
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(BPE_FILE))
    texts = {row["doc_id"]: row["text"] for row in outputs["line_dedup"]}
    assert all(
        row["token_ids"] == reference_tokenizer.encode(texts[row["doc_id"]]).ids
        for row in outputs["bpe"]
    )
    leftover_paths = (
        set(Path(urlparse(get_scratch_dir(spark)).path).iterdir()) - existing_paths
    )
    assert all(path.name.startswith("rdd-") for path in leftover_paths)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("line_dedup", [1, 2, 3, 3, 4]),
        ("jaccard_join", [1, 2, 3, 4]),
        ("source_mixing", [None, 3, 3, 4]),
        ("bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, small_dir, stage, kept):
    # Synthetic rows: nulls in every column, an empty text, a duplicate row, a copy with a null ID, and a long text.
    texts = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, " ".join(map(str, range(50_000)))),
    ]
    docs = table(spark, texts).selectExpr(
        "*",
        "STRING(doc_id) AS lang",
        "STRING(NULL) AS source",
        "BIGINT(NULL) AS n_chars",
        "'own' AS removed_lines",
    )
    docs = with_conflicting_columns(docs)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, small_dir)
    rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == kept
    if stage != "bpe":
        assert result_df.dtypes == docs.dtypes
        assert set(rows) <= set(docs.collect())


def test_empty_input_produces_empty_output_in_every_stage(spark, small_dir, tmp_path):
    documents, labels = (
        pq.read_table(f"{small_dir}/{name}.parquet")[:0]
        for name in ("documents", "labels")
    )
    assert not any(run_pipeline(spark, tmp_path, documents, labels).values())
