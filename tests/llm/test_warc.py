"""Test WARC round trips and reading third-party archives. All pages are synthetic."""

import gzip
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource

from airlag.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from airlag.llm.warc import archive_pages, page_inventory, read_warc, write_warc
from airlag.llm.warc_records import MalformedArchiveError, encode_record
from airlag.llm.warc_source import WarcReader
from tests.llm.support import sql_rows, table, with_conflicting_columns
from tests.support import physical_plan, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nX-Note: one\r\n two\r\n"
    b"Content-Type: application/http\r\nContent-Length: 25\r\n\r\nHTTP/1.0 200 OK\r\n\r\na\r\n\r\nb\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def read_directly(path: Path, columns: dict, *filters: datasource.Filter) -> list[dict]:
    reader = WarcReader(str(path), pa.schema(columns), 2**20, 1)
    assert not reader.pushFilters(list(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    nested_record = THIRD_PARTY_RECORDS[1].decode()
    short_html = "x" * 99
    large_html = "é" * 3_000_000
    pages = [
        (None, "http://a.example/", nested_record),
        (1, None, None),
        (2, "http://a.example/\r\nWARC-Type: forged", ""),
        *[(page_id, "", short_html) for page_id in (3, 4)],
        *[(page_id, "", nested_record) for page_id in (5, 5, 6)],
        *[(page_id, "", "é" * 50) for page_id in (7, 8)],
        (9, "", large_html),
    ]
    archive_dir = str(tmp_path / "with space")
    archive_pages(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)),
        archive_dir,
        compress=compress,
        file_bytes=1000,
    )
    rows = page_inventory(spark, archive_dir).orderBy("page_id").collect()
    payloads = [(html or "").encode() for _, _, html in pages]
    assert [(row.payload_bytes, row.payload_digest) for row in rows] == [
        (len(p), sha256(p).hexdigest()) for p in payloads
    ]
    assert {
        row.page_id: row.refers_to for row in rows if row.record_type != "response"
    } == {None: 5, 6: 5, 8: 7}
    assert [row.url for row in rows[1:3]] == [
        None,
        "http://a.example/%0D%0AWARC-Type: forged",
    ]


def test_archived_pages_matches_reference_sql(spark, medium_dir):
    assert sorted(collect_tuples(archived_pages(spark, medium_dir))) == sql_rows(
        ARCHIVED_PAGES_SQL, medium_dir
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(table(spark, [], PAGE_SCHEMA), str(tmp_path / "empty"))
    assert page_inventory(spark, str(tmp_path / "empty")).collect() == []


def test_third_party_archives_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "foreign"
    archive_dir.mkdir()
    (archive_dir / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (archive_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (archive_dir / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (archive_dir / "_unfinished.warc").write_bytes(THIRD_PARTY_RECORDS[0][:20])
    write_warc(read_warc(spark, str(archive_dir)), str(tmp_path / "copy"))
    rows = read_warc(spark, str(tmp_path / "copy")).collect()
    actual = sorted(
        (row.record_type, bytes(row.payload), row.headers.get("x-note", ""))
        for row in rows
    )
    assert actual == sorted(
        [
            ("warcinfo", b"info", ""),
            ("response", b"a\r\n\r\nb", "one two"),
            ("resource", b"", ""),
        ]
        * 3
    )


def test_pushed_filters_follow_sql_semantics_and_do_not_leak_across_queries(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    for condition, expected in {
        "record_type IN ('response', 'warcinfo') AND content_length > 4": ["response"],
        "target_uri != 'http://a.example/'": ["resource"],
        "target_uri IS NULL": ["warcinfo"],
        "target_uri LIKE '%example%' AND length(payload) = 0": ["resource"],
        "true": ["resource", "response", "warcinfo"],
    }.items():
        for result_df in (
            read_warc(spark, str(tmp_path), where=condition),
            records_df.filter(condition),
        ):
            assert sorted(row.record_type for row in result_df.collect()) == expected
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    # Spark omits filters pushed to a Python data source from the plan, so check that no post-scan filter remains.
    assert "response" not in physical_plan(responses_df, "simple")
    assert "response" in physical_plan(
        records_df.filter("record_type = 'response'"), "simple"
    )
    assert responses_df.count() == 1
    assert (
        records_df.filter("record_type = 'response'")
        .union(records_df.filter("content_length < 5"))
        .count()
        == 3
    )


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    incompressible_payload = b"".join(sha256(bytes([i])).digest() for i in range(200))
    corrupt = bytearray(
        encode_record(
            [("WARC-Type", "resource")], incompressible_payload, compress=True
        )
    )
    # Inject corruption that is only detected by decompressing the payload and verifying its checksum.
    corrupt[-1000:-900] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt + encode_record([("WARC-Type", "response")], b"fine", compress=True)
    )
    response_filter = datasource.EqualTo(("record_type",), "response")
    assert read_directly(tmp_path, {"payload": pa.binary()}, response_filter) == [
        {"payload": b"fine"}
    ]
    assert len(read_directly(tmp_path, {"record_type": pa.string()})) == 2
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        read_directly(tmp_path, {"payload": pa.binary()})


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-9],
        encode_record([], b"cut short", compress=True)[:-3],
        b"<html>",
    ],
)
def test_malformed_file_raises_even_when_payloads_are_skipped(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(MalformedArchiveError, match="damaged.warc"):
        read_directly(tmp_path, {"record_type": pa.string()})


def test_partitions_are_balanced_by_file_size(tmp_path):
    for i, size in enumerate([600, 300, 200, 100]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), pa.schema({}), 600, 1).partitions()
    assert sorted([Path(path).stem for path in part.value] for part in partitions) == [
        ["0"],
        ["1", "2", "3"],
    ]
