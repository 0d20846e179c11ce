"""The ``warc`` data source: read and write web archives on any file system that PyArrow supports."""

import gzip
import heapq
import io
import math
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlag.llm.warc_records import (
    MalformedArchiveError,
    Record,
    encode_record,
    scan_records,
)

# Maps each header column to its standard WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = ", ".join(f"{column} string" for column in HEADER_COLUMNS) + (
    ", content_length long, file string, headers map<string, string>, http_headers string, payload binary"
)

_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_BLOCK_COLUMNS = {"http_headers", "payload"}
_BATCH_BYTES = 4 * 2**20
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, values: value in values
    or (None if None in values else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


class WarcDataSource(source.DataSource):
    """Data source with one row per WARC record. See :mod:`airlag.llm.warc` for registration and options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        min_partitions = int(self.options.get("minPartitions", 1))
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            partition_bytes,
            min_partitions,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to. Append, or write to a new folder."
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", 2**27)), compress
        )


class WarcReader(source.DataSourceReader):
    """Evaluates pushed-down predicates on each record's headers and reads its block only when needed."""

    def __init__(
        self,
        path: str,
        arrow_schema: pa.Schema,
        partition_bytes: int,
        min_partitions: int,
    ) -> None:
        self.path, self.layout = path, arrow_schema
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.predicates: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.predicates = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> Sequence[source.InputPartition]:
        """Assign whole files, largest first, to the partition with the fewest bytes so far.

        Files are not splittable: a payload may itself contain WARC records, so record boundaries cannot be detected
        from an arbitrary offset.
        """
        files = sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        )
        target_partitions = max(
            math.ceil(sum(file.size for file in files) / self.partition_bytes),
            self.min_partitions,
        )
        heap = [
            (0, partition_id, [])
            for partition_id in range(max(min(target_partitions, len(files)), 1))
        ]
        for file in files:
            size, partition_id, paths = heap[0]
            paths.append(file.path)
            heapq.heapreplace(heap, (size + file.size, partition_id, paths))
        return [source.InputPartition(paths) for _, _, paths in heap]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.layout)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.layout)

    def _rows(self, paths: Sequence[str]) -> Iterator[dict[str, Any]]:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in paths:
            with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
                try:
                    yield from filter(
                        None, (self._row(record, path) for record in scan_records(file))
                    )
                except (
                    MalformedArchiveError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise MalformedArchiveError(f"{path}: {error}") from error

    def _row(self, record: Record, path: str) -> dict[str, Any] | None:
        row = {
            column: record.headers.get(header.lower())
            for column, header in HEADER_COLUMNS.items()
        }
        row |= {
            "content_length": int(record.headers["content-length"]),
            "file": path,
            "headers": record.headers,
        }
        if not all(
            _evaluate_predicate(predicate, row) for predicate in self.predicates
        ):
            return None
        if not _BLOCK_COLUMNS.isdisjoint(self.layout.names):
            http_headers, row["payload"] = record.read_content()
            row["http_headers"] = (
                None if http_headers is None else http_headers.decode(errors="replace")
            )
        return row


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Stages task output in hidden files, then publishes those of successful attempts by renaming them on commit."""

    def __init__(self, path: str, file_bytes: int, compress: bool) -> None:
        self.path = path
        self.file_bytes = file_bytes
        self.compress = compress

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        names, file_size = [], self.file_bytes
        with ExitStack() as stack:
            for row in (row for batch in iterator for row in batch.to_pylist()):
                if file_size >= self.file_bytes:
                    stack.close()
                    names.append(
                        f"{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
                    )
                    stream = filesystem.open_output_stream(
                        f"{folder}/_{names[-1]}", compression=None, buffer_size=2**20
                    )
                    file, file_size = stack.enter_context(stream), 0
                file_size += file.write(self._encode(row))
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        for name in _get_written_file_names(messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.path)
        for name in _get_written_file_names(messages):
            filesystem.delete_file(f"{folder}/_{name}")

    def _encode(self, row: dict[str, Any]) -> bytes:
        pairs = [
            *((header, row.get(column)) for column, header in HEADER_COLUMNS.items()),
            *(row.get("headers") or ()),
        ]
        headers = {"content-length": None}
        for name, value in pairs:
            if value is not None:
                headers.setdefault(name.lower(), (name, value))
        head = (
            b""
            if row.get("http_headers") is None
            else row["http_headers"].encode() + b"\r\n\r\n"
        )
        return encode_record(
            filter(None, headers.values()),
            head + (row.get("payload") or b""),
            compress=self.compress,
        )


def _get_written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            "/" + path[5:].lstrip("/") if scheme else path
        )
    # Map Hadoop's s3a scheme to PyArrow's s3.
    return fs.FileSystem.from_uri("s3" + path[3:] if scheme == "s3a" else path)


def _list_archives(path: str) -> list[fs.FileInfo]:
    """Return the file at ``path``, or recursively list the non-hidden archives if it is a directory."""
    filesystem, location = _resolve_filesystem(path)
    path_info = filesystem.get_file_info(location)
    if path_info.is_file:
        return [path_info]

    def is_visible(file: fs.FileInfo) -> bool:
        return not any(
            part.startswith(("_", "."))
            for part in posixpath.relpath(file.path, location).split("/")
        )

    entries = filesystem.get_file_info(fs.FileSelector(location, recursive=True))
    return [
        file
        for file in entries
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and is_visible(file)
    ]


def _can_push_down(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _can_push_down(predicate.child)
    supported_types = (
        *_COMPARISONS,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
    )
    return (
        isinstance(predicate, supported_types)
        and ".".join(predicate.attribute) in _PUSHDOWN_COLUMNS
    )


def _evaluate_predicate(predicate: source.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)
