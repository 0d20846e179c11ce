"""Task-local encoding and parsing of WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import gzip
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field, "sl", holds the member's compressed and uncompressed sizes, so that a reader
# can skip a record without decompressing it.
_MEMBER_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + struct.calcsize(
    _MEMBER_SIZES_FORMAT
)
_MAX_HEADER_LINE_BYTES = 2**24


class MalformedArchiveError(ValueError):
    """Raised when a file is not a WARC archive or is truncated."""


def encode_record(
    headers: Iterable[tuple[str, str]], block: bytes, *, compress: bool
) -> bytes:
    """Serialize one record. Line breaks in header values are percent-encoded to prevent header injection."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = header_text.encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    body = zlib.compress(record, 1, -zlib.MAX_WBITS) + struct.pack(
        _MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_HEADER_PREFIX
        + struct.pack(
            _MEMBER_SIZES_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
        )
        + body
    )


@dataclass
class Record:
    """A WARC record with lowercased header names. Its block is readable only until the scan advances."""

    headers: dict[str, str]
    _stream: BinaryIO
    _unread: int

    def read_content(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP status line and headers (None if the block is not an HTTP message) and the payload."""
        block = self._stream.read(self._unread)
        if len(block) < self._unread:
            raise MalformedArchiveError("The archive ends inside a record.")
        self._unread = 0
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        head, _, payload = min(
            (block.partition(sep) for sep in (b"\r\n\r\n", b"\n\n")),
            key=lambda parts: len(parts[0]),
        )
        return head, payload


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Parse the headers of each record in a seekable file, skipping blocks that the caller does not read.

    Skipping is a seek for uncompressed files and for gzip members that declare their size. Other gzip data must be
    decompressed to find the next record, but is then discarded.
    """
    file_size = file.seek(0, 2)
    position = file.seek(0)
    while (header := file.read(_MEMBER_HEADER_BYTES)).startswith(
        _MEMBER_HEADER_PREFIX
    ) and len(header) == _MEMBER_HEADER_BYTES:
        position += struct.unpack_from(
            _MEMBER_SIZES_FORMAT, header, len(_MEMBER_HEADER_PREFIX)
        )[0]
        if not file.tell() < position <= file_size:
            raise MalformedArchiveError("The archive ends inside a record.")
        if record := _read_next_record(_GzipMemberReader(header, file, position)):
            yield record
        file.seek(position)

    file.seek(position)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )
    while record := _read_next_record(stream):
        yield record
        if record._unread:
            stream.seek(record._unread - 1, 1)
            if not stream.read(1):
                raise MalformedArchiveError("The archive ends inside a record.")


class _GzipMemberReader:
    """Reader that lazily decompresses a single gzip member."""

    def __init__(self, header: bytes, file: BinaryIO, end_offset: int) -> None:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._inflated = self._inflater.decompress(header)
        self._file = file
        self._packed_left = end_offset - file.tell()

    def readline(self, limit: int) -> bytes:
        while (
            not (line_end := self._inflated.find(b"\n") + 1)
            and self._packed_left
            and len(self._inflated) < limit
        ):
            self._inflate(512 + len(self._inflated))
        return self._take(line_end or limit)

    def read(self, size: int) -> bytes:
        self._inflate(self._packed_left)
        return self._take(size)

    def _inflate(self, size: int) -> None:
        size = min(size, self._packed_left)
        self._inflated += self._inflater.decompress(self._file.read(size))
        self._packed_left -= size

    def _take(self, size: int) -> bytes:
        chunk, self._inflated = self._inflated[:size], self._inflated[size:]
        return chunk


def _read_next_record(stream: BinaryIO | _GzipMemberReader) -> Record | None:
    while (line := stream.readline(_MAX_HEADER_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError(
            f"A record must start with WARC/, not with {line[:20]!r}."
        )
    headers: dict[str, str] = {}
    name = ""
    while (
        header_line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if header_line[0] in " \t" and name:
            headers[name] += " " + header_line.strip(" \t")
        else:
            name, _, value = header_line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError("A record lacks a valid Content-Length.")
    return Record(headers, stream, int(headers["content-length"]))
