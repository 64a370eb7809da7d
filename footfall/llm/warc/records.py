"""Encode and scan WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]
Record = tuple[Headers, bytes | None]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl" (skip lengths), holding the member's compressed and
# uncompressed sizes. These let a reader skip a record without decompressing it.
_GZIP_START = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_MEMBER_TRAILER = struct.Struct("<II")
_MAX_HEADER_LINE = 1 << 24
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Control characters in header values are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {_escape(value)}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def _escape(value: str) -> str:
    return _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), value)


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress ``record`` into a gzip member that stores its own size in the header."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(record) + compressor.flush()
    size = _MEMBER_HEADER.size + len(compressed) + _MEMBER_TRAILER.size
    header = _MEMBER_HEADER.pack(_GZIP_START, _SKIP_FIELD, size, len(record))
    return header + compressed + _MEMBER_TRAILER.pack(zlib.crc32(record), len(record))


def scan_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[Record]:
    """Yield the headers, and optionally the block, of each record that matches ``predicate``.

    Header names are lowercased. Unneeded blocks are skipped by seeking; only gzip without skip
    lengths has to be decompressed and discarded. A corrupt or truncated record raises an error.
    """
    offset = 0
    while prefix := file.read(_MEMBER_HEADER.size):
        file.seek(offset)
        signature, extra_field, size, _ = _MEMBER_HEADER.unpack(
            prefix.ljust(_MEMBER_HEADER.size)
        )
        if (signature, extra_field) != (
            _GZIP_START,
            _SKIP_FIELD,
        ) or size < _MEMBER_HEADER.size:
            stream = (
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            yield from _scan_stream(stream, predicate, with_blocks)
            return
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        if (headers := _read_headers(member)) is not None and predicate(headers):
            # Reading to the end of the member verifies its checksum.
            yield headers, (
                _extract_block(member.read(), headers) if with_blocks else None
            )
        offset += size
        _skip_to(file, offset)


def _scan_stream(
    stream: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[Record]:
    while (headers := _read_headers(stream)) is not None:
        length = int(headers["content-length"])
        is_match = predicate(headers)
        block = None
        if is_match and with_blocks:
            block = _extract_block(stream.read(length), headers)
        elif length:
            _skip_to(stream, stream.tell() + length)
        if is_match:
            yield headers, block


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Return the next record's headers, or None at EOF. A duplicate header keeps its last value."""
    while (line := stream.readline(_MAX_HEADER_LINE)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    headers, name = {}, ""
    while (
        text := stream.readline(_MAX_HEADER_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record has no valid Content-Length")
    return headers


def _extract_block(content: bytes, headers: Headers) -> bytes:
    length = int(headers["content-length"])
    if len(content) < length:
        raise EOFError("the archive ends inside a record")
    return content[:length]


def _skip_to(stream: BinaryIO, position: int) -> None:
    stream.seek(position - 1)
    if not stream.read(1):
        raise EOFError("the archive ends inside a record")


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if content := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise EOFError("the archive ends inside a record")
        return 0
