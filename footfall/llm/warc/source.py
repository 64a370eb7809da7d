"""The ``warc`` Spark data source.

Each row is one WARC record. ``http_headers`` and ``payload`` are the two parts of its content
block, ``headers`` maps all its headers by lowercase name, and ``file`` is the archive path. Every
other column maps to one header: either a standard one, or the column name with underscores
replaced by hyphens.

The reader assigns whole files to partitions. Predicates on header columns are pushed down and
evaluated before the block is read. Blocks are skipped if the schema has neither block column.

The writer appends uniquely named files, then a small commit manifest that lists them. Files from
failed or duplicate task attempts appear in no manifest, so the reader ignores them.
"""

from __future__ import annotations

import io
import json
import operator
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.warc.records import (
    Headers,
    encode_record,
    encode_gzip_member,
    scan_records,
)

# Maps column names to standard WARC headers.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_NAMES, "STRING"),
    "content_length": "BIGINT",
    "headers": "MAP<STRING, STRING>",
    "http_headers": "BINARY",
    "payload": "BINARY",
    "file": "STRING",
}
_BLOCK_COLUMNS = ("http_headers", "payload")
_NON_HEADER_COLUMNS = (*_BLOCK_COLUMNS, "headers", "file")

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_ARCHIVE_FILE_PATTERN = re.compile(r"[^._].*\.(warc|wet|wat)(\.gz)?")
_PART_FILE_PATTERN = re.compile(r"part-[0-9a-f]{32}\.warc(\.gz)?")
_COMMIT_FILE_PATTERN = re.compile(r"_commit-[0-9a-f]{32}\.json")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_ROWS = 4096
_BATCH_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20


class WarcSource(api.DataSource):
    """A WARC data source that uses PyArrow to open local, mounted, HDFS and object store paths.

    Write options are ``fileBytes`` and ``gzipLevel`` (0 disables compression). Read options are
    ``partitionBytes`` and ``pushFilters``. Spark 4.1 reuses one reader per loaded DataFrame, so a
    predicate pushed down by one query would also filter every other query on that DataFrame.
    Pushdown is therefore off by default; ``read_warc`` enables it safely.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        pushdown_enabled = self.options.get("pushFilters", "false").lower() == "true"
        reader_cls = FilteringWarcReader if pushdown_enabled else WarcReader
        return reader_cls(self._location(), to_arrow_schema(schema), partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use mode('append')")
        file_bytes = int(self.options.get("fileBytes", 128 << 20))
        return WarcWriter(
            self._location(), file_bytes, int(self.options.get("gzipLevel", 4))
        )

    def _location(self) -> str:
        path = self.options["path"]
        return path if re.match(r"[\w+.-]+:/", path) else os.path.abspath(path)


@dataclass
class ArchiveFiles(api.InputPartition, api.WriterCommitMessage):
    """The file paths in an input partition, or the file names in a task's commit message."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reads an archive file, or all archives under a directory. A corrupt file fails the read."""

    def __init__(self, location: str, schema: pa.Schema, partition_bytes: int) -> None:
        self._location = location
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._header_columns = {
            field.name: (
                _header_name(field.name).lower(),
                pa.types.is_integer(field.type),
            )
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        self._conditions: list[tuple[str, api.Filter]] = []

    def partitions(self) -> list[ArchiveFiles]:
        partitions, current_bytes = [ArchiveFiles([])], 0
        for file in sorted(
            self._committed_files(), key=lambda file: (-file.size, file.path)
        ):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(ArchiveFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _committed_files(self) -> list[FileInfo]:
        fs, root = FileSystem.from_uri(self._location)
        if (root_info := fs.get_file_info(root)).type == FileType.File:
            return [root_info]
        files = [
            f for f in fs.get_file_info(FileSelector(root, recursive=True)) if f.is_file
        ]
        committed = set()
        for manifest in (
            file for file in files if _COMMIT_FILE_PATTERN.fullmatch(file.base_name)
        ):
            with fs.open_input_stream(manifest.path) as stream:
                committed.update(json.load(stream))
        return [
            file
            for file in files
            if _ARCHIVE_FILE_PATTERN.fullmatch(file.base_name)
            and (
                file.base_name in committed
                or not _PART_FILE_PATTERN.fullmatch(file.base_name)
            )
        ]

    def _rows_of(self, path: str) -> Iterator[dict[str, Any]]:
        fs, _ = FileSystem.from_uri(self._location)
        with_blocks = any(column in self._schema.names for column in _BLOCK_COLUMNS)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for headers, block in scan_records(file, self._is_wanted, with_blocks):
                    row = {
                        column: self._value(column, headers)
                        for column in self._header_columns
                    }
                    yield {
                        **row,
                        "file": path,
                        "headers": headers,
                        **_split_block(headers, block),
                    }
            except (EOFError, ValueError, OSError, zlib.error) as error:
                raise OSError(f"cannot read {path}: {error}") from error

    def _is_wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_predicate(predicate, self._value(column, headers))
            for column, predicate in self._conditions
        )

    def _value(self, column: str, headers: Headers) -> str | int | None:
        name, is_integer = self._header_columns[column]
        value = headers.get(name)
        return int(value) if is_integer and value is not None else value


class FilteringWarcReader(WarcReader):
    """A reader that pushes down all predicates on header columns."""

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        unsupported_filters = []
        for predicate in filters:
            column = getattr(predicate, "child", predicate).attribute[0]
            if column in self._header_columns:
                self._conditions.append((column, predicate))
            else:
                unsupported_filters.append(predicate)
        return unsupported_filters


class WarcWriter(api.DataSourceArrowWriter):
    """Streams each task's rows into files of about ``file_bytes``. Null headers are omitted."""

    def __init__(self, location: str, file_bytes: int, gzip_level: int) -> None:
        self._location = location
        self._file_bytes = file_bytes
        self._gzip_level = gzip_level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveFiles:
        fs, root = FileSystem.from_uri(self._location)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            fs.create_dir(root)
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self._gzip_level else ''}"
            )
            with fs.open_output_stream(
                f"{root}/{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return ArchiveFiles(file_names)

    def commit(self, messages: list[ArchiveFiles]) -> None:
        fs, root = FileSystem.from_uri(self._location)
        fs.create_dir(root)
        path = f"{root}/_commit-{uuid.uuid4().hex}"
        with fs.open_output_stream(f"{path}.open") as file:
            file.write(
                json.dumps([name for msg in messages for name in msg.paths]).encode()
            )
        fs.move(f"{path}.open", f"{path}.json")

    def _encode(self, row: dict[str, Any]) -> bytes:
        headers = {
            _header_name(column): str(value)
            for column, value in row.items()
            if value is not None
            and column not in (*_NON_HEADER_COLUMNS, "content_length")
        }
        reserved = {"content-length", *map(str.lower, headers)}
        headers.update(
            (name, value)
            for name, value in row.get("headers") or ()
            if name not in reserved
        )
        record = encode_record(
            headers, b"".join(row.get(column) or b"" for column in _BLOCK_COLUMNS)
        )
        return (
            encode_gzip_member(record, self._gzip_level) if self._gzip_level else record
        )


def _header_name(column: str) -> str:
    return HEADER_NAMES.get(column) or column.replace("_", "-").title()


def _split_block(headers: Headers, block: bytes | None) -> dict[str, bytes]:
    """Split an HTTP block into headers and payload. A non-HTTP block is returned as the payload."""
    if block is None:
        return {}
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    end = _END_OF_HTTP_HEADERS.search(block).end()
    return {"http_headers": block[:end], "payload": block[end:]}


def _evaluate_predicate(predicate: api.Filter, value: str | int | None) -> bool | None:
    """Evaluate a pushed-down predicate using SQL three-valued logic, where None is unknown."""
    match predicate:
        case api.Not():
            child_result = _evaluate_predicate(predicate.child, value)
            return None if child_result is None else not child_result
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == predicate.value
        case _ if value is None:
            return None
        case api.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
        case _:
            return _COMPARISONS[type(predicate)](value, predicate.value)
