"""Grouped Arrow processing that shuffles rows as compressed columnar bundles.

Spark's shuffle format is row-based and uses eight bytes per field. Narrow rows of IDs and counts
shrink by about half when they are grouped by target partition, sorted and encoded by column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import distribute_package

BYTES_PER_SLICE = 32 << 20
MAX_BUFFERED_BYTES = 256 << 20


@dataclass(frozen=True)
class PartitionRows:
    """The rows of one partition, which can be iterated repeatedly in size-bounded slices."""

    number: int
    bundles: pa.ChunkedArray

    def __iter__(self) -> Iterator[pa.Table]:
        return coalesce_tables(map(unpack, self.bundles))

    def whole(self) -> pa.Table:
        return pa.concat_tables(self).combine_chunks()


def hash_partition_id(num_partitions: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a partition ID in ``[0, num_partitions)``."""
    return F.pmod(F.hash(*keys), F.lit(num_partitions))


def apply_per_partition(
    rows: DataFrame,
    partition_id: Column,
    num_partitions: int,
    func: Callable[[PartitionRows], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Shuffle ``rows`` by ``partition_id`` and apply ``func`` to each partition in its own task."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return buffer_results(map(bundle, coalesce_tables(map(pa.table, batches))))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shuffled = pa.Table.from_batches(batches)
        for result in func(
            PartitionRows(shuffled["part"][0].as_py(), shuffled["bundle"])
        ):
            yield from result.to_batches()
        # Python workers are reused across tasks, so Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    distribute_package(rows.sparkSession)
    bundles_df = rows.withColumn("part", partition_id).mapInArrow(
        encode_batches, "part INT, bundle BINARY"
    )
    return (
        bundles_df.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(process_partition, schema)
    )


def bundle(rows: pa.Table) -> pa.Table:
    """Serialize the rows of each ``part`` into one ``bundle``, sorted by the first column."""
    rows = rows.sort_by([("part", "ascending"), (rows.column_names[0], "ascending")])
    partition_ids, starts, sizes = np.unique(
        rows["part"], return_index=True, return_counts=True
    )
    rows = rows.drop_columns("part")
    payloads = [pack(rows.slice(start, size)) for start, size in zip(starts, sizes)]
    return pa.table(
        {
            "part": partition_ids.astype(np.int32),
            "bundle": pa.array(payloads, pa.binary()),
        }
    )


def pack(rows: pa.Table) -> bytes:
    """Serialize ``rows`` losslessly into a zstd-compressed Parquet bundle."""
    encodings = {}
    for field in rows.schema:
        if pa.types.is_integer(field.type):
            encodings[field.name] = "DELTA_BINARY_PACKED"
        elif pa.types.is_list(field.type) and pa.types.is_floating(
            field.type.value_type
        ):
            encodings[f"{field.name}.list.element"] = "BYTE_STREAM_SPLIT"
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        rows, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def unpack(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a bundle into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate consecutive small tables until their combined size reaches BYTES_PER_SLICE."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BYTES_PER_SLICE:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def buffer_results(results: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Buffer results and flush them to Spark at the end of the input or at MAX_BUFFERED_BYTES.

    A worker's connection can stall when its send and receive buffers are both full.
    """
    buffer, buffered_bytes = [], 0
    for table in results:
        buffer += table.to_batches()
        buffered_bytes += table.nbytes
        if buffered_bytes >= MAX_BUFFERED_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
