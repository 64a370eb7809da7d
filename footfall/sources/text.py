"""Read text files as a batch or streaming DataFrame of lines.

Arrival order is defined by file name, then by position within the file. Name files so that they
sort in the order they were written, as dated log files do. Streams that depend on this order
raise an error if a file arrives after one whose name sorts later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_running_aggregate
from footfall.session import (
    broadcast_if_small,
    materialize_with_fixed_partitions,
    get_shuffle_partitions,
)
from footfall.sources.streams import build_file_stream_reader

# Spark zero-pads part file numbers to five digits; longer numbers would sort out of order.
_MAX_ORDERED_FILES = 100_000

SPLIT_KEYS = ["source_file", "split_start"]


@dataclass(frozen=True)
class TextFiles:
    """A directory or glob of headerless text files, plain or compressed.

    If ``line_break`` is unset, lines may end in LF, CR or CRLF. If ``files_per_batch`` is unset,
    micro-batches are limited by size in bytes.
    """

    path: str
    line_break: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, lines_before: int = 0) -> DataFrame:
        """Read all lines as ``raw_line``, with ``arrival_no`` starting at ``lines_before + 1``."""
        # File splits depend on the number of active executors, so they can differ between scans.
        lines = _located(spark.read.text(self.path, lineSep=self.line_break))
        indexed = with_index(materialize_with_fixed_partitions(lines))
        splits = broadcast_if_small(compute_split_stats(indexed, lines_before))
        arrival_no = F.col("index") + F.col("shift")
        return indexed.join(splits, SPLIT_KEYS).select(
            arrival_no.alias("arrival_no"), "raw_line"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream each ``raw_line`` with its ``source_file`` and ``split_start``."""
        reader = build_file_stream_reader(spark, self.files_per_batch)
        return _located(reader.text(self.path, lineSep=self.line_break))


def _located(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_line"),
    )


def with_index(lines: DataFrame) -> DataFrame:
    """Add ``index``, consecutive within a split. Requires fixed partitions, as in a micro-batch."""
    return lines.withColumn("index", F.monotonically_increasing_id())


def preceding_splits_window() -> WindowSpec:
    """Return a window over all preceding file splits.

    An unpartitioned window is safe here: there is one row per split, and Spark already lists all
    splits on the driver.
    """
    return Window.orderBy(*SPLIT_KEYS).rowsBetween(Window.unboundedPreceding, -1)


def compute_split_stats(
    indexed: DataFrame, lines_before: int, *extra_aggs: Column
) -> DataFrame:
    """Compute each split's ``lines`` count, ``extra_aggs`` and ``shift`` from index to line number.

    A single task reads each file split sequentially, so only the splits need to be sorted.
    """
    first_line_no = (
        F.zeroifnull(F.sum("lines").over(preceding_splits_window())) + lines_before + 1
    )
    return (
        indexed.groupBy(*SPLIT_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.min("index").alias("first_index"),
            *extra_aggs,
        )
        .withColumn("shift", first_line_no - F.col("first_index"))
    )


def restore_text_files(
    lines: DataFrame, path: str, keep_order: bool = False
) -> TextFiles:
    """Write archived lines back to text files so that a job can re-ingest them."""
    if keep_order:
        num_files = min(get_shuffle_partitions(lines.sparkSession), _MAX_ORDERED_FILES)
        lines = lines.repartitionByRange(num_files, "arrival_no").sortWithinPartitions(
            "arrival_no"
        )
    lines.select("raw_line").write.text(path, lineSep="\n")
    # Parallel writes leave modification times unordered, so ordered files must share a batch.
    return TextFiles(
        path, "\n", files_per_batch=_MAX_ORDERED_FILES if keep_order else None
    )


def map_to_arrival_numbers(
    df: DataFrame, column: str, archived_lines: DataFrame
) -> DataFrame:
    """Map a ``column`` of line numbers in restored files to the archive's ``arrival_no``."""
    archived = archived_lines.select(F.col("arrival_no").alias("archived_as"))
    lookup_df = with_running_aggregate(
        archived, [], ["archived_as"], F.sum, {column: F.lit(1)}
    )
    joined_df = lookup_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.col("archived_as")).drop("archived_as")
