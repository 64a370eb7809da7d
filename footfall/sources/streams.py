"""Shared reader configuration for file streams."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from footfall.session import get_shuffle_partitions

# By default, Spark silently skips new files over a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"
BATCH_BYTES_PER_PARTITION = 256 << 20


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that ingests files of any age and caps micro-batches by file count or size."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return reader.option("maxBytesPerTrigger", max_bytes)
