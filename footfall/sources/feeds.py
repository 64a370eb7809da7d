"""Stored feed definitions. Each feed is a Parquet file or directory named ``<feed>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.files import HadoopFileSystem
from footfall.sources.streams import build_file_stream_reader


@dataclass(frozen=True)
class Feed:
    """A stored feed that can be read in batch or replayed as a stream."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the feed's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole feed as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the feed as a stream, oldest file first."""
        reader = build_file_stream_reader(spark, files_per_batch).schema(self.schema)
        if HadoopFileSystem(spark).is_file(self.path(data_dir)):
            # The file source accepts a directory or a glob, but not the path of a single file.
            return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")
        return reader.parquet(self.path(data_dir))


BEHAVIOR_EVENTS = Feed(
    "behavior_events",
    "arrival_no BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING,"
    " ts BIGINT",
)
ACCESS_EVENTS = Feed(
    "access_events",
    "arrival_no BIGINT, ip STRING, user_id STRING, ts_ms BIGINT, http_method STRING, url STRING",
)
SERVER_REQUESTS = Feed(
    "server_requests",
    "arrival_no BIGINT, server_id BIGINT, ip STRING, ts_ms BIGINT, http_method STRING, url STRING",
)
BEHAVIOR_LINES = Feed("behavior_lines", "arrival_no BIGINT, raw_line STRING")
ACCESS_LINES = Feed("access_lines", "arrival_no BIGINT, raw_line STRING")
URL_COUNT_UPDATES = Feed(
    "url_count_updates",
    "update_no BIGINT, url STRING, window_end BIGINT, cnt BIGINT, revision BIGINT",
)
VISITOR_SETS = Feed(
    "visitor_sets", "set_no BIGINT, window_end BIGINT, salt INT, users ARRAY<BIGINT>"
)
VIEW_COUNT_PARTIALS = Feed(
    "view_count_partials", "partial_no BIGINT, window_end BIGINT, salt INT, cnt BIGINT"
)
