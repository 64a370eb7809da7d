"""Ingestion of raw lines into validated, typed tables."""

from __future__ import annotations

from typing import Literal, get_args
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import HadoopFileSystem
from footfall.functions.time import utc_date
from footfall.session import create_empty_df, new_scratch_path
from footfall.sinks.tables import Partitioning, Table, overwrite_load
from footfall.sources.feeds import ACCESS_LINES, BEHAVIOR_LINES
from footfall.sources.formats import (
    LOG_LINE_FORMAT,
    SHOP_LINE_FORMAT,
    LineFormat,
    select_malformed_rows,
    select_valid_rows,
    select_valid_rows_or_fail,
)
from footfall.sources.text import TextFiles

OnMalformed = Literal["fail", "drop", "quarantine"]

QUARANTINE_SCHEMA = "feed STRING, arrival_no BIGINT, raw_line STRING, reason STRING"
ARRIVAL_NUMBERS_PER_LOAD = 10**13


def ingest_lines(
    spark: SparkSession,
    source: TextFiles | DataFrame,
    line_format: LineFormat,
    output: str,
    *,
    load: str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Load valid lines into ``<output>/events``, partitioned by UTC date, and return that table.

    Args:
        source: Text files, or archived lines with ``arrival_no`` and ``raw_line``. Lines from text
            files are numbered within a range reserved for their load.
        load: The load identifier. Rerunning a load replaces all its rows, including quarantined
            ones. Its late-arriving lines never overwrite other loads' rows for the same date.
        on_malformed: ``fail`` writes nothing if any line is malformed, ``drop`` discards malformed
            lines, and ``quarantine`` writes them to ``<output>/quarantine``.
    """
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(f"on_malformed must be one of {get_args(OnMalformed)}")
    if isinstance(source, TextFiles):
        source = source.read(
            spark, lines_before=_reserve_line_offset(spark, output, load)
        )
    parsed = line_format.parse(source)
    quarantine_path = f"{output}/quarantine"
    table = get_event_table(spark, line_format, output)
    valid_rows = (
        select_valid_rows_or_fail(parsed)
        if on_malformed == "fail"
        else select_valid_rows(parsed)
    )
    table.add_load(valid_rows.withColumn("is_repaired", F.lit(False)), load)
    if on_malformed == "quarantine":
        write_quarantine(
            _select_quarantine_rows(parsed, line_format), quarantine_path, load
        )
    elif HadoopFileSystem(spark).exists(quarantine_path):
        write_quarantine(
            create_empty_df(spark, QUARANTINE_SCHEMA), quarantine_path, load
        )
    return table.read().drop("is_repaired")


def get_event_table(spark: SparkSession, line_format: LineFormat, output: str) -> Table:
    """Return the event table in ``output``. ``is_repaired`` flags rows replayed from quarantine."""
    schema = f"arrival_no BIGINT, {line_format.schema}, is_repaired BOOLEAN"
    partitioning = Partitioning("event_date", utc_date(F.unix_millis("event_time")))
    return Table(spark, f"{output}/events", schema, partitioning)


def write_quarantine(rejected: DataFrame, path: str, load: str) -> None:
    """Write malformed lines unchanged, partitioned by feed and reason, for repair and replay."""
    overwrite_load(rejected, path, load, "feed", "reason")


def read_quarantine(
    spark: SparkSession, path: str, load: str | None = None
) -> DataFrame:
    """Read ``feed``, ``arrival_no``, ``raw_line`` and ``reason``, optionally filtered to one load."""
    quarantined = spark.read.schema(f"{QUARANTINE_SCHEMA}, load STRING").parquet(path)
    if load is not None:
        quarantined = quarantined.filter(F.col("load") == load)
    return quarantined.select("feed", "arrival_no", "raw_line", "reason")


def _reserve_line_offset(spark: SparkSession, output: str, load: str) -> int:
    """Return a load's stable line number offset, reserving the next free range on first use."""
    fs = HadoopFileSystem(spark)
    ranges_dir = f"{output}/_ranges"
    path = f"{ranges_dir}/load-{quote(load, safe='')}.json"
    reservation = fs.read_note(path)
    if reservation is None:
        other_loads = [
            name for name in fs.names_in(ranges_dir) if f"{ranges_dir}/{name}" != path
        ]
        reservation = {"numbers_before": len(other_loads) * ARRIVAL_NUMBERS_PER_LOAD}
        fs.write_note(path, reservation)
    return reservation["numbers_before"]


def _select_quarantine_rows(parsed: DataFrame, line_format: LineFormat) -> DataFrame:
    feed = F.lit(line_format.feed).alias("feed")
    return select_malformed_rows(parsed).select(
        feed, "arrival_no", "raw_line", "reason"
    )


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived shop lines into a typed event table, one row per valid line."""
    lines = BEHAVIOR_LINES.read(spark, data_dir)
    output = new_scratch_path(spark, "shop-events")
    return ingest_lines(
        spark,
        lines,
        SHOP_LINE_FORMAT,
        output,
        load="archive",
        on_malformed="quarantine",
    )


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived web log into a typed request table, one row per valid line.

    ``ts_ms`` treats the logged time as UTC. ``zoned_ts_ms`` applies the line's time zone if valid.
    """
    lines = ACCESS_LINES.read(spark, data_dir)
    output = new_scratch_path(spark, "web-requests")
    return ingest_lines(
        spark, lines, LOG_LINE_FORMAT, output, load="archive", on_malformed="quarantine"
    )


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return both raw feeds' malformed lines, each with its first failure reason."""
    shop_rejects = _select_quarantine_rows(
        SHOP_LINE_FORMAT.parse(BEHAVIOR_LINES.read(spark, data_dir)), SHOP_LINE_FORMAT
    )
    log_rejects = _select_quarantine_rows(
        LOG_LINE_FORMAT.parse(ACCESS_LINES.read(spark, data_dir)), LOG_LINE_FORMAT
    )
    path = new_scratch_path(spark, "quarantine")
    write_quarantine(shop_rejects.unionByName(log_rejects), path, load="archive")
    return read_quarantine(spark, path)
