"""Streaming page view and unique visitor counts from raw shop log files.

If the run has a maximum delay or is continuous, each window is published as soon as an input line
advances the watermark past its end, and late views go to ``diverted``. Otherwise all views count.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, floor_to
from footfall.operators.events import filter_views
from footfall.operators.ordered import forward_asof_join
from footfall.operators.windows import Windows
from footfall.sinks.tables import replace_windows
from footfall.sources.feeds import BEHAVIOR_LINES
from footfall.sources.formats import SHOP_LINE_FORMAT
from footfall.sources.text import TextFiles, map_to_arrival_numbers, restore_text_files
from footfall.streaming.closing import (
    should_close_windows,
    count_views_until_closed,
    get_window_lateness,
)
from footfall.streaming.console import Publisher
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.lines import read_typed_stream
from footfall.streaming.results import WindowResults, add_up, sum_by_window
from footfall.streaming.runner import Run
from footfall.streaming.state import (
    mark_first_seen,
    time_window,
    window_end,
    with_event_time,
)


def run_page_views(
    spark: SparkSession, source: TextFiles, run: Run, size_ms: int = HOUR
) -> DataFrame:
    """Count page views (``pv``) per window and return the final totals.

    Each task does a partial aggregation first, so a single hot window key needs no salting.
    """
    schema = "window_end BIGINT, pv BIGINT"
    if should_close_windows(run):
        # All views share one behavior value, so keying on it keeps one state row per open window.
        return _count_until_closed(spark, source, run, size_ms, "behavior", schema)
    run.pin(spark, size_ms=size_ms)
    events, quarantine = read_typed_stream(spark, source, SHOP_LINE_FORMAT, run)
    watermark_filter = WatermarkFilter(filter_views(events), run)
    totals = (
        with_event_time(watermark_filter.credible, max_delay_ms=None)
        .groupBy(time_window(Windows.tumbling(size_ms)))
        .agg(F.count("*").alias("pv"))
        .select(window_end(), "pv")
    )
    results = WindowResults(spark, run, schema, replace_windows)
    return results.consume(totals, watermark_filter, quarantine=quarantine)


def run_unique_visitors(
    spark: SparkSession, source: TextFiles, run: Run, size_ms: int = HOUR
) -> DataFrame:
    """Count exact unique visitors (``uv``) per window and return the final counts.

    State has one row per window and user, distributed so no task holds a window's full user set.
    """
    schema = "window_end BIGINT, uv BIGINT"
    if should_close_windows(run):
        return _count_until_closed(spark, source, run, size_ms, "user_id", schema)
    run.pin(spark, size_ms=size_ms)
    events, quarantine = read_typed_stream(spark, source, SHOP_LINE_FORMAT, run)
    watermark_filter = WatermarkFilter(filter_views(events), run)
    timestamped_views = with_event_time(watermark_filter.credible, max_delay_ms=None)
    visitors = mark_first_seen(
        timestamped_views, time_window(Windows.tumbling(size_ms)), "user_id"
    )
    increments = visitors.select(window_end(), F.col("is_new").cast("int").alias("uv"))
    results = WindowResults(spark, run, schema, add_up, condense=sum_by_window)
    return results.consume(increments, watermark_filter, quarantine=quarantine)


def run_live_traffic(
    spark: SparkSession, source: TextFiles, run: Run, size_ms: int = HOUR
) -> DataFrame:
    """Publish a window's ``pv`` and ``uv`` once the watermark passes its end, then evict its state.

    ``closed_by`` is the number of the line that closed the window, or null if end of input did.
    """
    schema = "window_end BIGINT, pv BIGINT, uv BIGINT, closed_by BIGINT"
    return _count_until_closed(spark, source, run, size_ms, "user_id", schema)


def _count_until_closed(
    spark: SparkSession,
    source: TextFiles,
    run: Run,
    size_ms: int,
    key: str,
    schema: str,
) -> DataFrame:
    run.pin(spark, size_ms=size_ms, max_delay_ms=run.max_delay_ms, schema=schema)

    def build_report(runs: DataFrame, lines: DataFrame | None) -> DataFrame:
        totals = runs.groupBy(F.col("first_end").alias("window_end")).agg(
            F.sum("cnt").alias("pv"), F.count("*").alias("uv")
        )
        if lines is None or "closed_by" not in schema:
            return totals.withColumn("closed_by", F.lit(None))
        expired_until = get_window_lateness(run).expired_until(F.col("credible_ms"))
        closing_lines = (
            lines.filter(expired_until.isNotNull())
            .groupBy(floor_to(expired_until, size_ms).alias("window_end"))
            .agg(F.min("arrival_no").alias("closed_by"))
        )
        return forward_asof_join(totals, closing_lines, "window_end", "closed_by")

    windows = Windows.tumbling(size_ms)
    publisher = Publisher(spark, run, schema)
    return count_views_until_closed(
        spark, source, run, windows, key, build_report, publisher
    )


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour from raw shop log lines."""
    run = Run.once(spark, "page-views")
    source = restore_text_files(BEHAVIOR_LINES.read(spark, data_dir), run.path("input"))
    return run_page_views(spark, source, run)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per hour from raw shop log lines."""
    run = Run.once(spark, "unique-visitors")
    source = restore_text_files(BEHAVIOR_LINES.read(spark, data_dir), run.path("input"))
    return run_unique_visitors(spark, source, run)


def live_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's views and visitors at window close, with the line that closed it."""
    run = replace(Run.once(spark, "live-traffic"), max_ahead_ms=None)
    lines = BEHAVIOR_LINES.read(spark, data_dir)
    source = restore_text_files(lines, run.path("input"), keep_order=True)
    return map_to_arrival_numbers(
        run_live_traffic(spark, source, run), "closed_by", lines
    )
