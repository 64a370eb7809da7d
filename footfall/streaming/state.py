"""Stateful operators backed by Spark's state store. Queries that use them run in update mode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import format_interval
from footfall.operators.windows import Windows, explode_windows, with_span

MAX_WINDOWS_PER_BUNDLE = 24


def with_event_time(
    stream: DataFrame,
    max_delay_ms: int | None,
    time_col: str = "time_ms",
    ahead_ms: int = 0,
) -> DataFrame:
    """Add ``event_time`` from ``time_col``, with a watermark if a maximum delay is set.

    For state keyed by window end, pass that column as ``time_col`` and the window size as
    ``ahead_ms``, since such a row only shows that event time has reached the window start.
    """
    timestamped_df = stream.withColumn("event_time", F.timestamp_millis(time_col))
    if max_delay_ms is None:
        return timestamped_df
    # Spark treats a row exactly at the watermark as late, so add 1 ms to keep it.
    return timestamped_df.withWatermark(
        "event_time", format_interval(max_delay_ms + ahead_ms + 1)
    )


def time_window(windows: Windows) -> Column:
    """Return Spark's ``window`` column over ``event_time``."""
    return F.window(
        "event_time",
        format_interval(windows.size_ms),
        format_interval(windows.slide_ms),
    )


def window_end() -> Column:
    """Return the end of Spark's ``window`` column in epoch milliseconds."""
    return F.unix_millis("window.end").alias("window_end")


def mark_first_seen(stream: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each micro-batch's distinct ``keys`` with an ``is_new`` flag.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A key is new if its earliest and latest batch are the same.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"))
    )


def sliding_counts(
    stream: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    max_delay_ms: int | None,
    count_ranges: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Return running counts per key and ``window_end``, re-emitted whenever they may have changed.

    By default there is one count, ``cnt``. ``count_ranges`` replaces it with named counts over
    half-open offset ranges from the window start. A window is emitted only once its first count is
    positive.

    Adjacent windows are bundled into one state row, with separate counters for each window. An
    event in twelve windows therefore updates two rows rather than twelve.
    """
    count_ranges = count_ranges or {"cnt": (0, windows.size_ms)}
    windows_per_bundle = min(windows.overlap, MAX_WINDOWS_PER_BUNDLE)
    start_offsets = [index * windows.slide_ms for index in range(windows_per_bundle)]
    bundles = Windows(
        start_offsets[-1] + windows.size_ms, windows_per_bundle * windows.slide_ms
    )
    bundle_start = F.unix_millis("event_time") - bundles.size_ms
    event_offset = F.col("time_ms") - bundle_start

    def build_window_counts(start: int) -> Column:
        counts = [
            F.count_if(event_offset.between(start + low, start + high - 1)).alias(name)
            for name, (low, high) in count_ranges.items()
        ]
        return F.struct(
            (bundle_start + (start + windows.size_ms)).alias("window_end"), *counts
        )

    bundled_df = explode_windows(with_span(stream, bundles), bundles)
    counts_df = (
        with_event_time(bundled_df, max_delay_ms, "window_end", bundles.size_ms)
        .groupBy("event_time", *keys)
        .agg(F.array(*map(build_window_counts, start_offsets)).alias("counts"))
    )
    return counts_df.select(*keys, F.inline("counts")).filter(
        F.col(next(iter(count_ranges))) > 0
    )
