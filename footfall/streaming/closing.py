"""Helpers for shop line jobs that publish each window when it closes, then evict its state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators.events import behavior_is
from footfall.operators.lateness import ASCENDING, Lateness
from footfall.operators.windows import Windows
from footfall.sinks.batch_log import BatchLog
from footfall.sources.feeds import BEHAVIOR_EVENTS
from footfall.sources.formats import SHOP_LINE_FORMAT
from footfall.sources.text import TextFiles
from footfall.streaming.arrival import OpenWindows, ReportFn, append_on_expiry
from footfall.streaming.console import Publisher
from footfall.streaming.lines import LineClock
from footfall.streaming.runner import Run


def should_close_windows(run: Run) -> bool:
    """Return whether windows close on event time. Unbounded runs cannot publish otherwise."""
    return run.max_delay_ms is not None or run.every_ms is not None


def get_window_lateness(run: Run) -> Lateness:
    """Return a policy that closes each window at its end plus the maximum delay (default 0)."""
    return replace(ASCENDING, allowed_ms=run.max_delay_ms or 0)


def get_late_view_log(spark: SparkSession, run: Run) -> BatchLog:
    """Return the log of views too late for ``missed`` of their windows, up to ``window_end``."""
    schema = f"{BEHAVIOR_EVENTS.schema}, window_end BIGINT, missed BIGINT"
    return BatchLog(spark, run.path("diverted"), schema)


def count_views_until_closed(
    spark: SparkSession,
    source: TextFiles,
    run: Run,
    windows: Windows,
    key: str,
    report: ReportFn,
    final: Publisher,
) -> DataFrame:
    """Count views per ``key`` and publish the output of ``report`` as each window closes."""
    key_type = StructType.fromDDL(SHOP_LINE_FORMAT.schema)[key].dataType.simpleString()
    clock = LineClock(
        spark, replace(run, max_delay_ms=run.max_delay_ms or 0), SHOP_LINE_FORMAT
    )
    return append_on_expiry(
        source.stream(spark),
        OpenWindows(clock, windows, get_window_lateness(run), key, key_type),
        counts=behavior_is("pv"),
        report=report,
        final=final,
        diverted=get_late_view_log(spark, run),
    )
