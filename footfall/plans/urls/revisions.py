"""Revision history of the live URL ranking, covering every published version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.events import filter_get_requests
from footfall.operators.lateness import WEB_LOG_LATENESS, Lateness, find_dropped_events
from footfall.operators.ranking import DEFAULT_TOP, rank_runs
from footfall.operators.revisions import rank_revisions
from footfall.operators.windows import (
    URL_WINDOWS,
    Windows,
    clip_spans,
    explode_windows,
    explode_spans,
    span_struct,
    sum_spans,
    with_span,
)
from footfall.plans.urls.live import TOO_LATE_SCHEMA
from footfall.plans.urls.updates import REVISION_SCHEMA
from footfall.session import cached
from footfall.sinks.batch_log import BatchLog
from footfall.sinks.text import print_rows
from footfall.sources.feeds import ACCESS_LINES
from footfall.sources.formats import LOG_LINE_FORMAT
from footfall.sources.text import TextFiles, restore_text_files
from footfall.streaming.console import Publisher
from footfall.streaming.lines import LineClock
from footfall.streaming.runner import Run, each_batch

_SPAN_SCHEMA = "url STRING, wave BIGINT, first_end BIGINT, last_end BIGINT, cnt BIGINT"
_ON_TIME_WAVE = -(2**63)


def run_url_revisions(
    spark: SparkSession,
    source: TextFiles,
    run: Run,
    windows: Windows = URL_WINDOWS,
    lateness: Lateness = WEB_LOG_LATENESS,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Append each revision of each window's top ``n`` URLs to ``history``, and return the history.

    Whenever the event-time clock advances, windows that end before the watermark publish their
    ranking if their counts have changed. This groups a window's requests into *waves* that are
    published together: first the on-time requests, then the late requests that arrived at each
    clock value. Each wave is one revision, so the history can be derived from per-wave counts
    without replaying individual log lines.
    """
    run.pin(spark, windows=windows, lateness=lateness, n=n, history=True)
    clock = LineClock(spark, run, LOG_LINE_FORMAT)
    side_output = BatchLog(spark, run.path("too_late"), TOO_LATE_SCHEMA)
    history = Publisher(spark, run, REVISION_SCHEMA, _print_revisions, "history")

    def load_unexpired_spans(batch_id: int) -> DataFrame:
        stored = clock.handover.rows_before(batch_id, "spans", _SPAN_SCHEMA)
        return clip_spans(
            stored, windows, after=lateness.expired_until(clock.clock_before(batch_id))
        )

    def is_published_as_of(clock_ms: Column) -> Column:
        return (F.col("window_end") < lateness.watermark(clock_ms)) & (
            F.col("wave") < clock_ms
        )

    def publish(spans: DataFrame, batch_id: int, clock_after: Column | None) -> None:
        is_new = ~is_published_as_of(clock.clock_before(batch_id))
        if clock_after is not None:
            spans = clip_spans(spans, windows, until=lateness.watermark(clock_after))
            is_new &= is_published_as_of(clock_after)
        with (
            cached(_compute_on_time_runs(spans, windows)) as runs,
            cached(_compute_candidate_counts(spans, runs, windows, n)) as counts,
        ):
            history.publish(
                _build_ranking_revisions(counts, n).filter(is_new),
                batch_id,
                clock_after is None,
            )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with (
            clock.advance(lines, batch_id) as batch,
            cached(filter_get_requests(batch.rows)) as requests,
        ):
            side_output.write(
                find_dropped_events(requests, windows, lateness), batch_id
            )
            spans = (
                load_unexpired_spans(batch_id)
                .unionByName(_split_spans_by_lateness(requests, windows, lateness))
                .groupBy("url", "wave", "first_end", "last_end")
                .agg(F.sum("cnt").alias("cnt"))
            )
            spans = clock.handover.leave_rows(batch_id, "spans", spans)
            publish(spans, batch_id, batch.clock_after)

    run.execute(spark, results=each_batch(source.stream(spark), process_batch))
    if run.finishes:
        final_batch_id = clock.handover.next_batch_id()
        publish(load_unexpired_spans(final_batch_id), final_batch_id, clock_after=None)
    return history.log.read()


def _split_spans_by_lateness(
    requests: DataFrame, windows: Windows, lateness: Lateness
) -> DataFrame:
    """Split each request's windows into an on-time span and a late span."""
    clock = F.col("clock_ms")
    first_on_time_end = F.greatest(
        "first_end", windows.first_end(lateness.watermark(clock) - 1)
    )
    last_late_end = F.least("last_end", first_on_time_end - windows.slide_ms)
    return explode_spans(
        clip_spans(
            with_span(requests, windows), windows, after=lateness.expired_until(clock)
        ),
        ["url"],
        span_struct(first_on_time_end, "last_end", wave=_ON_TIME_WAVE, cnt=1),
        span_struct("first_end", last_late_end, wave=clock, cnt=1),
    )


def _compute_on_time_runs(spans: DataFrame, windows: Windows) -> DataFrame:
    """Aggregate spans into runs with each URL's on-time (``cnt``) and ``late`` request counts."""
    on_time_count = F.when(F.col("wave") == _ON_TIME_WAVE, F.col("cnt")).otherwise(0)
    span_counts = spans.withColumns(
        {"cnt": on_time_count, "late": F.col("cnt") - on_time_count}
    )
    return sum_spans(span_counts, windows, ["url"], ["cnt", "late"])


def _compute_candidate_counts(
    spans: DataFrame, runs: DataFrame, windows: Windows, n: int
) -> DataFrame:
    """Compute cumulative counts per wave for URLs that can rank: on-time top ``n`` or late."""
    columns = ["window_end", "url", "cnt"]
    top_urls = rank_runs(runs.filter("cnt > 0"), windows, "url", n).filter("late = 0")
    revised_urls = explode_windows(runs.filter("cnt > 0 AND late > 0"), windows)
    on_time = (
        top_urls[columns]
        .union(revised_urls[columns])
        .withColumn("wave", F.lit(_ON_TIME_WAVE))
    )
    late = explode_windows(spans.filter(F.col("wave") != _ON_TIME_WAVE), windows)
    cumulative_window = Window.partitionBy("window_end", "url").orderBy("wave")
    return on_time.unionByName(late).withColumn(
        "cnt", F.sum("cnt").over(cumulative_window)
    )


def _build_ranking_revisions(counts: DataFrame, n: int) -> DataFrame:
    updates = counts.withColumns({"revision": F.col("wave"), "update_no": F.lit(0)})
    ranked = rank_revisions(updates, "url", n).withColumnRenamed("revision", "wave")
    revision_window = Window.partitionBy("window_end").orderBy("wave")
    return ranked.withColumn("revision", F.dense_rank().over(revision_window) - 1)


def _print_revisions(revisions: DataFrame) -> None:
    print_rows(revisions, "window_end", "revision", "rk")


def hot_urls_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute from raw logs every top-five URL ranking that the live job publishes per window."""
    run = Run.once(spark, "url-revisions")
    lines = ACCESS_LINES.read(spark, data_dir)
    source = restore_text_files(lines, run.path("input"), keep_order=True)
    return run_url_revisions(spark, source, run)
