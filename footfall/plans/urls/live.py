"""Streaming top-N URL rankings per window from log files, updated when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.events import filter_get_requests
from footfall.operators.lateness import WEB_LOG_LATENESS, Lateness, find_dropped_events
from footfall.operators.leaderboard import format_leaderboards
from footfall.operators.ranking import DEFAULT_TOP, rank_runs
from footfall.operators.windows import URL_WINDOWS, Windows, clip_spans, sum_spans
from footfall.session import cached
from footfall.sinks.batch_log import BatchLog
from footfall.sinks.tables import Table, by_window_hour, replace_windows
from footfall.sinks.text import print_reports
from footfall.sources.feeds import ACCESS_EVENTS, ACCESS_LINES
from footfall.sources.formats import LOG_LINE_FORMAT
from footfall.sources.text import TextFiles, restore_text_files
from footfall.streaming.arrival import OpenWindows
from footfall.streaming.console import Console
from footfall.streaming.lines import LineClock
from footfall.streaming.runner import Run, each_batch

URL_RANKING_SCHEMA = "window_end BIGINT, rk BIGINT, url STRING, cnt BIGINT"
TOO_LATE_SCHEMA = f"{ACCESS_EVENTS.schema}, watermark_ms BIGINT"
_CLOCKED_REQUEST_COLUMNS = [
    "arrival_no",
    "ip",
    "user_id",
    "ts_ms",
    "http_method",
    "url",
    "clock_ms",
]


def run_hot_urls(
    spark: SparkSession,
    source: TextFiles,
    run: Run,
    windows: Windows = URL_WINDOWS,
    lateness: Lateness = WEB_LOG_LATENESS,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Maintain the ``n`` most requested URLs per window in ``rankings``, and return that table.

    A window's ranking is written when the window fires, and overwritten if late requests arrive
    before it expires. Requests whose windows have all expired go to the ``too_late`` side output.
    """
    run.pin(spark, windows=windows, lateness=lateness, n=n)
    clock = LineClock(spark, run, LOG_LINE_FORMAT)
    window_state = OpenWindows(clock, windows, lateness, "url", "STRING")
    rankings_table = Table(
        spark, run.path("rankings"), URL_RANKING_SCHEMA, by_window_hour()
    )
    side_output = BatchLog(spark, run.path("too_late"), TOO_LATE_SCHEMA)
    console = Console(
        spark, run, lambda ranking: print_reports(format_leaderboards(ranking, "url"))
    )
    # A bounded run has only a few large batches, so it can also rank the open windows in each one.
    rank_open_windows = run.finishes and not run.console

    def publish_rankings(
        spans: DataFrame, batch_id: int, at_end_of_input: bool = False
    ) -> None:
        with (
            cached(sum_spans(spans, windows, ["url"])) as count_runs,
            cached(rank_runs(count_runs, windows, "url", n)) as ranking,
        ):
            rankings_table.merge(ranking, replace_windows)
            console.show(ranking, batch_id, at_end_of_input)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with (
            clock.advance(lines, batch_id) as batch,
            cached(
                filter_get_requests(batch.rows[_CLOCKED_REQUEST_COLUMNS])
            ) as requests,
        ):
            side_output.write(
                find_dropped_events(requests, windows, lateness), batch_id
            )
            spans = window_state.add(batch, requests)
            # Skip already-fired windows that precede the first window with a new request.
            first_changed_end = (
                spans.filter("is_new").agg(F.min("first_end")).first()[0]
            )
            unchanged_until = F.least(
                lateness.fired_until(batch.clock_before), F.lit(first_changed_end) - 1
            )
            publish_until = (
                None if rank_open_windows else lateness.fired_until(batch.clock_after)
            )
            publish_rankings(
                clip_spans(spans, windows, after=unchanged_until, until=publish_until),
                batch_id,
            )

    start_batch_id = clock.handover.next_batch_id()
    run.execute(spark, results=each_batch(source.stream(spark), process_batch))
    next_batch_id = clock.handover.next_batch_id()
    if run.finishes and not (rank_open_windows and next_batch_id > start_batch_id):
        fired_until = lateness.fired_until(clock.clock_before(next_batch_id))
        pending_spans = clip_spans(
            window_state.before(next_batch_id), windows, after=fired_until
        )
        publish_rankings(pending_spans, next_batch_id, at_end_of_input=True)
    return rankings_table.read()


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five URLs from raw logs in ten-minute windows sliding every five seconds."""
    run = Run.once(spark, "hot-urls")
    lines = ACCESS_LINES.read(spark, data_dir)
    return run_hot_urls(
        spark, restore_text_files(lines, run.path("input"), keep_order=True), run
    )
