"""Windowed streaming jobs with bounded allowed lateness. Input must be in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.events import behavior_is, filter_get_requests, is_get
from footfall.operators.lateness import (
    ASCENDING,
    WEB_LOG_LATENESS,
    Lateness,
    find_dropped_events,
)
from footfall.operators.ranking import DEFAULT_TOP, rank_runs
from footfall.operators.windows import (
    ITEM_WINDOWS,
    URL_WINDOWS,
    Windows,
    explode_windows,
)
from footfall.plans.items.live import ITEM_RANKING_SCHEMA
from footfall.plans.urls.live import TOO_LATE_SCHEMA
from footfall.sinks.batch_log import BatchLog
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS
from footfall.streaming.arrival import ArrivalClock, OpenWindows, append_on_expiry
from footfall.streaming.closing import get_late_view_log
from footfall.streaming.console import Publisher
from footfall.streaming.runner import Run, each_batch


def run_url_counts(
    requests: DataFrame,
    run: Run,
    windows: Windows = URL_WINDOWS,
    lateness: Lateness = WEB_LOG_LATENESS,
) -> DataFrame:
    """Append per-URL counts to ``final`` when a window expires, and return those counts.

    Requests that miss any of their windows are written to the ``diverted`` side output.
    """
    spark = requests.sparkSession
    missed_schema = "window_end BIGINT, missed BIGINT"
    run.pin(spark, windows=windows, lateness=lateness)
    return append_on_expiry(
        requests.withColumn("time_ms", F.col("ts_ms")),
        OpenWindows(ArrivalClock(spark, run), windows, lateness, "url", "STRING"),
        counts=is_get(),
        report=lambda runs, _: explode_windows(runs, windows),
        final=Publisher(spark, run, "window_end BIGINT, url STRING, cnt BIGINT"),
        diverted=BatchLog(
            spark, run.path("diverted"), f"{ACCESS_EVENTS.schema}, {missed_schema}"
        ),
    )


def run_closed_item_rankings(
    events: DataFrame, run: Run, windows: Windows = ITEM_WINDOWS, n: int = DEFAULT_TOP
) -> DataFrame:
    """Append a window's top items to ``final`` as soon as any event's time passes the window end.

    Views that miss any of their windows are written to the ``diverted`` side output.
    """
    spark = events.sparkSession
    run.pin(spark, windows=windows, n=n)
    return append_on_expiry(
        events.withColumn("time_ms", F.col("ts") * SECOND),
        OpenWindows(ArrivalClock(spark, run), windows, ASCENDING, "item_id", "BIGINT"),
        counts=behavior_is("pv"),
        report=lambda runs, _: rank_runs(runs, windows, "item_id", n),
        final=Publisher(spark, run, ITEM_RANKING_SCHEMA),
        diverted=get_late_view_log(spark, run),
    )


def run_too_late_requests(
    requests: DataFrame,
    run: Run,
    windows: Windows = URL_WINDOWS,
    lateness: Lateness = WEB_LOG_LATENESS,
) -> DataFrame:
    """Append the requests that miss all their windows to ``too_late``, and return them."""
    spark = requests.sparkSession
    run.pin(spark, windows=windows, lateness=lateness)
    clock = ArrivalClock(spark, run)
    side_output = BatchLog(spark, run.path("too_late"), TOO_LATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with clock.advance(
            batch_df.withColumn("time_ms", F.col("ts_ms")), batch_id
        ) as batch:
            side_output.write(
                find_dropped_events(
                    filter_get_requests(batch.rows, "url"), windows, lateness
                ),
                batch_id,
            )

    run.execute(spark, results=each_batch(requests, process_batch))
    return side_output.read()


def url_counts_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL and sliding window with a 1s watermark delay and 60s allowed lateness."""
    return run_url_counts(
        ACCESS_EVENTS.stream(spark, data_dir), Run.once(spark, "url-counts")
    )


def hot_items_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items assuming ascending event time, emitting each window once with no late updates."""
    events = BEHAVIOR_EVENTS.stream(spark, data_dir)
    return run_closed_item_rankings(events, Run.once(spark, "closed-item-rankings"))


def too_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that arrive after all their windows expire, so none is silently dropped."""
    requests = ACCESS_EVENTS.stream(spark, data_dir)
    return run_too_late_requests(requests, Run.once(spark, "too-late-requests"))
