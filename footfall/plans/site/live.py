"""Per-client streaming jobs: sessionization and request burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, MINUTE, SECOND, floor_to
from footfall.operators.events import is_get, filter_web_requests
from footfall.operators.sessions import SESSION_GAP_MS
from footfall.operators.windows import (
    Windows,
    clip_spans,
    count_spans,
    explode_windows,
    sum_distinct_spans,
    with_span,
)
from footfall.sinks.derived import DerivedTable
from footfall.sinks.tables import Partitioning, Table, by_window_hour
from footfall.sinks.upserts import UpsertTable
from footfall.sources.feeds import ACCESS_EVENTS
from footfall.streaming.keyed import process_keyed
from footfall.streaming.runner import Run, each_batch
from footfall.streaming.sessions import build_session_processor

BURST_WINDOWS = Windows(MINUTE, 5 * SECOND)

_BLOCKS_PER_PART = 5
_SPAN_SCHEMA = (
    "ip STRING, url STRING, part BIGINT, first_end BIGINT, last_end BIGINT, cnt BIGINT"
)
_ALERT_SCHEMA = "window_end BIGINT, ip STRING, requests BIGINT, n_urls BIGINT"


def run_site_visits(
    requests: DataFrame, run: Run, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Append each client's completed visits to ``final``, and return them."""
    run.pin(requests.sparkSession, gap_ms=gap_ms, max_delay_ms=run.max_delay_ms)
    valid_requests = filter_web_requests(requests, "ip").select(
        "ip", "time_ms", "http_method"
    )
    session_processor = build_session_processor(
        ["ip"], gap_ms, counts={"requests": F.lit(True), "gets": is_get()}
    )
    return process_keyed(valid_requests, run, session_processor)


def run_client_bursts(
    requests: DataFrame,
    run: Run,
    windows: Windows = BURST_WINDOWS,
    min_requests: int = 30,
) -> DataFrame:
    """Upsert and return ``alerts``, one per window and client with at least ``min_requests``.

    An alert is written as soon as the threshold is reached, even if the window is still open, and
    is updated in place. Nothing is therefore left to emit when the input ends.

    An exact distinct URL count in the state store would put a crawler's entire URL set in one row.
    Counts are instead stored as spans, split into time buckets (``part``) a few windows long. Each
    batch recomputes only the client and bucket combinations that it adds data to.
    """
    spark = requests.sparkSession
    run.pin(spark, windows=windows, min_requests=min_requests)
    buckets = Windows.tumbling(_BLOCKS_PER_PART * windows.block_ms)
    bucket_col = F.col("part")
    first_bucket, last_bucket = (
        floor_to(F.col(end), buckets.size_ms) for end in ("first_end", "last_end")
    )

    def summarize_batch(batch: DataFrame) -> DataFrame:
        spans = count_spans(with_span(batch, windows), ["ip", "url"])
        bucketed = spans.withColumn(
            "part", F.explode(buckets.ends(first_bucket, last_bucket))
        )
        return clip_spans(
            bucketed,
            windows,
            after=bucket_col - 1,
            until=bucket_col + (buckets.size_ms - 1),
        )

    def find_bursts(stored_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
        span_totals = sum_distinct_spans(
            stored_spans.unionByName(new_spans), windows, ["ip"], "url"
        )
        bursts = explode_windows(
            span_totals.filter(F.col("cnt") >= min_requests), windows
        )
        return bursts.withColumnsRenamed({"cnt": "requests", "members": "n_urls"})

    def merge_alerts(alerts: DataFrame) -> DataFrame:
        max_counts = [F.max(name).alias(name) for name in ("requests", "n_urls")]
        return alerts.groupBy("window_end", "ip").agg(*max_counts)

    by_bucket_hour = Partitioning("window_hour", floor_to(bucket_col, HOUR))
    alerts = UpsertTable(
        spark, run.path("alerts"), _ALERT_SCHEMA, by_window_hour(), merge_alerts
    )
    summaries = Table(spark, run.path("summaries"), _SPAN_SCHEMA, by_bucket_hour)
    bursts = DerivedTable(
        summaries, alerts, ["ip", "part"], summarize_batch, find_bursts
    )
    valid_requests = filter_web_requests(requests, "ip").select("ip", "url", "time_ms")
    run.execute(spark, results=each_batch(valid_requests, bursts.apply))
    if run.finishes:
        alerts.compact()
    return alerts.read()


def stream_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests into visits, using a 30-minute inactivity gap."""
    return run_site_visits(
        ACCESS_EVENTS.stream(spark, data_dir), Run.once(spark, "site-visits")
    )


def stream_client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients that send 30 or more requests within a minute and would skew the rankings."""
    requests = ACCESS_EVENTS.stream(spark, data_dir)
    return run_client_bursts(requests, Run.once(spark, "client-bursts"))
