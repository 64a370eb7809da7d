"""Replay stored feeds in arrival order to audit what a streaming job corrected, missed or dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import SECOND, floor_div, hour_end
from footfall.operators.events import (
    behavior_is,
    is_get,
    filter_shop_events,
    filter_web_requests,
)
from footfall.operators.lateness import (
    ASCENDING,
    WEB_LOG_LATENESS,
    Lateness,
    accepted_spans,
    compute_late_updates,
    classify_lateness,
    with_event_clock,
)
from footfall.operators.ranking import DEFAULT_TOP, rank_spans, sliding_top_n
from footfall.operators.windows import HOURLY_WINDOWS, URL_WINDOWS, Windows
from footfall.session import materialize
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS

CANDIDATE_LATENESS_SECONDS = (0, 10, 60, 300, 900, 3600)


def get_requests_with_clock(requests: DataFrame) -> DataFrame:
    """Return GET requests that have a URL, with the event-time clock from all earlier requests."""
    is_counted = is_get() & F.col("url").isNotNull()
    flagged = filter_web_requests(requests).select(
        "arrival_no", "time_ms", "url", is_counted.alias("counts")
    )
    return with_event_clock(flagged).filter("counts").drop("counts")


def summarize_hourly_lateness(
    requests_with_clock: DataFrame, windows: Windows, lateness: Lateness
) -> DataFrame:
    """Compute the count and share of each hour's requests per lateness class."""
    counts = requests_with_clock.groupBy(
        hour_end(F.col("time_ms")).alias("window_end"),
        classify_lateness(windows, lateness).alias("lateness"),
    ).agg(F.count("*").alias("requests"))
    hourly_total = F.sum("requests").over(Window.partitionBy("window_end"))
    return counts.withColumn("share", F.col("requests") / hourly_total)


def count_drops_by_lateness(
    requests_with_clock: DataFrame,
    windows: Windows,
    disorder_ms: int,
    candidate_seconds: Sequence[int],
) -> DataFrame:
    """Count requests that would miss none, some or all of their windows for each allowed lateness.

    All candidates are evaluated in one pass, and each produces a row even if the input is empty.
    """
    first_end = windows.first_end(F.col("time_ms"))
    extra_windows = floor_div(
        windows.last_end(F.col("time_ms")) - first_end, windows.slide_ms
    )
    overdue_ms = Lateness(disorder_ms).fired_until(F.col("clock_ms")) - first_end
    requests = requests_with_clock.select(
        (extra_windows + 1).alias("windows"),
        F.coalesce(overdue_ms, F.lit(-1)).alias("overdue_ms"),
    )
    outcomes = []
    for seconds in candidate_seconds:
        expired = (
            floor_div(F.col("overdue_ms") - seconds * SECOND, windows.slide_ms) + 1
        )
        missed = F.least(F.greatest(expired, F.lit(0)), "windows")
        outcomes.append(
            F.struct(
                F.lit(seconds).cast("bigint").alias("lateness_s"),
                F.count_if(missed == 0).alias("complete"),
                F.count_if(missed.between(1, F.col("windows") - 1)).alias(
                    "partly_dropped"
                ),
                F.count_if(missed == F.col("windows")).alias("too_late"),
                F.zeroifnull(F.sum(missed)).alias("missed_windows"),
            )
        )
    return requests.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def compare_first_and_full_rankings(
    requests: DataFrame, windows: Windows, disorder_ms: int, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the ranks whose URL differs between a window's first firing and the complete data."""

    def prefix_columns(ranking: DataFrame, prefix: str) -> DataFrame:
        return ranking.withColumnsRenamed(
            {"url": f"{prefix}_url", "cnt": f"{prefix}_cnt"}
        )

    on_time_spans = accepted_spans(
        get_requests_with_clock(requests), windows, Lateness(disorder_ms), ["url"]
    )
    first_ranking = prefix_columns(
        rank_spans(on_time_spans, windows, "url", n), "first"
    )
    all_get_requests = filter_web_requests(requests.filter(is_get()), "url")
    full_ranking = prefix_columns(
        sliding_top_n(all_get_requests, windows, "url", n), "full"
    )
    joined = first_ranking.join(full_ranking, ["window_end", "rk"], "right")
    return joined.filter(~F.col("first_url").eqNullSafe(F.col("full_url")))


def count_closed_window_traffic(
    events: DataFrame, size_ms: int = HOURLY_WINDOWS.size_ms
) -> DataFrame:
    """Count on-time views ``pv``, their unique visitors ``uv`` and ``dropped`` views per window."""
    flagged = filter_shop_events(events).select(
        "arrival_no", "time_ms", "user_id", behavior_is("pv").alias("is_view")
    )
    windows = Windows.tumbling(size_ms)
    is_dropped = classify_lateness(windows, ASCENDING) == "too_late"
    user_counts = (
        with_event_clock(flagged)
        .filter("is_view")
        .groupBy(windows.last_end(F.col("time_ms")).alias("window_end"), "user_id")
        .agg(
            F.count_if(~is_dropped).alias("kept"),
            F.count_if(is_dropped).alias("dropped"),
        )
    )
    return user_counts.groupBy("window_end").agg(
        F.sum("kept").alias("pv"),
        F.count(F.when(F.col("kept") > 0, F.col("user_id"))).alias("uv"),
        F.sum("dropped").alias("dropped"),
    )


def compute_lag_percentiles(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute hourly percentiles of request lag behind the maximum event time seen on arrival.

    The count and maximum are exact. Percentiles have a relative rank error of at most
    ``1 / accuracy``.
    """
    requests_with_clock = with_event_clock(
        filter_web_requests(requests).select("arrival_no", "time_ms")
    )
    lag = F.greatest(F.col("clock_ms") - F.col("time_ms"), F.lit(0))
    levels = {"p90_ms": 0.90, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(lag, list(levels.values()), accuracy)
    return requests_with_clock.groupBy(
        hour_end(F.col("time_ms")).alias("window_end")
    ).agg(
        F.count("*").alias("requests"),
        *[percentiles[index].alias(name) for index, name in enumerate(levels)],
        F.max(lag).alias("max_ms"),
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly request lag percentiles, for tuning the watermark delay."""
    return compute_lag_percentiles(ACCESS_EVENTS.read(spark, data_dir))


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per hour that were on time, accepted late, partly dropped or too late."""
    requests_with_clock = get_requests_with_clock(ACCESS_EVENTS.read(spark, data_dir))
    return summarize_hourly_lateness(requests_with_clock, URL_WINDOWS, WEB_LOG_LATENESS)


def lateness_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate allowed lateness would drop, for tuning the setting."""
    requests_with_clock = get_requests_with_clock(ACCESS_EVENTS.read(spark, data_dir))
    disorder_ms = WEB_LOG_LATENESS.disorder_ms
    return count_drops_by_lateness(
        requests_with_clock, URL_WINDOWS, disorder_ms, CANDIDATE_LATENESS_SECONDS
    )


def late_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected counts each accepted late request triggers in already fired windows."""
    requests_with_clock = materialize(
        get_requests_with_clock(ACCESS_EVENTS.read(spark, data_dir))
    )
    return compute_late_updates(
        requests_with_clock, URL_WINDOWS, WEB_LOG_LATENESS, "url"
    )


def late_data_rank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the first published URL ranking differs from the ranking over complete data."""
    requests = ACCESS_EVENTS.read(spark, data_dir)
    return compare_first_and_full_rankings(
        requests, URL_WINDOWS, WEB_LOG_LATENESS.disorder_ms
    )


def traffic_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views, visitors and dropped views for a job that assumes ascending event time."""
    return count_closed_window_traffic(BEHAVIOR_EVENTS.read(spark, data_dir))
