"""Alerts for spikes in URL request rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE
from footfall.operators.events import filter_get_requests
from footfall.operators.windows import Windows
from footfall.sources.feeds import ACCESS_EVENTS
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.results import WindowResults
from footfall.streaming.runner import Run
from footfall.streaming.state import sliding_counts

_SCHEMA = "window_end BIGINT, url STRING, cnt BIGINT, previous_cnt BIGINT"


@dataclass(frozen=True)
class SpikeRule:
    """Spike thresholds: at least ``min_requests`` and over ``factor`` times the trailing rate."""

    period_ms: int = MINUTE
    periods_before: int = 10
    min_requests: int = 5
    factor: int = 3

    def exceeds_earlier_rate(self) -> Column:
        """Check whether ``cnt`` exceeds ``factor`` times ``previous_cnt`` averaged per period."""
        return self.periods_before * F.col("cnt") > self.factor * F.col("previous_cnt")


def run_url_spikes(
    requests: DataFrame, run: Run, rule: SpikeRule = SpikeRule()
) -> DataFrame:
    """Append an alert to ``final`` for each URL and period that spikes, and return the alerts.

    Late requests can raise the baseline rate and invalidate a spike, so ``current`` tracks all
    periods that reach ``min_requests`` and the rate check is deferred until the period is final.
    """
    spark = requests.sparkSession
    run.pin(spark, rule=rule, max_delay_ms=run.max_delay_ms)
    lookback_ms = rule.periods_before * rule.period_ms
    windows = Windows(lookback_ms + rule.period_ms, rule.period_ms)
    count_ranges = {
        "cnt": (lookback_ms, windows.size_ms),
        "previous_cnt": (0, lookback_ms),
    }
    watermark_filter = WatermarkFilter(
        filter_get_requests(requests, "url"),
        run,
        windows.first_end(F.col("time_ms")) - 1,
    )
    counts = sliding_counts(
        watermark_filter.credible, windows, ["url"], run.max_delay_ms, count_ranges
    )

    def merge_max_counts(stored: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = stored.unionByName(updates).groupBy("window_end", "url")
        return grouped.agg(*[F.max(name).alias(name) for name in count_ranges])

    def filter_spikes(periods: DataFrame) -> DataFrame:
        return periods.filter(rule.exceeds_earlier_rate())

    alerts = WindowResults(
        spark, run, _SCHEMA, merge_max_counts, finalize=filter_spikes
    )
    return alerts.consume(
        counts.filter(F.col("cnt") >= rule.min_requests), watermark_filter
    )


def stream_url_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a URL got five or more requests at over three times its recent rate."""
    return run_url_spikes(
        ACCESS_EVENTS.stream(spark, data_dir), Run.once(spark, "url-spikes")
    )
