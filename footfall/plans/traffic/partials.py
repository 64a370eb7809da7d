"""Export partial traffic aggregates and merge those received from other collectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, hour_end
from footfall.operators.events import filter_not_null, filter_views
from footfall.operators.ordered import with_running_aggregate
from footfall.session import materialize
from footfall.sources.feeds import BEHAVIOR_EVENTS, VIEW_COUNT_PARTIALS, VISITOR_SETS
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.results import WindowResults, add_up, sum_by_window
from footfall.streaming.runner import Run
from footfall.streaming.state import mark_first_seen, with_event_time

DEFAULT_SALTS = 10


def compute_salted_partials(
    events: DataFrame, num_salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Compute page views (``pv``) and sorted distinct ``users`` per hour and ``salt``.

    The salt is derived from ``arrival_no``, so bucketing is deterministic across task retries. Each
    bucket's users are collected into one array; use enough salts to keep messages reasonably small.
    """
    salt = F.pmod("arrival_no", F.lit(num_salts)).cast("int").alias("salt")
    return (
        filter_views(events)
        .groupBy(hour_end(F.col("time_ms")).alias("window_end"), salt, "user_id")
        .agg(F.count("*").alias("pv"))
        .groupBy("window_end", "salt")
        .agg(
            F.sum("pv").alias("pv"),
            F.sort_array(F.collect_list("user_id")).alias("users"),
        )
    )


def run_merge_view_counts(partials: DataFrame, run: Run) -> DataFrame:
    """Deduplicate a stream of partial counts, sum them per hour and return the final totals."""
    measures = {"pv": F.col("cnt"), "messages": F.lit(1)}
    return _deduplicate_and_sum(
        filter_not_null(partials, "cnt"), run, ["partial_no", "cnt"], measures
    )


def run_merge_visitor_sets(visitor_sets: DataFrame, run: Run) -> DataFrame:
    """Merge a stream of overlapping visitor sets per hour and return the final distinct counts.

    The sets are exploded into one state row per hour and user, so no task holds the full union.
    """
    visitors = visitor_sets.select(
        "window_end", F.explode_outer("users").alias("user_id")
    )
    return _deduplicate_and_sum(
        visitors, run, ["user_id"], {"uv": F.isnotnull("user_id").cast("int")}
    )


def _deduplicate_and_sum(
    df: DataFrame, run: Run, dedup_keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate each hour's rows on ``dedup_keys`` and sum ``measures`` per hour."""
    run.pin(df.sparkSession, max_delay_ms=run.max_delay_ms)
    # Use the window start as event time: a message only proves that its hour has started.
    events = filter_not_null(df, "window_end").withColumn(
        "time_ms", F.col("window_end") - HOUR
    )
    watermark_filter = WatermarkFilter(events, run, F.col("window_end") - 1)
    timestamped_events = with_event_time(
        watermark_filter.credible, run.max_delay_ms, "window_end", ahead_ms=HOUR
    )
    increment_cols = [
        (value * F.col("is_new").cast("int")).alias(name)
        for name, value in measures.items()
    ]
    flagged_events = mark_first_seen(
        timestamped_events, "event_time", "window_end", *dedup_keys
    )
    increments = flagged_events.select("window_end", *increment_cols)
    schema = ", ".join(f"{name} BIGINT" for name in ["window_end", *measures])
    results = WindowResults(
        df.sparkSession, run, schema, add_up, condense=sum_by_window
    )
    return results.consume(increments, watermark_filter)


def compute_running_totals(partials: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``running_pv``, the inclusive running total within each hour."""
    messages = filter_not_null(partials, "window_end", "cnt").select(
        "partial_no", "window_end", "cnt"
    )
    measures = {"running_pv": F.col("cnt")}
    deduplicated = materialize(messages.distinct())
    return with_running_aggregate(
        deduplicated, ["window_end"], ["partial_no"], F.sum, measures
    )


def salted_traffic_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export mergeable view counts and comma-separated visitor sets in ten buckets per hour."""
    return compute_salted_partials(BEHAVIOR_EVENTS.read(spark, data_dir)).select(
        "window_end",
        "salt",
        "pv",
        F.size("users").cast("bigint").alias("set_size"),
        F.array_join(F.col("users").cast("array<string>"), ",").alias("user_ids"),
    )


def merge_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge collectors' view counts into hourly totals, deduplicating redelivered messages."""
    partials = VIEW_COUNT_PARTIALS.stream(spark, data_dir)
    return run_merge_view_counts(partials, Run.once(spark, "merged-view-counts"))


def merge_visitor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per hour from multiple collectors' overlapping sets."""
    visitor_sets = VISITOR_SETS.stream(spark, data_dir)
    return run_merge_visitor_sets(visitor_sets, Run.once(spark, "merged-visitor-sets"))


def running_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's running view total after each partial count."""
    return compute_running_totals(VIEW_COUNT_PARTIALS.read(spark, data_dir))
