"""Traffic estimates from fixed-size, mergeable sketches, for when exact counts are too costly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, floor_to, hour_end, utc_date
from footfall.operators.events import (
    behavior_is,
    filter_not_null,
    filter_get_requests,
    filter_views,
)
from footfall.operators.windows import URL_WINDOWS, Windows
from footfall.session import new_scratch_path
from footfall.sinks.tables import Partitioning, Table, replace_windows
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.results import WindowResults
from footfall.streaming.runner import Run
from footfall.streaming.state import time_window, window_end, with_event_time

# 2^14 registers or samples give a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14

_SUMMARY_SCHEMA = "window_end BIGINT, category_id INT, pv BIGINT, visitors BINARY"


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_LOG_SIZE)


def run_visitor_estimates(
    events: DataFrame, run: Run, size_ms: int = HOUR
) -> DataFrame:
    """Count views and estimate visitors per window, keeping one HLL sketch per window in state."""
    spark = events.sparkSession
    run.pin(spark, size_ms=size_ms, max_delay_ms=run.max_delay_ms)
    windows = Windows.tumbling(size_ms)
    watermark_filter = WatermarkFilter(
        filter_views(events), run, windows.first_end(F.col("time_ms")) - 1
    )
    uv_estimate = F.hll_sketch_estimate(_distinct_sketch("user_id"))
    totals = (
        with_event_time(watermark_filter.credible, run.max_delay_ms)
        .groupBy(time_window(windows))
        .agg(F.count("*").alias("pv"), uv_estimate.alias("uv_estimate"))
        .select(window_end(), "pv", "uv_estimate")
    )
    schema = "window_end BIGINT, pv BIGINT, uv_estimate BIGINT"
    return WindowResults(spark, run, schema, replace_windows).consume(
        totals, watermark_filter
    )


def store_visitor_summaries(events: DataFrame, path: str, load: str) -> DataFrame:
    """Store a load's view count and visitor sketch per hour and category, and return the table."""
    partitioning = Partitioning("event_date", utc_date(F.col("window_end") - 1))
    table = Table(events.sparkSession, path, _SUMMARY_SCHEMA, partitioning)
    summaries = (
        filter_views(events, "user_id", "category_id")
        .groupBy(hour_end(F.col("time_ms")).alias("window_end"), "category_id")
        .agg(F.count("*").alias("pv"), _distinct_sketch("user_id").alias("visitors"))
    )
    table.add_load(summaries, load)
    return table.read()


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up views and estimated visitors by day and category, with subtotals and grand total."""
    merge_aggs = [
        F.sum("pv").alias("pv"),
        F.hll_union_agg("visitors").alias("visitors"),
    ]
    daily_summaries = summaries.groupBy(
        utc_date(F.col("window_end") - 1).cast("string").alias("span"),
        F.col("category_id").cast("string").alias("category"),
    ).agg(*merge_aggs)
    return (
        daily_summaries.cube("span", "category")
        .agg(*merge_aggs)
        .select(
            "span",
            "category",
            "pv",
            F.hll_sketch_estimate("visitors").alias("uv_estimate"),
        )
        .fillna("all")
    )


def estimate_sliding_clients(
    requests: DataFrame, windows: Windows = URL_WINDOWS
) -> DataFrame:
    """Count GET ``requests`` and estimate distinct IP addresses per sliding window.

    Time is split into window-sized blocks, so each window is a prefix of one block plus a suffix
    of the previous block. Cumulative sketch unions produce all prefixes and suffixes, so each
    window needs only one additional union instead of one per slide.
    """
    size, slide = windows.size_ms, windows.slide_ms
    if size % slide:
        raise ValueError("the window size must be a multiple of the slide")
    merge_aggs = [
        F.sum("requests").alias("requests"),
        F.hll_union_agg("clients").alias("clients"),
    ]
    # Hash the IP address first because sketches ignore empty strings.
    panes = (
        filter_get_requests(requests, "ip")
        .select(
            floor_to(F.col("time_ms"), slide).alias("pane"),
            F.xxhash64("ip").alias("client"),
        )
        .groupBy("pane")
        .agg(
            F.count("*").alias("requests"), _distinct_sketch("client").alias("clients")
        )
    )
    pane = F.col("pane")
    block = floor_to(F.col("pane"), size)
    blocks = panes.select(block.alias("pane")).distinct()
    pane_grid = blocks.select(
        F.explode(windows.ends(pane, pane + (size - slide))).alias("pane")
    )

    def build_partial(end: Column, sort_order: Column) -> Column:
        running_window = Window.partitionBy(block).orderBy(sort_order)
        running_requests = F.sum("requests").over(running_window).alias("requests")
        running_clients = (
            F.hll_union_agg("clients").over(running_window).alias("clients")
        )
        return F.struct(end.alias("window_end"), running_requests, running_clients)

    prefix = build_partial(pane + slide, pane.asc())
    suffix = build_partial(F.when(pane > block, pane + size), pane.desc())
    partials = pane_grid.join(panes, "pane", "left").select(
        F.array(prefix, suffix).alias("parts")
    )
    return (
        filter_not_null(partials.select(F.inline("parts")), "window_end", "requests")
        .groupBy("window_end")
        .agg(*merge_aggs)
        .withColumn("clients_estimate", F.hll_sketch_estimate("clients"))
        .drop("clients")
    )


def find_heavy_items(
    events: DataFrame, share: float = 0.005, margin: float = 0.001
) -> DataFrame:
    """Find daily heavy hitters: all items with at least ``share`` of the day's views.

    Items below ``share - margin`` are never returned. A frequent-items sketch tracking ``k`` items
    has an error below ``3.5 / k`` of the total, regardless of row order. The sketch is sized to
    keep this error within a quarter of the margin.
    """
    if not 0 < margin < share:
        raise ValueError("the margin must be positive and below the share")
    max_reported = math.ceil(1 / (share - margin))
    max_tracked = math.ceil(3.5 * 4 / margin)
    frequent_items = F.call_function(
        "approx_top_k", F.col("item_id"), F.lit(max_reported), F.lit(max_tracked)
    )
    return (
        filter_views(events, "item_id")
        .groupBy(utc_date(F.col("time_ms")).alias("event_date"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("day_pv"))
        .select(
            "event_date",
            F.inline("frequent").alias("item_id", "cnt_estimate"),
            "day_pv",
        )
        .filter(F.col("cnt_estimate") >= (share - margin / 2) * F.col("day_pv"))
    )


def estimate_audience_overlap(events: DataFrame, num_categories: int = 20) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of most viewed categories."""
    user_sketch = F.theta_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users")
    top_categories = (
        filter_not_null(events.filter(behavior_is("pv")), "user_id", "category_id")
        .groupBy("category_id")
        .agg(F.count("*").alias("pv"), user_sketch)
        .orderBy(F.desc("pv"), "category_id")
        .limit(num_categories)
        .agg(F.collect_list(F.struct("category_id", "users")).alias("audiences"))
    )
    pairs = (
        top_categories.select(
            "audiences", F.inline("audiences").alias("category_a", "users_a")
        )
        .select(
            "category_a",
            "users_a",
            F.inline("audiences").alias("category_b", "users_b"),
        )
        .filter(F.col("category_a") < F.col("category_b"))
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_LOG_SIZE)
    )
    return pairs.select(
        "category_a",
        "category_b",
        F.least(intersection_size, union_size).alias("shared_estimate"),
        union_size.alias("union_estimate"),
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and estimate visitors on a stream without storing every user ID."""
    events = BEHAVIOR_EVENTS.stream(spark, data_dir)
    return run_visitor_estimates(events, Run.once(spark, "visitor-estimates"))


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall visitors per category using only stored hourly sketches."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir)
    path = new_scratch_path(spark, "visitor-summaries")
    return roll_up_summaries(store_visitor_summaries(events, path, load="archive"))


def approx_sliding_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients in ten-minute windows sliding every five seconds."""
    return estimate_sliding_clients(ACCESS_EVENTS.read(spark, data_dir))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 0.5% of a day's views without keeping a count for every item."""
    return find_heavy_items(BEHAVIOR_EVENTS.read(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the twenty most viewed categories."""
    return estimate_audience_overlap(BEHAVIOR_EVENTS.read(spark, data_dir))
