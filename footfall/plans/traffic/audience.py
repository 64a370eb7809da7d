"""Exact page view and unique visitor counts over stored events.

Distinct counts always group by user first, so no task holds a set of user IDs in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    floor_to,
    format_utc,
)
from footfall.operators.events import filter_views
from footfall.operators.ranking import top_n
from footfall.operators.sessions import fragments
from footfall.operators.sizing import repartition_by_row_count
from footfall.operators.windows import (
    HOURLY_WINDOWS,
    ITEM_WINDOWS,
    Windows,
    distinct_runs,
    explode_windows,
    sum_distinct_spans,
    window_counts,
)
from footfall.sources.feeds import BEHAVIOR_EVENTS


def count_views_by_hour_and_user(events: DataFrame) -> DataFrame:
    """Count views (``cnt``) per ``window_end`` and ``user_id`` (null for anonymous views)."""
    return window_counts(filter_views(events), HOURLY_WINDOWS, ["user_id"])


def aggregate_traffic(views_by_user: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate page views (``pv``) and unique visitors (``uv``) per group."""
    return views_by_user.groupBy(*group_cols).agg(
        F.sum("cnt").alias("pv"), F.count_distinct("user_id").alias("uv")
    )


def build_hourly_overview(events: DataFrame) -> DataFrame:
    """Return each hour's views, visitors, top item and day-over-day change in views."""
    hourly_traffic = aggregate_traffic(
        count_views_by_hour_and_user(events), "window_end"
    )
    item_counts = window_counts(
        filter_views(events, "item_id"), HOURLY_WINDOWS, ["item_id"]
    )
    top_items = top_n(item_counts, ["window_end"], "item_id", 1)
    hour_of_day_window = Window.partitionBy(F.pmod("window_end", F.lit(DAY))).orderBy(
        "window_end"
    )
    previous_day_pv = F.max("pv").over(hour_of_day_window.rangeBetween(-DAY, -DAY))
    return hourly_traffic.join(top_items, "window_end", "left").select(
        "window_end",
        "pv",
        "uv",
        F.try_divide("pv", "uv").alias("pv_per_visitor"),
        F.col("item_id").alias("top_item_id"),
        (F.col("cnt") / F.col("pv")).alias("top_item_share"),
        (F.col("pv") / previous_day_pv - 1).alias("pv_change"),
    )


def count_sliding_visitors(
    events: DataFrame, windows: Windows = ITEM_WINDOWS
) -> DataFrame:
    """Count page views (``pv``) and unique visitors (``uv``) per sliding window."""
    window_totals = explode_windows(
        distinct_runs(filter_views(events), windows, [], "user_id"), windows
    )
    return window_totals.select(
        "window_end", F.col("cnt").alias("pv"), F.col("members").alias("uv")
    )


def roll_up_traffic(events: DataFrame) -> DataFrame:
    """Count views and visitors by ``span`` (hour, day, all) and ``category`` (ID, unknown, all)."""
    grouping_sets = [
        time_cols + category_cols
        for time_cols in (["hour"], ["day"], [])
        for category_cols in (["category_id"], [])
    ]
    is_all_categories = F.grouping("category_id") == 1

    def count_visitors(scope: str) -> Column:
        return (
            F.when(F.grouping("hour") == 0, F.sum(f"new_to_{scope}_hour"))
            .when(F.grouping("day") == 0, F.sum(f"new_to_{scope}_day"))
            .otherwise(F.sum(f"new_to_{scope}"))
        )

    uv = F.when(is_all_categories, count_visitors("shop")).otherwise(
        count_visitors("category")
    )
    totals = (
        _count_first_visits(events)
        .groupingSets(grouping_sets, "hour", "day", "category_id")
        .agg(
            is_all_categories.alias("all_categories"),
            F.sum("cnt").alias("pv"),
            uv.alias("uv"),
        )
    )
    hour = format_utc(F.col("hour"), "yyyy-MM-dd HH")
    day = format_utc(F.col("day"), "yyyy-MM-dd")
    category = F.coalesce(F.col("category_id").cast("string"), F.lit("unknown"))
    return totals.select(
        F.coalesce(hour, day, F.lit("all")).alias("span"),
        F.when(F.col("all_categories"), "all").otherwise(category).alias("category"),
        "pv",
        "uv",
    )


def _count_first_visits(events: DataFrame) -> DataFrame:
    """Count views (``cnt``) and first visits to the shop or category, per hour and category.

    Each user has one first visit per active hour, one per active day and one overall. Unlike
    distinct counts, these counts are additive. A user's window partition has at most one row per
    hour and category, regardless of how many events they generate.
    """
    views = filter_views(events)
    hour = F.col("hour")
    day = F.col("day")
    views_by_user = (
        repartition_by_row_count(
            window_counts(views, HOURLY_WINDOWS, ["category_id", "user_id"]),
            views.count(),
            "user_id",
        )
        .withColumn("hour", F.col("window_end") - HOUR)
        .withColumn("day", floor_to(hour, DAY))
    )
    first_visit_flags = {}
    for scope, keys in {
        "shop": ["user_id"],
        "category": ["user_id", "category_id"],
    }.items():
        window_spec = Window.partitionBy(*keys).orderBy("hour")
        views_by_user = views_by_user.withColumn(
            f"last_in_{scope}", F.lag("hour").over(window_spec)
        )
        last_seen = F.col(f"last_in_{scope}")
        first_visit_flags[f"new_to_{scope}_hour"] = last_seen.isNull() | (
            last_seen < hour
        )
        first_visit_flags[f"new_to_{scope}_day"] = last_seen.isNull() | (
            last_seen < day
        )
        first_visit_flags[f"new_to_{scope}"] = last_seen.isNull()
    return views_by_user.groupBy("hour", "day", "category_id").agg(
        F.sum("cnt").alias("cnt"),
        *[
            F.count_if(F.isnotnull("user_id") & flag).alias(name)
            for name, flag in first_visit_flags.items()
        ],
    )


def compute_hourly_peak_concurrency(
    events: DataFrame, online_ms: int = 5 * MINUTE
) -> DataFrame:
    """Return each hour's peak concurrent users and the first second that peak was reached.

    A user is online for ``online_ms`` after each view. These intervals are aggregated as spans of
    windows with a one-second slide, leaving at most 3,600 constant-count runs per hour to rank.
    """
    if not SECOND <= online_ms <= HOUR // 2 or online_ms % SECOND:
        raise ValueError("online_ms must be whole seconds, up to half an hour")
    online_spans = fragments(
        filter_views(events, "user_id"), ["user_id"], online_ms
    ).select(
        "user_id",
        F.col("start_ms").alias("first_end"),
        (F.col("end_ms") + (online_ms - SECOND)).alias("last_end"),
        F.lit(0).alias("cnt"),
    )
    concurrency_runs = sum_distinct_spans(
        online_spans, Windows(HOUR, SECOND), [], "user_id"
    )
    return top_n(concurrency_runs, ["block"], "first_end", 1, score="members").select(
        (F.col("block") + HOUR).alias("window_end"),
        F.col("members").alias("peak_users"),
        floor_div(F.col("first_end"), SECOND).alias("peak_ts"),
    )


def hourly_traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly dashboard table: views, visitors, top item and day-over-day change."""
    return build_hourly_overview(BEHAVIOR_EVENTS.read(spark, data_dir))


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and exact unique visitors in one-hour windows sliding every five minutes."""
    return count_sliding_visitors(BEHAVIOR_EVENTS.read(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and exact visitors by hour, day and all time, per category and overall."""
    return roll_up_traffic(BEHAVIOR_EVENTS.read(spark, data_dir))


def peak_concurrent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent visitors per hour, for capacity planning."""
    return compute_hourly_peak_concurrency(BEHAVIOR_EVENTS.read(spark, data_dir))
