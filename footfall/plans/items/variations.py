"""Item ranking variants: full ranking, by category, by unique visitors and by growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.events import filter_views
from footfall.operators.ranking import DEFAULT_TOP, rank_all, rank_runs, top_n
from footfall.operators.windows import (
    HOURLY_WINDOWS,
    ITEM_WINDOWS,
    Windows,
    count_spans,
    distinct_runs,
    explode_spans,
    span_struct,
    sum_spans,
    window_counts,
    with_span,
)
from footfall.session import materialize
from footfall.sources.feeds import BEHAVIOR_EVENTS


def rank_within_categories(
    events: DataFrame, windows: Windows = HOURLY_WINDOWS, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the top ``n`` items per window and category, with the category's total views."""
    group_cols = ["window_end", "category_id"]
    views = filter_views(events, "category_id", "item_id")
    counts = window_counts(views, windows, ["category_id", "item_id"])
    totals = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("category_pv"))
    ranking = top_n(counts, group_cols, "item_id", n).join(totals, group_cols)
    return ranking.select(*group_cols, "rk", "item_id", "cnt", "category_pv")


def rank_by_visitors(
    events: DataFrame, windows: Windows = ITEM_WINDOWS, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the top ``n`` items per window by unique visitors ``uv``, with their views ``pv``."""
    runs = distinct_runs(
        filter_views(events, "user_id", "item_id"), windows, ["item_id"], "user_id"
    )
    runs = runs.withColumnsRenamed({"members": "uv", "cnt": "pv"})
    ranking = rank_runs(materialize(runs), windows, "item_id", n, score="uv")
    return ranking.select("window_end", "rk", "item_id", "uv", "pv")


def rank_by_gain(
    events: DataFrame, windows: Windows = ITEM_WINDOWS, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the top ``n`` items per window by view gain over the previous non-overlapping window.

    Each view adds to ``cnt`` in its own windows and to ``previous_cnt`` in those immediately after
    them. A single running sum therefore gives both counts and avoids a self-join.
    """
    first_end = F.col("first_end")
    last_end = F.col("last_end")
    cnt = F.col("cnt")
    spans = explode_spans(
        count_spans(with_span(filter_views(events, "item_id"), windows), ["item_id"]),
        ["item_id"],
        span_struct(first_end, last_end, cnt=cnt, previous_cnt=0),
        span_struct(
            first_end + windows.block_ms,
            last_end + windows.block_ms,
            cnt=0,
            previous_cnt=cnt,
        ),
    )
    runs = sum_spans(spans, windows, ["item_id"], ["cnt", "previous_cnt"])
    positive_gains = runs.withColumn("gain", cnt - F.col("previous_cnt")).filter(
        F.col("gain") > 0
    )
    ranking = rank_runs(
        materialize(positive_gains), windows, "item_id", n, score="gain"
    )
    return ranking.select("window_end", "rk", "item_id", "cnt", "previous_cnt", "gain")


def item_hourly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every viewed item in each hour, with no top-N limit."""
    views = filter_views(BEHAVIOR_EVENTS.read(spark, data_dir), "item_id")
    ranked = rank_all(
        window_counts(views, HOURLY_WINDOWS, ["item_id"]), ["window_end"], "item_id"
    )
    return ranked.select("window_end", "item_id", "cnt", "rk")


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and hour."""
    return rank_within_categories(BEHAVIOR_EVENTS.read(spark, data_dir))


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per sliding hour by unique visitors, which reloads cannot inflate."""
    return rank_by_visitors(BEHAVIOR_EVENTS.read(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour gain in views, every five minutes."""
    return rank_by_gain(BEHAVIOR_EVENTS.read(spark, data_dir))
