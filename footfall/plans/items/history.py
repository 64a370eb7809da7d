"""Batch item rankings over stored events, including repeated and late views."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import DAY, SECOND
from footfall.operators.events import filter_views
from footfall.operators.leaderboard import format_leaderboards
from footfall.operators.ranking import DEFAULT_TOP, sliding_top_n
from footfall.operators.windows import ITEM_WINDOWS, Windows, window_counts
from footfall.plans.items.live import ITEM_RANKING_SCHEMA
from footfall.session import new_scratch_path, materialize
from footfall.sinks.tables import Table, by_window_date
from footfall.sinks.text import write_reports
from footfall.sources.feeds import BEHAVIOR_EVENTS


def rank_items(
    events: DataFrame, windows: Windows = ITEM_WINDOWS, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the ``n`` most viewed items in each window."""
    return sliding_top_n(filter_views(events, "item_id"), windows, "item_id", n)


def backfill_item_rankings(
    events: DataFrame,
    path: str,
    date: datetime.date | None = None,
    windows: Windows = ITEM_WINDOWS,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Write rankings to a table partitioned by the UTC date of ``window_end`` and return the table.

    If ``date`` is given, overwrite only that partition and read only the events its windows need,
    including those from the end of the previous day.
    """
    table = Table(events.sparkSession, path, ITEM_RANKING_SCHEMA, by_window_date())
    if date is None:
        table.replace(rank_items(events, windows, n))
    else:
        start_ms = (date - datetime.date(1970, 1, 1)).days * DAY
        in_input_range = F.col("ts").between(
            (start_ms - windows.size_ms) // SECOND, (start_ms + DAY) // SECOND
        )
        ranking = rank_items(events.filter(in_input_range), windows, n)
        in_partition = F.col("window_end").between(start_ms, start_ms + DAY - 1)
        table.replace(ranking.filter(in_partition), [date.isoformat()])
    return table.read()


def find_streaks(ranking: DataFrame, key: str, slide_ms: int) -> DataFrame:
    """Find each key's streaks of consecutive ranked windows, with length, best rank and peak count."""
    # Gaps and islands: window_end - row_number * slide_ms is constant across consecutive windows.
    row_number = (
        F.row_number()
        .over(Window.partitionBy(key).orderBy("window_end"))
        .cast("bigint")
    )
    return (
        ranking.withColumn("streak", F.col("window_end") - row_number * slide_ms)
        .groupBy(key, "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("n_windows"),
            F.min("rk").alias("best_rk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and sliding hour, as input for rankings and charts."""
    views = filter_views(BEHAVIOR_EVENTS.read(spark, data_dir), "item_id")
    return window_counts(views, ITEM_WINDOWS, ["item_id"])


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of sliding-window item rankings into a table."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir)
    return backfill_item_rankings(events, new_scratch_path(spark, "item-rankings"))


def item_leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return text leaderboards of the five most viewed items per sliding hour."""
    ranking = rank_items(BEHAVIOR_EVENTS.read(spark, data_dir))
    reports = materialize(format_leaderboards(ranking, "item_id"))
    write_reports(reports, new_scratch_path(spark, "item-leaderboards"))
    return reports


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks in the top five, with their start, length and best rank."""
    ranking = rank_items(BEHAVIOR_EVENTS.read(spark, data_dir))
    return find_streaks(ranking, "item_id", ITEM_WINDOWS.slide_ms)
