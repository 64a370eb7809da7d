"""Streaming job that reads shop events from text files and ranks the top items per window."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE
from footfall.operators.events import filter_views
from footfall.operators.leaderboard import format_leaderboards
from footfall.operators.ranking import DEFAULT_TOP, rank_runs, top_n
from footfall.operators.windows import ITEM_WINDOWS, Windows
from footfall.sinks.text import print_reports
from footfall.sources.feeds import BEHAVIOR_LINES
from footfall.sources.formats import SHOP_LINE_FORMAT
from footfall.sources.text import TextFiles, map_to_arrival_numbers, restore_text_files
from footfall.streaming.closing import (
    should_close_windows,
    count_views_until_closed,
    get_late_view_log,
)
from footfall.streaming.console import Publisher
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.lines import read_typed_stream
from footfall.streaming.results import WindowResults
from footfall.streaming.runner import Run
from footfall.streaming.state import sliding_counts

ITEM_RANKING_SCHEMA = "window_end BIGINT, rk BIGINT, item_id BIGINT, cnt BIGINT"


def run_hot_items(
    spark: SparkSession,
    source: TextFiles,
    run: Run,
    windows: Windows = ITEM_WINDOWS,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Rank the ``n`` most viewed items in each window and return the final rankings.

    If the run has a maximum delay or runs continuously, each ranking is published as soon as an
    event closes its window, and later views go to ``diverted``. Otherwise all views are counted.
    In that case, since counts only increase, each batch only needs to re-rank a window's previous
    top items and the items it updated.
    """
    run.pin(
        spark,
        windows=windows,
        n=n,
        max_delay_ms=run.max_delay_ms,
        closes=should_close_windows(run),
    )
    if should_close_windows(run):
        return count_views_until_closed(
            spark,
            source,
            run,
            windows,
            key="item_id",
            report=lambda runs, _: rank_runs(runs, windows, "item_id", n),
            final=Publisher(spark, run, ITEM_RANKING_SCHEMA, _announce),
        )
    events, quarantine = read_typed_stream(spark, source, SHOP_LINE_FORMAT, run)
    watermark_filter = WatermarkFilter(filter_views(events), run)
    counts = sliding_counts(
        watermark_filter.credible, windows, ["item_id"], max_delay_ms=None
    )

    def rank(candidates: DataFrame) -> DataFrame:
        return top_n(candidates, ["window_end"], "item_id", n)

    def merge_rankings(previous_ranking: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = previous_ranking.unionByName(updates)
        return rank(
            candidates.groupBy("window_end", "item_id").agg(F.max("cnt").alias("cnt"))
        )

    results = WindowResults(
        spark,
        run,
        ITEM_RANKING_SCHEMA,
        merge_rankings,
        condense=rank,
        announce=_announce,
    )
    return results.consume(counts, watermark_filter, quarantine=quarantine)


def _announce(ranking: DataFrame) -> None:
    print_reports(format_leaderboards(ranking, "item_id"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items of the last hour, every five minutes, from raw shop lines."""
    run = Run.once(spark, "hot-items")
    source = restore_text_files(BEHAVIOR_LINES.read(spark, data_dir), run.path("input"))
    return run_hot_items(spark, source, run)


def hot_items_max_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings and late views when each window closes one minute after its end.

    ``kind`` is ``rank`` for a ranking row, or ``late`` for a view that missed ``cnt`` windows.
    """
    run = replace(
        Run.once(spark, "closing-hot-items"), max_delay_ms=MINUTE, max_ahead_ms=None
    )
    lines = BEHAVIOR_LINES.read(spark, data_dir)
    source = restore_text_files(lines, run.path("input"), keep_order=True)
    rankings = run_hot_items(spark, source, run).withColumn("kind", F.lit("rank"))
    late_views = map_to_arrival_numbers(
        get_late_view_log(spark, run).read(), "arrival_no", lines
    )
    late_views = late_views.withColumns({"kind": F.lit("late"), "cnt": F.col("missed")})
    combined = rankings.unionByName(late_views, allowMissingColumns=True)
    return combined.select("kind", "window_end", "rk", "arrival_no", "item_id", "cnt")
