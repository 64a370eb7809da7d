"""Streaming distribution of views per visitor and category, computed with custom window logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.custom import RowRules
from footfall.operators.events import behavior_is
from footfall.operators.windows import ITEM_WINDOWS, Windows
from footfall.sources.feeds import BEHAVIOR_EVENTS
from footfall.streaming.custom import Accumulator, run_custom_windows
from footfall.streaming.runner import Run


def run_view_frequencies(
    events: DataFrame, run: Run, windows: Windows = ITEM_WINDOWS
) -> DataFrame:
    """Compute ``visitors`` and their ``share`` for each window, category and ``n_views`` value."""
    view_rules = RowRules(
        where=behavior_is("pv") & F.isnotnull("user_id"),
        keys={"category_id": F.col("category_id")},
        time_ms=F.col("ts") * SECOND,
    )
    accumulators = {"n_views": Accumulator(F.count("*"), F.sum)}
    return run_custom_windows(
        events, run, view_rules, windows, accumulators, _build_histogram, ["user_id"]
    )


def _build_histogram(views_per_user: DataFrame, group: Sequence[str]) -> DataFrame:
    histogram = views_per_user.groupBy(*group, "n_views").agg(
        F.count("*").alias("visitors")
    )
    # n views produce at most sqrt(2 n) bins, so each window partition stays small.
    total_visitors = F.sum("visitors").over(Window.partitionBy(*group))
    return histogram.withColumn("share", F.col("visitors") / total_visitors)


def stream_custom_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by number of views for each category and sliding hour."""
    events = BEHAVIOR_EVENTS.stream(spark, data_dir)
    return run_view_frequencies(events, Run.once(spark, "view-frequencies"))
