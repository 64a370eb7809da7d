"""Batch URL rankings over stored requests, including duplicate and late requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.urls import is_asset, strip_query_and_fragment
from footfall.operators.custom import RowRules, rank_windows
from footfall.operators.events import filter_get_requests, is_get
from footfall.operators.ranking import DEFAULT_TOP, sliding_top_n
from footfall.operators.windows import URL_WINDOWS, Windows
from footfall.plans.urls.live import URL_RANKING_SCHEMA
from footfall.session import cached, new_scratch_path
from footfall.sinks.tables import Table, by_window_hour, replace_windows
from footfall.sources.feeds import ACCESS_EVENTS


def backfill_url_rankings(
    requests: DataFrame,
    path: str,
    window_end_range: tuple[int, int] | None = None,
    windows: Windows = URL_WINDOWS,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Recompute rankings, overwrite the matching windows in the table at ``path``, and return it.

    The table has the same layout as the live job's ``rankings``, so a backfill can restore requests
    that job dropped as late. ``window_end_range`` limits it to windows ending in that inclusive
    range.
    """
    is_in_range = F.lit(True)
    if window_end_range is not None:
        first_end, last_end = window_end_range
        requests = requests.filter(
            F.col("ts_ms").between(first_end - windows.size_ms, last_end)
        )
        is_in_range = F.col("window_end").between(first_end, last_end)
    table = Table(requests.sparkSession, path, URL_RANKING_SCHEMA, by_window_hour())
    with cached(
        sliding_top_n(filter_get_requests(requests, "url"), windows, "url", n).filter(
            is_in_range
        )
    ) as ranking:
        table.merge(ranking, replace_windows)
    return table.read()


def hot_urls_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sliding URL rankings from stored requests, including all late arrivals."""
    requests = ACCESS_EVENTS.read(spark, data_dir)
    return backfill_url_rankings(requests, new_scratch_path(spark, "url-rankings"))


def custom_row_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages per sliding window with custom rules that drop assets and strip query strings."""
    rules = RowRules(
        mapping={"path": strip_query_and_fragment(F.col("url"))},
        where=is_get() & ~is_asset(F.col("path")),
        keys={"page": F.col("path")},
        time_ms=F.col("ts_ms"),
    )
    return rank_windows(ACCESS_EVENTS.read(spark, data_dir), rules, URL_WINDOWS)
