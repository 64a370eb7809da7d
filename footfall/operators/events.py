"""Event filters. Codes are case-sensitive: ``PV`` is not a view and ``get`` is not a GET.

Filters that require a timestamp add ``time_ms``, so downstream steps can treat both feeds alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.functions.urls import is_asset, strip_query_and_fragment

# Codes emitted by the shop and the web server.
BEHAVIORS = ("pv", "cart", "fav", "buy")
HTTP_METHODS = ("GET", "POST", "HEAD", "PUT", "OPTIONS", "DELETE")

BEHAVIOR_COUNTS = ("pv", "carts", "favs", "buys")


def behavior_is(*codes: str) -> Column:
    """Return a predicate matching shop events with any of the given behavior codes."""
    return F.col("behavior").isin(*codes)


def is_get() -> Column:
    """Return a predicate matching GET requests."""
    return F.col("http_method") == "GET"


def count_behaviors() -> list[Column]:
    """Return aggregate expressions that count views, cart additions, favourites and purchases."""
    pairs = zip(BEHAVIORS, BEHAVIOR_COUNTS, strict=True)
    return [F.count_if(behavior_is(code)).alias(name) for code, name in pairs]


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_shop_events(events_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return shop events of any behavior whose timestamp and ``required_cols`` are non-null."""
    return filter_not_null(events_df, "ts", *required_cols).withColumn(
        "time_ms", F.col("ts") * SECOND
    )


def filter_views(events_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return item views whose timestamp and ``required_cols`` are non-null."""
    return filter_shop_events(events_df.filter(behavior_is("pv")), *required_cols)


def filter_web_requests(requests_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return web requests of any method whose timestamp and ``required_cols`` are non-null."""
    return filter_not_null(requests_df, "ts_ms", *required_cols).withColumn(
        "time_ms", F.col("ts_ms")
    )


def filter_get_requests(requests_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return GET requests whose timestamp and ``required_cols`` are non-null."""
    return filter_web_requests(requests_df.filter(is_get()), *required_cols)


def filter_page_loads(requests_df: DataFrame) -> DataFrame:
    """Return non-asset GET requests that have a client IP, with ``page`` derived from the URL."""
    pages_df = filter_get_requests(requests_df, "ip", "url").withColumn(
        "page", strip_query_and_fragment(F.col("url"))
    )
    return pages_df.filter(~is_asset(F.col("page"))).select(
        "ip", "time_ms", "arrival_no", "page"
    )
