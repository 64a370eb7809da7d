"""Shopper journeys: sessionization, conversion funnels and purchase attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import SECOND, floor_div
from footfall.operators.events import (
    BEHAVIOR_COUNTS,
    behavior_is,
    count_behaviors,
    filter_not_null,
    filter_shop_events,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_running_aggregate
from footfall.operators.sessions import (
    SESSION_GAP_MS,
    fragments,
    stretch,
    with_session_start,
)
from footfall.operators.windows import ITEM_WINDOWS, Windows
from footfall.plans.items.history import rank_items
from footfall.sources.feeds import BEHAVIOR_EVENTS

_USER_ITEM_KEYS = ["user_id", "item_id"]


def summarize_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per session with its start and end times and its event and item counts.

    Distinct item counts are not additive across session fragments, so session boundaries are
    computed first and then joined to the per-item aggregates.
    """
    valid_events = filter_shop_events(events, "user_id")
    session_starts = with_session_start(
        fragments(valid_events, ["user_id"], gap_ms), ["user_id"], gap_ms
    )
    session_starts = session_starts.select(
        "user_id",
        "stretch",
        floor_div(F.col("session_start_ms"), SECOND).alias("start_ts"),
    )
    count_conditions = {
        "n_events": F.lit(True),
        "pv": behavior_is("pv"),
        "buys": behavior_is("buy"),
    }
    item_stats = valid_events.groupBy("user_id", stretch(gap_ms), "item_id").agg(
        F.max("ts").alias("end_ts"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    return (
        lookup_join(item_stats, session_starts, ["user_id", "stretch"])
        .groupBy("user_id", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            *[F.sum(name).alias(name) for name in count_conditions],
            F.count_distinct("item_id").alias("n_items"),
        )
    )


def funnel_by_category(events: DataFrame) -> DataFrame:
    """Count user-item journeys per category at each step: view, cart or favourite, purchase.

    Steps must occur in that order in event time. A journey takes the category of its first view.
    """
    valid_events = filter_not_null(
        events, *_USER_ITEM_KEYS, "category_id", "behavior", "ts"
    )
    first_view = F.min(
        F.when(behavior_is("pv"), F.struct("ts", "arrival_no", "category_id"))
    )
    journeys = (
        valid_events.filter(behavior_is("pv", "buy"))
        .groupBy(*_USER_ITEM_KEYS)
        .agg(
            first_view.alias("start"),
            F.max(F.when(behavior_is("buy"), F.col("ts"))).alias("last_buy"),
        )
        .filter(F.col("start").isNotNull())
        .select(
            *_USER_ITEM_KEYS,
            "start.category_id",
            F.col("start.ts").alias("start_ts"),
            "last_buy",
        )
    )
    interest_events = (
        valid_events.filter(behavior_is("cart", "fav"))
        .select(*_USER_ITEM_KEYS, "ts")
        .distinct()
    )
    first_interest = F.min(F.when(F.col("ts") >= F.col("start_ts"), F.col("ts")))
    return (
        journeys.join(interest_events, _USER_ITEM_KEYS, "left")
        .groupBy(*_USER_ITEM_KEYS, "category_id", "last_buy")
        .agg(first_interest.alias("first_interest"))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("viewed"),
            F.count("first_interest").alias("interested"),
            F.count_if(F.col("last_buy") >= F.col("first_interest")).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("viewed"))
    )


def attribute_purchases(
    events: DataFrame, windows: Windows = ITEM_WINDOWS
) -> DataFrame:
    """Return each purchase with the buyer's latest view of the item and its rank at purchase time.

    A single ordered scan per user and item avoids joining purchases to views.
    """
    views_and_buys = filter_not_null(
        events.filter(behavior_is("pv", "buy")), *_USER_ITEM_KEYS, "ts"
    ).select(*_USER_ITEM_KEYS, "ts", behavior_is("buy").alias("is_buy"), "arrival_no")
    max_inputs = {"view": F.when(~F.col("is_buy"), F.struct("ts", "arrival_no"))}
    with_last_view = with_running_aggregate(
        views_and_buys,
        _USER_ITEM_KEYS,
        ["ts", "is_buy", "arrival_no"],
        F.max,
        max_inputs,
    )
    purchases = with_last_view.filter("is_buy").withColumn(
        "window_end", _last_window_end(windows)
    )
    return _with_hot_rank(purchases, rank_items(events, windows)).select(
        "arrival_no",
        *_USER_ITEM_KEYS,
        "ts",
        F.col("view.arrival_no").alias("view_arrival_no"),
        (F.col("ts") - F.col("view.ts")).alias("seconds_to_buy"),
        "hot_rk",
    )


def compute_conversion_by_rank(
    events: DataFrame, windows: Windows = ITEM_WINDOWS
) -> DataFrame:
    """Compute behavior counts and ``buys_per_view`` by ``hot_rk`` at event time (null if unranked)."""
    counts = (
        filter_not_null(events, "item_id", "ts")
        .groupBy(_last_window_end(windows).alias("window_end"), "item_id")
        .agg(*count_behaviors())
    )
    return (
        _with_hot_rank(counts, rank_items(events, windows))
        .groupBy("hot_rk")
        .agg(*[F.sum(name).alias(name) for name in BEHAVIOR_COUNTS])
        .withColumn("buys_per_view", F.try_divide("buys", "pv"))
    )


def _last_window_end(windows: Windows) -> Column:
    """Return the end of the latest completed ranking window as of the event time."""
    return windows.first_end(F.col("ts") * SECOND) - windows.slide_ms


def _with_hot_rank(df: DataFrame, ranking: DataFrame) -> DataFrame:
    ranks = ranking.withColumnRenamed("rk", "hot_rk")
    return lookup_join(df, ranks, ["window_end", "item_id"], "left")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shopper's sessions, using a 30-minute inactivity gap."""
    return summarize_sessions(BEHAVIOR_EVENTS.read(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewed items per category that reach a cart or favourite, and then a purchase."""
    return funnel_by_category(BEHAVIOR_EVENTS.read(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each purchase to the buyer's last view of the item and to its leaderboard rank."""
    return attribute_purchases(BEHAVIOR_EVENTS.read(spark, data_dir))


def conversion_by_hot_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases per view for each leaderboard rank and for unranked items."""
    return compute_conversion_by_rank(BEHAVIOR_EVENTS.read(spark, data_dir))
