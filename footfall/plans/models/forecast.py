"""Forecast the next day's hourly views per category."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, SECOND, floor_div
from footfall.operators.events import filter_views
from footfall.plans.models import DEFAULT_CUTOFF_TS
from footfall.session import materialize
from footfall.sources.feeds import BEHAVIOR_EVENTS

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def forecast_categories(
    events: DataFrame, cut_ts: int, prior_weight: float = 5000.0
) -> DataFrame:
    """Return hourly ``forecast_pv`` and ``actual_pv`` per category for the day after the cutoff.

    Only categories viewed in the preceding week are included. The forecast is the product of the
    category's weekly views, the weekday's share of the week and the hour's share of the day. Each
    category's hourly profile is smoothed toward the shop-wide profile to avoid fitting noise in
    low-traffic categories.

    Args:
        prior_weight: Weekly view count at which the category and shop-wide profiles have equal weight.
    """
    hour = F.col("hour")
    start_ts, end_ts = (
        cut_ts + hours * HOUR // SECOND for hours in (-HOURS_PER_WEEK, HOURS_PER_DAY)
    )
    counts = materialize(
        filter_views(
            events.filter(F.col("ts").between(start_ts, end_ts - 1)), "category_id"
        )
        .groupBy(
            "category_id",
            floor_div(F.col("time_ms") - cut_ts * SECOND, HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("pv"))
    )
    history = counts.filter(hour < 0)
    day_share, global_profile = _estimate_seasonality(history)

    def forecast_hour(hour_of_day: int) -> Column:
        hour_views = F.sum(
            F.when(
                F.pmod(hour, F.lit(HOURS_PER_DAY)) == hour_of_day, F.col("pv")
            ).otherwise(0)
        )
        hour_share = (hour_views + prior_weight * global_profile[hour_of_day]) / (
            F.sum("pv") + prior_weight
        )
        return F.sum("pv") * day_share * hour_share

    forecasts = (
        history.groupBy("category_id")
        .agg(
            F.array(*[forecast_hour(index) for index in range(HOURS_PER_DAY)]).alias(
                "day"
            )
        )
        .select("category_id", F.posexplode("day").alias("hour", "forecast_pv"))
    )
    return forecasts.join(counts, ["category_id", "hour"], "left").select(
        "category_id",
        (cut_ts * SECOND + (hour.cast("bigint") + 1) * HOUR).alias("window_end"),
        "forecast_pv",
        F.zeroifnull("pv").alias("actual_pv"),
    )


def _estimate_seasonality(history: DataFrame) -> tuple[float, list[float]]:
    """Estimate the forecast day's share of the week and the hourly profile from 168 hourly totals."""
    hourly_totals = np.ones(HOURS_PER_WEEK)
    for hour, pv in history.groupBy("hour").agg(F.sum("pv")).collect():
        hourly_totals[hour + HOURS_PER_WEEK] += pv
    hourly_by_day = hourly_totals.reshape(-1, HOURS_PER_DAY)
    day_totals = hourly_by_day.sum(axis=1)
    # There is only one observation of the same weekday, so average it with the median day.
    day_share = (day_totals[0] + np.median(day_totals)) / 2 / hourly_totals.sum()
    # Use medians so that a short spike on one day does not skew the hourly profile.
    hourly_profile = np.median(hourly_by_day / day_totals[:, None], axis=0)
    return float(day_share), (hourly_profile / hourly_profile.sum()).tolist()


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's hourly views for the day after the cutoff from the preceding week."""
    return forecast_categories(BEHAVIOR_EVENTS.read(spark, data_dir), DEFAULT_CUTOFF_TS)
