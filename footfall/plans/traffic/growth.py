"""Daily audience growth and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import utc_date
from footfall.operators.events import filter_views
from footfall.sources.feeds import BEHAVIOR_EVENTS

WEEK_DAYS = 7


def get_active_user_days(events: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and UTC ``event_date`` with at least one view."""
    event_date = utc_date(F.col("time_ms")).alias("event_date")
    return filter_views(events, "user_id").select("user_id", event_date).distinct()


def compute_daily_audience(events: DataFrame) -> DataFrame:
    """Count active, new, trailing-week and cumulative unique visitors per day.

    The gap since a user's previous visit determines the trailing weeks in which this visit is
    their first. All four metrics can therefore be derived from one count per date and gap length.
    """
    previous_date = F.lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_counts = (
        get_active_user_days(events)
        .withColumn("days_away", F.date_diff("event_date", previous_date))
        .groupBy("event_date", "days_away")
        .agg(F.count("*").alias("users"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1))))
    )
    is_visit_day = F.col("days_later") == 0
    is_new = F.isnull("days_away")
    is_first_in_week = is_new | (F.col("days_away") + F.col("days_later") >= WEEK_DAYS)
    conditions = {
        "uv": is_visit_day,
        "new_uv": is_visit_day & is_new,
        "week_uv": is_first_in_week,
    }
    daily_counts = gap_counts.groupBy(
        F.date_add("event_date", "days_later").alias("event_date")
    ).agg(
        *[
            F.sum(F.when(condition, F.col("users")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of input size.
    cumulative_uv = F.sum("new_uv").over(Window.orderBy("event_date"))
    return daily_counts.filter(F.col("uv") > 0).withColumn("total_uv", cumulative_uv)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention rate per cohort (first-seen date) and day offset."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    day_offset = F.date_diff("event_date", "cohort_date").cast("bigint")
    # Every cohort member is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        get_active_user_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", day_offset.alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def daily_audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, new, trailing-week and cumulative visitor counts."""
    return compute_daily_audience(BEHAVIOR_EVENTS.read(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-N retention for each daily cohort of new visitors."""
    return cohort_retention(BEHAVIOR_EVENTS.read(spark, data_dir))
