"""Incremental traffic tables that stay exact when loads or micro-batches contain late events.

Unique visitor counts are not additive, so view counts are also stored per hour and user. Each load
looks up its users in those summaries and applies only the resulting deltas to the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import DAY, HOUR, floor_to, utc_date
from footfall.plans.traffic.audience import count_views_by_hour_and_user
from footfall.session import new_scratch_path
from footfall.sinks.derived import DerivedTable
from footfall.sinks.tables import Partitioning, Table
from footfall.sinks.upserts import UpsertTable
from footfall.sources.feeds import BEHAVIOR_EVENTS
from footfall.sources.loads import split_into_loads
from footfall.streaming.results import TransformFn, sum_by_window
from footfall.streaming.runner import Run, each_batch


def hourly_traffic_table(spark: SparkSession, path: str) -> DerivedTable:
    """Return the hourly ``pv`` and ``uv`` table at ``<path>/current``. Update it with ``apply``."""
    schema = "window_end BIGINT, pv BIGINT, uv BIGINT"
    return _build_visitor_table(spark, path, schema, HOUR, sum_by_window)


def run_daily_running_visitors(events: DataFrame, run: Run) -> DataFrame:
    """Maintain day-to-date views and visitors per hour in ``current``, and return that table."""
    spark = events.sparkSession
    run.pin(spark)
    schema = "window_end BIGINT, pv BIGINT, uv BIGINT, day_pv BIGINT, day_uv BIGINT"
    table = _build_visitor_table(
        spark, run.output, schema, DAY, _compute_daily_running_totals
    )
    projected_events = events.select("user_id", "behavior", "ts")
    run.execute(spark, results=each_batch(projected_events, table.apply))
    return table.result.read().drop("pv", "uv")


def _compute_daily_running_totals(increments: DataFrame) -> DataFrame:
    running_window = Window.partitionBy(_daily_partitioning().value).orderBy(
        "window_end"
    )
    running_totals = {
        f"day_{name}": F.sum(name).over(running_window) for name in ("pv", "uv")
    }
    return sum_by_window(increments["window_end", "pv", "uv"]).withColumns(
        running_totals
    )


def _compute_increments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute hourly deltas from incoming views, counting visitors in their first hour of a period.

    A late view can move a visitor's first hour earlier; the later hour is then decremented.
    """
    first_hours = (
        existing.withColumn("known_since", F.col("window_end"))
        .unionByName(incoming, allowMissingColumns=True)
        .filter(F.isnotnull("user_id"))
        .groupBy("period", "user_id")
        .agg(F.array(F.min("known_since"), F.min("window_end")).alias("before_and_now"))
        .select(F.posexplode("before_and_now").alias("is_now", "window_end"))
        .filter(F.isnotnull("window_end"))
    )
    visitor_deltas = first_hours.select("window_end", F.lit(0), 2 * F.col("is_now") - 1)
    view_deltas = incoming.select(
        "window_end", F.col("cnt").alias("pv"), F.lit(0).alias("uv")
    )
    return view_deltas.union(visitor_deltas)


def _daily_partitioning() -> Partitioning:
    """Partition by UTC date, assigning the hour that ends at midnight to the preceding day."""
    return Partitioning("event_date", utc_date(F.col("window_end") - 1))


def _build_visitor_table(
    spark: SparkSession,
    path: str,
    schema: str,
    period_ms: int,
    aggregate_fn: TransformFn,
) -> DerivedTable:
    """Build a visitor table. The result has only 24 rows a day, so it is compacted on each load."""
    summary_schema = "window_end BIGINT, user_id BIGINT, cnt BIGINT, period BIGINT"
    period = floor_to(F.col("window_end") - 1, period_ms)
    result_table = UpsertTable(
        spark,
        f"{path}/current",
        schema,
        _daily_partitioning(),
        aggregate_fn,
        loads_per_compaction=1,
    )
    return DerivedTable(
        summaries=Table(
            spark, f"{path}/summaries", summary_schema, _daily_partitioning()
        ),
        result=result_table,
        keys=["period", "user_id"],
        summarize=lambda events: count_views_by_hour_and_user(events).withColumn(
            "period", period
        ),
        changes=lambda existing, incoming: aggregate_fn(
            _compute_increments(existing, incoming)
        ),
    )


def hourly_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in three loads and return hourly views and exact unique visitors."""
    table = hourly_traffic_table(spark, new_scratch_path(spark, "hourly-traffic"))
    for load_name, events in split_into_loads(
        BEHAVIOR_EVENTS.read(spark, data_dir)
    ).items():
        table.apply(events, load_name)
    return table.result.read()


def stream_daily_running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly running totals of views and exact unique visitors, resetting at midnight."""
    events = BEHAVIOR_EVENTS.stream(spark, data_dir)
    return run_daily_running_visitors(events, Run.once(spark, "daily-running-visitors"))
