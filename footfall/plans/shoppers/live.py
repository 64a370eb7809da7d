"""Streaming jobs on shop events: deduplication, abandoned carts and view-purchase matching.

Deduplication and matching both need event history. It is kept in a table because Spark's state
store would grow into a second copy of the whole feed. Each batch scans only the relevant date
partitions and filters them to its own keys. If a maximum delay is set, events that exceed it go to
``diverted``, and older partitions are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, SECOND, floor_div, utc_date
from footfall.operators.events import behavior_is, filter_shop_events
from footfall.operators.joins import lookup_join, filter_to_batch_keys
from footfall.session import cached
from footfall.sinks.batch_log import BatchLog
from footfall.sinks.tables import Partitioning, Table
from footfall.sources.feeds import BEHAVIOR_EVENTS
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.keyed import process_keyed
from footfall.streaming.runner import Run, build_append_writer
from footfall.streaming.timeouts import build_timeout_processor

_USER_ITEM_KEYS = ["user_id", "item_id"]
_EVENT_COLUMNS = [*_USER_ITEM_KEYS, "category_id", "behavior", "ts"]
_EVENT_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"
)
_STEP_SCHEMA = (
    "arrival_no BIGINT, user_id BIGINT, item_id BIGINT, time_ms BIGINT, is_buy BOOLEAN"
)
_MATCH_SCHEMA = (
    "buy_arrival_no BIGINT, view_arrival_no BIGINT, user_id BIGINT, item_id BIGINT,"
    " seconds_between BIGINT"
)


def run_dedupe(events: DataFrame, run: Run) -> DataFrame:
    """Append deduplicated events to the ``events`` table, partitioned by UTC date, and return it.

    Rows with a null timestamp cannot be partitioned and go to ``quarantine``.
    """
    spark = events.sparkSession
    run.pin(spark, max_delay_ms=run.max_delay_ms)
    by_date = Partitioning("event_date", utc_date(F.col("ts") * SECOND))
    events_table = Table(spark, run.path("events"), _EVENT_SCHEMA, by_date)

    def append_new_events(batch: DataFrame, batch_id: int, *_: int | None) -> None:
        with cached(batch[_EVENT_COLUMNS].distinct()) as incoming:
            stored = events_table.read_other_loads(
                events_table.partitions_of(incoming), str(batch_id)
            )
            existing = (
                filter_to_batch_keys(stored, incoming, _EVENT_COLUMNS)
                if batch_id
                else stored
            )
            events_table.add_load(
                lookup_join(incoming, existing, _EVENT_COLUMNS, "left_anti"),
                str(batch_id),
            )

    results = WatermarkFilter(filter_shop_events(events), run).each_batch(
        append_new_events
    )
    quarantine = build_append_writer(
        events.filter(F.isnull("ts")), run.path("quarantine")
    )
    run.execute(spark, results=results, quarantine=quarantine)
    return events_table.read()


def run_abandoned_carts(
    events: DataFrame, run: Run, timeout_ms: int = HOUR
) -> DataFrame:
    """Append alerts to ``final`` for carts not purchased within ``timeout_ms``, and return them."""
    run.pin(events.sparkSession, timeout_ms=timeout_ms, max_delay_ms=run.max_delay_ms)
    deadline_ts = floor_div(F.col("deadline_ms"), SECOND).alias("deadline_ts")
    timeout_processor = build_timeout_processor(
        _USER_ITEM_KEYS,
        timeout_ms,
        starts=behavior_is("cart"),
        cancels=behavior_is("buy"),
        on_timeout=lambda carts: carts.select(
            "arrival_no", *_USER_ITEM_KEYS, deadline_ts
        ),
    )
    carts_and_buys = filter_shop_events(
        events.filter(behavior_is("cart", "buy")), *_USER_ITEM_KEYS
    ).drop("category_id", "ts")
    return process_keyed(carts_and_buys, run, timeout_processor)


def run_view_purchase_pairs(
    events: DataFrame, run: Run, within_ms: int = HOUR, salts: int = 8
) -> DataFrame:
    """Match purchases to views up to ``within_ms`` earlier, append to ``pairs``, and return them.

    Either event may arrive first. Increase ``salts`` to spread a hot user-item key over more tasks.
    """
    spark = events.sparkSession
    run.pin(spark, within_ms=within_ms, salts=salts, max_delay_ms=run.max_delay_ms)
    event_time = F.col("time_ms")
    time_bucket = floor_div(event_time, within_ms)
    by_date = Partitioning("event_date", utc_date(time_bucket * within_ms))
    history = Table(spark, run.path("history"), _STEP_SCHEMA, by_date)
    pairs = BatchLog(spark, run.path("pairs"), _MATCH_SCHEMA)
    views_and_buys = filter_shop_events(
        events.filter(behavior_is("pv", "buy")), *_USER_ITEM_KEYS
    ).select(
        "arrival_no", *_USER_ITEM_KEYS, "time_ms", behavior_is("buy").alias("is_buy")
    )

    def find_pairs(purchase_source: DataFrame, view_source: DataFrame) -> DataFrame:
        purchases = purchase_source.filter("is_buy")
        views = view_source.filter("NOT is_buy")
        return _join_purchases_to_views(purchases, views, within_ms, salts)

    def match_with_history(batch: DataFrame, batch_id: int, *_: int | None) -> None:
        # Purchases match views up to one time bucket earlier; views match purchases up to one later.
        time_bounds = F.array(
            event_time,
            event_time + F.when(F.col("is_buy"), -within_ms).otherwise(within_ms),
        )
        lookup_keys = batch.select(
            *_USER_ITEM_KEYS, ~F.col("is_buy"), F.explode(time_bounds)
        )
        lookup_keys = lookup_keys.toDF(
            *_USER_ITEM_KEYS, "is_buy", "time_ms"
        ).withColumn("stretch", time_bucket)
        stored = history.read_other_loads(
            history.partitions_of(lookup_keys), str(batch_id)
        )
        if batch_id:
            join_keys = [*_USER_ITEM_KEYS, "is_buy", "stretch"]
            stored = filter_to_batch_keys(
                stored.withColumn("stretch", time_bucket), lookup_keys, join_keys
            ).drop("stretch")
        with cached(stored):
            pairs.write(
                find_pairs(batch, batch.unionByName(stored)).union(
                    find_pairs(stored, batch)
                ),
                batch_id,
            )
        history.add_load(batch, str(batch_id))

    run.execute(
        spark,
        results=WatermarkFilter(views_and_buys, run).each_batch(match_with_history),
    )
    return pairs.read()


def _join_purchases_to_views(
    purchases: DataFrame, views: DataFrame, within_ms: int, salts: int
) -> DataFrame:
    """Match purchases to views with a salted interval join.

    The join key is user, item, time bucket and salt. The bucket limits each purchase to views near
    its own timestamp, and the salt spreads a hot key's views across tasks to reduce skew.
    """
    time_bucket = floor_div(F.col("time_ms"), within_ms)
    salted_views = views.withColumns(
        {"stretch": time_bucket, "salt": F.pmod(F.hash("arrival_no"), F.lit(salts))}
    ).alias("view")
    salted_purchases = (
        purchases.withColumn(
            "stretch", F.explode(F.array(time_bucket - 1, time_bucket))
        )
        .withColumn("salt", F.explode(F.lit(list(range(salts)))))
        .alias("buy")
    )
    elapsed_ms = F.col("buy.time_ms") - F.col("view.time_ms")
    key_conditions = [
        F.col(f"buy.{key}") == F.col(f"view.{key}")
        for key in (*_USER_ITEM_KEYS, "stretch", "salt")
    ]
    return salted_purchases.join(
        salted_views, [*key_conditions, elapsed_ms.between(0, within_ms)]
    ).select(
        F.col("buy.arrival_no").alias("buy_arrival_no"),
        F.col("view.arrival_no").alias("view_arrival_no"),
        "buy.user_id",
        "buy.item_id",
        floor_div(elapsed_ms, SECOND).alias("seconds_between"),
    )


def stream_dedupe_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried shop events, regardless of how far apart the duplicates arrive."""
    return run_dedupe(
        BEHAVIOR_EVENTS.stream(spark, data_dir), Run.once(spark, "clean-events")
    )


def custom_keyed_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect carts not purchased within an hour, using custom per-key timeouts."""
    events = BEHAVIOR_EVENTS.stream(spark, data_dir)
    return run_abandoned_carts(events, Run.once(spark, "abandoned-carts"))


def stream_view_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the buyer's views of the item in the preceding hour."""
    events = BEHAVIOR_EVENTS.stream(spark, data_dir)
    return run_view_purchase_pairs(events, Run.once(spark, "view-purchase-pairs"))
