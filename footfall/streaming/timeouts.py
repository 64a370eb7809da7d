"""Event timeout detection, implemented as a keyed processor."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import floor_div
from footfall.operators.joins import lookup_join
from footfall.streaming.keyed import KeyedProcessor


def build_timeout_processor(
    keys: Sequence[str],
    timeout_ms: int,
    starts: Column,
    cancels: Column,
    on_timeout: Callable[[DataFrame], DataFrame],
) -> KeyedProcessor:
    """Build a processor that emits output for each timer not cancelled within ``timeout_ms``.

    Args:
        starts: Condition for an event to start its own timer.
        cancels: Condition for an event to cancel all timers of its key that are active at its
            event time, bounds inclusive. It may arrive before or after the events it cancels.
        on_timeout: Transforms the timed-out events, including their ``deadline_ms``, into output.
    """
    time_ms = F.col("time_ms")
    is_timer = F.col("_waits")

    def on_event(events: DataFrame) -> DataFrame:
        timers = events.filter(starts).withColumn("_waits", F.lit(True))
        cancellations = (
            events.filter(cancels)
            .select(*keys, time_ms, F.lit(False).alias("_waits"))
            .distinct()
        )
        state = timers.unionByName(cancellations, allowMissingColumns=True)
        return state.withColumn(
            "deadline_ms", time_ms + F.when(is_timer, timeout_ms).otherwise(0)
        )

    def merge(state: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        cancellations = state.filter(~is_timer)
        return _find_uncancelled_timers(
            state.filter(is_timer), cancellations, group_keys, timeout_ms
        ).unionByName(cancellations)

    def on_deadline(expired: DataFrame) -> DataFrame:
        return on_timeout(expired.filter(is_timer).drop("_waits"))

    return KeyedProcessor(keys, on_event, merge, on_deadline)


def _find_uncancelled_timers(
    timers: DataFrame, cancellations: DataFrame, keys: Sequence[str], timeout_ms: int
) -> DataFrame:
    """Return the timers that have no matching cancellation.

    Uses one lookup per timer instead of joining it to every cancellation for its key. With time
    buckets of ``timeout_ms``, a timer starts in one bucket and expires in the next, so only the
    last cancellation in its own bucket and the first in the next need checking.
    """
    time_ms = F.col("time_ms")
    bucket = floor_div(F.col("time_ms"), timeout_ms)
    cancel_bounds = (
        cancellations.withColumn("stretch", F.explode(F.array(bucket, bucket - 1)))
        .groupBy(*keys, "stretch")
        .agg(
            F.max(F.when(F.col("stretch") == bucket, time_ms)).alias("last_in_own"),
            F.min(F.when(F.col("stretch") < bucket, time_ms)).alias("first_in_next"),
        )
    )
    is_cancelled = (F.col("last_in_own") >= time_ms) | (
        F.col("first_in_next") <= F.col("deadline_ms")
    )
    joined = lookup_join(
        timers.withColumn("stretch", bucket), cancel_bounds, [*keys, "stretch"], "left"
    )
    return joined.filter(~is_cancelled.eqNullSafe(True)).select(*timers.columns)
