"""Late event handling, evaluated per row in arrival order.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on batch
boundaries. Here each row is compared with its *event clock*: the maximum event time of all rows
that arrived before it. Batch and streaming results therefore match regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE, SECOND
from footfall.operators.ordered import with_running_aggregate
from footfall.operators.windows import (
    Windows,
    clip_spans,
    count_spans,
    explode_windows,
    explode_spans,
    span_struct,
    sum_spans,
    with_span,
)


@dataclass(frozen=True)
class Lateness:
    """Watermark delay and allowed lateness for event-time windows.

    The watermark lags the event clock by ``disorder_ms``. A window *fires* when the watermark
    reaches its last millisecond, accepts late rows for another ``allowed_ms``, and then *expires*.
    """

    disorder_ms: int
    allowed_ms: int = 0

    def __post_init__(self) -> None:
        if self.disorder_ms < 0 or self.allowed_ms < 0:
            raise ValueError(f"waiting times cannot be negative, got {self}")

    def watermark(self, clock_ms: Column) -> Column:
        """Return the event time up to which the input is considered complete."""
        return clock_ms - self.disorder_ms

    def fired_until(self, clock_ms: Column) -> Column:
        """Return the inclusive upper bound on the end times of fired windows."""
        return self.watermark(clock_ms) + 1

    def expired_until(self, clock_ms: Column) -> Column:
        """Return the inclusive upper bound on the end times of expired windows."""
        return self.fired_until(clock_ms) - self.allowed_ms


# For feeds with ascending timestamps: the first row at or past a window's end closes the window.
ASCENDING = Lateness(disorder_ms=1)
# Web logs use a one-second watermark delay and one minute of allowed lateness.
WEB_LOG_LATENESS = Lateness(disorder_ms=SECOND, allowed_ms=MINUTE)


def with_event_clock(
    events_df: DataFrame,
    initial_clock_ms: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``clock_ms``: the maximum ``time_ms`` among rows with a smaller ``arrival_no``.

    Any row can advance the clock, so call this before filtering. ``initial_clock_ms`` carries the
    clock over from earlier input; without it, the first row's clock is null. Passing a known
    ``row_count`` avoids an extra scan.
    """
    clock_cols = {"clock_ms": F.col("time_ms")}
    clocked_df = with_running_aggregate(
        events_df,
        [],
        ["arrival_no"],
        F.max,
        clock_cols,
        include_own=False,
        row_count=row_count,
    )
    if initial_clock_ms is None:
        return clocked_df
    return clocked_df.withColumn(
        "clock_ms", F.greatest("clock_ms", F.lit(initial_clock_ms))
    )


def accepted_spans(
    clocked_df: DataFrame, windows: Windows, policy: Lateness, keys: Sequence[str]
) -> DataFrame:
    """Count each event only in the windows that had not expired when it arrived."""
    expired_until = policy.expired_until(F.col("clock_ms"))
    return count_spans(
        clip_spans(with_span(clocked_df, windows), windows, after=expired_until), keys
    )


def classify_lateness(windows: Windows, policy: Lateness) -> Column:
    """Classify an event by the state of its windows on arrival. Requires ``clock_ms``.

    ``too_late``: all its windows had expired. ``partly_dropped``: some had expired.
    ``late_accepted``: none had expired, but some had fired and need an update. Otherwise ``on_time``.
    """
    time_ms = F.col("time_ms")
    clock_ms = F.col("clock_ms")
    return (
        F.when(windows.last_end(time_ms) <= policy.expired_until(clock_ms), "too_late")
        .when(
            windows.first_end(time_ms) <= policy.expired_until(clock_ms),
            "partly_dropped",
        )
        .when(
            windows.first_end(time_ms) <= policy.fired_until(clock_ms), "late_accepted"
        )
        .otherwise("on_time")
    )


def find_dropped_events(
    clocked_df: DataFrame, windows: Windows, policy: Lateness
) -> DataFrame:
    """Return events dropped from all their windows, with the ``watermark_ms`` at arrival."""
    dropped_df = clocked_df.filter(classify_lateness(windows, policy) == "too_late")
    return dropped_df.withColumn("watermark_ms", policy.watermark(F.col("clock_ms")))


def find_missed_windows(
    clocked_df: DataFrame, windows: Windows, policy: Lateness
) -> DataFrame:
    """Return events that arrived after at least one of their windows had expired.

    ``missed`` is the number of expired windows, and ``window_end`` is the end of the latest one.
    """
    expired_until = policy.expired_until(F.col("clock_ms"))
    spans_df = clip_spans(
        with_span(clocked_df.filter(expired_until.isNotNull()), windows),
        windows,
        until=expired_until,
    )
    missed_count = F.size(windows.ends(F.col("first_end"), F.col("last_end")))
    return spans_df.withColumns(
        {"window_end": F.col("last_end"), "missed": missed_count}
    )


def compute_late_updates(
    clocked_df: DataFrame, windows: Windows, policy: Lateness, key: str
) -> DataFrame:
    """Return the key's updated ``cnt`` after each late event, for each fired, unexpired window.

    The event clock is monotonic, so a window's on-time events all arrive before its late events.
    The total is therefore the on-time count plus the event's position among the late events.
    """
    fired_until = policy.fired_until(F.col("clock_ms"))
    expired_until = policy.expired_until(F.col("clock_ms"))
    spans_df = with_span(clocked_df, windows)
    first_unfired = F.greatest("first_end", windows.first_end(fired_until))
    first_unexpired = F.greatest("first_end", windows.first_end(expired_until))
    last_fired = F.least("last_end", first_unfired - windows.slide_ms)

    flagged_spans_df = explode_spans(
        spans_df,
        [key],
        span_struct(first_unfired, "last_end", punctual=1, late=0),
        span_struct(first_unexpired, last_fired, punctual=0, late=1),
    )
    span_counts_df = flagged_spans_df.groupBy(key, "first_end", "last_end").agg(
        F.sum("punctual").alias("punctual"), F.sum("late").alias("late")
    )
    updated_spans_df = sum_spans(
        span_counts_df, windows, [key], ["punctual", "late"]
    ).filter(F.col("late") > 0)

    late_df = explode_windows(
        clip_spans(
            spans_df.filter(fired_until.isNotNull()),
            windows,
            expired_until,
            fired_until,
        ),
        windows,
    )
    group_cols = [key, "window_end"]
    numbered_df = with_running_aggregate(
        late_df.select(*group_cols, "arrival_no"),
        group_cols,
        ["arrival_no"],
        F.sum,
        {"position": F.lit(1)},
    )
    return numbered_df.join(
        explode_windows(updated_spans_df, windows), group_cols
    ).select(
        "arrival_no",
        "window_end",
        key,
        (F.col("punctual") + F.col("position")).alias("cnt"),
    )
