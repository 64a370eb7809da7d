"""Sliding window aggregation without duplicating each event into all of its windows.

An event belongs to a *span* of consecutive windows, ``first_end`` to ``last_end``. A key's total
only changes at span boundaries, so a running sum of the deltas at those points yields *runs*:
ranges of windows with a constant total. Shuffle size is then about the same whether windows
overlap 12 or 120 times, and callers can filter runs before exploding them into individual windows.

The running sum resets in every *block*, an interval as long as one window. The size of a window
partition is thus bounded by the window size and slide, however hot or long-lived a key is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, MINUTE, SECOND, floor_to


@dataclass(frozen=True)
class Windows:
    """Half-open windows of ``size_ms`` that start at every multiple of ``slide_ms``.

    A window is identified by its exclusive end in epoch milliseconds.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                f"the slide must be positive and at most the size, got {self}"
            )

    @classmethod
    def tumbling(cls, size_ms: int) -> Windows:
        """Create non-overlapping windows."""
        return cls(size_ms, size_ms)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return -(-self.size_ms // self.slide_ms)

    @property
    def block_ms(self) -> int:
        """The block length, an upper bound on the length of a span."""
        return self.overlap * self.slide_ms

    def first_end(self, time_ms: Column) -> Column:
        """Return the end of the earliest window that contains ``time_ms``."""
        return floor_to(time_ms - self.size_ms, self.slide_ms) + (
            self.size_ms + self.slide_ms
        )

    def last_end(self, time_ms: Column) -> Column:
        """Return the end of the latest window that contains ``time_ms``."""
        return floor_to(time_ms, self.slide_ms) + self.size_ms

    def ends(self, first_end: Column, last_end: Column) -> Column:
        """Return the array of window ends from ``first_end`` to ``last_end``, inclusive."""
        return F.sequence(first_end, last_end, F.lit(self.slide_ms).cast("bigint"))


HOURLY_WINDOWS = Windows.tumbling(HOUR)
ITEM_WINDOWS = Windows(HOUR, 5 * MINUTE)
URL_WINDOWS = Windows(10 * MINUTE, 5 * SECOND)


def with_span(events: DataFrame, windows: Windows) -> DataFrame:
    """Add ``first_end`` and ``last_end``, the range of windows containing each event's ``time_ms``."""
    time_ms = F.col("time_ms")
    return events.withColumns(
        {"first_end": windows.first_end(time_ms), "last_end": windows.last_end(time_ms)}
    )


def count_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events per key and span as ``cnt``."""
    return spans.groupBy(*keys, "first_end", "last_end").agg(F.count("*").alias("cnt"))


def clip_spans(
    spans: DataFrame,
    windows: Windows,
    after: Column | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Clip spans or runs to windows with ``after < end <= until``. Null bounds are ignored."""
    if after is not None:
        spans = spans.withColumn(
            "first_end", F.greatest("first_end", windows.first_end(after))
        )
    if until is not None:
        max_end = windows.first_end(until) - windows.slide_ms
        spans = spans.withColumn("last_end", F.least("last_end", max_end))
    return spans.filter(F.col("first_end") <= F.col("last_end"))


def span_struct(
    first_end: Column | str, last_end: Column | str, **measures: Column | int
) -> Column:
    """Build a span struct for ``explode_spans``."""
    bounds = {"first_end": first_end, "last_end": last_end}
    fields = {
        name: F.col(end) if isinstance(end, str) else end
        for name, end in bounds.items()
    }
    fields.update(
        {name: F.lit(value).cast("bigint") for name, value in measures.items()}
    )
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def explode_spans(df: DataFrame, keys: Sequence[str], *spans: Column) -> DataFrame:
    """Explode each row into several spans, so that its measures can cover different windows."""
    exploded = df.select(*keys, F.inline(F.array(*spans)))
    return exploded.filter(F.col("first_end") <= F.col("last_end"))


def sum_spans(
    spans: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum each key's spans into runs: ``keys``, ``block``, ``first_end``, ``last_end`` and totals.

    Windows in which all totals are zero are omitted. ``spans`` should be pre-aggregated per key
    and span, for example by ``count_spans``.
    """
    start = F.col("first_end")
    stop = F.col("last_end") + windows.slide_ms
    block = floor_to(start - windows.size_ms, windows.block_ms) + windows.size_ms
    next_block = block + windows.block_ms
    crosses_block = stop > next_block

    def build_delta(target_block: Column, window_end: Column, sign: int) -> Column:
        signed_measures = [(F.col(name) * sign).alias(name) for name in measures]
        return F.struct(
            target_block.alias("block"), window_end.alias("first_end"), *signed_measures
        )

    delta_array = F.array(
        build_delta(block, start, 1),
        build_delta(F.when(crosses_block, next_block), next_block, 1),
        build_delta(
            F.when(crosses_block, next_block).when(stop < next_block, block), stop, -1
        ),
    )
    deltas = spans.select(*keys, F.inline(delta_array)).filter(
        F.col("block").isNotNull()
    )

    block_window = Window.partitionBy(*keys, "block").orderBy("first_end")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    next_boundary = F.coalesce(
        F.lead("first_end").over(block_window), F.col("block") + windows.block_ms
    )
    runs = deltas.select(
        *keys,
        "block",
        "first_end",
        (next_boundary - windows.slide_ms).alias("last_end"),
        *[F.sum(name).over(running_window).alias(name) for name in measures],
    )
    has_nonzero_total = reduce(or_, [F.col(name) != 0 for name in measures])
    return runs.filter((F.col("first_end") <= F.col("last_end")) & has_nonzero_total)


def sum_distinct_spans(
    spans: DataFrame, windows: Windows, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return runs with ``cnt`` and ``members``, the exact distinct count of non-null ``member_col``.

    ``spans`` has one row per key, member and span. A span counts its member only in windows not
    covered by that member's earlier spans, so no set of members is ever collected.
    """
    member_window = Window.partitionBy(*keys, member_col).orderBy(
        "first_end", "last_end"
    )
    prev_max_end = F.max("last_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_new_end = F.greatest("first_end", prev_max_end + windows.slide_ms)
    measure_spans = explode_spans(
        spans.withColumn("first_new_end", first_new_end),
        keys,
        span_struct("first_end", "last_end", cnt=F.col("cnt"), members=0),
        span_struct(
            "first_new_end", "last_end", cnt=0, members=F.col(member_col).isNotNull()
        ),
    )
    span_totals = measure_spans.groupBy(*keys, "first_end", "last_end").agg(
        F.sum("cnt").alias("cnt"), F.sum("members").alias("members")
    )
    return sum_spans(span_totals, windows, keys, ["cnt", "members"])


def explode_windows(runs: DataFrame, windows: Windows) -> DataFrame:
    """Explode each run or span into one row per ``window_end``."""
    window_ends = windows.ends(F.col("first_end"), F.col("last_end"))
    return runs.withColumn("window_end", F.explode(window_ends)).drop(
        "block", "first_end", "last_end"
    )


def window_counts(
    events: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events per key and ``window_end`` as ``cnt``."""
    if windows.overlap == 1:
        window_end = windows.last_end(F.col("time_ms")).alias("window_end")
        return events.groupBy(*keys, window_end).agg(F.count("*").alias("cnt"))
    runs = sum_spans(count_spans(with_span(events, windows), keys), windows, keys)
    return explode_windows(runs, windows).select(*keys, "window_end", "cnt")


def distinct_runs(
    events: DataFrame, windows: Windows, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return runs with the event count (``cnt``) and distinct ``member_col`` count (``members``)."""
    spans = count_spans(with_span(events, windows), [*keys, member_col])
    return sum_distinct_spans(spans, windows, keys, member_col)
