"""Stream processing for results that depend on arrival order.

Lateness is evaluated per row with the operators in ``footfall.operators.lateness``. Only the
event-time clock and the counts of unexpired windows carry over to the next micro-batch, so the
state stays small and results do not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.lateness import (
    Lateness,
    accepted_spans,
    find_missed_windows,
    with_event_clock,
)
from footfall.operators.windows import Windows, clip_spans, sum_spans
from footfall.session import cached
from footfall.sinks.batch_log import BatchLog
from footfall.streaming.console import Publisher
from footfall.streaming.handover import BatchStateStore, max_known_time
from footfall.streaming.runner import Run, each_batch

# Sentinel clock value used until an event time has been seen. No window ends this early.
_NO_CLOCK = -(2**62)


@dataclass(frozen=True)
class ClockedBatch:
    """A micro-batch's rows with their ``clock_ms``, and the clock before and after the batch."""

    batch_id: int
    rows: DataFrame
    clock_before: Column
    clock_after: Column

    @classmethod
    def of(
        cls, batch_id: int, rows: DataFrame, before_ms: int | None, after_ms: int | None
    ) -> ClockedBatch:
        """Build a batch from clock values, which are ``None`` until an event time has been seen."""
        return cls(batch_id, rows, _clock_column(before_ms), _clock_column(after_ms))


# Builds output from runs of finalized windows. The second argument is the batch that finalized
# them, with ``clock_ms``, or None at the end of input.
ReportFn = Callable[[DataFrame, DataFrame | None], DataFrame]


class ArrivalClock:
    """Tracks the event-time clock across micro-batches."""

    def __init__(self, spark: SparkSession, run: Run) -> None:
        self.run = run
        self.handover = BatchStateStore(spark, run)

    def clock_before(self, batch_id: int) -> Column:
        """Return the clock value saved by the previous batch."""
        return _clock_column(self.handover.note_before(batch_id).get("clock_ms"))

    @contextmanager
    def advance(self, events: DataFrame, batch_id: int) -> Iterator[ClockedBatch]:
        """Yield the batch with ``clock_ms`` added, and commit the clock on successful exit.

        ``events`` must have ``arrival_no`` and ``time_ms`` columns.
        """
        prev_state = self.handover.note_before(batch_id)
        prev_arrival_no = prev_state.get("arrival_no")
        clock = prev_state.get("clock_ms")
        with cached(events):
            first, last, max_time_ms, row_count = events.agg(
                F.min("arrival_no"), F.max("arrival_no"), F.max("time_ms"), F.count("*")
            ).first()
            if (
                first is not None
                and prev_arrival_no is not None
                and first <= prev_arrival_no
            ):
                raise ValueError(
                    f"files are out of arrival order: row {first} follows {prev_arrival_no}"
                )
            new_clock = max_known_time(clock, max_time_ms)
            yield ClockedBatch.of(
                batch_id, with_event_clock(events, clock, row_count), clock, new_clock
            )
        self.handover.leave_note(
            batch_id,
            arrival_no=max_known_time(prev_arrival_no, last),
            clock_ms=new_clock,
        )


def _clock_column(clock_ms: int | None) -> Column:
    return F.lit(_NO_CLOCK if clock_ms is None else clock_ms).cast("bigint")


@dataclass(frozen=True)
class OpenWindows:
    """Per-key counts for unexpired windows, stored as spans."""

    clock: ArrivalClock
    windows: Windows
    lateness: Lateness
    key: str
    key_type: str

    def before(self, batch_id: int) -> DataFrame:
        """Return the spans of the windows that were open at the start of the batch."""
        schema = (
            f"{self.key} {self.key_type}, first_end BIGINT, last_end BIGINT, cnt BIGINT"
        )
        spans = self.clock.handover.rows_before(batch_id, "spans", schema)
        expiry_cutoff = self.lateness.expired_until(self.clock.clock_before(batch_id))
        return clip_spans(spans, self.windows, after=expiry_cutoff)

    def add(self, batch: ClockedBatch, events: DataFrame) -> DataFrame:
        """Merge the batch's selected ``events`` into the stored counts.

        Returns the spans of all windows that were open at the start of the batch, including those
        that expire during it. ``is_new`` flags the spans that the batch added to.
        """
        new_spans = accepted_spans(events, self.windows, self.lateness, [self.key])
        spans = (
            self.before(batch.batch_id)
            .withColumn("is_new", F.lit(False))
            .unionByName(new_spans.withColumn("is_new", F.lit(True)))
            .groupBy(self.key, "first_end", "last_end")
            .agg(F.sum("cnt").alias("cnt"), F.max("is_new").alias("is_new"))
        )
        return self.clock.handover.leave_rows(batch.batch_id, "spans", spans)


def append_on_expiry(
    stream: DataFrame,
    open_windows: OpenWindows,
    *,
    counts: Column,
    report: ReportFn,
    final: Publisher,
    diverted: BatchLog,
) -> DataFrame:
    """Publish each window's result once, when the window expires or the input ends.

    Args:
        stream: Input for ``open_windows.clock``. Rows advance the clock even if not counted.
        counts: Predicate that selects the rows to count under their key.
        diverted: Side output for selected rows that were too late for any of their windows.
    """
    clock = open_windows.clock
    windows = open_windows.windows
    lateness = open_windows.lateness
    is_counted = counts & F.isnotnull(open_windows.key) & F.isnotnull("time_ms")

    def publish(spans: DataFrame, batch_id: int, batch_df: DataFrame | None) -> None:
        with cached(sum_spans(spans, windows, [open_windows.key])) as runs:
            final.publish(
                report(runs, batch_df), batch_id, at_end_of_input=batch_df is None
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with clock.advance(batch_df, batch_id) as batch, cached(batch.rows):
            events = batch.rows.filter(is_counted)
            diverted.write(find_missed_windows(events, windows, lateness), batch_id)
            expiry_cutoff = lateness.expired_until(batch.clock_after)
            # Rows whose windows have all expired are not needed later, so keep them out of state.
            is_recent = F.col("time_ms") > expiry_cutoff - windows.size_ms
            stored_spans = open_windows.add(batch, events.filter(is_recent)).drop(
                "is_new"
            )
            expired_spans = accepted_spans(
                events.filter(~is_recent), windows, lateness, [open_windows.key]
            )
            publish(
                clip_spans(
                    stored_spans.unionByName(expired_spans),
                    windows,
                    until=expiry_cutoff,
                ),
                batch_id,
                batch.rows,
            )

    clock.run.execute(stream.sparkSession, results=each_batch(stream, process_batch))
    if clock.run.finishes:
        final_batch_id = clock.handover.next_batch_id()
        publish(open_windows.before(final_batch_id), final_batch_id, None)
    return final.log.read()
