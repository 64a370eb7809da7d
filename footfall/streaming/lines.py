"""Ingestion for live jobs: parse text files into typed events and quarantine malformed lines."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.session import broadcast_if_small, cached
from footfall.sinks.batch_log import BatchLog
from footfall.sources.formats import (
    LineFormat,
    select_malformed_rows,
    select_valid_rows,
)
from footfall.sources.text import (
    SPLIT_KEYS,
    TextFiles,
    compute_split_stats,
    preceding_splits_window,
    with_index,
)
from footfall.streaming.arrival import ArrivalClock, ClockedBatch
from footfall.streaming.handover import max_known_time
from footfall.streaming.runner import Run, build_append_writer

_QUARANTINE_SCHEMA = "source_file STRING, raw_line STRING, reason STRING"


def read_typed_stream(
    spark: SparkSession, source: TextFiles, line_format: LineFormat, run: Run
) -> tuple[DataFrame, DataStreamWriter]:
    """Return a stream of valid events and a writer that quarantines malformed lines."""
    parsed = line_format.parse(source.stream(spark))
    malformed = select_malformed_rows(parsed).select(
        "source_file", "raw_line", "reason"
    )
    return select_valid_rows(parsed), build_append_writer(
        malformed, run.path("quarantine")
    )


class LineClock(ArrivalClock):
    """Arrival clock for a stream of text files. Each batch is read and parsed only once."""

    def __init__(self, spark: SparkSession, run: Run, line_format: LineFormat) -> None:
        super().__init__(spark, run)
        self._format = line_format
        self._quarantine = BatchLog(spark, run.path("quarantine"), _QUARANTINE_SCHEMA)

    @contextmanager
    def advance(self, events: DataFrame, batch_id: int) -> Iterator[ClockedBatch]:
        """Add ``arrival_no`` and ``clock_ms`` to a batch's valid lines, and quarantine the rest.

        Far-future lines are kept, but their ``credible_ms`` is null so they don't advance the clock.
        """
        prev_state = self.handover.note_before(batch_id)
        prev_arrival_no = prev_state.get("arrival_no", 0)
        clock = prev_state.get("clock_ms")
        time_ms = F.when(F.isnull("reason"), F.unix_millis("event_time"))
        is_far_future = self.run.is_far_ahead(time_ms, F.lit(int(time.time() * 1000)))
        parsed = self._format.parse(with_index(events)).withColumns(
            {
                "time_ms": time_ms,
                "credible_ms": F.when(~is_far_future, time_ms),
                "raw_line": F.when(F.isnotnull("reason"), F.col("raw_line")),
            }
        )
        valid_time_ms = F.col("credible_ms")
        with cached(parsed):
            split_start_clock = F.greatest(
                F.max("newest").over(preceding_splits_window()), F.lit(clock)
            )
            splits = compute_split_stats(
                parsed, prev_arrival_no, F.max(valid_time_ms).alias("newest")
            )
            splits = broadcast_if_small(
                splits.withColumn("clock_ms", split_start_clock)
            )
            first_file, last_file, line_count, max_time_ms = splits.agg(
                F.min("source_file"),
                F.max("source_file"),
                F.sum("lines"),
                F.max("newest"),
            ).first()
            if first_file is not None and first_file < prev_state.get("last_file", ""):
                raise ValueError(
                    f"files are out of arrival order: {first_file} is newer than"
                    f" {prev_state['last_file']}; make their dates follow their names and start afresh"
                )
            self._quarantine.write(select_malformed_rows(parsed), batch_id)

            split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("index")
            preceding_max_ms = F.max(valid_time_ms).over(
                split_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            arrival_cols = {
                "arrival_no": F.col("index") + F.col("shift"),
                "clock_ms": F.greatest("clock_ms", preceding_max_ms),
            }
            valid_df = (
                select_valid_rows(parsed)
                .join(splits, SPLIT_KEYS)
                .withColumns(arrival_cols)
            )
            yield ClockedBatch.of(
                batch_id, valid_df, clock, max_known_time(clock, max_time_ms)
            )
        self.handover.leave_note(
            batch_id,
            arrival_no=prev_arrival_no + (line_count or 0),
            clock_ms=max_known_time(clock, max_time_ms),
            last_file=last_file or prev_state.get("last_file", ""),
        )
