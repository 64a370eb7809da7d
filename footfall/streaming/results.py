"""Publish per-window results for jobs that accept late data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.time import utc_date
from footfall.session import cached
from footfall.sinks.tables import MergeFn, Table, by_window_date
from footfall.sinks.text import print_rows
from footfall.streaming.console import PrintFn, Publisher
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.runner import Run

TransformFn = Callable[[DataFrame], DataFrame]


def sum_by_window(increments: DataFrame) -> DataFrame:
    """Group by ``window_end`` and sum every other column."""
    totals = [
        F.sum(name).alias(name) for name in increments.columns if name != "window_end"
    ]
    return increments.groupBy("window_end").agg(*totals)


def add_up(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge increments into the stored per-window totals by summing them."""
    return sum_by_window(stored.unionByName(increments))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class WindowResults:
    """Writes an update-mode stream to two tables in the run's output directory.

    ``current`` holds the latest result for every window. ``final`` receives each window's rows
    once: when event time passes the window end plus the maximum delay, or at the end of input.

    Args:
        schema: Schema of both tables. Must include ``window_end``.
        merge_fn: Merges the stored and updated rows of the affected date partitions.
        condense: Reduces a batch's updates to what ``merge_fn`` needs before they are cached.
        finalize: Selects the output to publish from a window's latest rows in ``current``.
        announce: Prints published rows when console output is enabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_config: Run,
        schema: str,
        merge_fn: MergeFn,
        *,
        condense: TransformFn = _identity,
        finalize: TransformFn = _identity,
        announce: PrintFn = print_rows,
    ) -> None:
        self.current = Table(
            spark, run_config.path("current"), schema, by_window_date()
        )
        self._final = Publisher(spark, run_config, schema, announce)
        self._spark = spark
        self._run = run_config
        self._combine = merge_fn
        self._condense = condense
        self._finalize = finalize

    def consume(
        self,
        updates: DataFrame,
        watermark_filter: WatermarkFilter,
        **side_queries: DataStreamWriter,
    ) -> DataFrame:
        """Run the update query and any side queries, then return the finalized rows.

        ``updates`` must be derived from the output of ``watermark_filter``.
        """
        self._run.require_an_end()
        results_writer = watermark_filter.each_update(updates, self._take_batch)
        self._run.execute(self._spark, results=results_writer, **side_queries)
        if self._run.finishes:
            batch_id = watermark_filter.handover.next_batch_id()
            self._publish(
                batch_id, after=watermark_filter.settled_before(batch_id), until=None
            )
        return self._final.log.read()

    def _take_batch(
        self,
        updates: DataFrame,
        batch_id: int,
        prev_cutoff_ms: int | None,
        cutoff_ms: int | None,
    ) -> None:
        if prev_cutoff_ms is not None:
            updates = updates.filter(F.col("window_end") > prev_cutoff_ms)
        with cached(self._condense(updates)) as changes:
            # This action also commits the state store when the merge is skipped on replay.
            changes.count()
            self.current.merge(changes, self._combine, batch_id)
        if cutoff_ms == prev_cutoff_ms:
            self._final.log.write_nothing(batch_id)
        else:
            self._publish(batch_id, after=prev_cutoff_ms, until=cutoff_ms)

    def _publish(self, batch_id: int, after: int | None, until: int | None) -> None:
        df = self.current.scan()
        if after is not None:
            partition_filter = F.col("window_date") >= utc_date(F.lit(after))
            df = df.filter(partition_filter & (F.col("window_end") > after))
        if until is not None:
            df = df.filter(F.col("window_end") <= until)
        self._final.publish(self._finalize(df), batch_id, at_end_of_input=until is None)
