"""User-defined stateful processing per key, with event-time deadlines.

``applyInPandasWithState`` would pass all of a key's rows and state through one Python call, and
cannot fire pending deadlines when the input ends. Here state is stored in a table and processed
with DataFrame transformations, so there is no limit on the rows or state per key.

The table is a changelog of additions and retractions, partitioned by deadline date. Each batch
merges only the affected keys and appends the changes. Partitions whose deadlines have all fired
are not read again and can be expired.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import utc_date
from footfall.operators.joins import filter_to_batch_keys
from footfall.session import cached, create_empty_df
from footfall.sinks.batch_log import BatchLog
from footfall.sinks.tables import Partitioning, Table
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.runner import Run


def _filter_expired_state(
    state: DataFrame, before: int | None, after: int | None
) -> DataFrame:
    return state if after is None else state.where(F.col("deadline_ms") < after)


@dataclass(frozen=True)
class KeyedProcessor:
    """Callbacks that build per-key state from events and emit output when a deadline passes.

    Attributes:
        keys: The grouping key columns.
        on_event: Converts new events to state rows, each with the keys and a ``deadline_ms``.
        merge: Takes the stored and new state rows, and the keys, and returns the rows to keep.
            It may combine or drop a key's rows or change their deadlines.
        on_deadline: Converts state rows whose deadline has passed to any number of output rows.
            Those state rows are then evicted.
        due: Selects, row by row, the input to ``on_deadline`` when the watermark advances from one
            value to another; ``None`` means the start or the end of input. This lets one row serve
            several deadlines, of which ``deadline_ms`` is the last.
    """

    keys: Sequence[str]
    on_event: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame]
    on_deadline: Callable[[DataFrame], DataFrame]
    due: Callable[[DataFrame, int | None, int | None], DataFrame] = (
        _filter_expired_state
    )


def process_keyed(events: DataFrame, run: Run, processor: KeyedProcessor) -> DataFrame:
    """Run ``processor`` on a stream with ``time_ms``, append its output to ``final`` and return it.

    A deadline fires when event time has passed it by the run's maximum delay, or when the input
    ends. Pending deadlines are persisted and survive restarts. Events that arrive later than the
    maximum delay go to ``diverted``.
    """
    run.require_an_end()
    spark = events.sparkSession
    watermark_filter = WatermarkFilter(events, run)
    empty_state = processor.on_event(create_empty_df(spark, events.schema))
    output_log = BatchLog(
        spark, run.path("final"), processor.on_deadline(empty_state).schema
    )
    deadline = F.col("deadline_ms")
    partitioning = Partitioning("deadline_date", utc_date(deadline))
    changelog = Table(
        spark,
        run.path("state"),
        _to_changelog_additions(empty_state).schema.toNullable(),
        partitioning,
    )

    def read_pending_entries(watermark: int | None, before_batch_id: int) -> DataFrame:
        entries = changelog.scan_loads().where(
            F.col("load").cast("bigint") < before_batch_id
        )
        if watermark is not None:
            partition_filter = F.col(partitioning.name) >= utc_date(F.lit(watermark))
            entries = entries.where(partition_filter & (deadline >= watermark))
        return entries.drop(partitioning.name, "load")

    def process_batch(
        batch_df: DataFrame, batch_id: int, before: int | None, after: int | None
    ) -> None:
        with cached(processor.on_event(batch_df)) as new_state:
            pending = read_pending_entries(before, batch_id)
            affected = _compact_changelog(
                filter_to_batch_keys(pending, new_state, processor.keys)
                if batch_id
                else pending
            )
            merged = processor.merge(
                _changelog_to_state(affected).unionByName(new_state), processor.keys
            )
            retractions = affected.withColumn("_copies", -F.col("_copies"))
            changes = _to_changelog_additions(merged[empty_state.columns]).unionByName(
                retractions
            )
            changelog.add_load(_compact_changelog(changes), str(batch_id))
        if after == before:
            output_log.write_nothing(batch_id)
        else:
            fire_deadlines(
                processor.due(
                    read_pending_entries(before, batch_id + 1), before, after
                ),
                batch_id,
            )

    def fire_deadlines(due_entries: DataFrame, batch_id: int) -> None:
        output_log.write(
            processor.on_deadline(_changelog_to_state(_compact_changelog(due_entries))),
            batch_id,
        )

    run.execute(spark, results=watermark_filter.each_batch(process_batch))
    if run.finishes:
        final_batch_id = watermark_filter.handover.next_batch_id()
        watermark = watermark_filter.settled_before(final_batch_id)
        fire_deadlines(
            processor.due(
                read_pending_entries(watermark, final_batch_id), watermark, None
            ),
            final_batch_id,
        )
    return output_log.read()


def _to_changelog_additions(state: DataFrame) -> DataFrame:
    return state.withColumn("_copies", F.lit(1).cast("bigint"))


def _compact_changelog(entries: DataFrame) -> DataFrame:
    """Sum the additions and retractions of identical rows, dropping those that net to zero."""
    summed = entries.groupBy(entries.drop("_copies").columns).agg(
        F.sum("_copies").alias("_copies")
    )
    return summed.where(F.col("_copies") != 0)


def _changelog_to_state(compacted: DataFrame) -> DataFrame:
    copy_index = F.explode(F.sequence(F.lit(1), "_copies"))
    return compacted.withColumn("_copies", copy_index).drop("_copies")
