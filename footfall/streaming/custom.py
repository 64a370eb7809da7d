"""User-defined incremental aggregates and window rules for streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.custom import RowRules, WindowRule
from footfall.operators.windows import Windows, clip_spans, explode_windows, with_span
from footfall.session import get_shuffle_partitions
from footfall.streaming.keyed import KeyedProcessor, process_keyed
from footfall.streaming.runner import Run


@dataclass(frozen=True)
class Accumulator:
    """An incremental aggregate, such as ``Accumulator(F.count("*"), F.sum)``.

    Attributes:
        partial: Partial aggregate over a subset of the events.
        merge: Builds the aggregate that merges a column of partial results into one partial result.
    """

    partial: Column
    merge: Callable[[str], Column]


def run_custom_windows(
    stream: DataFrame,
    run: Run,
    row_rules: RowRules,
    windows: Windows,
    accumulators: Mapping[str, Accumulator],
    window_rule: WindowRule,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``window_rule`` per finalized window and key, append to ``final`` and return it.

    State holds only accumulators, not events, stored once per span of overlapping windows. The
    rule receives one row of accumulators per window and key. ``split_by`` adds further grouping
    columns, so that a large map does not have to fit in a single task.
    """
    group_keys = ["window_end", *row_rules.keys]
    partition_keys = [*row_rules.keys, *split_by]
    span_keys = [*partition_keys, "first_end", "last_end"]
    run.pin(
        stream.sparkSession,
        max_delay_ms=run.max_delay_ms,
        windows=windows,
        columns=[*span_keys, *accumulators],
    )
    partial_aggs = [acc.partial.alias(name) for name, acc in accumulators.items()]
    merge_aggs = [acc.merge(name).alias(name) for name, acc in accumulators.items()]

    def aggregate_spans(spans: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        totals = spans.groupBy(*span_keys).agg(*aggregates)
        return totals.withColumn("deadline_ms", F.col("last_end") - 1)

    def select_due_spans(spans: DataFrame, *watermarks: int | None) -> DataFrame:
        return clip_spans(
            spans, windows, *[F.lit(time).cast("bigint") for time in watermarks]
        )

    def on_deadline(spans: DataFrame) -> DataFrame:
        # Repartition before exploding spans into windows to avoid shuffling the exploded rows.
        # Range partitioning keeps a key's rows together, so the rule can also pre-aggregate them.
        if partition_keys:
            spans = spans.repartitionByRange(
                get_shuffle_partitions(spans.sparkSession), *partition_keys
            )
        return window_rule(
            explode_windows(spans, windows)
            .groupBy(*group_keys, *split_by)
            .agg(*merge_aggs),
            group_keys,
        )

    processor = KeyedProcessor(
        span_keys,
        on_event=lambda events: aggregate_spans(
            with_span(events, windows), partial_aggs
        ),
        merge=lambda spans, _: aggregate_spans(spans, merge_aggs),
        on_deadline=on_deadline,
        due=select_due_spans,
    )
    return process_keyed(row_rules.apply(stream), run, processor)
