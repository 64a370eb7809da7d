"""Streaming sessionization, implemented as a keyed processor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.sessions import fragments, stitch
from footfall.streaming.keyed import KeyedProcessor


def build_session_processor(
    keys: Sequence[str], gap_ms: int, counts: Mapping[str, Column]
) -> KeyedProcessor:
    """Build a processor that emits each session once it closes.

    Output rows contain the keys, ``start_ms``, ``end_ms`` and one column per entry in ``counts``.

    While a session is open, a late row can extend it or merge it with another. Spark's
    ``session_window`` would sort all rows of a hot key in one task, and would not flush open
    sessions at the end of input.

    Args:
        counts: Maps each count column's name to the condition a row must meet to be counted.
    """

    def on_event(events: DataFrame) -> DataFrame:
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in counts.items()
        ]
        partial_sessions = fragments(events, keys, gap_ms, *count_exprs).drop("stretch")
        return partial_sessions.withColumn("deadline_ms", F.col("end_ms") + gap_ms)

    def merge(partial_sessions: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in counts]
        return stitch(
            partial_sessions,
            group_keys,
            gap_ms,
            *totals,
            F.max("deadline_ms").alias("deadline_ms"),
        )

    return KeyedProcessor(
        keys, on_event, merge, on_deadline=lambda expired: expired.drop("deadline_ms")
    )
