"""Windowed jobs with user-defined row transformations, aggregates and window output."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame

from footfall.operators.events import filter_not_null
from footfall.operators.ranking import DEFAULT_TOP, sliding_top_n
from footfall.operators.windows import (
    Windows,
    explode_windows,
    window_counts,
    with_span,
)

if TYPE_CHECKING:
    import pandas

WindowRule = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class RowRules:
    """Rules that turn rows into keyed, timestamped events, using any column expression or UDF.

    Attributes:
        keys: Grouping expressions by column name. Rows with a null key or event time are dropped.
        time_ms: The event time in epoch milliseconds.
        where: An optional filter predicate.
        mapping: Columns to add or replace first; the other rules can refer to them.
    """

    keys: Mapping[str, Column]
    time_ms: Column
    where: Column | None = None
    mapping: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the filtered rows with their keys and ``time_ms``. Supports streaming input."""
        df = df.withColumns(dict(self.mapping))
        if self.where is not None:
            df = df.where(self.where)
        keyed_df = df.withColumns({**self.keys, "time_ms": self.time_ms})
        return filter_not_null(keyed_df, *self.keys, "time_ms")


def rank_windows(
    df: DataFrame, rules: RowRules, windows: Windows, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the ``n`` most frequent key values per window. ``rules`` must have exactly one key."""
    if len(rules.keys) != 1:
        raise ValueError("a ranking takes one key; put several columns in a struct")
    return sliding_top_n(rules.apply(df), windows, next(iter(rules.keys)), n)


def aggregate_windows(
    df: DataFrame,
    rules: RowRules,
    windows: Windows,
    aggregates: Sequence[Column],
    count_by: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of ``aggregates`` per ``window_end`` and key.

    By default, the aggregates run over individual events. With ``count_by``, they run over one row
    per distinct value of those columns, with its frequency in ``cnt``. This is useful for
    distribution metrics such as entropy.
    """
    events_df = rules.apply(df)
    if count_by:
        windowed_df = window_counts(events_df, windows, [*rules.keys, *count_by])
    else:
        windowed_df = _in_windows(events_df, windows)
    return windowed_df.groupBy("window_end", *rules.keys).agg(*aggregates)


def apply_to_windows(
    df: DataFrame, rules: RowRules, windows: Windows, window_rule: WindowRule
) -> DataFrame:
    """Apply ``window_rule`` to produce any number of rows per ``window_end`` and key.

    The rule receives the events of all groups and the grouping column names. It runs as a DataFrame
    transformation, so a group does not have to fit in a single task.
    """
    return window_rule(
        _in_windows(rules.apply(df), windows), ["window_end", *rules.keys]
    )


def pandas_rule(
    func: Callable[[tuple, pandas.DataFrame], pandas.DataFrame], schema: str
) -> WindowRule:
    """Build a window rule that calls ``func(group_key, events)``. Use only for small groups."""
    return lambda events_df, group_cols: events_df.groupBy(*group_cols).applyInPandas(
        func, schema
    )


def _in_windows(events_df: DataFrame, windows: Windows) -> DataFrame:
    return explode_windows(with_span(events_df, windows), windows)
