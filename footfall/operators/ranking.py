"""Top-N rankings, ordered by descending score with ties broken by ascending key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_running_aggregate
from footfall.operators.windows import (
    Windows,
    count_spans,
    explode_windows,
    sum_spans,
    with_span,
)
from footfall.session import broadcast_if_small, materialize

DEFAULT_TOP = 5


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    n: int = DEFAULT_TOP,
    score: str = "cnt",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``rk``.

    Spark applies the limit in every task before the shuffle, so large groups are not a bottleneck.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, got {n}")
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(score), key)
    ranked = df.withColumn("rk", F.row_number().over(rank_window)).filter(
        F.col("rk") <= n
    )
    return ranked.withColumn("rk", F.col("rk").cast("bigint"))


def rank_all(
    df: DataFrame, group_cols: Sequence[str], key: str, score: str = "cnt"
) -> DataFrame:
    """Add each row's rank (``rk``) and cumulative score (``covered``) within its group.

    Without a limit no rows can be pruned early, so large groups are ranked in slices.
    """
    with_sort_key = materialize(df).withColumn("_lack", -F.col(score))
    sum_exprs = {"rk": F.lit(1), "covered": F.col(score)}
    return with_running_aggregate(
        with_sort_key, group_cols, ["_lack", key], F.sum, sum_exprs
    ).drop("_lack")


def rank_runs(
    runs: DataFrame,
    windows: Windows,
    key: str,
    n: int = DEFAULT_TOP,
    score: str = "cnt",
) -> DataFrame:
    """Return the top ``n`` keys per window. ``runs`` should be cached or materialized.

    If ``n`` keys stay at or above a (score, key) threshold throughout a block, nothing below it can
    reach the top ``n`` in that block. This prunes the long tail before exploding runs into windows.
    """
    sort_key = F.struct((-F.col(score)).alias("lack"), F.col(key).alias("key"))
    covered_ms = F.sum(F.col("last_end") - F.col("first_end") + windows.slide_ms)
    full_block_keys = (
        runs.groupBy(key, "block")
        .agg(F.min(score).alias(score), covered_ms.alias("covered_ms"))
        .filter(F.col("covered_ms") == windows.block_ms)
    )
    nth_ranked = top_n(full_block_keys, ["block"], key, n, score).filter(
        F.col("rk") == n
    )
    thresholds = broadcast_if_small(nth_ranked.select("block", sort_key.alias("bar")))
    candidates = lookup_join(runs, thresholds, ["block"], "left")
    candidates = candidates.filter(
        F.col("bar").isNull() | (sort_key <= F.col("bar"))
    ).drop("bar")
    return top_n(explode_windows(candidates, windows), ["window_end"], key, n, score)


def rank_spans(
    spans: DataFrame, windows: Windows, key: str, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return each window's top ``n`` from spans as ``window_end``, ``rk``, the key and ``cnt``."""
    ranked = rank_runs(materialize(sum_spans(spans, windows, [key])), windows, key, n)
    return ranked.select("window_end", "rk", key, "cnt")


def sliding_top_n(
    events: DataFrame, windows: Windows, key: str, n: int = DEFAULT_TOP
) -> DataFrame:
    """Return each window's ``n`` most frequent keys, with ``window_end``, ``rk`` and ``cnt``."""
    return rank_spans(count_spans(with_span(events, windows), [key]), windows, key, n)
