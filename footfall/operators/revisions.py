"""Deduplication and per-revision ranking of cumulative count updates.

An update contains a key's cumulative count for a window, so it supersedes earlier updates.
``revision`` orders a window's updates, and ``update_no`` orders updates within a revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.ranking import DEFAULT_TOP, top_n


def latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update per window and key, regardless of late or duplicate arrivals."""
    latest = F.max(F.struct("revision", "update_no", "cnt")).alias("latest")
    return (
        updates.groupBy("window_end", key)
        .agg(latest)
        .select("window_end", key, "latest.*")
    )


def latest_per_revision(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update per window, key and revision."""
    latest = F.max(F.struct("update_no", "cnt")).alias("latest")
    group_cols = ["window_end", key, "revision"]
    return updates.groupBy(*group_cols).agg(latest).select(*group_cols, "latest.*")


def rank_revisions(updates: DataFrame, key: str, n: int = DEFAULT_TOP) -> DataFrame:
    """Return each window's full top ``n`` as of each revision.

    A count is valid from its revision until the key's next update. Forward-filling it would produce
    keys times revisions rows. Instead, as in a segment tree, the validity range is split into a few
    aligned segments with power-of-two lengths, and each segment keeps only its top ``n``. A
    revision belongs to one segment per level, and its ranking merges those segments' top rows.
    """
    revisions = _index_revisions(updates)
    counts = updates.groupBy("window_end", key, "revision").agg(
        F.max_by("cnt", "update_no").alias("cnt")
    )
    next_position = F.lead("position").over(
        Window.partitionBy("window_end", key).orderBy("position")
    )
    validity_ranges = counts.join(revisions, ["window_end", "revision"]).withColumn(
        "until", F.coalesce(next_position, _power_of_two(F.col("top_level")))
    )
    segment_cols = ["window_end", "level", "segment"]
    segment_top_n = top_n(
        _split_into_segments(validity_ranges).select(*segment_cols, key, "cnt"),
        segment_cols,
        key,
        n,
    )
    revision_segments = _with_levels(revisions).withColumn(
        "segment", _segment_index(F.col("position"))
    )
    ranked = top_n(
        revision_segments.join(segment_top_n, segment_cols),
        ["window_end", "revision"],
        key,
        n,
    )
    return ranked.select("window_end", "revision", "rk", key, "cnt")


def _index_revisions(updates: DataFrame) -> DataFrame:
    """Return each revision's 0-based ``position`` and its segment tree's root level, ``top_level``."""
    window_spec = Window.partitionBy("window_end")
    last_position = F.count("*").over(window_spec) - 1
    return (
        updates.select("window_end", "revision")
        .distinct()
        .withColumn(
            "position", F.row_number().over(window_spec.orderBy("revision")) - 1
        )
        .withColumn("top_level", F.length(F.bin(last_position)))
    )


def _split_into_segments(validity_ranges: DataFrame) -> DataFrame:
    """Split each range ``[position, until)`` into as few segments as possible.

    Of a level's fully contained segments, only an unpaired one at either end is emitted; higher
    levels cover the rest.
    """
    start = _segment_index(F.col("position") + _power_of_two(F.col("level")) - 1)
    stop = _segment_index(F.col("until"))
    unpaired = F.array(F.when(start % 2 == 1, start), F.when(stop % 2 == 1, stop - 1))
    segments = (
        _with_levels(validity_ranges)
        .filter(start < stop)
        .withColumn("segment", F.explode(unpaired))
    )
    return segments.filter(F.col("segment").isNotNull())


def _with_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), "top_level")))


def _segment_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)
