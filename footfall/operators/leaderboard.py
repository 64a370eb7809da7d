"""Format rankings as plain-text leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import format_utc

# Leaderboard templates, the header's timestamp format and display labels for key columns.
HEADER = "=" * 18 + " %s " + "=" * 24 + "\n\n"
RANK_LINE = "No: %d\t%s: %s\tcount: %d\twindowEnd: %d\n\n"
FOOTER = "=" * 60 + "\n\n"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.S"
LABELS = {"item_id": "itemId", "url": "page"}


def format_leaderboards(ranking_df: DataFrame, key: str) -> DataFrame:
    """Format a top-N ranking as one text ``report`` per ``window_end``."""
    label = F.lit(LABELS.get(key, key))
    line = F.format_string(
        RANK_LINE, "rk", label, F.col(key).cast("string"), "cnt", "window_end"
    )
    lines = F.sort_array(F.collect_list(F.struct("rk", line.alias("line"))))
    header = F.format_string(HEADER, format_utc(F.col("window_end"), TIME_PATTERN))
    report = F.concat(header, F.array_join(lines["line"], ""), F.lit(FOOTER))
    return ranking_df.groupBy("window_end").agg(report.alias("report"))
