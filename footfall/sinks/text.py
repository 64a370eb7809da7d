"""Sinks for human-readable output: report files and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import utc_date


def write_reports(reports: DataFrame, path: str) -> None:
    """Write each ``report`` to text files, partitioned by date and sorted by window.

    Rewriting a date overwrites its partition.
    """
    # Strip the report's trailing newline, since the text writer appends one to every row.
    text = F.left("report", F.length("report") - 1)
    dated = reports.withColumn("window_date", utc_date(F.col("window_end")))
    ordered = dated.repartition("window_date").sortWithinPartitions(
        "window_date", "window_end"
    )
    writer = ordered.select("window_date", text.alias("value")).write.partitionBy(
        "window_date"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
        path, lineSep="\n"
    )


def print_reports(reports: DataFrame) -> None:
    """Print each ``report`` in window order, fetching one partition at a time."""
    for row in reports.orderBy("window_end").toLocalIterator():
        print(row.report, end="", flush=True)


def print_rows(rows: DataFrame, *order_by: str) -> None:
    """Print each row as a line of JSON, sorted by ``order_by`` (``window_end`` by default)."""
    lines = rows.orderBy(*(order_by or ["window_end"])).select(
        F.to_json(F.struct("*")).alias("line")
    )
    for row in lines.toLocalIterator():
        print(row.line, flush=True)
