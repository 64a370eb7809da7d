"""Repairing quarantined lines and replaying them into the event table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import HadoopFileSystem
from footfall.operators.joins import filter_to_batch_keys
from footfall.plans.ingest.loading import (
    QUARANTINE_SCHEMA,
    get_event_table,
    ingest_lines,
    read_quarantine,
    write_quarantine,
)
from footfall.session import new_scratch_path, materialize
from footfall.sources.feeds import BEHAVIOR_LINES
from footfall.sources.formats import SHOP_LINE_FORMAT, LineFormat, select_valid_rows


def tidy_shop_line(line: Column) -> Column:
    """Replace semicolon delimiters, trim spaces and quotes, and convert epoch millis to seconds."""
    fields = F.transform(
        F.split(line, "[,;]"), lambda field: F.btrim(field, F.lit(' "'))
    )
    millis_pattern = r"\A((?:[^,]*,){4}[0-9]{10})[0-9]{3}(?=,|\z)"
    return F.regexp_replace(F.array_join(fields, ","), millis_pattern, "$1")


def replay_quarantine(
    spark: SparkSession,
    output: str,
    line_format: LineFormat,
    repair: Callable[[Column], Column],
    *,
    load: str,
) -> None:
    """Apply ``repair`` to a load's quarantined lines and move the valid ones to the event table.

    Repaired rows keep their ``arrival_no``, are flagged ``is_repaired`` and are appended to their
    original load, so a reload replaces them too. Other lines stay quarantined unchanged. Events are
    written first and only if missing, so a replay is idempotent and can resume after a failure.
    """
    fs = HadoopFileSystem(spark)
    quarantine_path = f"{output}/quarantine"
    marker_path = f"{quarantine_path}/_replays/unfinished.json"

    def commit_pending_replay() -> None:
        if pending := fs.read_note(marker_path):
            remaining = spark.read.schema(QUARANTINE_SCHEMA).parquet(
                pending["remaining"]
            )
            write_quarantine(remaining, quarantine_path, pending["load"])
            fs.write_note(marker_path, {})

    commit_pending_replay()
    quarantined = read_quarantine(spark, quarantine_path, load).filter(
        F.col("feed") == line_format.feed
    )
    cleaned_lines = quarantined.select(
        "arrival_no", repair(F.col("raw_line")).alias("raw_line")
    )
    repaired = materialize(select_valid_rows(line_format.parse(cleaned_lines)))

    event_table = get_event_table(spark, line_format, output)
    existing_repairs = event_table.read_load(
        event_table.partitions_of(repaired), load
    ).filter("is_repaired")
    already_replayed = filter_to_batch_keys(existing_repairs, repaired, ["arrival_no"])
    new_events = repaired.join(already_replayed, "arrival_no", "left_anti")
    event_table.extend_load(new_events.withColumn("is_repaired", F.lit(True)), load)

    # Stage the remaining lines first, as a failure during the overwrite would otherwise lose them.
    staging_path = f"{quarantine_path}/_replays/remaining-{uuid.uuid4().hex}"
    quarantined.join(repaired, "arrival_no", "left_anti").write.parquet(staging_path)
    fs.write_note(marker_path, {"remaining": staging_path, "load": load})
    commit_pending_replay()
    fs.remove(staging_path)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop line's status after ingestion and replay: loaded, repaired or quarantined."""
    lines = BEHAVIOR_LINES.read(spark, data_dir)
    output = new_scratch_path(spark, "replayed-events")
    ingest_lines(
        spark,
        lines,
        SHOP_LINE_FORMAT,
        output,
        load="archive",
        on_malformed="quarantine",
    )
    replay_quarantine(spark, output, SHOP_LINE_FORMAT, tidy_shop_line, load="archive")
    status = (
        F.when(F.col("is_repaired"), "repaired").otherwise("loaded").alias("status")
    )
    fields = ["user_id", "item_id", "category_id", "behavior", "ts"]
    events = (
        get_event_table(spark, SHOP_LINE_FORMAT, output)
        .read()
        .select("arrival_no", status, *fields)
    )
    quarantined = read_quarantine(spark, f"{output}/quarantine").select(
        "arrival_no", F.lit("quarantined").alias("status"), "raw_line"
    )
    return events.unionByName(quarantined, allowMissingColumns=True)
