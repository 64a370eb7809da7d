"""Streaming item ranking written in Spark SQL and emitted as a changelog."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import format_interval, utc_date
from footfall.operators.changelog import diff_snapshots, apply_changelog
from footfall.operators.events import filter_shop_events
from footfall.operators.ranking import DEFAULT_TOP
from footfall.operators.windows import ITEM_WINDOWS, Windows
from footfall.sinks.tables import Partitioning, Table
from footfall.sinks.text import print_rows
from footfall.sinks.upserts import UpsertTable
from footfall.sources.feeds import BEHAVIOR_LINES
from footfall.sources.formats import SHOP_LINE_FORMAT
from footfall.sources.text import TextFiles, restore_text_files
from footfall.streaming.console import Publisher
from footfall.streaming.delay import WatermarkFilter
from footfall.streaming.lines import read_typed_stream
from footfall.streaming.runner import Run

# Streaming aggregation over the temp view of parsed events.
COUNT_VIEWS_SQL = """
    SELECT item_id, count(*) AS cnt, window.end AS window_end
    FROM shop_events
    WHERE behavior = 'pv'
    GROUP BY window(et, :size, :slide), item_id
"""

# Streaming queries do not support row_number, so this runs per micro-batch on the top-N candidates.
RANK_ITEMS_SQL = """
    WITH ranked AS (
        SELECT row_number() OVER best_first AS rk, item_id, cnt, window_end
        FROM contending_items
        WINDOW best_first AS (PARTITION BY window_end ORDER BY cnt DESC, item_id)
    )
    SELECT * FROM ranked WHERE rk <= :n
"""

_COUNT_SCHEMA = "item_id BIGINT, cnt BIGINT, window_end TIMESTAMP"
_RANKING_SCHEMA = f"rk BIGINT, {_COUNT_SCHEMA}"
_TEMP_VIEW_LOCK = threading.Lock()


def run_hot_items_sql(
    spark: SparkSession,
    source: TextFiles,
    run: Run,
    windows: Windows = ITEM_WINDOWS,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Write ranking changes to ``changelog`` as add and retract rows, and return the changelog.

    Each batch logs its net changes immediately, including those for open windows, so no flush is
    needed when the input ends. ``current`` holds the latest ranking snapshot. The temp view
    ``shop_events`` exposes the event stream, and ``item_counts`` the running counts of all items.
    """
    run.pin(spark, windows=windows, n=n, max_delay_ms=run.max_delay_ms)
    parsed, quarantine = read_typed_stream(spark, source, SHOP_LINE_FORMAT, run)
    watermark_filter = WatermarkFilter(
        filter_shop_events(parsed), run, windows.first_end(F.col("time_ms")) - 1
    )
    events = watermark_filter.credible.select(
        "item_id", "behavior", "ts", F.col("event_time").alias("et")
    )
    if run.max_delay_ms is not None:
        events = events.withWatermark("et", format_interval(run.max_delay_ms))
    size = format_interval(windows.size_ms)
    slide = format_interval(windows.slide_ms)
    updates = _query_temp_view(
        COUNT_VIEWS_SQL, "shop_events", events, size=size, slide=slide
    )

    by_date = Partitioning("window_date", utc_date(F.unix_millis("window_end")))
    counts = UpsertTable(
        spark, run.path("counts"), _COUNT_SCHEMA, by_date, _keep_max_counts
    )
    ranking_table = Table(spark, run.path("current"), _RANKING_SCHEMA, by_date)
    change_schema = f"is_add BOOLEAN, {_RANKING_SCHEMA}"
    changelog = Publisher(spark, run, change_schema, _print_changes, "changelog")

    def rank(item_counts: DataFrame) -> DataFrame:
        return _query_temp_view(RANK_ITEMS_SQL, "contending_items", item_counts, n=n)

    def process_batch(
        batch_df: DataFrame,
        batch_id: int,
        finalized_until_ms: int | None,
        _: int | None,
    ) -> None:
        def rerank_and_log_changes(
            previous_ranking: DataFrame, updated_counts: DataFrame
        ) -> DataFrame:
            ranking = rank(
                _keep_max_counts(previous_ranking.unionByName(rank(updated_counts)))
            )
            ranking = watermark_filter.handover.leave_rows(batch_id, "ranking", ranking)
            changelog.publish(diff_snapshots(previous_ranking, ranking), batch_id)
            return ranking

        if finalized_until_ms is not None:
            batch_df = batch_df.filter(F.unix_millis("window_end") > finalized_until_ms)
        if counts.has(batch_id):
            # A replayed batch has nothing to write, but needs an action to commit the state store.
            batch_df.count()
        else:
            with counts.adding(batch_df, batch_id) as stored_updates:
                ranking_table.merge(stored_updates, rerank_and_log_changes, batch_id)
        counts.read().createOrReplaceTempView("item_counts")

    counts.read().createOrReplaceTempView("item_counts")
    run.execute(
        spark,
        results=watermark_filter.each_update(updates, process_batch),
        quarantine=quarantine,
    )
    return changelog.log.read()


def _print_changes(changes: DataFrame) -> None:
    print_rows(changes, "window_end", "rk", "is_add")


def _query_temp_view(
    statement: str, view_name: str, df: DataFrame, **parameters: object
) -> DataFrame:
    """Register ``df`` as a temp view and resolve the query before another job can replace the view."""
    with _TEMP_VIEW_LOCK:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.sql(statement, args=parameters)


def _keep_max_counts(rankings: DataFrame) -> DataFrame:
    """Keep the maximum count per window and item, which is the latest as counts only increase.

    For the same reason, only the previous top items and the top updated items need re-ranking.
    """
    return rankings.groupBy("window_end", "item_id").agg(F.max("cnt").alias("cnt"))


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the sliding-window item ranking by applying the SQL job's changelog."""
    run = Run.once(spark, "hot-items-sql")
    source = restore_text_files(BEHAVIOR_LINES.read(spark, data_dir), run.path("input"))
    return apply_changelog(run_hot_items_sql(spark, source, run))
