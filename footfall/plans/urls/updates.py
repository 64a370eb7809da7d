"""Ranking stage for an upstream job that emits cumulative counts per window and URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.changelog import changes_across_versions
from footfall.operators.events import filter_not_null
from footfall.operators.leaderboard import format_leaderboards
from footfall.operators.ranking import DEFAULT_TOP, top_n
from footfall.operators.revisions import (
    latest_per_revision,
    latest_updates,
    rank_revisions,
)
from footfall.session import cached, new_scratch_path, materialize
from footfall.sinks.derived import DerivedTable
from footfall.sinks.tables import Table, by_window_hour, replace_windows
from footfall.sinks.text import write_reports
from footfall.sinks.upserts import UpsertTable
from footfall.sources.feeds import URL_COUNT_UPDATES
from footfall.streaming.runner import Run, each_batch

_COUNT_SCHEMA = (
    "window_end BIGINT, url STRING, cnt BIGINT, revision BIGINT, update_no BIGINT"
)
REVISION_SCHEMA = (
    "window_end BIGINT, revision BIGINT, rk BIGINT, url STRING, cnt BIGINT"
)
_CHANGE_SCHEMA = "window_end BIGINT, revision BIGINT, rk BIGINT, is_add BOOLEAN, url STRING, cnt BIGINT"


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return filter_not_null(updates, "url", "window_end", "cnt")


def run_latest_counts(updates: DataFrame, run: Run) -> DataFrame:
    """Upsert a stream of updates into ``current`` by window and URL, and return that table."""
    spark = updates.sparkSession

    def keep_latest(counts: DataFrame) -> DataFrame:
        return latest_updates(counts, "url")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(keep_latest(batch_df), batch_id)

    run.pin(spark)
    table = UpsertTable(
        spark, run.path("current"), _COUNT_SCHEMA, by_window_hour(), keep_latest
    )
    run.execute(spark, results=each_batch(_filter_valid_updates(updates), upsert_batch))
    if run.finishes:
        table.compact()
    return table.read()


def run_ranking_revisions(
    updates: DataFrame, run: Run, n: int = DEFAULT_TOP
) -> DataFrame:
    """Maintain the ranking for each window and revision in ``current``, and return that table.

    A revision can arrive out of order and change the rankings of later revisions, so every window
    affected by a batch is re-ranked from its stored updates.
    """
    spark = updates.sparkSession
    run.pin(spark, n=n)

    def recompute_rankings(
        stored_updates: DataFrame, new_updates: DataFrame
    ) -> DataFrame:
        # A window's update count increases monotonically, so it serves as the ranking's version.
        all_updates = stored_updates.unionByName(new_updates)
        versions = all_updates.groupBy("window_end").agg(F.count("*").alias("version"))
        return rank_revisions(all_updates, "url", n).join(versions, "window_end")

    def keep_latest_version(rankings: DataFrame) -> DataFrame:
        keys = ["window_end", "revision", "rk"]
        latest = F.max(F.struct("version", "url", "cnt"))
        return (
            rankings.groupBy(*keys)
            .agg(latest.alias("newest"))
            .select(*keys, "newest.*")
        )

    schema = f"{REVISION_SCHEMA}, version BIGINT"
    revisions = DerivedTable(
        summaries=Table(spark, run.path("summaries"), _COUNT_SCHEMA, by_window_hour()),
        result=UpsertTable(
            spark, run.path("current"), schema, by_window_hour(), keep_latest_version
        ),
        keys=["window_end"],
        summarize=lambda batch_df: latest_per_revision(batch_df, "url"),
        changes=recompute_rankings,
    )
    run.execute(
        spark, results=each_batch(_filter_valid_updates(updates), revisions.apply)
    )
    if run.finishes:
        revisions.compact()
    return revisions.result.read().drop("version")


def write_ranking_changelog(
    updates: DataFrame, path: str, n: int = DEFAULT_TOP
) -> DataFrame:
    """Write each revision's additions and retractions to the changelog, and return the changelog.

    ``updates`` must contain all updates for its windows, as their existing entries are replaced.
    """
    rankings = rank_revisions(_filter_valid_updates(updates), "url", n)
    changelog = Table(updates.sparkSession, path, _CHANGE_SCHEMA, by_window_hour())
    changes = changes_across_versions(
        rankings, ["window_end", "rk"], "revision", ["url", "cnt"]
    )
    with cached(changes):
        changelog.merge(changes, replace_windows)
    return changelog.read()


def latest_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count per window and URL, upserted from the update stream."""
    updates = URL_COUNT_UPDATES.stream(spark, data_dir)
    return run_latest_counts(updates, Run.once(spark, "latest-url-counts"))


def url_ranking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of each window's top five URLs after each revision."""
    updates = URL_COUNT_UPDATES.stream(spark, data_dir)
    return run_ranking_revisions(updates, Run.once(spark, "url-ranking-revisions"))


def url_ranking_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an add/retract changelog from which to rebuild each window's current top five."""
    updates = URL_COUNT_UPDATES.read(spark, data_dir)
    return write_ranking_changelog(
        updates, new_scratch_path(spark, "url-ranking-changelog")
    )


def url_leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each window's final top five URLs to leaderboard text files, and return the reports."""
    counts = latest_updates(
        _filter_valid_updates(URL_COUNT_UPDATES.read(spark, data_dir)), "url"
    )
    reports = materialize(
        format_leaderboards(top_n(counts, ["window_end"], "url"), "url")
    )
    write_reports(reports, new_scratch_path(spark, "url-leaderboards"))
    return reports
