"""Example-based tests for cumulative updates, ranking revisions, changelogs and text reports."""

import pytest

from footfall.operators.changelog import apply_changelog
from footfall.operators.leaderboard import format_leaderboards
from footfall.operators.revisions import latest_updates, rank_revisions
from footfall.plans.urls.updates import write_ranking_changelog
from footfall.sinks.text import write_reports
from footfall.sources.feeds import URL_COUNT_UPDATES
from tests.support import T0_MS, create_df, collect_sorted_rows

WINDOW_END_MS = T0_MS + 300_000


@pytest.fixture(scope="module")
def updates(spark):
    counts = [
        ("/1", 5, 0),
        ("/2", 4, 0),
        ("/1", 6, 1),
        ("/1", 7, 1),
        ("/3", 9, 1),
        ("/3", 8, 0),
    ]
    rows = [
        (sequence_no, url, WINDOW_END_MS, cnt, revision)
        for sequence_no, (url, cnt, revision) in enumerate(counts)
    ]
    return create_df(spark, rows, URL_COUNT_UPDATES.schema)


def test_latest_updates_overwrite_counts_and_ignore_stale_revisions(updates):
    latest = latest_updates(updates, "url").select("url", "cnt")
    assert collect_sorted_rows(latest) == [("/1", 7), ("/2", 4), ("/3", 9)]


def test_changelog_write_is_idempotent_and_replays_to_latest_ranking(updates, tmp_path):
    write_ranking_changelog(updates, str(tmp_path))
    changelog = write_ranking_changelog(updates, str(tmp_path))
    assert collect_sorted_rows(
        changelog.filter("revision = 1").select("rk", "is_add", "url", "cnt")
    ) == [
        (1, False, "/3", 8),
        (1, True, "/3", 9),
        (2, False, "/1", 5),
        (2, True, "/1", 7),
    ]
    latest_ranking = apply_changelog(changelog.drop("revision", "window_end"))
    assert collect_sorted_rows(latest_ranking) == [
        (1, "/3", 9),
        (2, "/1", 7),
        (3, "/2", 4),
    ]


def test_report_file_matches_expected_text(updates, tmp_path):
    reports = format_leaderboards(
        rank_revisions(updates, "url", 2).filter("revision = 1"), "url"
    )
    write_reports(reports, str(tmp_path))
    write_reports(reports, str(tmp_path))
    (report_file,) = tmp_path.glob("window_date=2024-01-01/*.txt")
    assert report_file.read_text() == (
        f"{'=' * 18} 2024-01-01 00:05:00.0 {'=' * 24}\n\n"
        f"No: 1\tpage: /3\tcount: 9\twindowEnd: {WINDOW_END_MS}\n\n"
        f"No: 2\tpage: /1\tcount: 7\twindowEnd: {WINDOW_END_MS}\n\n"
        f"{'=' * 60}\n\n"
    )
