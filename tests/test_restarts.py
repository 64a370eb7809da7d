"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts.

Each job first runs to completion on a third of its input. Its last commit is then deleted to
simulate a crash, and it restarts with the remaining input in two more micro-batches.
"""

import dataclasses
import random

import pytest

from footfall import reports
from footfall.functions.time import DAY
from footfall.operators.changelog import apply_changelog
from footfall.plans import get_report_sql
from footfall.plans.items.frequency import run_view_frequencies
from footfall.plans.items.live_sql import run_hot_items_sql
from footfall.plans.lateness.live import (
    run_closed_item_rankings,
    run_too_late_requests,
    run_url_counts,
)
from footfall.plans.servers.merging import get_late_request_log, run_merge_server_logs
from footfall.plans.shoppers.live import (
    run_abandoned_carts,
    run_dedupe,
    run_view_purchase_pairs,
)
from footfall.plans.site.live import run_client_bursts, run_site_visits
from footfall.plans.traffic.estimates import run_visitor_estimates
from footfall.plans.traffic.maintained import run_daily_running_visitors
from footfall.plans.traffic.partials import (
    run_merge_view_counts,
    run_merge_visitor_sets,
)
from footfall.plans.urls.spikes import run_url_spikes
from footfall.plans.urls.updates import run_latest_counts, run_ranking_revisions
from footfall.sources.feeds import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    SERVER_REQUESTS,
    URL_COUNT_UPDATES,
    VIEW_COUNT_PARTIALS,
    VISITOR_SETS,
)
from footfall.streaming.runner import Run
from tests.support import LandingZone, assert_tables_equal, delete_last_commit, run_sql


def run_merge_with_late_rows(requests, run):
    merged_df = run_merge_server_logs(requests, run)
    late_df = get_late_request_log(requests.sparkSession, run).read()
    return merged_df.unionByName(late_df, allowMissingColumns=True).drop(
        "ip", "http_method", "url"
    )


ORDER_DEPENDENT_JOBS = [
    (run_url_counts, ACCESS_EVENTS, reports.url_counts_allowed_lateness),
    (run_too_late_requests, ACCESS_EVENTS, reports.too_late_requests),
    (run_closed_item_rankings, BEHAVIOR_EVENTS, reports.hot_items_closed_windows),
    (run_merge_with_late_rows, SERVER_REQUESTS, reports.stream_merge_server_logs),
]
ORDER_INDEPENDENT_JOBS = [
    (run_view_frequencies, BEHAVIOR_EVENTS, reports.stream_custom_windows),
    (run_latest_counts, URL_COUNT_UPDATES, reports.latest_url_counts),
    (run_ranking_revisions, URL_COUNT_UPDATES, reports.url_ranking_revisions),
    (run_url_spikes, ACCESS_EVENTS, reports.stream_url_spikes),
    (run_site_visits, ACCESS_EVENTS, reports.stream_site_visits),
    (run_client_bursts, ACCESS_EVENTS, reports.stream_client_bursts),
    (run_merge_view_counts, VIEW_COUNT_PARTIALS, reports.merge_view_counts),
    (run_merge_visitor_sets, VISITOR_SETS, reports.merge_visitor_sets),
    (
        run_daily_running_visitors,
        BEHAVIOR_EVENTS,
        reports.stream_daily_running_visitors,
    ),
    (run_dedupe, BEHAVIOR_EVENTS, reports.stream_dedupe_behavior),
    (run_abandoned_carts, BEHAVIOR_EVENTS, reports.custom_keyed_timeouts),
    (run_view_purchase_pairs, BEHAVIOR_EVENTS, reports.stream_view_purchase_pairs),
]


def run_folded_sql_ranking(spark, source, run):
    return apply_changelog(run_hot_items_sql(spark, source, run))


def run_estimates_of_few_visitors(events, run):
    """Return visitor estimates as ``uv``, since the sketch is exact for a dozen users."""
    return run_visitor_estimates(events, run).withColumnRenamed("uv_estimate", "uv")


def with_large_max_delay(job):
    """Wrap a job with a 100-year max delay to exercise lateness checks without dropping rows."""
    return lambda events, run: job(
        events, dataclasses.replace(run, max_delay_ms=36_500 * DAY)
    )


def run_with_restarts(job, write_batch, rows, output_dir):
    batch_size = len(rows) // 3
    write_batch(rows[:batch_size])
    job(Run(output_dir))
    delete_last_commit(output_dir)
    write_batch(rows[batch_size : 2 * batch_size])
    write_batch(rows[2 * batch_size :])
    return job(Run(output_dir))


@pytest.mark.parametrize(
    "job, feed, report",
    [
        *ORDER_DEPENDENT_JOBS,
        *ORDER_INDEPENDENT_JOBS,
        (run_estimates_of_few_visitors, BEHAVIOR_EVENTS, reports.hourly_traffic_upsert),
        (
            with_large_max_delay(run_dedupe),
            BEHAVIOR_EVENTS,
            reports.stream_dedupe_behavior,
        ),
        (
            with_large_max_delay(run_view_purchase_pairs),
            BEHAVIOR_EVENTS,
            reports.stream_view_purchase_pairs,
        ),
    ],
)
def test_restarted_job_matches_reference_sql(
    spark, tmp_path, awkward_feeds, awkward_dir, job, feed, report
):
    rows = list(awkward_feeds[feed.name])
    if (job, feed, report) not in ORDER_DEPENDENT_JOBS:
        random.Random(0).shuffle(rows)
    landing_zone = LandingZone(tmp_path, feed.name)
    result = run_with_restarts(
        lambda run: job(feed.stream(spark, str(tmp_path), files_per_batch=1), run),
        landing_zone.drop_rows,
        rows,
        str(tmp_path / "output"),
    )
    assert_tables_equal(result, run_sql(get_report_sql(report), awkward_dir))
