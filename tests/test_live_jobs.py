"""Tests for when streaming jobs emit results and how they handle late data.

The shop and log lines are synthetic.
"""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, MINUTE
from footfall.operators.windows import Windows
from footfall.plans.items.live import run_hot_items
from footfall.plans.items.live_sql import run_hot_items_sql
from footfall.plans.lateness.live import run_closed_item_rankings, run_too_late_requests
from footfall.plans.shoppers.live import (
    run_abandoned_carts,
    run_dedupe,
    run_view_purchase_pairs,
)
from footfall.plans.site.live import run_client_bursts, run_site_visits
from footfall.plans.traffic.live import (
    run_live_traffic,
    run_page_views,
    run_unique_visitors,
)
from footfall.plans.traffic.partials import run_merge_view_counts
from footfall.plans.urls.live import run_hot_urls
from footfall.plans.urls.revisions import run_url_revisions
from footfall.plans.urls.spikes import run_url_spikes
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS, VIEW_COUNT_PARTIALS
from footfall.sources.text import TextFiles
from footfall.streaming.runner import Run
from tests.support import (
    T0,
    T0_MS,
    LandingZone,
    delete_last_commit,
    collect_sorted_rows,
)


@pytest.fixture
def on_lines(spark, tmp_path):
    """Factory for ``run_batch(lines, end_of_input=False)``, which adds a text file and resumes a job."""

    def make_runner(job, max_delay_ms=None, **job_kwargs):
        landing_zone = LandingZone(tmp_path, "lines")

        def run_batch(lines, end_of_input=False):
            if lines:
                landing_zone.drop_lines(lines)
            config = Run(
                str(tmp_path / "output"),
                end_of_input=end_of_input,
                max_delay_ms=max_delay_ms,
            )
            return job(spark, TextFiles(str(landing_zone.folder)), config, **job_kwargs)

        return run_batch

    return make_runner


@pytest.fixture
def on_rows(spark, tmp_path):
    """Factory for ``run_batch(rows, end_of_input=False)``, which adds a typed feed file and resumes a job."""

    def make_runner(job, feed, max_delay_ms=None, **job_kwargs):
        landing_zone = LandingZone(tmp_path, feed.name)

        def run_batch(rows, end_of_input=False):
            if rows:
                landing_zone.drop_rows(rows)
            config = Run(
                str(tmp_path / "output"),
                end_of_input=end_of_input,
                max_delay_ms=max_delay_ms,
            )
            return collect_sorted_rows(
                job(feed.stream(spark, str(tmp_path)), config, **job_kwargs)
            )

        return run_batch

    return make_runner


def view(user_id, item_id, offset_seconds):
    return f"{user_id},{item_id},1,pv,{T0 + offset_seconds}"


def get(time_of_day, url, method="GET"):
    return f"10.0.0.1 - - 01/01/2024:{time_of_day} +0000 {method} {url}"


@pytest.mark.parametrize(
    "job, first_hour", [(run_page_views, 3), (run_unique_visitors, 2)]
)
def test_hourly_window_is_final_after_max_delay(on_lines, job, first_hour):
    run_batch = on_lines(job, max_delay_ms=10 * MINUTE)
    assert collect_sorted_rows(run_batch([view(1, 1, 0), view(1, 1, 3600 + 599)])) == []
    assert collect_sorted_rows(run_batch([view(1, 1, 5), view(2, 1, 3599)])) == []
    assert collect_sorted_rows(run_batch([view(2, 1, 3600 + 600)])) == [
        (T0_MS + HOUR, first_hour)
    ]
    after_late_view_df = run_batch([view(3, 1, 10)], end_of_input=True)
    assert collect_sorted_rows(after_late_view_df) == [
        (T0_MS + HOUR, first_hour),
        (T0_MS + 2 * HOUR, 2),
    ]


def test_max_delay_evicts_expired_state(spark, tmp_path, on_lines):
    run_batch = on_lines(run_hot_items, max_delay_ms=0)
    run_batch([view(1, item_id, 0) for item_id in range(20)])
    ranking_df = run_batch([view(1, 99, 6 * 3600)])
    assert ranking_df.count() == 12 * 5
    run_batch([view(1, 99, 6 * 3600)])
    state_df = spark.read.parquet(str(tmp_path / "output/checkpoints/handover/0/spans"))
    assert collect_sorted_rows(state_df.select("item_id").distinct()) == [(99,)]


def test_unranked_item_can_enter_top_n(on_lines):
    run_batch = on_lines(run_hot_items, windows=Windows.tumbling(HOUR), n=1)
    run_batch([view(1, 5, 0), view(2, 5, 1), view(3, 6, 2)])
    assert collect_sorted_rows(
        run_batch([view(4, 6, 3), view(5, 6, 4)], end_of_input=True)
    ) == [(T0_MS + HOUR, 1, 6, 3)]


def test_changelog_retracts_only_changed_rows(on_lines):
    run_batch = on_lines(run_hot_items_sql, windows=Windows.tumbling(HOUR), n=2)
    run_batch([view(1, 5, 0)] * 3 + [view(1, 6, 0), view(1, 7, 0)])
    changelog_df = run_batch([view(1, 7, 0)]).select("rk", "item_id", "cnt", "is_add")
    assert collect_sorted_rows(changelog_df) == [
        (1, 5, 3, True),
        (2, 6, 1, False),
        (2, 6, 1, True),
        (2, 7, 2, True),
    ]


def test_url_ranking_is_emitted_when_due_and_updated_until_expiry(
    spark, tmp_path, on_lines
):
    run_batch = on_lines(run_hot_urls)
    first_window_end = T0_MS + 10 * HOUR + 5 * MINUTE + 5000

    def collect_ranking(result_df, window_end=first_window_end):
        return collect_sorted_rows(
            result_df.filter(F.col("window_end") == window_end).select(
                "rk", "url", "cnt"
            )
        )

    assert run_batch(
        [get("10:05:01", "/a"), get("10:05:03", "/a"), get("10:05:04", "/b")]
    ).isEmpty()
    emitted_df = run_batch([get("10:05:07", "/c")])
    assert (emitted_df.count(), collect_ranking(emitted_df)) == (
        2,
        [(1, "/a", 2), (2, "/b", 1)],
    )
    assert collect_ranking(run_batch([get("10:05:02", "/b")] * 2)) == [
        (1, "/b", 3),
        (2, "/a", 2),
    ]

    remaining_lines = (
        [get("10:06:07", "/c")] * 2
        + [get("10:05:03", "/a")]
        + [get("10:16:10", "/d")] * 2
    )
    final_df = run_batch(
        [*remaining_lines, get("10:05:04", "/a"), get("10:16:11", "/a", "POST")],
        end_of_input=True,
    )
    assert collect_ranking(final_df) == [(1, "/b", 3), (2, "/a", 2)]
    assert collect_ranking(final_df, first_window_end + 5000) == [
        (1, "/a", 3),
        (2, "/b", 3),
        (3, "/c", 1),
    ]
    totals_df = final_df.agg(F.count_distinct("window_end"), F.count("*"), F.sum("cnt"))
    assert collect_sorted_rows(totals_df) == [(253, 492, 1319)]
    too_late_df = spark.read.parquet(str(tmp_path / "output/too_late"))
    assert collect_sorted_rows(too_late_df.select("arrival_no", "url")) == [(12, "/a")]


def test_end_of_input_without_new_files_flushes_open_url_windows(on_lines):
    run_batch = on_lines(run_hot_urls)
    assert run_batch([get("10:05:01", "/a")]).isEmpty()
    assert run_batch([], end_of_input=True).count() == 120


def test_event_of_any_type_closes_window_permanently(on_rows):
    run_batch = on_rows(
        run_closed_item_rankings, BEHAVIOR_EVENTS, windows=Windows.tumbling(HOUR)
    )
    assert run_batch([(1, 1, 5, 1, "pv", T0), (2, 1, 5, 1, "buy", T0 + 3599)]) == []
    assert run_batch([(3, None, None, None, None, T0 + 3600)]) == [
        (T0_MS + HOUR, 1, 5, 1)
    ]
    assert run_batch([(4, 1, 5, 1, "pv", T0)], end_of_input=True) == [
        (T0_MS + HOUR, 1, 5, 1)
    ]


def test_rejects_files_out_of_arrival_order(on_rows):
    run_batch = on_rows(run_too_late_requests, ACCESS_EVENTS)
    run_batch([(5, "a", "-", T0_MS, "GET", "/")])
    with pytest.raises(StreamingQueryException, match="out of arrival order"):
        run_batch([(4, "a", "-", T0_MS, "GET", "/")])


def test_late_request_merges_two_open_sessions(on_rows):
    run_batch = on_rows(run_site_visits, ACCESS_EVENTS, max_delay_ms=HOUR)
    assert (
        run_batch([(1, "a", "-", 0, "GET", "/"), (2, "a", "-", HOUR, "GET", "/")]) == []
    )
    assert run_batch([(3, "a", "-", HOUR // 2, "POST", "/")]) == []
    assert run_batch([(4, "b", "-", 3 * HOUR, "GET", "/")]) == [("a", 0, HOUR, 3, 2)]
    assert run_batch([], end_of_input=True) == [
        ("a", 0, HOUR, 3, 2),
        ("b", 3 * HOUR, 3 * HOUR, 1, 1),
    ]


def test_timeout_fires_after_event_time_passes_deadline(on_rows):
    run_batch = on_rows(run_abandoned_carts, BEHAVIOR_EVENTS, max_delay_ms=MINUTE)
    assert run_batch([(1, 1, 5, 1, "cart", T0), (2, 2, 5, 1, "cart", T0)]) == []
    assert (
        run_batch([(3, 2, 5, 1, "buy", T0 + 3600), (4, 3, 5, 1, "buy", T0 + 3660)])
        == []
    )
    already_purchased_cart = (5, 3, 5, 1, "cart", T0 + 3600)
    pending_cart = (6, 4, 5, 1, "cart", T0 + 3661)
    assert run_batch([already_purchased_cart, pending_cart]) == [(1, 1, 5, T0 + 3600)]
    assert run_batch([], end_of_input=True) == [
        (1, 1, 5, T0 + 3600),
        (6, 4, 5, T0 + 7261),
    ]


def test_late_requests_can_retract_spike(on_rows):
    run_batch = on_rows(run_url_spikes, ACCESS_EVENTS)
    spike = [(arrival_no, "a", "-", T0_MS, "GET", "/") for arrival_no in range(6)]
    assert run_batch(spike, end_of_input=True) == [(T0_MS + MINUTE, "/", 6, 0)]
    earlier_spike = [
        (arrival_no, "a", "-", T0_MS - 10 * MINUTE, "GET", "/")
        for arrival_no in range(6, 26)
    ]
    assert run_batch(earlier_spike, end_of_input=True) == [
        (T0_MS - 9 * MINUTE, "/", 20, 0)
    ]


def test_keeps_rows_at_max_delay_boundary(on_rows):
    run_batch = on_rows(run_dedupe, BEHAVIOR_EVENTS, max_delay_ms=MINUTE)
    run_batch([(1, 1, 5, 1, "pv", T0), (2, 1, 5, 1, "pv", T0 + 60)])
    result = run_batch(
        [(3, 1, 5, 1, "pv", T0), (4, 2, 5, 1, "pv", T0), (5, 3, 5, 1, "pv", T0 - 1)]
    )
    assert result == [
        (1, 5, 1, "pv", T0),
        (1, 5, 1, "pv", T0 + 60),
        (2, 5, 1, "pv", T0),
    ]


def test_events_with_null_timestamp_are_quarantined(spark, tmp_path, on_rows):
    assert on_rows(run_dedupe, BEHAVIOR_EVENTS)([(1, 1, 5, 1, "pv", None)]) == []
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output/quarantine"))
    ) == [(1, 1, 5, 1, "pv", None)]


def test_view_arriving_after_its_purchase_is_joined(on_rows):
    run_batch = on_rows(run_view_purchase_pairs, BEHAVIOR_EVENTS, max_delay_ms=HOUR)
    assert run_batch([(1, 1, 5, 1, "buy", T0 + 3600)]) == []
    assert run_batch([(2, 1, 5, 1, "pv", T0), (3, 1, 5, 1, "pv", T0 + 3601)]) == [
        (1, 2, 1, 5, 3600)
    ]


def test_partial_count_for_later_hour_closes_earlier_window(on_rows):
    run_batch = on_rows(run_merge_view_counts, VIEW_COUNT_PARTIALS, max_delay_ms=HOUR)
    assert run_batch([(1, T0_MS, 0, 5), (2, T0_MS + HOUR, 0, 1)]) == []
    result = run_batch(
        [(1, T0_MS, 0, 5), (3, T0_MS, 0, 5), (4, T0_MS + 2 * HOUR, 0, 1)]
    )
    assert result == [(T0_MS, 10, 2)]


@pytest.mark.parametrize(
    "job", [run_hot_items, run_hot_items_sql, run_hot_urls, run_page_views]
)
def test_job_without_input_files_returns_no_rows(on_lines, job):
    assert on_lines(job)([], end_of_input=True).isEmpty()


def test_missing_feed_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        BEHAVIOR_EVENTS.stream(spark, str(tmp_path))


def test_rejects_restart_with_different_window_size(spark, tmp_path):
    source = TextFiles(str(LandingZone(tmp_path, "lines").folder))
    config = Run(str(tmp_path / "output"))
    run_page_views(spark, source, config)
    with pytest.raises(ValueError, match="was written with"):
        run_page_views(spark, source, config, size_ms=MINUTE)


def read_diverted_rows(spark, tmp_path, *columns):
    return collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output/diverted")).select(*columns)
    )


def test_month_old_file_arriving_after_restart_is_counted(spark, tmp_path):
    landing_zone = LandingZone(tmp_path, "lines")
    config = Run(str(tmp_path / "output"))
    landing_zone.drop_lines([view(1, 1, 0)])
    run_page_views(spark, TextFiles(str(landing_zone.folder)), config)
    landing_zone.drop_lines([view(2, 1, 1)])
    os.utime(landing_zone.folder / "part-002.log", (0, T0 - 31 * 86_400))
    assert collect_sorted_rows(
        run_page_views(spark, TextFiles(str(landing_zone.folder)), config)
    ) == [(T0_MS + HOUR, 2)]


def test_rejects_conflicting_file_name_and_mtime_order_across_batches(spark, tmp_path):
    landing_zone = LandingZone(tmp_path, "lines")
    landing_zone.drop_lines([get("10:00:00", "/a")])
    landing_zone.drop_lines([get("11:00:00", "/b")])
    os.utime(landing_zone.folder / "part-002.log", (0, T0 - 5))
    single_batch_df = run_hot_urls(
        spark, TextFiles(str(landing_zone.folder)), Run(str(tmp_path / "together"))
    )
    assert single_batch_df.count() == 240
    multi_batch_source = TextFiles(str(landing_zone.folder), files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="out of arrival order"):
        run_hot_urls(spark, multi_batch_source, Run(str(tmp_path / "apart")))


def test_far_future_timestamp_closes_no_windows_and_late_view_is_diverted(
    spark, tmp_path, on_lines
):
    run_batch = on_lines(run_live_traffic, max_delay_ms=2 * HOUR)
    assert run_batch([view(1, 1, 0), "1,1,1,pv,9999999999", "broken"]).isEmpty()
    window_closing_view = view(1, 1, 3 * 3600)
    late_view = view(7, 1, 5)
    result_df = run_batch(
        [view(i % 10, 1, i) for i in range(100)] + [window_closing_view, late_view],
        end_of_input=True,
    )
    assert collect_sorted_rows(result_df) == [
        (T0_MS + HOUR, 101, 10, 104),
        (T0_MS + 4 * HOUR, 1, 1, None),
        (10_000_000_800_000, 1, 1, None),
    ]
    assert read_diverted_rows(spark, tmp_path, "arrival_no", "user_id", "missed") == [
        (105, 7, 1)
    ]


def test_state_store_job_records_every_rejected_row(spark, tmp_path, on_rows):
    run_batch = on_rows(run_merge_view_counts, VIEW_COUNT_PARTIALS, max_delay_ms=0)
    assert run_batch([(1, T0_MS, 0, 5), (2, 10**13, 0, 1)]) == []
    assert run_batch([(3, T0_MS, 0, 5), (4, T0_MS + HOUR, 0, 1)]) == [(T0_MS, 10, 2)]
    assert run_batch([(5, T0_MS, 0, 5)], end_of_input=True) == [
        (T0_MS, 10, 2),
        (T0_MS + HOUR, 1, 1),
    ]
    assert read_diverted_rows(spark, tmp_path, "partial_no", "diverted_as") == [
        (2, "ahead"),
        (5, "late"),
    ]


def test_running_job_prints_each_window_once_on_close(spark, tmp_path, capsys):
    landing_zone = LandingZone(tmp_path, "lines")
    output_dir = str(tmp_path / "output")
    source = TextFiles(str(landing_zone.folder))
    config = Run(output_dir, every_ms=200, console=True)

    def capture_output_until_commit(batch_id):
        with ThreadPoolExecutor() as pool:
            future = pool.submit(run_page_views, spark, source, config)
            commit_path = tmp_path / f"output/checkpoints/results/commits/{batch_id}"
            deadline = time.monotonic() + 180
            while not (
                commit_path.exists() or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)
            for query in spark.streams.active:
                query.stop()
            future.result()
        return list(map(json.loads, capsys.readouterr().out.splitlines()))

    landing_zone.drop_lines([view(1, 1, 0), view(1, 1, 9), view(1, 1, 3600)])
    assert capture_output_until_commit(0) == [{"window_end": T0_MS + HOUR, "pv": 2}]
    delete_last_commit(output_dir)
    landing_zone.drop_lines([view(1, 1, 7200)])
    assert capture_output_until_commit(1) == [{"window_end": T0_MS + 2 * HOUR, "pv": 1}]


def test_restart_prints_only_changed_open_windows(spark, tmp_path, capsys):
    landing_zone = LandingZone(tmp_path, "lines")
    config = Run(str(tmp_path / "output"), console=True)
    for lines in ([view(1, 1, 0), view(1, 1, 3600)], None, [view(1, 1, 3601)]):
        if lines:
            landing_zone.drop_lines(lines)
        run_page_views(spark, TextFiles(str(landing_zone.folder)), config)
    assert [
        json.loads(line)["pv"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 1, 2]


def test_rejects_options_that_have_no_effect(spark, tmp_path, empty_dir):
    requests_df = ACCESS_EVENTS.stream(spark, empty_dir)
    output_dir = str(tmp_path)
    with pytest.raises(ValueError, match="takes no maximum delay"):
        run_client_bursts(requests_df, Run(output_dir, max_delay_ms=0))
    with pytest.raises(ValueError, match="needs a maximum delay"):
        run_site_visits(requests_df, Run(output_dir, every_ms=1000))


def test_sql_view_includes_counts_of_unranked_items(spark, tmp_path, on_lines):
    run_batch = on_lines(
        run_hot_items_sql, max_delay_ms=0, windows=Windows.tumbling(HOUR), n=1
    )
    run_batch([view(1, 5, 0)] * 3 + [view(1, 6, 0)])
    run_batch([view(1, 6, 1), view(1, 7, 2), view(1, 8, 3600)])
    delete_last_commit(tmp_path / "output")
    run_batch([view(1, 8, 3601), view(1, 9, 3601), view(1, 5, 4)])
    counts_df = spark.sql("SELECT item_id, cnt FROM item_counts")
    assert collect_sorted_rows(counts_df) == [(5, 3), (6, 2), (7, 1), (8, 2), (9, 1)]
    assert read_diverted_rows(spark, tmp_path, "item_id", "diverted_as") == [
        (5, "late")
    ]


def test_history_retains_every_url_ranking_revision(tmp_path, on_lines):
    run_batch = on_lines(run_url_revisions, windows=Windows.tumbling(5000))

    def make_requests(urls):
        return [get("10:05:01", f"/{url}") for url in urls]

    assert run_batch(
        [*make_requests("a" * 8 + "b" * 5 + "c" * 4), get("10:05:06", "/", "POST")]
    ).isEmpty()
    assert run_batch([get("10:05:07", "/", "POST"), *make_requests("ab")]).count() == 3
    delete_last_commit(tmp_path / "output")
    history_df = run_batch([*make_requests("b"), get("10:05:08", "/", "POST")]).select(
        "revision", "url", "cnt"
    )
    assert collect_sorted_rows(history_df) == [
        *[(0, "/a", 8), (0, "/b", 5), (0, "/c", 4)],
        *[(1, "/a", 9), (1, "/b", 7), (1, "/c", 4)],
    ]
