"""Tests for table writes under reruns, overlapping loads and crashes."""

import datetime

import pytest

from footfall import reports
from footfall.functions.time import DAY, HOUR
from footfall.plans import get_report_sql
from footfall.plans.items.history import backfill_item_rankings
from footfall.plans.shoppers.profiles import UserProfiles
from footfall.plans.traffic.maintained import hourly_traffic_table
from footfall.plans.urls.history import backfill_url_rankings
from footfall.sinks import tables
from footfall.sinks.tables import Table, by_window_date
from footfall.sinks.upserts import UpsertTable
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS
from footfall.sources.loads import split_into_loads
from footfall.streaming.results import add_up, sum_by_window
from tests.support import (
    T0,
    T0_MS,
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
)

SCHEMA = "window_end BIGINT, pv BIGINT"


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, by_window_date())
    table.merge(create_df(spark, [(0, 1), (DAY, 1)], SCHEMA), add_up, "first")
    original_files = list_parquet_files(tmp_path / "window_date=1970-01-01")
    for _ in range(2):
        table.merge(
            create_df(spark, [(DAY, 5), (2 * DAY, 5)], SCHEMA), add_up, "second/load"
        )
    assert collect_sorted_rows(table.read()) == [(0, 1), (DAY, 6), (2 * DAY, 5)]
    assert list_parquet_files(tmp_path / "window_date=1970-01-01") == original_files


def test_uncommitted_merge_is_rolled_back_by_next_merge(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), SCHEMA, by_window_date())
    table.merge(create_df(spark, [(0, 1)], SCHEMA), add_up, "first")
    second_df = create_df(spark, [(0, 10), (DAY, 10)], SCHEMA)
    original_overwrite = tables.overwrite_partitions

    def overwrite_then_fail(*args):
        original_overwrite(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "overwrite_partitions", overwrite_then_fail)
        table.merge(second_df, add_up, "second")

    assert list_parquet_files(tmp_path / "_merges")
    table.merge(create_df(spark, [(0, 100)], SCHEMA), add_up, "third")
    assert collect_sorted_rows(table.read()) == [(0, 101)]
    table.merge(second_df, add_up, "second")
    assert collect_sorted_rows(table.read()) == [(0, 111), (DAY, 10)]


def test_upserts_are_idempotent_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, by_window_date(), sum_by_window, 2
    )
    for load_id in (1, 1, 10, 1, 100, 10, 1000, 10_000, 100):
        table.add(create_df(spark, [(0, load_id)], SCHEMA), load_id)
    assert collect_sorted_rows(table.read()) == [(0, 11_111)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("pv")) == [
        (1111,)
    ]


def test_partially_failed_load_does_not_undercount_visitors(
    spark, tmp_path, monkeypatch
):
    table = hourly_traffic_table(spark, str(tmp_path))
    single_view_df = create_df(spark, [(1, 7, 1, 1, "pv", T0)], BEHAVIOR_EVENTS.schema)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "add", lambda *_: 1 / 0)
        table.apply(single_view_df, "first")
    for load_id in ("second", "first"):
        table.apply(single_view_df, load_id)
    assert collect_sorted_rows(table.result.read()) == [(T0_MS + HOUR, 2, 1)]


def test_loads_are_idempotent_and_resumable(spark, tmp_path, awkward_dir):
    first_load, second_load = split_into_loads(
        BEHAVIOR_EVENTS.read(spark, awkward_dir), 2
    ).items()
    for load_id, load_df in (second_load, first_load, second_load):
        profiles = UserProfiles(spark, str(tmp_path / "profiles"))
        traffic = hourly_traffic_table(spark, str(tmp_path / "traffic"))
        profiles.apply(load_df, load_id)
        traffic.apply(load_df, load_id)
    assert_tables_equal(
        profiles.read(),
        run_sql(get_report_sql(reports.user_profile_upsert), awkward_dir),
    )
    expected_traffic = run_sql(
        get_report_sql(reports.hourly_traffic_upsert), awkward_dir
    )
    assert_tables_equal(traffic.result.read(), expected_traffic)


def test_item_backfill_overwrites_only_target_date(spark, tmp_path):
    def backfill(item_ids, date=None):
        rows = [(1, 1, item_id, 1, "pv", T0 - 1800) for item_id in item_ids]
        events = create_df(spark, rows, BEHAVIOR_EVENTS.schema)
        rankings = backfill_item_rankings(events, str(tmp_path), date)
        return collect_sorted_rows(rankings.groupBy("item_id").count())

    assert backfill([5]) == [(5, 12)]
    assert backfill([6], datetime.date(2024, 1, 1)) == [(5, 5), (6, 7)]
    assert backfill([], datetime.date(2023, 12, 31)) == [(6, 7)]


def test_url_backfill_fully_overwrites_only_target_windows(spark, tmp_path):
    def backfill(urls, window_end_range=None):
        rows = [(1, "a", "-", T0_MS + HOUR, "GET", url) for url in urls]
        requests = create_df(spark, rows, ACCESS_EVENTS.schema)
        rankings = backfill_url_rankings(requests, str(tmp_path), window_end_range)
        return collect_sorted_rows(rankings.groupBy("url").count())

    assert (
        backfill(["/a", "/b"]) == backfill(["/a", "/b"]) == [("/a", 120), ("/b", 120)]
    )
    last_two_window_ends = (T0_MS + HOUR + 595_000, T0_MS + HOUR + 600_000)
    assert backfill(["/c"], last_two_window_ends) == [
        ("/a", 118),
        ("/b", 118),
        ("/c", 2),
    ]
