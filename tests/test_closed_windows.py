"""Test that closed-window jobs persist only the state later batches need, using synthetic events."""

import random

from footfall import reports
from footfall.plans import get_report_sql
from footfall.plans.lateness.live import run_closed_item_rankings
from footfall.sources.feeds import BEHAVIOR_EVENTS
from footfall.streaming.runner import Run
from tests.support import (
    T0,
    LandingZone,
    assert_tables_equal,
    recorded_stages,
    run_sql,
    write_feeds,
)

SQL = get_report_sql(reports.hot_items_closed_windows)


def test_closed_window_counts_are_not_persisted_or_reread(spark, tmp_path):
    events = [(n, 1, n % 997, 1, "pv", T0 + 5 * n) for n in range(20_000)]
    data_dir = write_feeds(tmp_path, behavior_events=events)
    with recorded_stages(spark) as stages:
        ranking_df = reports.hot_items_closed_windows(spark, data_dir)
    assert_tables_equal(ranking_df, run_sql(SQL, data_dir))
    assert sum(stage.inputRecords() for stage in stages) < 1.2 * len(events)
    assert sum(stage.outputRecords() for stage in stages) < 0.2 * len(events)


def test_handles_nulls_duplicates_and_open_window_boundaries(spark, tmp_path):
    rng = random.Random(0)
    landing_zone = LandingZone(tmp_path / "input", BEHAVIOR_EVENTS.name)
    events = []

    def write_batch(offset_seconds):
        rows = [
            (
                n,
                None,
                rng.choice([1, 2, 3, 4, None]),
                None,
                rng.choice(["pv"] * 5 + [None]),
                ts,
            )
            for n, ts in enumerate(
                [None if s is None else T0 + s for s in offset_seconds], len(events)
            )
        ]
        landing_zone.drop_rows(rows + rows[::5])
        events.extend(rows + rows[::5])

    write_batch([])
    write_batch([None, None])
    for max_offset in (7199, 7200, 10_801, 18_000):
        boundaries = [
            max_offset - lag + delta
            for lag in (7200, 3900, 3600, 300)
            for delta in (-1, 0, 1)
        ]
        write_batch([*sorted(boundaries * 3), None, max_offset, *boundaries])
    stream = BEHAVIOR_EVENTS.stream(spark, str(tmp_path / "input"), files_per_batch=1)
    ranking_df = run_closed_item_rankings(stream, Run(str(tmp_path / "output")))
    assert_tables_equal(
        ranking_df, run_sql(SQL, write_feeds(tmp_path, behavior_events=events))
    )
