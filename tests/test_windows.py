"""Compare window aggregates, rankings and lateness with brute force across sizes and slides."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.lateness import (
    Lateness,
    accepted_spans,
    compute_late_updates,
    find_dropped_events,
    with_event_clock,
)
from footfall.operators.ranking import sliding_top_n
from footfall.operators.windows import (
    Windows,
    distinct_runs,
    explode_windows,
    sum_spans,
    window_counts,
)
from footfall.session import materialize
from tests.support import create_df, collect_sorted_rows

SCHEMA = "arrival_no BIGINT, key BIGINT, member BIGINT, time_ms BIGINT"
WINDOW_CONFIGS = [Windows(10, 10), Windows(12, 3), Windows(10, 4)]

events_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.none() | st.integers(0, 3), st.integers(-20, 30)),
    min_size=30,
    max_size=120,
).map(lambda rows: [(arrival_no, *row) for arrival_no, row in enumerate(rows)])
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def expected_window_ends(windows, time_ms):
    starts = range(time_ms - windows.size_ms + 1, time_ms + 1)
    return [
        start + windows.size_ms for start in starts if start % windows.slide_ms == 0
    ]


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
@hypothesis_settings
@given(events=events_strategy, n=st.integers(1, 3))
def test_counts_distinct_counts_and_rankings_match_brute_force(
    spark, windows, events, n
):
    counts, members = Counter(), defaultdict(set)
    for _, key, member, time_ms in events:
        for end in expected_window_ends(windows, time_ms):
            counts[key, end] += 1
            members[key, end] |= {member} - {None}
    entries_by_window = defaultdict(list)
    for (key, end), count in counts.items():
        entries_by_window[end].append((-count, key))
    events_df = create_df(spark, events, SCHEMA)

    assert collect_sorted_rows(window_counts(events_df, windows, ["key"])) == sorted(
        (*group, count) for group, count in counts.items()
    )
    distinct_counts_df = explode_windows(
        distinct_runs(events_df, windows, ["key"], "member"), windows
    )
    assert collect_sorted_rows(
        distinct_counts_df.select("key", "window_end", "cnt", "members")
    ) == sorted((*group, count, len(members[group])) for group, count in counts.items())
    assert collect_sorted_rows(sliding_top_n(events_df, windows, "key", n)) == sorted(
        (end, rank, key, -negated_count)
        for end, entries in entries_by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(entries)[:n], start=1)
    )


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
@hypothesis_settings
@given(events=events_strategy, disorder=st.integers(0, 4), allowed=st.integers(0, 15))
def test_lateness_matches_row_by_row_processing(
    spark, windows, events, disorder, allowed
):
    counts, expected_updates, expected_dropped, watermark = (
        Counter(),
        [],
        [],
        float("-inf"),
    )
    for arrival_no, key, _, time_ms in events:
        open_window_ends = [
            end
            for end in expected_window_ends(windows, time_ms)
            if watermark < end - 1 + allowed
        ]
        if not open_window_ends:
            expected_dropped.append((arrival_no, watermark))
        for end in open_window_ends:
            counts[key, end] += 1
            if watermark >= end - 1:
                expected_updates.append((arrival_no, end, key, counts[key, end]))
        watermark = max(watermark, time_ms - disorder)
    events_df = materialize(with_event_clock(create_df(spark, events, SCHEMA)))
    policy = Lateness(disorder, allowed)

    runs = sum_spans(
        accepted_spans(events_df, windows, policy, ["key"]), windows, ["key"]
    )
    assert collect_sorted_rows(
        explode_windows(runs, windows).select("key", "window_end", "cnt")
    ) == sorted((*group, count) for group, count in counts.items())
    assert (
        collect_sorted_rows(compute_late_updates(events_df, windows, policy, "key"))
        == expected_updates
    )
    dropped_df = find_dropped_events(events_df, windows, policy)
    assert (
        collect_sorted_rows(dropped_df.select("arrival_no", "watermark_ms"))
        == expected_dropped
    )


def test_top_n_pruning_retains_key_with_short_spike(spark):
    baseline_events = [
        (0, key, None, time_ms) for key in (1, 2) for time_ms in range(0, 48, 3)
    ]
    events_df = create_df(spark, baseline_events + [(0, 9, None, 20)] * 5, SCHEMA)
    ranking = sliding_top_n(events_df, Windows(12, 3), "key", 2).filter("key = 9")
    assert collect_sorted_rows(ranking) == [(end, 1, 9, 5) for end in (21, 24, 27, 30)]


@pytest.mark.parametrize("size, slide", [(10, 0), (10, 11), (-1, -1)])
def test_invalid_window_config_raises_value_error(size, slide):
    with pytest.raises(ValueError, match="slide"):
        Windows(size, slide)
