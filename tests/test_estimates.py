"""Compare estimates with exact counts on feeds whose user cardinality exceeds sketch capacity."""

import bisect

import duckdb
import pytest

from footfall import reports
from tests.support import T0, T0_MS, collect_sorted_rows, run_sql, write_feeds

VIEWS_SUBQUERY = (
    "(SELECT * FROM behavior_events WHERE behavior = 'pv' AND ts IS NOT NULL)"
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    feed_dir = write_feeds(tmp_path_factory.mktemp("crowded"))
    feed_queries = {
        "behavior_events": f"""
            SELECT i AS arrival_no, (hash(i) % 150000)::BIGINT AS user_id,
                   pow(1e9, (hash(i, 1) % 1000000) / 1e6)::BIGINT AS item_id,
                   (i % 3)::INTEGER AS category_id, 'pv' AS behavior, {T0 - 3600} + i // 40 AS ts
            FROM range(300000) AS numbers(i)""",
        "access_events": f"""
            SELECT i AS arrival_no, 'host' || hash(i) % 40000 AS ip, '-' AS user_id,
                   {T0_MS} + i * 20 - (hash(i, 1) % 90000)::BIGINT AS ts_ms,
                   'GET' AS http_method, '/' AS url
            FROM range(60000) AS numbers(i)""",
    }
    with duckdb.connect() as connection:
        for feed, query in feed_queries.items():
            connection.sql(f"COPY ({query}) TO '{feed_dir}/{feed}.parquet'")
    return feed_dir


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_close(result_df, exact):
    estimated, exact = collect_sorted_rows(result_df), collect_sorted_rows(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact] != []
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.05, 2
    )


def test_hourly_visitors(spark, data_dir):
    exact_sql = f"""
        SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000, count(*), count(DISTINCT user_id)
        FROM {VIEWS_SUBQUERY} GROUP BY ALL"""
    estimates_df = reports.approx_unique_visitors(spark, data_dir)
    assert_last_column_close(estimates_df, run_sql(exact_sql, data_dir))


def test_visitor_rollup(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(span, 'all'), coalesce(category_id::VARCHAR, 'all'),
               count(*), count(DISTINCT user_id)
        FROM (SELECT *, epoch_ms(ts * 1000)::DATE::VARCHAR AS span FROM {VIEWS_SUBQUERY})
        WHERE user_id IS NOT NULL AND category_id IS NOT NULL
        GROUP BY CUBE (span, category_id)"""
    estimates_df = reports.approx_visitor_rollup(spark, data_dir)
    assert_last_column_close(estimates_df, run_sql(exact_sql, data_dir))


def test_sliding_clients(spark, data_dir):
    exact_sql = """
        SELECT (ts_ms // 5000 + i) * 5000, count(*), count(DISTINCT ip)
        FROM access_events, range(1, 121) AS offsets(i)
        WHERE http_method = 'GET' AND ip IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL"""
    estimates_df = reports.approx_sliding_clients(spark, data_dir)
    assert_last_column_close(estimates_df, run_sql(exact_sql, data_dir))


def test_heavy_items(spark, data_dir):
    exact_sql = f"""
        SELECT epoch_ms(ts * 1000)::DATE AS event_date, item_id, count(*),
               (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT
        FROM {VIEWS_SUBQUERY} WHERE item_id IS NOT NULL GROUP BY event_date, item_id"""
    exact_counts = {
        row[:2]: row[2:] for row in collect_sorted_rows(run_sql(exact_sql, data_dir))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_heavy_items(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for key, (estimate, day_pv) in estimates.items():
        count, total = exact_counts[key]
        assert day_pv == total
        assert count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total


def test_audience_overlap(spark, data_dir):
    exact_sql = """
        SELECT category_id, list(DISTINCT user_id) FROM behavior_events
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""
    audiences = {
        category: set(ids)
        for category, ids in collect_sorted_rows(run_sql(exact_sql, data_dir))
    }
    pairs = collect_sorted_rows(reports.approx_audience_overlap(spark, data_dir))
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in audiences for b in audiences if a < b
    ]
    for a, b, intersection_size, union_size in pairs:
        exact_union_size = len(audiences[a] | audiences[b])
        expected = (len(audiences[a] & audiences[b]), exact_union_size)
        assert (intersection_size, union_size) == pytest.approx(
            expected, abs=max(2, 0.05 * exact_union_size)
        )
        assert 0 <= intersection_size <= union_size


def test_audience_overlap_uses_top_20_categories_by_views(spark, sample_dir):
    top_categories_sql = """
        SELECT category_id FROM behavior_events
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL
        GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 20"""
    top_categories = [
        category
        for (category,) in collect_sorted_rows(run_sql(top_categories_sql, sample_dir))
    ]
    pairs = collect_sorted_rows(reports.approx_audience_overlap(spark, sample_dir))
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in top_categories for b in top_categories if a < b
    ]


def test_lag_percentiles(spark, data_dir):
    exact_sql = """
        SELECT (ts_ms // 3600000 + 1) * 3600000, list_sort(list(newest - ts_ms))
        FROM (SELECT ts_ms, max(ts_ms) OVER (ORDER BY arrival_no) AS newest FROM access_events)
        WHERE ts_ms IS NOT NULL GROUP BY ALL"""
    hourly_rows = collect_sorted_rows(reports.approx_lag_percentiles(spark, data_dir))
    for row, (window_end, lags) in zip(
        hourly_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert (row[0], row[1], row[-1]) == (window_end, len(lags), lags[-1])
        for quantile, value in zip((0.90, 0.95, 0.99), row[2:5], strict=True):
            assert value in lags
            assert bisect.bisect_right(lags, value) >= (quantile - 0.005) * len(lags)
            assert bisect.bisect_left(lags, value) <= (quantile + 0.005) * len(lags)
