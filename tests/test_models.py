"""Evaluate trained models against held-out data, simple baselines and brute-force results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall import reports
from footfall.operators import sizing
from footfall.plans import get_report_sql
from footfall.plans.models import DEFAULT_CUTOFF_TS as CUT
from footfall.plans.models.forecast import forecast_categories
from footfall.plans.models.propensity import score_shoppers
from footfall.plans.models.recommendations import recommend_items
from footfall.plans.models.segments import segment_users
from footfall.sources.feeds import BEHAVIOR_EVENTS
from tests.support import (
    T0_MS,
    assert_tables_equal,
    create_df,
    recorded_stages,
    collect_sorted_rows,
    run_sql,
    write_feeds,
)


@pytest.fixture(scope="module")
def events(spark, sample_dir):
    return BEHAVIOR_EVENTS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def category_of(sample_dir):
    sql = """
        SELECT item_id, mode(category_id) FROM behavior_events
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    return dict(collect_sorted_rows(run_sql(sql, sample_dir)))


def create_shop_events_df(spark, rows):
    return create_df(
        spark,
        [(arrival_no, *row) for arrival_no, row in enumerate(rows)],
        BEHAVIOR_EVENTS.schema,
    )


@pytest.mark.parametrize(
    "model", [recommend_items, score_shoppers, forecast_categories]
)
def test_events_at_or_after_cutoff_do_not_leak_into_predictions(events, model):
    label_columns = ["bought", "actual_pv"]
    expected_df = model(events.filter(f"ts < {CUT}"), CUT).drop(*label_columns)
    assert_tables_equal(model(events, CUT).drop(*label_columns), expected_df.toArrow())


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    sql = f"""
        SELECT DISTINCT user_id, item_id, ts >= {CUT} FROM behavior_events
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL"""
    seen, holdout = defaultdict(set), defaultdict(set)
    for user, item, is_holdout in collect_sorted_rows(run_sql(sql, sample_dir)):
        (holdout if is_holdout else seen)[user].add(item)
    viewer_counts = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recommendations = defaultdict(list)
    for user, _, item in collect_sorted_rows(
        reports.item_recommendations(spark, sample_dir)
    ):
        recommendations[user].append(item)

    hits = baseline_hits = 0
    assert recommendations.keys() == seen.keys()
    for user, items in recommendations.items():
        unseen = [item for item in popular_items if item not in seen[user]]
        assert len(items) == len(set(items) & set(unseen)) == 10
        hits += len(holdout[user].intersection(items))
        baseline_hits += len(holdout[user].intersection(unseen[:10]))
    assert hits > 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    get_category = lambda item: item % 4 or None
    seen = {
        user: rng.sample(range(60), rng.choice([1, 5, 20, 57, 60]))
        for user in range(40)
    }
    rows = [
        (user, item, get_category(item), "pv", 0)
        for user in seen
        for item in seen[user]
    ]
    item_views = Counter(row[1] for row in rows)
    category_views = Counter(row[2] for row in rows)

    def score(user, item):
        affinity = sum(
            get_category(other) == get_category(item)
            for other in seen[user]
            if get_category(other)
        )
        return (
            affinity / category_views[get_category(item)] + 10 / len(rows)
        ) * item_views[item]

    def get_top_items(user):
        unseen = set(range(60)) - set(seen[user])
        return sorted(unseen, key=lambda item: (-score(user, item), item))[:10]

    null_and_duplicate_rows = [
        (None, 1, 1, "pv", 0),
        (1, None, 1, "pv", 0),
        (1, 70, 1, "pv", None),
        *rows[:9],
    ]
    assert collect_sorted_rows(
        recommend_items(
            create_shop_events_df(spark, rows + null_and_duplicate_rows), cut_ts=1
        )
    ) == [
        (user, rank, item)
        for user in seen
        for rank, item in enumerate(get_top_items(user), start=1)
    ]


def test_ranking_task_count_scales_with_recommendation_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    recommendations_df = recommend_items(
        create_shop_events_df(spark, [(n, n % 50, 1, "pv", 0) for n in range(300)]), 1
    )
    with recorded_stages(spark) as stages:
        assert len(collect_sorted_rows(recommendations_df)) == 3000
    ranking_stage = stages[-1]
    assert 0 < ranking_stage.shuffleReadRecords() <= 200 * ranking_stage.numTasks()


def test_buyers_score_higher_than_non_buyers(spark, sample_dir):
    _, scores, bought = map(
        np.array,
        zip(*collect_sorted_rows(reports.purchase_propensity(spark, sample_dir))),
    )
    user_count_sql = (
        f"SELECT count(DISTINCT user_id) FROM behavior_events WHERE ts < {CUT}"
    )
    assert [(len(scores),)] == collect_sorted_rows(run_sql(user_count_sql, sample_dir))
    assert (np.sign(scores[bought][:, None] - scores[~bought]).mean() + 1) / 2 >= 0.7
    assert 0.5 <= scores.mean() / bought.mean() <= 2


def test_propensity_falls_back_to_base_rate_without_prior_purchases(spark):
    rows = [
        (1, None, None, None, 0),
        (1, 1, 1, "buy", CUT + 86_400),
        (2, 1, 1, "pv", CUT - 1),
    ]
    rows += [(2, 1, 1, "buy", CUT), (3, 1, 1, "buy", CUT), (4, 1, 1, "pv", None)]
    assert collect_sorted_rows(
        score_shoppers(create_shop_events_df(spark, rows), CUT)
    ) == [(1, 0.2, False), (2, 0.2, True)]


def test_forecast_beats_weekly_mean_baseline(spark, sample_dir):
    sql = f"""
        SELECT category_id, (ts // 3600 + 1) * 3600000, count(*) FROM behavior_events
        WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts >= {CUT - 168 * 3600}
        GROUP BY ALL"""
    hourly_views = Counter(
        {row[:2]: row[2] for row in collect_sorted_rows(run_sql(sql, sample_dir))}
    )
    weekly_views = Counter()
    for (category, window_end), count in hourly_views.items():
        if window_end <= CUT * 1000:
            weekly_views[category] += count
    rows = collect_sorted_rows(reports.category_traffic_forecast(spark, sample_dir))
    window_ends = [(CUT + 3600 * hour) * 1000 for hour in range(1, 25)]
    assert [(*row[:2], row[3]) for row in rows] == [
        (category, end, hourly_views[category, end])
        for category in sorted(weekly_views)
        for end in window_ends
    ]
    squared_error = sum((forecast - actual) ** 2 for _, _, forecast, actual in rows)
    assert squared_error <= 0.9 * sum(
        (weekly_views[row[0]] / 168 - row[3]) ** 2 for row in rows
    )


def test_segments_have_lower_inertia_than_view_count_quartiles(spark, sample_dir):
    rows = np.array(collect_sorted_rows(reports.user_segments(spark, sample_dir)))
    features = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    clusters = [features[labels == label] for label in range(4)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) < compute_inertia(
        np.array_split(features[rows[:, 1].argsort(kind="stable")], 4)
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_few_distinct_user_profiles_get_separate_segments(spark, distinct):
    inactive_rows = [(user, None, None, None, None) for user in range(-200, 1)]
    active_rows = [
        (user, 1, 1, "pv", 0) for user in range(1, distinct) for _ in range(user)
    ]
    segments = collect_sorted_rows(
        segment_users(create_shop_events_df(spark, inactive_rows + active_rows))
        .select("pv", "segment")
        .distinct()
    )
    assert segments == [(n, n) for n in range(distinct)]


def test_robots_are_detected_and_excluded_from_ranking(spark, tmp_path):
    # Synthetic clients: single-session users, a shared office IP, and two robots.
    rng, human_requests = random.Random(0), []
    for user in range(300):
        ip = "office" if user < 40 else f"home{user}"
        start_ms = rng.randrange(20_000_000)
        for i in range(rng.randint(1, 40)):
            url = rng.choice(["/", f"/page{rng.randrange(30)}", "/style.css"])
            human_requests.append(
                (ip, f"name{user}", T0_MS + start_ms + i * 25_000, "GET", url)
            )
    human_requests += [(None, "-", T0_MS, "GET", "/"), ("odd", None, T0_MS, None, None)]
    robot_requests = [
        ("crawler", "-", T0_MS + i * 30_000, "GET", f"/p{i}") for i in range(600)
    ]
    robot_requests += [
        ("flooder", "-", T0_MS + i * 100, "GET", "/target") for i in range(200)
    ]

    def write_access_feed(dir_name, rows):
        (tmp_path / dir_name).mkdir()
        numbered_rows = [(arrival_no, *row) for arrival_no, row in enumerate(rows)]
        return write_feeds(tmp_path / dir_name, access_events=numbered_rows)

    mixed_dir = write_access_feed("mixed", human_requests + robot_requests)
    flagged_df = (
        reports.anomalous_clients(spark, mixed_dir).filter("is_robot").select("ip")
    )
    assert collect_sorted_rows(flagged_df) == [("crawler",), ("flooder",)]
    human_only_ranking = run_sql(
        get_report_sql(reports.hot_urls_backfill),
        write_access_feed("people", human_requests),
    )
    assert_tables_equal(
        reports.hot_urls_without_robots(spark, mixed_dir), human_only_ranking
    )
