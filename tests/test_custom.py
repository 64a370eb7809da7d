"""Tests for user-defined logic beyond what the built-in jobs use."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.operators.custom import (
    RowRules,
    aggregate_windows,
    apply_to_windows,
    pandas_rule,
    rank_windows,
)
from footfall.operators.events import filter_web_requests
from footfall.operators.ranking import top_n
from footfall.operators.windows import Windows
from footfall.plans.items.frequency import run_view_frequencies
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS, URL_COUNT_UPDATES
from footfall.streaming.keyed import KeyedProcessor, process_keyed
from footfall.streaming.runner import Run
from footfall.streaming.timeouts import build_timeout_processor
from tests.support import LandingZone, create_df, collect_sorted_rows, write_feeds


@pytest.fixture(scope="module")
def words(spark):
    rows = [("a", 1), ("A", 2), ("a", 9), ("b", 3), ("b", 12), (None, 4), ("c", None)]
    return create_df(spark, rows, "word STRING, at BIGINT")


@pytest.fixture
def by_word(spark):
    return RowRules(keys={"word": F.lower("word")}, time_ms=F.col("at"))


def test_row_rules_support_pandas_udf(words):
    upper_udf = F.pandas_udf(lambda text: text.str.upper(), "string")
    rules = RowRules(
        mapping={"loud": upper_udf("word")},
        where=F.col("at") < 10,
        keys={"key": F.col("loud")},
        time_ms=F.col("at"),
    )
    ranking_df = rank_windows(words, rules, Windows(10, 10))
    assert collect_sorted_rows(ranking_df) == [(10, 1, "A", 3), (10, 2, "B", 1)]


def test_sliding_window_aggregate_receives_individual_events(words, by_word):
    result_df = aggregate_windows(words, by_word, Windows(20, 10), [F.median("at")])
    assert collect_sorted_rows(result_df) == [
        (10, "a", 2.0),
        (10, "b", 3.0),
        (20, "a", 2.0),
        (20, "b", 7.5),
        (30, "b", 12.0),
    ]


def test_pandas_rule_can_emit_any_number_of_rows(words, by_word):
    def compute_gaps(group_key, events_pdf):
        return pd.DataFrame(
            {
                "word": group_key[1],
                "gap": events_pdf["at"].sort_values().diff().dropna(),
            }
        )

    rule = pandas_rule(compute_gaps, "word STRING, gap BIGINT")
    assert collect_sorted_rows(
        apply_to_windows(words, by_word, Windows(10, 10), rule)
    ) == [("a", 1), ("a", 7)]


def test_timeout_processor_supports_custom_keys_and_rules(spark, tmp_path):
    requests = [
        (1, "a", "-", 0, "GET", "/login"),
        (2, "b", "-", 0, "GET", "/login"),
        (3, "a", "-", 500, "POST", "/login"),
        (4, "b", "-", 501, "POST", "/login"),
    ]
    data_dir = write_feeds(tmp_path, access_events=requests)
    form_timeout_processor = build_timeout_processor(
        ["ip"],
        500,
        starts=F.col("http_method") == "GET",
        cancels=F.col("http_method") == "POST",
        on_timeout=lambda forms_df: forms_df.select(
            "ip", F.explode(F.lit(["log", "mail"])).alias("to")
        ),
    )
    events_df = filter_web_requests(ACCESS_EVENTS.stream(spark, data_dir))
    alerts_df = process_keyed(
        events_df, Run(str(tmp_path / "out")), form_timeout_processor
    )
    assert collect_sorted_rows(alerts_df) == [("b", "log"), ("b", "mail")]


def test_keyed_processor_buffers_window_and_ranks_at_deadline(spark, tmp_path):
    ranking_processor = KeyedProcessor(
        keys=["window_end"],
        on_event=lambda updates_df: updates_df.withColumn(
            "deadline_ms", F.col("window_end")
        ),
        merge=lambda state_df, keys: top_n(
            state_df, [*keys, "url"], "url", 1, "update_no"
        ).drop("rk"),
        on_deadline=lambda due_df: top_n(due_df, ["window_end"], "url", 1).select(
            "window_end", "url"
        ),
    )
    landing_zone = LandingZone(tmp_path, URL_COUNT_UPDATES.name)

    def run_batch(rows, end_of_input=False):
        landing_zone.drop_rows(rows)
        updates_df = URL_COUNT_UPDATES.stream(spark, str(tmp_path))
        config = Run(str(tmp_path / "out"), end_of_input=end_of_input, max_delay_ms=0)
        timestamped_df = updates_df.withColumn("time_ms", F.col("window_end"))
        return collect_sorted_rows(
            process_keyed(timestamped_df, config, ranking_processor)
        )

    assert run_batch([(1, "/a", 5, 9, 0), (2, "/b", 5, 4, 0)]) == []
    assert run_batch([(3, "/a", 5, 3, 1), (4, "/c", 10, 1, 0)]) == [(5, "/b")]
    assert run_batch([(5, "/a", 5, 99, 2)], end_of_input=True) == [
        (5, "/b"),
        (10, "/c"),
    ]


def test_overlapping_windows_share_state_and_emit_once_on_close(spark, tmp_path):
    landing_zone = LandingZone(tmp_path, BEHAVIOR_EVENTS.name)
    all_views = []

    def run_batch(views, end_of_input=False):
        numbered_views = enumerate(views, len(all_views))
        landing_zone.drop_rows(
            [
                (arrival_no, user, 1, 7, "pv", ts)
                for arrival_no, (user, ts) in numbered_views
            ]
        )
        all_views.extend(views)
        config = Run(str(tmp_path / "out"), end_of_input=end_of_input, max_delay_ms=0)
        return collect_sorted_rows(
            run_view_frequencies(BEHAVIOR_EVENTS.stream(spark, str(tmp_path)), config)
        )

    def generate_expected_rows(last_window_end):
        for end in range(300, last_window_end + 1, 300):
            views_by_user = Counter(
                user for user, ts in all_views if end - 3600 <= ts < end
            )
            for n_views, n_visitors in sorted(Counter(views_by_user.values()).items()):
                yield end * 1000, 7, n_views, n_visitors, n_visitors / len(
                    views_by_user
                )

    assert run_batch([(1, 0), (1, 300), (2, 310), (1, 900)]) == list(
        generate_expected_rows(900)
    )
    assert spark.read.parquet(str(tmp_path / "out" / "state")).count() == 4
    assert run_batch([(1, 901), (2, 1799)]) == list(generate_expected_rows(1500))
    assert run_batch([(2, 4000)], end_of_input=True) == list(
        generate_expected_rows(7500)
    )
