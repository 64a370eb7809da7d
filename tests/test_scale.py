"""Tests for query plan and session properties that matter on a cluster but not to results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall import reports, session
from footfall.operators import ranking
from footfall.operators.joins import lookup_join
from footfall.plans.items.history import rank_items
from footfall.plans.traffic.audience import roll_up_traffic
from footfall.session import default_settings, new_scratch_path, get_shared_dir
from footfall.sources.feeds import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from footfall.sources.formats import SHOP_LINE_FORMAT, select_valid_rows
from tests.support import (
    get_executed_plan,
    recorded_stages,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_ranking_prunes_scan_and_applies_limit_before_shuffle(
    spark, awkward_dir, monkeypatch
):
    captured_plans = []

    def capture_plan_and_materialize(df):
        captured_plans.append(get_executed_plan(df))
        return session.materialize(df)

    monkeypatch.setattr(ranking, "materialize", capture_plan_and_materialize)
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(rank_items(BEHAVIOR_EVENTS.read(spark, awkward_dir)))
    [scan_plan] = captured_plans
    assert scan_plan.count("FileScan") == 1 and scan_plan.count("Window [") == 1
    assert "EqualTo(behavior,pv)" in scan_plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in scan_plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["window_end"]
    assert re.search(r"WindowGroupLimit \[window_end.*Partial", plan)


@pytest.mark.parametrize(
    "report",
    [
        reports.trending_items,
        reports.purchase_attribution,
        reports.lateness_classes,
        reports.user_sessions,
        reports.page_transitions,
        reports.sliding_unique_visitors,
    ],
)
def test_plans_avoid_forced_broadcast_single_partition_and_python_udfs(
    spark, awkward_dir, monkeypatch, report
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(report(spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan)


def test_filters_do_not_duplicate_line_splitting(spark, awkward_dir):
    events = select_valid_rows(
        SHOP_LINE_FORMAT.parse(BEHAVIOR_LINES.read(spark, awkward_dir))
    )
    plan = get_executed_plan(
        events.where("behavior = 'pv' AND ts > 0").drop("event_time")
    )
    assert plan.count("split(") == 1


def test_lookup_join_on_unmaterialized_aggregate_uses_skew_join(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id)"
    )
    skew_join_conf = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        totals = skewed_df.groupBy("key").agg(F.count("*").alias("total"))
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, totals, ["key"], "left")
        )


def test_rollup_does_not_duplicate_visitors_per_grouping_level(spark):
    events = spark.range(6000).selectExpr(
        "id DIV 2 AS user_id",
        "INT(id % 2) AS category_id",
        "'pv' AS behavior",
        "id % 2 * 3600 ts",
    )
    with recorded_stages(spark) as stages:
        totals = collect_sorted_rows(roll_up_traffic(events))
    assert (
        totals[-1] == ("all", "all", 6000, 3000)
        and [row[3] for row in totals] == [3000] * 10
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 6000


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "job").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["4", "7"]
    assert [spark.conf.get(key, None) for key in defaults] == ["4", None]
