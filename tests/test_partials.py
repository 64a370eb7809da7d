"""Merging exported partial aggregates gives the same totals as a single-pass aggregation."""

from pyspark.sql import functions as F

from footfall import reports
from footfall.plans import get_report_sql
from footfall.plans.traffic.partials import compute_salted_partials
from footfall.sources.feeds import BEHAVIOR_EVENTS, VIEW_COUNT_PARTIALS, VISITOR_SETS
from tests.support import assert_tables_equal, run_sql


def test_merging_salted_partials_ignores_duplicate_messages(
    spark, tmp_path, awkward_dir
):
    message_id = F.col("window_end") + F.col("salt")
    messages = compute_salted_partials(
        BEHAVIOR_EVENTS.read(spark, awkward_dir)
    ).withColumns({"partial_no": message_id, "set_no": message_id, "cnt": F.col("pv")})
    for feed in (VIEW_COUNT_PARTIALS, VISITOR_SETS):
        messages.union(messages).write.parquet(feed.path(str(tmp_path)))

    views = reports.merge_view_counts(spark, str(tmp_path)).drop("messages")
    visitors = reports.merge_visitor_sets(spark, str(tmp_path))
    expected = run_sql(get_report_sql(reports.hourly_traffic_upsert), awkward_dir)
    assert_tables_equal(views.join(visitors, "window_end", "full"), expected)
