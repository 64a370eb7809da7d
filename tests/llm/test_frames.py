import pytest
from pyspark.sql import functions as F

from footfall.llm import frames
from footfall.llm.frames import filter_by_keys, prefilter_by_keys
from footfall.session import materialize
from tests.llm.corpus import assert_keeps_columns, create_documents_df
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings


@pytest.mark.parametrize("limit, is_broadcast", [(2, True), (1, False)])
def test_keys_are_broadcast_only_within_limit(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", limit)
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    keys_df = materialize(create_df(spark, [(1,), (None,)], "id BIGINT"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = filter_by_keys(docs, [F.col("doc_id")], keys_df, "anti")
        plan_lines = get_executed_plan(unmatched_df).splitlines()
    [key_join] = [line for line in plan_lines if "Join" in line and "_key0" in line]
    assert ("Broadcast" in key_join) == is_broadcast
    assert_keeps_columns(unmatched_df, docs)
    assert collect_sorted_rows(unmatched_df.select("doc_id")) == [(2,), (2,)]


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("_block"))
    expected_keys = {None, *range(10, 20_000, 10)}
    keys_df = materialize(create_df(spark, [(key,) for key in expected_keys], "id INT"))
    candidates_df, unmatched_df = prefilter_by_keys(df, [F.col("_block")], keys_df)
    assert "hashpartitioning" not in get_executed_plan(
        candidates_df
    ) + get_executed_plan(unmatched_df)
    candidate_keys = {key for (key,) in collect_sorted_rows(candidates_df)}
    assert expected_keys <= candidate_keys and len(candidate_keys - expected_keys) < 100
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)


def test_prefilter_passes_all_rows_when_keys_would_saturate_filter(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(frames, "_MAX_BLOCKS", 1)
    candidates_df, unmatched_df = prefilter_by_keys(
        spark.range(1000), [F.col("id")], spark.range(200)
    )
    assert (candidates_df.count(), unmatched_df.count()) == (1000, 0)
