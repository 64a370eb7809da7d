from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.sharding import (
    assign_shards,
    assign_slots,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
)
from tests.support import collect_sorted_rows, settings

KEYS = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    expected = [reference_jump_hash(key, shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], shards).tolist() == expected


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert 850 < np.bincount(before).min() and np.bincount(before).max() < 1150
    assert set(after[before != after]) == {40}
    assert np.mean(before != after) == pytest.approx(1 / 41, rel=0.1)


def test_resharding_moves_rows_only_to_new_shards_regardless_of_key_type(spark):
    df = spark.range(2000).toDF("doc_id")
    moved_rows = collect_sorted_rows(find_moved_rows(df, 8, 10))
    assert {new_shard for _, _, new_shard in moved_rows} == {8, 9} and 340 < len(
        moved_rows
    ) < 460
    assert (
        collect_sorted_rows(
            find_moved_rows(df.select(F.col("doc_id").cast("int")), 8, 10)
        )
        == moved_rows
    )


def test_slots_are_contiguous_with_hot_key_and_independent_of_partitioning(spark):
    df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.greatest("id", F.lit(1000))
    )
    sharded_df = assign_shards(df.toDF("doc_id", "source"), 5, key="source")
    slots = collect_sorted_rows(
        assign_slots(sharded_df).select("shard", "slot", "doc_id")
    )
    sizes = sorted(Counter(shard for shard, _, _ in slots).items())
    assert [row[:2] for row in slots] == [
        (shard, n) for shard, size in sizes for n in range(size)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        repartitioned_df = assign_slots(sharded_df.repartition(3)).select(
            "shard", "slot", "doc_id"
        )
        assert collect_sorted_rows(repartitioned_df) == slots


def test_edge_case_documents_are_assigned_slots_and_written(spark, tmp_path):
    docs_df = create_documents_df(spark, edge_case_documents())
    assigned_df = assign_slots(
        assign_shards(docs_df.withColumn("shard", F.lit("old")), 3)
    )
    assert_keeps_columns(assigned_df, docs_df, "shard", "slot")
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard", "slot")
    )
    assert len({row[1:] for row in written_rows}) == len(edge_case_documents())
    assert len({row[:2] for row in written_rows}) == len(
        {row[0] for row in written_rows}
    )


def test_empty_input_produces_no_slots(spark):
    assert assign_slots(assign_shards(create_documents_df(spark, []), 3)).count() == 0
